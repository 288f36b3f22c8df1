"""Parsing and normalization of scraped text, numbers and ticker keys."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lpad,
    octet_length,
    replace,
    translate,
    upper,
    when,
)

from panelsmith.vocabulary import KR, US

KR_CODE_LENGTH = 6

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal or scientific notation. A plain cast would also accept "1d", "0x1p3" and "NaN".
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Fast path for the common case, which needs no stripping and cannot overflow.
_SHORT_DECIMAL_PATTERN = r"\A-?[0-9]{1,20}+(?:\.[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` removes only ASCII spaces."""
    # Fast path: few values are padded, and checking both ends is much cheaper than ``btrim``.
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        text.substr(-1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def has_text(text: Column) -> Column:
    """Return whether the value is non-null and contains a non-whitespace character."""
    return text.isNotNull() & (
        _starts_with_visible_ascii(text) | (btrim(text, lit(WHITESPACE)) != "")
    )


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the stripped text if it fully matches the regex, otherwise null."""
    return when(text.rlike(rf"(?U)\A\s*+(?:{pattern})\s*+\z"), strip(text))


def finite_or_null(value: Column) -> Column:
    """Convert NaN and infinities to null, so that missing values have a single representation."""
    return when(F.abs(value) < math.inf, value)


def plain_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; anything else yields null."""
    fallback_value = finite_or_null(
        full_match_or_null(text, _NUMBER_PATTERN).try_cast("double")
    )
    return when(text.rlike(_SHORT_DECIMAL_PATTERN), text.try_cast("double")).otherwise(
        fallback_value
    )


def printed_number(text: Column) -> Column:
    """Parse a formatted number such as ``1,234`` or ``9.5%`` (which yields 9.5)."""
    return plain_number(replace(replace(text, lit(",")), lit("%")))


def us_key(text: Column) -> Column:
    """Normalize a US panel key by stripping whitespace and uppercasing."""
    # Avoid ``upper`` if possible: its first call stalls an executor for seconds loading Unicode tables.
    stripped = btrim(text, lit(WHITESPACE))
    return (
        when(text.rlike(r"\A[A-Z0-9.-]*\z"), text)
        .when(
            stripped.rlike(r"\A\p{ASCII}*\z"),
            translate(stripped, ascii_lowercase, ascii_uppercase),
        )
        .otherwise(upper(stripped))
    )


def us_symbol(text: Column) -> Column:
    """Convert a symbol from an index member page to the vendor format, e.g. ``AB.C`` to ``AB-C``."""
    return replace(us_key(text), lit("."), lit("-"))


def kr_key(text: Column) -> Column:
    """Strip a KR key and zero-pad it if numeric, since spreadsheets drop leading zeros."""
    code = strip(text)
    needs_padding = (octet_length(code) < KR_CODE_LENGTH) & code.rlike(r"\A[0-9]+\z")
    return when(needs_padding, lpad(code, KR_CODE_LENGTH, "0")).otherwise(code)


def normalize_panel_key(market: Column, text: Column) -> Column:
    """Normalize a stored row key according to its market's rules."""
    market_key = when(market == US, us_key(text)).when(market == KR, kr_key(text))
    return market_key.otherwise(strip(text))


def _starts_with_visible_ascii(text: Column) -> Column:
    """Return true only if the first character is visible ASCII."""
    return text.between("!", "~")

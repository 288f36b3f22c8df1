"""Parsers for a single HTML page.

Spark has no HTML functions, and hidden elements, cell spans and entities cannot be handled with
column expressions, so this is the only step that runs row by row in Python. It only extracts text
from markup; the text is interpreted in Spark. Tags are matched with a single regex because
``html.parser`` is several times slower. The parsers never fail on malformed markup, and their
output is never much larger than the input page.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

from panelsmith.functions.text import WHITESPACE

MAX_POSITIONS = 2**31 - 1

# Matches a tag's attributes. "<" and ">" are literal text inside quoted values.
_ATTRIBUTES_PATTERN = r"""(?![^\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches a script or style block, tag, comment or declaration, up to end of input if unclosed.
_MARKUP_RE = re.compile(
    rf"<(?:(script|style){_ATTRIBUTES_PATTERN}(?:[^<]++|<(?!/\1[\s>]))*+[^>]*+"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})|!--.*?(?:--(?=>)|\Z)|[!?][^>]*+)>?",
    re.I | re.S | re.A,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WHITESPACE_RE = re.compile(f"[{WHITESPACE}]+")

# From the HTML standard: void elements, start tags that implicitly close an open element, and
# scope elements inside which implicit closing does not apply.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": set("div dl h1 h2 h3 h4 h5 h6 hr ol p table td th tr ul".split()),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tbody", "tfoot", "tr"},
}
_SCOPE_TAGS = {"dl", "ol", "table", "ul"}


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Tokenize a page into (tag, attributes, raw trailing text) tuples.

    Tags are lowercased, such as ``td`` or ``/td``. The start of the page, comments, scripts and
    style blocks produce tokens with an empty tag name.
    """
    parts = [None, None, None, *_MARKUP_RE.split(page)]
    return zip(
        [tag.lower() if tag else "" for tag in parts[1::4]], parts[2::4], parts[3::4]
    )


def visible_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield the ``tokens`` outside elements styled ``display:none``.

    A hidden element ends at its end tag or, if it has none, where a browser would implicitly
    close it.
    """
    hidden_tag, open_counts = None, Counter()
    for token in tokens(page):
        tag, attributes, text = token
        if hidden_tag:
            name = tag.lstrip("/")
            if not name or name in VOID_TAGS:
                continue
            closes_hidden = name in IMPLICITLY_CLOSED_BY.get(
                hidden_tag, ()
            ) and not any(map(open_counts.get, _SCOPE_TAGS))
            if not closes_hidden if name == tag else open_counts[name]:
                open_counts[name] += 1 if name == tag else -1
                continue
            token = ("", None, text) if tag == f"/{hidden_tag}" else token
            hidden_tag = None
        if attributes and "style" in attributes.lower():
            if "display:none" in "".join(
                get_attribute(attributes, "style").lower().split()
            ):
                if tag not in VOID_TAGS:
                    hidden_tag, open_counts = tag, Counter()
                    continue
        yield token


def page_title(page: str) -> str:
    """Return the first title element's text, or an empty string. Nested tags are kept as text."""
    matches, pieces = _MARKUP_RE.finditer(page), []
    start = next(
        (match.end() for match in matches if (match[2] or "").lower() == "title"),
        len(page),
    )
    for match in matches:
        pieces.append(page[start : match.start()])
        if (match[2] or "").lower() in ("/title", "/head"):
            break
        start = match.start() if match[2] else match.end()
    else:
        pieces.append(page[start:])
    return decode("".join(pieces))


def cell_links(page: str, cell_class: str) -> list[tuple[str, str]]:
    """Extract (href, text) for each link inside a ``td`` of the given class, in document order."""
    links, open_cells, pieces = [], [], None
    for tag, attributes, text in tokens(page):
        if tag in ("td", "/td", "th", "tr", "/tr", "/table", "a", "/a"):
            pieces = None
        if tag == "table":
            open_cells.append(False)
        elif tag == "/table":
            del open_cells[-1:]
        elif tag in ("td", "/td", "th", "tr", "/tr"):
            classes = get_attribute(attributes, "class").split() if tag == "td" else ()
            open_cells[-1:] = [cell_class in classes]
        elif tag == "a" and any(open_cells):
            pieces = []
            links.append((get_attribute(attributes, "href"), pieces))
        if text and pieces is not None:
            pieces.append(decode(text).strip(WHITESPACE))
    return [(href, "".join(pieces)) for href, pieces in links]


def page_tables(page: str) -> list[tuple] | None:
    """Parse each visible table that contains text into the schema described in ``functions.grids``.

    Returns None if any table's grid size (rows times columns) overflows a 32-bit integer.
    """
    tables, open_tables, pieces = [], [], []
    for tag, attributes, text in visible_tokens(page):
        if tag == "table":
            tables.append(_Table())
            open_tables.append(tables[-1])
        elif tag == "/table":
            del open_tables[-1:]
        if tag in _Table.TAGS:
            pieces = open_tables[-1].add(tag, attributes) if open_tables else []
        if text:
            pieces.append(text)
    grids = [table.laid_out() for table in tables if table.has_text()]
    return (
        grids
        if all(width * len(rows) <= MAX_POSITIONS for _, width, rows, _ in grids)
        else None
    )


@dataclass
class _Table:
    """Accumulates a table's raw rows, each a list of (tag, attributes, text fragments) cells."""

    TAGS = {
        prefix + name
        for name in "table thead tbody tfoot tr td th".split()
        for prefix in ("", "/")
    }

    head: list[list] | None = None
    body: list[list] = field(default_factory=list)
    loose_text: list[str] = field(default_factory=list)
    open_row: list | None = None
    in_head: bool = False

    def add(self, tag: str, attributes: str) -> list[str]:
        """Process a structural table tag and return the buffer for the text that follows it."""
        if tag == "tr" or tag in ("td", "th") and self.open_row is None:
            self.open_row = []
            (self.head if self.in_head else self.body).append(self.open_row)
        if tag in ("td", "th"):
            self.open_row.append((tag, attributes, pieces := []))
            return pieces
        if tag == "/tr":
            self.open_row = None
        elif tag in ("thead", "/thead", "tbody", "tfoot"):
            self.open_row, self.in_head = None, tag == "thead"
            if self.in_head and self.head is None:
                self.head = []
        return self.loose_text

    def has_text(self) -> bool:
        cells = (
            pieces for row in (self.head or []) + self.body for _, _, pieces in row
        )
        return any(map(plain_text, cells)) or bool(plain_text(self.loose_text))

    def laid_out(self) -> tuple[int, int, list, list]:
        leading_th_rows = takewhile(
            lambda row: row and all(cell[0] == "th" for cell in row), self.body
        )
        n_head = len(list(leading_th_rows) if self.head is None else self.head)
        rows = []
        rowspan_cells = []
        width = max(
            _assign_cell_positions(section, rows, rowspan_cells)
            for section in (self.head or [], self.body)
        )
        return n_head, width, rows, rowspan_cells


def _assign_cell_positions(section: list[list], rows: list, rowspan_cells: list) -> int:
    """Assign each cell the next column not occupied by a rowspan and return the section's width."""
    end_row, active_spans, width = len(rows) + len(section), [], 0
    for row_no, cells in enumerate(section, len(rows)):
        active_spans = sorted(
            (span for span in active_spans if span[2] > row_no), reverse=True
        )
        pending_spans, column = active_spans.copy(), 0
        rows.append(row := [])
        for _, attributes, pieces in cells:
            while pending_spans and pending_spans[-1][0] <= column:
                column = max(column, pending_spans.pop()[1])
            end, bottom = column + 1, row_no + 1
            if attributes and "span" in attributes.lower():
                end = column + _span(attributes, "colspan")
                bottom = min(row_no + _span(attributes, "rowspan"), end_row)
            cell = (column, end, plain_text(pieces))
            if bottom > row_no + 1:
                rowspan_cells.append((row_no, bottom, cell))
                active_spans.append((column, end, bottom))
            else:
                row.append(cell)
            column = end
        width = max(width, column)
    return width


def get_attribute(attributes: str, attribute_name: str) -> str:
    """Return the value of the named attribute, or an empty string if it is absent."""
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            return decode("".join(value_groups))
    return ""


def plain_text(pieces: list[str]) -> str:
    """Join raw text fragments, decode entities, and collapse and strip whitespace."""
    text = "".join(pieces)
    if "&" in text:
        text = "".join(map(decode, pieces))
    if "  " in text or not text.isprintable():
        text = _WHITESPACE_RE.sub(" ", text)
    return text.strip(" ")


def decode(text: str) -> str:
    """Unescape HTML character references."""
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # A numeric reference exceeds Python's digit limit for int conversion.
        return text


def _span(attributes: str, name: str) -> int:
    match = re.match(r"\s*0*([1-9][0-9]*)", get_attribute(attributes, name))
    return int(min(float(match[1]), MAX_POSITIONS + 1)) if match else 1

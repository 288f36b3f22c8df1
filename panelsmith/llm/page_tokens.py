"""Tokenize a web page into tags and text blocks, each keyed by its role in the page.

HTML is parsed once into an *outline*, with one line per block start tag, block end tag and block
of visible text. A role is the path of block elements leading to a token, including their classes
and ids. The same part of a template therefore has the same key on every page.
"""

import re
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import xxhash

from panelsmith.functions import markup

MIN_PARAGRAPH_CHARS = 60

# Block-level HTML tags: prose tags, boilerplate tags that never contain an article, and the rest.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog fieldset footer form header iframe menu nav noscript object "
    "select svg template textarea title video".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("article body br center div hr html main section td".split())
)

# Keywords in a class, id or ARIA role that commonly indicate ads or other boilerplate, and generic
# keywords that say nothing about a container's content.
_AD_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header masthead menu nav navbar navigation newsletter notice popup related "
    "replies share sidebar social subscribe".split()
)
_GENERIC_KEYWORDS = set(
    "area articles bar block box buttons container content links list posts section slot widget "
    "wrap wrapper".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_PAGE_FLAG_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
# Match layout numbers that distinguish "col3" from "col9", but not page-specific ids ("post-4711").
_LAYOUT_NUMBER_RE = re.compile(r"(?<=[a-zA-Z])[0-9]{1,3}(?![0-9])")
# Match the "hidden" attribute, but not the same word inside another attribute's value.
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![^\s=/])""", re.I
)

# Boilerplate hints, by source: the tag or "hidden" attribute (DECLARED), the last non-generic word
# of a name (NAMED, "user-comments"), or only some other word (MENTIONED, "social-history").
DECLARED, NAMED, MENTIONED, _PLAIN = "!", "?", "~", "<"
_END_MARKER = ">"


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``kind`` is its tag name followed by the words of its class and id.

    Four fields point to the nearest matching ancestor, which may be the element itself: ``box``
    (non-prose), ``article``, ``furniture`` (declared boilerplate), ``suspect`` (boilerplate name).
    """

    name: str
    kind: str
    hint: str
    role: int
    first_token: int = 0
    last_token: int = 0
    n_unnamed_children: int = 0
    parent: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    suspect: "Element | None" = None

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.first_token <= other.first_token <= self.last_token

    def is_page(self) -> bool:
        """Return whether this element spans the whole page."""
        return self.name in ("", "html", "body")


class Token(NamedTuple):
    """An element's tag or one of its text blocks. ``weight`` counts the non-link characters."""

    key: int
    element: Element
    text: str = ""
    weight: int = 0

    def is_paragraph(self) -> bool:
        """Return whether this is non-heading text that meets the minimum paragraph length."""
        return (
            self.weight >= MIN_PARAGRAPH_CHARS and self.element.name not in HEADING_TAGS
        )


def build_page_outline(html: str) -> str:
    """Extract a page's block structure and visible text, closing any unclosed elements."""
    lines, tag_stack, text_parts = [], [""], []
    open_counts, n_link_chars, in_link = dict.fromkeys(_BLOCK_TAGS, 0), 0, False
    # The hidden or ad inline element being skipped: tag, same-tag nesting count and block depth.
    skip_tag, skip_nesting, skip_block_depth = "", 0, 0

    def flush_text_block() -> None:
        nonlocal n_link_chars
        if text := markup.plain_text(text_parts):
            lines.append(f"{max(0, len(text) - n_link_chars)} {text}")
        text_parts.clear()
        n_link_chars = 0

    def close_element() -> str:
        nonlocal skip_nesting
        skip_nesting *= len(tag_stack) > skip_block_depth
        lines.append(_END_MARKER)
        open_counts[tag_stack[-1]] -= 1
        return tag_stack.pop()

    for tag, attributes, text in markup.visible_tokens(html):
        name = tag.lstrip("/")
        if name in _BLOCK_TAGS:
            if text_parts:
                flush_text_block()
            if tag != name:
                while open_counts[name] and close_element() != name:
                    pass
            elif name not in markup.VOID_TAGS:
                while tag_stack[-1] == "p" or name in markup.IMPLICITLY_CLOSED_BY.get(
                    tag_stack[-1], ()
                ):
                    close_element()
                lines.append(_format_start_tag(name, attributes))
                tag_stack.append(name)
                open_counts[name] += 1
        elif skip_nesting:
            skip_nesting += (tag == skip_tag) - (tag == f"/{skip_tag}")
        elif (
            attributes
            and tag == name
            and name not in markup.VOID_TAGS
            and _is_ad_or_hidden(attributes)
        ):
            skip_tag, skip_nesting, skip_block_depth = name, 1, len(tag_stack)
        elif name == "a":
            in_link = tag == "a"
        if text and not skip_nesting:
            text_parts.append(text)
            n_link_chars += in_link * len(text)
    flush_text_block()
    return "\n".join(lines + [_END_MARKER] * len(tag_stack))


def page_tokens(outline: str) -> list[Token]:
    """Parse an outline into tokens. A start tag's key is its role; an end tag's key is negative."""
    element = Element("", "", _PLAIN, 0)
    element.box = element
    tokens = [Token(0, element)]
    for line in outline.split("\n"):
        if line == _END_MARKER:
            element.last_token = len(tokens)
            tokens.append(Token(~element.role, element))
            # Treat an unnamed div with a single text block as a paragraph, unless it is top-level.
            if element.kind == "div" and element.last_token == element.first_token + 2:
                element.box = (
                    element if element.parent.is_page() else element.parent.box
                )
            element = element.parent
        elif line[0].isdigit():
            weight, _, text = line.partition(" ")
            tokens.append(
                Token(_hash_token(element.role + 1, text), element, text, int(weight))
            )
        else:
            element = _open_element(element, line[0], line[1:], len(tokens))
            tokens.append(Token(element.role, element))
    return tokens


def _extract_name_words(attributes: str) -> list[list[str]]:
    """Split each class, id and ARIA role into lowercase words."""
    values = " ".join(
        markup.get_attribute(attributes, attr) for attr in ("class", "id", "role")
    )
    return [
        re.findall("[a-z]+", name)
        for name in _PAGE_FLAG_RE.sub("", values.lower()).split()
    ]


def _is_ad_or_hidden(attributes: str) -> bool:
    if not re.search("class|id|hidden", attributes, re.I):
        return False
    is_ad = not all(map(_AD_KEYWORDS.isdisjoint, _extract_name_words(attributes)))
    return is_ad or _HIDDEN_ATTRIBUTE_RE.match(attributes) is not None


def _format_start_tag(tag: str, attributes: str) -> str:
    if not attributes:
        return (DECLARED if tag in _BOILERPLATE_TAGS else _PLAIN) + tag
    name_words = _extract_name_words(attributes)
    layout_numbers = _LAYOUT_NUMBER_RE.findall(
        markup.get_attribute(attributes, "class")
    )
    return _get_boilerplate_hint(tag, attributes, name_words) + " ".join(
        [tag, *chain(*name_words), *layout_numbers]
    )


def _get_boilerplate_hint(
    tag: str, attributes: str, name_words: list[list[str]]
) -> str:
    if tag in ("html", "body", "main"):
        return _PLAIN
    if tag in _BOILERPLATE_TAGS or _HIDDEN_ATTRIBUTE_RE.match(attributes):
        return DECLARED
    if (
        tag == "article"
        or tag in HEADING_TAGS
        or _BOILERPLATE_KEYWORDS.isdisjoint(chain(*name_words))
    ):
        return _PLAIN
    specific_words = (
        [word for word in words if word not in _GENERIC_KEYWORDS]
        for words in name_words
    )
    return (
        NAMED
        if any(words and words[-1] in _BOILERPLATE_KEYWORDS for words in specific_words)
        else MENTIONED
    )


def _open_element(parent: Element, hint: str, kind: str, token_index: int) -> Element:
    name, label = kind.partition(" ")[0], kind
    if kind in ("div", "td"):
        # Without a class or id, only its position distinguishes the element from its siblings.
        parent.n_unnamed_children += 1
        label = f"{name} {parent.n_unnamed_children}"
    element = Element(
        name, kind, hint, _hash_token(parent.role, label), token_index, parent=parent
    )
    element.box = parent.box if name in PROSE_TAGS or kind == "section" else element
    element.article = element if name == "article" else parent.article
    element.furniture = element if hint == DECLARED else parent.furniture
    element.suspect = element if hint in (NAMED, MENTIONED) else parent.suspect
    return element


def _hash_token(seed: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1

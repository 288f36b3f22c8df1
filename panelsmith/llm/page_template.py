"""Match a template against a page and extract the article from its slots.

Valid equivalence classes identify the page's fixed *template text* (``wording``); all other text
fills slots. The article's *core* is the container (``box``) that the layout fills with the most
text of its own. The article is the smallest element enclosing the core and its headline, minus the
parts whose position in the template marks them as boilerplate (``furniture``): captioned
containers, link containers, and records that follow the body. Names such as "sidebar" only lower a
container's score. No rule depends on how many pages support the template.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from panelsmith.llm.page_tokens import (
    DECLARED,
    HEADING_TAGS,
    MENTIONED,
    MIN_PARAGRAPH_CHARS,
    PROSE_TAGS,
    Element,
    Token,
)

# Weight of repeated text relative to its first occurrence.
REPEAT_WEIGHT = 0.1

# Factors by which markup and position boost or penalise a container's score as the core.
_WEAK, _FAIR, _STRONG = 2, 4, 16
_SUBHEADING_TAGS = {"h2", "h3"}
_LABEL_TAGS = _SUBHEADING_TAGS | {"caption", "dt", "summary", "td", "th"}
# Class and id keywords that commonly mark the lead-in before an article's body.
_LEAD_KEYWORDS = set(
    "abstract excerpt head hero intro lead standfirst summary teaser title".split()
)


class SlotStats(NamedTuple):
    """A container's mean text weight and paragraph count per page, and whether it ever repeats."""

    text: float
    paragraphs: float
    repeats: bool


class Template:
    """Equivalence classes, in descending order of support and size, and container statistics."""

    def __init__(
        self, classes: list[dict] | None = None, boxes: list[dict] | None = None
    ):
        sort_keys = [
            (-eq_class["support"], -len(eq_class["tokens"]), eq_class["tokens"])
            for eq_class in classes or ()
        ]
        self.classes = [keys for *_, keys in sorted(sort_keys)]
        self.class_of = {
            key: class_id for class_id, keys in enumerate(self.classes) for key in keys
        }
        self.boxes = {box["tag"]: box for box in boxes or ()}

    def main_text(self, tokens: list[Token]) -> str:
        """Extract the page's article text, one line per block."""
        page = _Page(tokens, self)
        core = page.core()
        return (
            "\n".join(tokens[pos].text for pos in _Article(page, core).blocks())
            if core
            else ""
        )

    def wording(self, tokens: list[Token]) -> set[int]:
        """Match the valid classes against a page and return the positions of their text tokens.

        A class is valid if its tokens appear in order in every instance, and each instance lies
        within a single slot of the preceding classes. It then subdivides that slot.
        """
        positions_by_class = defaultdict(list)
        for pos, token in enumerate(tokens):
            if token.key in self.class_of:
                positions_by_class[self.class_of[token.key]].append(pos)
        slot_ids = [-1] * len(tokens)
        template_positions = set()
        for class_id, positions in sorted(positions_by_class.items()):
            keys = self.classes[class_id]
            instances = [
                positions[i : i + len(keys)]
                for i in range(0, len(positions), len(keys))
            ]
            if [tokens[pos].key for pos in positions] != keys * len(instances):
                continue
            if all(
                slot_ids[pos] == slot_ids[instance[0]]
                for instance in instances
                for pos in instance
            ):
                template_positions.update(pos for pos in positions if tokens[pos].text)
                for start, end in chain.from_iterable(map(pairwise, instances)):
                    slot_ids[start:end] = [
                        start if s == slot_ids[end] else s for s in slot_ids[start:end]
                    ]
        return template_positions

    def slot(
        self, role: int, slot_blocks: list[Token], template_blocks: list[Token]
    ) -> SlotStats:
        """Return a container's stats, given its blocks on a page. Template text counts as repeated."""
        template_weight = sum(token.weight for token in template_blocks)
        box_stats = self.boxes.get(role)
        if box_stats is None:
            text_weight = (
                sum(token.weight for token in slot_blocks)
                + REPEAT_WEIGHT * template_weight
            )
            return SlotStats(
                text_weight, sum(map(Token.is_paragraph, slot_blocks)), False
            )
        text_weight = box_stats["text"] - (1 - REPEAT_WEIGHT) * template_weight
        n_paragraphs = box_stats["paragraphs"] - sum(
            map(Token.is_paragraph, template_blocks)
        )
        return SlotStats(
            max(0, text_weight) / box_stats["support"],
            n_paragraphs / box_stats["support"],
            box_stats["repeats"],
        )


class _Page:
    """A page matched against its template. Text blocks are identified by token position."""

    def __init__(self, tokens: list[Token], template: Template):
        self.tokens = tokens
        self.template = template
        self.wording = template.wording(tokens)
        self.elements = [token.element for token in tokens]
        self.blocks = [pos for pos, token in enumerate(tokens) if token.text]
        blocks_by_role = defaultdict(lambda: ([], []))
        for pos in self.blocks:
            blocks_by_role[self.elements[pos].box.role][pos in self.wording].append(
                tokens[pos]
            )
        self.slots = {
            role: template.slot(role, *blocks)
            for role, blocks in blocks_by_role.items()
        }
        self.comments: set[Element] = set()

    def core(self) -> list[Element]:
        """Return the top-scoring container and any others with the same role and article.

        The result is empty for a page without text.
        """
        scores = self._promises()
        best = max(scores, key=scores.get, default=None)
        return [
            box
            for box in scores
            if box.role == best.role and box.article is best.article
        ]

    def within(self, element: Element) -> list[int]:
        """Return the positions of the blocks inside an element."""
        return self.blocks[self._span(element)]

    def head(self, element: Element) -> int | None:
        """Return the position of an element's first block, if any."""
        span = self._span(element)
        return self.blocks[span.start] if span.start < span.stop else None

    def is_headline(self, pos: int) -> bool:
        """Return whether a block is an ``h1`` in a slot.

        Inside a header, it must be part of an article or the template must show that it varies.
        """
        key, element, _, _ = self.tokens[pos]
        boilerplate = element.furniture or element.suspect
        if element.name != "h1" or pos in self.wording:
            return False
        if not boilerplate or boilerplate.name == "form":
            return True
        is_variable = (
            boilerplate.role in self.template.boxes
            and key not in self.template.class_of
        )
        allows_headline = boilerplate.hint != DECLARED or boilerplate.name == "header"
        return allows_headline and (is_variable or element.article is not None)

    def _promises(self) -> dict[Element, float]:
        """Score each container as a core candidate. Populates ``comments`` as a side effect."""
        article_counts = Counter(
            t.key for t in self.tokens if t.element.name == "article"
        )
        scores = {}
        is_comment_by_role = {}
        headline = None
        body_start = None
        skip_until = 0
        for pos, (_, element, text, weight) in enumerate(self.tokens):
            box = element.box
            boilerplate = element.furniture
            article = element.article
            if pos < skip_until:
                continue
            if pos == box.first_token and box.parent:
                # Consecutive similar containers inherit the classification of the first one.
                is_comment = is_comment_by_role.get(
                    (self._like_neighbour(box, pos - 1) or box).role
                )
                if is_comment is None:
                    is_comment = body_start is not None and self._is_comment(
                        box, body_start, headline
                    )
                if is_comment_by_role.setdefault(box.role, is_comment):
                    self.comments.add(box)
                    skip_until = box.last_token
            if text and self.is_headline(pos):
                headline, body_start = element, None
            is_eligible = (
                not boilerplate or boilerplate.name == "form" and boilerplate is not box
            )
            if not (text and is_eligible and (weight or article)):
                continue
            stats, factor = self.slots[box.role], 1.0
            if article and article_counts[article.role] == 1:
                is_full_article = (
                    stats.paragraphs > 1 or headline and article.holds(headline)
                )
                factor *= _STRONG if is_full_article else _FAIR
            likely_boilerplate = element.suspect or boilerplate
            if likely_boilerplate and not (
                headline and likely_boilerplate.holds(headline)
            ):
                factor /= _STRONG
            elif stats.paragraphs > 0 and element is not headline:
                if headline and not body_start:
                    factor *= _STRONG if stats.paragraphs > 1 else _WEAK
                if (
                    not body_start
                    or stats.paragraphs > self.slots[body_start.box.role].paragraphs
                ):
                    body_start = element
            scores[box] = max(scores.get(box, 0), (stats.text + 1) * factor)
        return scores

    def _is_comment(
        self, box: Element, body_start: Element, headline: Element | None
    ) -> bool:
        """Return whether a container is a comment following the text that begins at ``body_start``.

        A record is a container that repeats or is the only item in its list. It is a comment if it
        starts with a byline, or if the preceding text is a complete article.
        """
        span = self._span(box)
        if span.start == span.stop or box.name == "td":
            return False
        first, last = (
            self.tokens[self.blocks[index]] for index in (span.start, span.stop - 1)
        )
        if first.element.name == "h1" or first.element.name in _SUBHEADING_TAGS:
            return False
        has_byline = (
            len(first.text) < MIN_PARAGRAPH_CHARS
            and first.element.role != last.element.role
        )
        stats = self.slots.get(box.role) or self.template.slot(box.role, [], [])
        if stats.repeats or self._like_neighbour(box, box.last_token + 1):
            is_nested_article = box.name == "article" and box.parent.article is not None
            return (
                has_byline
                or is_nested_article
                or self._follows_article(box, body_start, headline)
            )
        if has_byline and first.element.name == "li" and not box.article:
            return len(self.within(first.element)) > 1
        is_only_child = (
            self.elements[box.first_token - 1] is self.elements[box.last_token + 1]
        )
        return has_byline and is_only_child and stats.paragraphs <= 1

    def _follows_article(
        self, box: Element, body_start: Element, headline: Element | None
    ) -> bool:
        """Return whether the text before a container is a complete article rather than a lead-in.

        It must have several paragraphs or be structurally separate from the container.
        """
        if box.name == "section":
            return False
        if self.slots[body_start.box.role].paragraphs > 1:
            return True
        is_plain_paragraph = body_start.kind == "p" and _LEAD_KEYWORDS.isdisjoint(
            body_start.box.kind.split()
        )
        is_separate = bool(
            headline and body_start.box.holds(headline)
        ) or not box.parent.holds(body_start)
        return is_plain_paragraph and is_separate and not body_start.box.holds(box)

    def _like_neighbour(self, box: Element, pos: int) -> Element | None:
        """Return the element at ``pos`` if it is a sibling matching ``box`` in kind and first-block kind."""
        other = self.elements[pos]
        if other.parent is not box.parent or other.kind != box.kind:
            return None
        if box.kind == "div" and box.parent.is_page():
            return None
        first_blocks = [self.head(box), self.head(other)]
        return (
            other
            if all(first_blocks)
            and len({self.elements[pos].kind for pos in first_blocks}) == 1
            else None
        )

    def _span(self, element: Element) -> slice:
        bounds = element.first_token, element.last_token
        return slice(*[bisect_left(self.blocks, pos) for pos in bounds])


class _Article:
    """The ``node`` enclosing a page's core and headline, and the token range those two span."""

    def __init__(self, page: _Page, core: list[Element]):
        self.page = page
        self.first = core[0]
        self.last = core[-1]
        tokens, first = page.tokens, self.first
        self.own = [
            pos for pos in page.blocks if page.elements[pos].box.role == first.role
        ]
        template_weight = sum(
            tokens[pos].weight for pos in self.own if pos in page.wording
        )
        if template_weight > page.slots[first.role].text:
            # On near-duplicate pages, the article itself is misclassified as template text.
            page.wording -= set(page.within(first.article or first))
        weights = (
            token.weight * (pos not in page.wording) for pos, token in enumerate(tokens)
        )
        self.slot_text_before = [0, *accumulate(weights)]
        self.is_prose = any(page.elements[pos].name in PROSE_TAGS for pos in self.own)
        self.subheadings = _SUBHEADING_TAGS | HEADING_TAGS & {
            page.elements[pos].name for pos in self.own
        }

        first_paragraph = next(
            (pos for pos in self.own if tokens[pos].is_paragraph()), self.own[-1]
        )
        self.headline = self._headline(
            [pos for pos in page.blocks if pos <= first_paragraph]
        )
        anchors = [
            first.article or first,
            self.last.article or self.last,
            self.headline or first,
        ]
        self.start = min(anchor.first_token for anchor in anchors)
        self.end = max(anchor.last_token for anchor in anchors)
        if first.is_page():
            self.start = min(
                self.own[0],
                self.headline.first_token if self.headline else first_paragraph,
            )
            self.end = self.own[-1]
        self.node = first.parent if first.name == "section" else first
        while not all(map(self.node.holds, anchors)):
            self.node = self.node.parent

    def blocks(self) -> list[int]:
        """Return the blocks under ``node``, excluding boilerplate and surrounding template text."""
        content_blocks, skip_until = [], 0
        for pos in range(self.node.first_token, self.node.last_token):
            _, element, text, _ = self.page.tokens[pos]
            if pos < skip_until:
                continue
            contains_core = element.holds(self.first) or element.holds(self.last)
            if text and not (contains_core and self._is_outside(pos, pos)):
                content_blocks.append(pos)
            elif (
                pos == element.first_token
                and not contains_core
                and self._is_furniture(element)
            ):
                skip_until = element.last_token
                content_blocks += self._headings_in(element)
        return self._trimmed(content_blocks)

    def _headline(self, leading_blocks: list[int]) -> Element | None:
        """Return the last ``h1`` headline in the blocks, or else any heading just before the core."""
        page = self.page
        preceding = [pos for pos in leading_blocks if pos < self.first.first_token][-1:]
        fallbacks = [page.elements[pos] for pos in preceding if pos not in page.wording]
        fallbacks = [
            element
            for element in fallbacks
            if element.name in HEADING_TAGS and element.box.holds(self.first)
        ]
        candidates = [
            page.elements[pos] for pos in leading_blocks if page.is_headline(pos)
        ] or fallbacks
        return candidates[-1] if candidates else None

    def _is_outside(self, start: int, end: int) -> bool:
        """Return whether a token range lies outside the article.

        Content after the core belongs to the article only if ``node`` is not the whole page.
        """
        return end < self.start or self.node.is_page() and start > self.end

    def _is_furniture(self, element: Element) -> bool:
        page = self.page
        start = element.first_token
        end = element.last_token
        first_block = page.head(element)
        if not first_block or element.hint == DECLARED:
            return True
        first_block_tag = page.elements[first_block].name
        is_section = element.name == "section" or first_block_tag in self.subheadings
        if element.suspect is element and not (
            is_section and self._names_a_topic(element)
        ):
            return True
        if self._is_outside(start, end):
            return element.name != "section" and element.parent.holds(self.first)
        if (
            element.name in PROSE_TAGS
            or element.name == "td"
            or element.role == self.first.role
        ):
            return False
        if element in page.comments and start > self.own[-1]:
            return True
        if self.slot_text_before[start] == self.slot_text_before[end]:
            return not (is_section and len(page.within(element)) == 1)
        if first_block in page.wording and first_block_tag not in _LABEL_TAGS:
            return not is_section
        is_appended = start > self.last.last_token and element.parent.holds(self.last)
        return is_appended and self.is_prose and first_block_tag == "div"

    def _names_a_topic(self, section: Element) -> bool:
        """Return whether a section's name or position shows it was wrongly flagged as boilerplate."""
        next_element = self.page.elements[section.last_token + 1]
        has_similar_sibling = (
            next_element.name == section.name and not next_element.holds(section)
        )
        return (
            section.hint == MENTIONED
            or has_similar_sibling
            and not next_element.suspect
        )

    def _headings_in(self, boilerplate: Element) -> list[int]:
        """Return the blocks to keep from boilerplate: the headline and in-article header subheadings."""
        is_header = (
            "header" in boilerplate.kind.split()
            and boilerplate.first_token >= self.start
        )
        allowed_tags = HEADING_TAGS - {"h1"} if is_header else ()
        elements = self.page.elements
        blocks = self.page.within(boilerplate)
        return [
            pos
            for pos in blocks
            if elements[pos] is self.headline or elements[pos].name in allowed_tags
        ]

    def _trimmed(self, blocks: list[int]) -> list[int]:
        """Trim leading and trailing template text, except where it labels the first slot."""
        template_positions = self.page.wording
        tags = {pos: self.page.elements[pos].name for pos in blocks}
        slot_blocks = [pos for pos in blocks if pos not in template_positions]
        body_blocks = [
            pos for pos in slot_blocks if tags[pos] not in HEADING_TAGS
        ] or slot_blocks
        if not body_blocks:
            return blocks
        # A heading after the last body block belongs to the comment section, if there is one.
        has_comments = any(
            box.first_token > body_blocks[-1] for box in self.page.comments
        )

        def should_keep(pos: int) -> bool:
            if pos > body_blocks[-1]:
                return pos not in template_positions and not has_comments
            is_label = (
                tags[pos] in _LABEL_TAGS
                or tags[pos] in HEADING_TAGS
                and pos > slot_blocks[0]
            )
            return pos not in template_positions or pos > body_blocks[0] or is_label

        return list(filter(should_keep, blocks))

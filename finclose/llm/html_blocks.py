"""Parse a web page into text blocks, each attached to a node in the tree of block elements.

As in a browser, an unterminated tag or comment extends to the end of the page. This keeps parsing linear in time
for any input, whereas the standard library's parser can take minutes on a small adversarial page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements by role: containing prose, subdividing prose, and dividing the page into regions.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address hgroup".split()
)
SUBDIVISION_TAGS = frozenset(
    "section details summary table caption thead tbody tfoot tr td th".split()
)
_REGION_TAGS = frozenset("html body main article div center fieldset".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = PROSE_TAGS | SUBDIVISION_TAGS | _REGION_TAGS | _BOILERPLATE_TAGS
_NON_TEXT_TAGS = frozenset(
    """title script style template svg iframe object video audio canvas noscript noframes
    button select datalist textarea""".split()
)
_FORMATTING_TAGS = frozenset("b i u s em strong small big tt font span".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav|navbar|navigation|menu|breadcrumbs?"
    r"|pagination|toolbar|topbar|header|masthead|footer|contentinfo|copyright|sidebar|aside|complementary|widget"
    r"|related|share|social|cookies?|consent|gdpr|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|login"
    r"|comments?|repl(y|ies)|discussion)(?![a-z])"
)
# Names that may contain a boilerplate keyword but describe the layout, a topic, a state or the article header.
_MODIFIER_NAME = re.compile(
    r"(?<![a-z])((has|with|without|no)[-_][a-z]+|[a-z]+[-_](open|closed|enabled|disabled|free)(?![a-z])"
    r"|(article|entry|post|story)[-_]+header)|(?<!\S)(category|tag|topic)-\S+"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MARKUP = re.compile(
    r"""<!(?=--) .*? (?:-->|\Z)
      | <(?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*) (?P<rest>(?:[^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)?)*+) >?
      | <[!?/] [^>]* >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# End patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# No code point is this large, and Python rejects very long digit strings when converting to int.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A node in a tree of block elements or tag paths. The ``parent`` index is lower than the node's own."""

    parent: int
    tag: str
    name: str
    in_article: bool


@dataclass(slots=True)
class Block:
    """The text between two block element boundaries, with the index and tag of its enclosing element."""

    element: int
    tag: str
    text: str
    link_chars: int
    link_count: int
    may_be_headline: bool


class Page(NamedTuple):
    """A parsed page: its block elements, root first, and its visible non-boilerplate blocks in document order."""

    elements: list[Node]
    blocks: list[Block]


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: int
    is_hidden: bool
    is_furniture: bool
    first_block: int
    landmarks_before: int


class _BoilerplateRegion(NamedTuple):
    """The block range of a suspected boilerplate element. ``may_wrap`` means it could instead wrap the main content."""

    first: int
    end: int
    may_wrap: bool
    has_landmark: bool


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, handling malformed markup on a best-effort basis."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if tag and (not markup["slash"] or tag == "br"):
            parser.start_tag(
                tag,
                {
                    key.lower(): value.strip("\"'")
                    for key, value in _ATTRIBUTE.findall(markup["rest"])
                },
            )
        if tag and (markup["slash"] or _SELF_CLOSING.search(markup["rest"])):
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_END:
            pos = _RAW_TEXT_END[tag].search(html, pos).start()
    parser.add_text(html[pos:])
    parser.close()
    return Page(parser.elements, _remove_boilerplate(parser.blocks, parser.furniture))


class _PageParser:
    """Builds the element tree and text blocks. Inline tags create no nodes, so they never split a paragraph."""

    def __init__(self):
        self.title = ""
        self.elements = [Node(0, "", "", False)]
        self.blocks = []
        self._open = [_OpenTag("", 0, False, False, 0, 0)]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._link_count = 0
        self._after_break = False
        self._landmarks, self.furniture = 0, []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
                self._after_break = True
            return
        name = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        hides_content = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        element_idx = self._open[-1].element
        is_boilerplate = False
        if tag in _BLOCK_TAGS:
            in_article = self.elements[element_idx].in_article
            element_idx = self._start_element(tag, name)
            # Inside an article, a header contains the headline and a nested article is a comment.
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or _has_boilerplate_name(tag, attributes)
                or (in_article and tag == "article")
            )
            is_boilerplate &= not (in_article and tag == "header")
        else:
            hides_content |= self._is_inline_furniture(tag, attributes)
            # Formatting tags can overlap blocks, as in <b><p>one</b> two, so closing one must not close the block.
            if (
                tag in _FORMATTING_TAGS
                and not hides_content
                and not self._open_tags[tag]
            ):
                return
        is_hidden = hides_content or self._open[-1].is_hidden
        self._open.append(
            _OpenTag(
                tag,
                element_idx,
                is_hidden,
                is_boilerplate,
                len(self.blocks),
                self._landmarks,
            )
        )
        self._open_tags[tag] += 1
        self._landmarks += tag in ("main", "h1")
        self._link_count += tag == "a" and not is_hidden

    def end_tag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        if tag == "p":
            self._end_block()
        while self._open_tags[tag] > target_depth >= 0:
            self._end_innermost(has_end_tag=self._open[-1].tag == tag)

    def add_text(self, raw: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw))
            if "&" in raw
            else raw
        )
        if text and not self._open[-1].is_hidden:
            self._text.append(text)
            self._after_break &= text.isspace()
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0
        elif self._open[-1].tag == "title":
            self.title = self.title or " ".join(text.split())

    def close(self) -> None:
        while len(self._open) > 1:
            self._end_innermost(has_end_tag=False)
        self._end_block()

    def _is_inline_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an inline element is boilerplate.

        Boilerplate names are ignored in code, in headings and on links within sentences. A home page link in a
        heading outside the main content is treated as a logo.
        """
        enclosing_tag = self.elements[self._open[-1].element].tag
        if enclosing_tag in HEADING_TAGS:
            return (
                tag == "a"
                and attributes.get("href") == "/"
                and not self._is_in_content()
            )
        in_sentence = (
            tag == "a"
            and enclosing_tag == "p"
            and bool(self._text)
            and not self._text[-1].isspace()
        )
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        return not (in_sentence or in_code) and _has_boilerplate_name(tag, attributes)

    def _is_in_content(self) -> bool:
        return bool(self._open_tags["main"] or self._open_tags["article"])

    def _start_element(self, tag: str, name: str) -> int:
        self._end_block()
        while (
            innermost := self.elements[self._open[-1].element].tag
        ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.end_tag(innermost)
        parent = self._open[-1].element
        self.elements.append(
            Node(
                parent, tag, name, tag == "article" or self.elements[parent].in_article
            )
        )
        return len(self.elements) - 1

    def _end_innermost(self, has_end_tag: bool) -> None:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        closed = self._open.pop()
        self._open_tags[closed.tag] -= 1
        if closed.is_furniture:
            may_wrap = (
                closed.tag == "form"
                or closed.tag not in _BOILERPLATE_TAGS
                or not has_end_tag
            )
            has_landmark = self._landmarks > closed.landmarks_before
            in_article = may_wrap and self.elements[closed.element].in_article
            if not (
                has_landmark
                and (in_article or (closed.tag == "header" and self._is_in_content()))
            ):
                self.furniture.append(
                    _BoilerplateRegion(
                        closed.first_block, len(self.blocks), may_wrap, has_landmark
                    )
                )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            element_idx = self._open[-1].element
            tag = self.elements[element_idx].tag
            link_chars = min(self._link_chars, len(text))
            is_title = (
                tag in HEADING_TAGS
                and 3 * len(text) >= len(self.title)
                and text in self.title
            )
            self.blocks.append(
                Block(
                    element_idx,
                    tag,
                    text,
                    link_chars,
                    self._link_count,
                    tag == "h1" or is_title,
                )
            )
        self._text, self._link_chars, self._link_count = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element's class, role, id or aria-label marks it as boilerplate.

    A heading's id is ignored because it just repeats the text. An aria-label is free text, so it must match in full.
    """
    if not attributes or tag in ("html", "body", "main", "h1"):
        return False
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    name = _MODIFIER_NAME.sub(
        "",
        _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(attributes.get(key, "") for key in keys)
        ).lower(),
    )
    return bool(
        _BOILERPLATE_NAME.search(name)
        or _BOILERPLATE_NAME.fullmatch(attributes.get("aria-label", "").lower())
    )


def _remove_boilerplate(
    blocks: list[Block], regions: list[_BoilerplateRegion]
) -> list[Block]:
    """Drop the blocks in boilerplate regions, except for regions that wrap the main content.

    A ``may_wrap`` region with most of the page's text is kept if it contains a landmark, or if it contains a
    headline and no other headline would remain.
    """
    cumulative_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cumulative_headlines = [0, *accumulate(block.may_be_headline for block in blocks)]

    def is_wrapper_candidate(region: _BoilerplateRegion) -> bool:
        return (
            region.may_wrap
            and cumulative_chars[region.end] - cumulative_chars[region.first]
            > cumulative_chars[-1] / 2
        )

    def has_headline(region: _BoilerplateRegion) -> bool:
        return cumulative_headlines[region.end] > cumulative_headlines[region.first]

    regions = [
        region
        for region in regions
        if not (is_wrapper_candidate(region) and region.has_landmark)
    ]
    content_blocks = _blocks_outside_regions(blocks, regions)
    if any(block.may_be_headline for block in content_blocks):
        return content_blocks
    return _blocks_outside_regions(
        blocks,
        [
            region
            for region in regions
            if not (is_wrapper_candidate(region) and has_headline(region))
        ],
    )


def _blocks_outside_regions(
    blocks: list[Block], regions: list[_BoilerplateRegion]
) -> list[Block]:
    start_counts = Counter(region.first for region in regions)
    end_counts = Counter(region.end for region in regions)
    depths = accumulate(
        start_counts[idx] - end_counts[idx] for idx in range(len(blocks))
    )
    return [block for block, depth in zip(blocks, depths, strict=True) if not depth]

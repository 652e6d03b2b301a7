"""Parse a web page into a tree of block elements and a list of text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags by category: void, not rendered as text, text flow, and other block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
FLOW_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section "
    "summary ul".split()
)
_BLOCK_TAGS = FLOW_TAGS | set(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "table td th tr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits; eight digits already exceed the maximum code point.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``label`` is its tag plus its class or id; ``text`` is its first text block."""

    tag: str
    label: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    depth: int = 0
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0


class Page(NamedTuple):
    """A page's candidate main-content ``blocks``; ``marked`` is true if they are in an article."""

    root: Element
    blocks: list[tuple[Element, str]]
    marked: bool


def parse_page(html: str | None) -> Page:
    """Parse arbitrary text as HTML and drop the blocks that its markup identifies as boilerplate."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html or ""))
    builder.finish()
    root, *elements = builder.elements

    descendant_tags = defaultdict(set)
    for element in reversed(elements):
        descendant_tags[element.parent] |= {
            element.tag,
            *descendant_tags.get(element, ()),
        }
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links
    # Map each non-boilerplate element to its enclosing region; 'article' takes precedence over 'main'.
    regions = {root: ""}
    for element in elements:
        region = regions.get(element.parent)
        if region is not None and not _is_boilerplate(
            element, region, descendant_tags[element]
        ):
            starts_region = element.tag in ("main", "article") and region != "article"
            regions[element] = element.tag if starts_region else region

    blocks = [block for block in builder.blocks if block[0] in regions]
    for region in ("article", "main"):
        if region_blocks := [block for block in blocks if regions[block[0]] == region]:
            return Page(root, region_blocks, region == "article")
    return Page(root, blocks, False)


def _is_boilerplate(element: Element, region: str, descendant_tags: set[str]) -> bool:
    if element.tag == "article":
        return (
            region == "article"
            and "h1" not in descendant_tags
            or "comment" in element.names
        )
    if element.tag == "main" or "main" in descendant_tags:
        return False
    if region and "h1" in descendant_tags and "header" in {element.tag, *element.names}:
        return False
    if element.tag in _BOILERPLATE_TAGS:
        return True
    # A layout wrapper named after its sidebar, or a page-wide form, can contain the main content.
    if {"h1", "p"} <= descendant_tags and 2 * element.chars > element.parent.chars:
        return False
    is_menu = (
        element.tag != "p"
        and element.links > 1
        and element.link_chars > 0.8 * element.chars
    )
    return (
        is_menu
        or element.tag == "form"
        or not element.names.isdisjoint(_BOILERPLATE_WORDS)
    )


class _OpenTag(NamedTuple):
    """An open tag, the block element that receives its text, and whether that text is hidden."""

    tag: str
    block: Element
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", "")]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._places = defaultdict(list)
        self._block_places = [0]
        self._pieces: list[str] = []

    def finish(self) -> None:
        # If the page was truncated mid-tag, the remaining input is markup; don't flush it as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        names = frozenset()
        label_suffix = ""
        hidden = False
        role = None
        if attrs:
            attr_map = defaultdict(str, ((name, value or " ") for name, value in attrs))
            words = _NAME_WORD_PATTERN.findall(
                f"{attr_map['class']} {attr_map['id']} {attr_map['role']}"
            )
            names = frozenset(map(str.lower, words))
            role = attr_map["role"]
            label_suffix = "-".join(
                _NAME_WORD_PATTERN.findall(attr_map["class"] or attr_map["id"])[:2]
            )
            hidden = bool(
                attr_map["hidden"] or _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
            )

        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
            while self._open[self._block_places[-1]].tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(self._block_places[-1])
            self._block_places.append(len(self._open))
            block = self._add_element(
                "main" if role == "main" else tag, label_suffix, names
            )
        else:
            block = self._open[-1].block
            block.links += tag == "a"
            in_code = self._places["pre"] or self._places["code"]
            hidden = (
                hidden
                or tag in _INVISIBLE_TAGS
                or not (in_code or names.isdisjoint(_BOILERPLATE_WORDS))
            )
        self._places[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, block, hidden or self._open[-1].unseen))

    def handle_endtag(self, tag: str) -> None:
        # An inline element's end tag does not close a block that was opened inside it.
        stack_indices = self._places[tag]
        if stack_indices and (
            tag in _BLOCK_TAGS or stack_indices[-1] > self._block_places[-1]
        ):
            self._close(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        _, block, hidden = self._open[-1]
        if not hidden:
            self._pieces.append(data)
            block.chars += (chars := len(data.strip()))
            block.link_chars += chars if self._places["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _add_element(
        self, tag: str, label_suffix: str, names: frozenset[str]
    ) -> Element:
        parent = self._open[-1].block
        self.elements.append(
            Element(tag, f"{tag}.{label_suffix[:40]}", parent, names, parent.depth + 1)
        )
        parent.children.append(self.elements[-1])
        return self.elements[-1]

    def _close(self, stack_idx: int) -> None:
        while self._block_places[-1] >= stack_idx:
            self._end_block()
            self._block_places.pop()
        while len(self._open) > stack_idx:
            self._places[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1].block
            block.text = block.text or text
            self.blocks.append((block, text))
        self._pieces.clear()

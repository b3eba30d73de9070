"""Parse a web page into a flat list of text blocks. Parsing is best-effort and never raises on malformed HTML."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class BlockRole(IntEnum):
    """The type of HTML element that contains a block."""

    OTHER = 0
    ITEM = 1
    PARAGRAPH = 2
    SUBHEADING = 3
    TITLE = 4


class PageRegion(IntEnum):
    """A block's region, inferred from markup: boilerplate (``FURNITURE``), inside or outside the main content, or unmarked."""

    FURNITURE = 0
    BESIDE_MAIN = 1
    UNMARKED = 2
    MAIN = 3


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    role: int
    place: int


_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML elements, grouped by how they affect text extraction.
_ROLES = {
    **dict.fromkeys(
        "address article aside body center details dialog div dl fieldset figure footer form".split(),
        0,
    ),
    **dict.fromkeys(
        "header hgroup hr html main menu nav ol search section table tbody tfoot thead tr ul".split(),
        0,
    ),
    **dict.fromkeys(
        "caption dd dt figcaption legend li summary td th".split(), BlockRole.ITEM
    ),
    **dict.fromkeys("blockquote p pre".split(), BlockRole.PARAGRAPH),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), BlockRole.SUBHEADING),
    "h1": BlockRole.TITLE,
}
_VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_ELEMENTS = set(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_BOILERPLATE_ELEMENTS = set("aside dialog footer menu nav search".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": set(_ROLES),
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords commonly found in an element's class, id or role attribute.
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs toolbar topbar pager pagination masthead banner
    footer contentinfo copyright legal disclaimer sidebar aside complementary widget related recommended
    share sharing social tags cookie cookies consent gdpr notice alert popup modal dialog
    ad ads adsense advert adverts advertisement advertising sponsor sponsored promo
    newsletter subscribe signup login search comment comments reply replies respond discussion""".split()
)
_HEADER_WORDS = {"header", "head"}
_MAIN_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Names containing these words describe an element's contents or topic rather than its purpose.
_MODIFIER_WORDS = {"category", "has", "layout", "no", "tag", "with", "without"}

_HIDDEN, _LINK, _FURNITURE, _FORM, _IN_MAIN, _IN_ARTICLE = (
    1 << bit for bit in range(6)
)

# Without article text, main-content markup is trusted only if it covers more than this fraction of the page's prose.
_MIN_MAIN_SHARE = 1 / 3


class _Element(NamedTuple):
    name: str
    marks: int
    block_depth: int


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing, name, attributes = match.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[offset:])
    parser.end_block()
    return _assign_regions(parser.blocks)


class _PageParser:
    """Track the stack of open elements and collect text blocks with their context flags."""

    def __init__(self) -> None:
        self.blocks: list[tuple[Block, int]] = []
        self._open = [_Element("", 0, 0)]
        self._open_names = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        flags = self._open[-1].marks
        if not flags & _HIDDEN:
            self._pieces.append(_unescape_html(text))
            if flags & _LINK:
                self._link_chars += sum(map(len, self._pieces[-1].split()))

    def open(self, name: str, attributes: str) -> None:
        if name in _ROLES:
            self.end_block()
            while name in _IMPLICITLY_CLOSED_BY.get(self._holder().name, ()):
                self.close(self._holder().name)
        elif name == "br":
            self._pieces.append(" ")
        if name in _VOID_ELEMENTS or (
            name in _NON_TEXT_ELEMENTS and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        depth = len(self._open) if name in _ROLES else parent.block_depth
        self._open.append(
            _Element(name, _element_flags(name, attributes, parent.marks), depth)
        )
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _ROLES:
            self.end_block()
        closed_name = None
        while self._open_names.get(name) and closed_name != name:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1

    def end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            text, container = " ".join(words), self._holder()
            link_density = self._link_chars / (len(text) - len(words) + 1)
            block = Block(
                text,
                len(words),
                link_density,
                _ROLES.get(container.name, BlockRole.OTHER),
                PageRegion.UNMARKED,
            )
            self.blocks.append((block, container.marks))
        self._pieces, self._link_chars = [], 0

    def _holder(self) -> _Element:
        return self._open[self._open[-1].block_depth]


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating overlong decimal ones that could exceed ``int``'s digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


def _element_flags(name: str, attributes: str, parent_flags: int) -> int:
    """Compute an element's context flags from its tag name, its attributes and its parent's flags."""
    attr_values = (
        {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    if (
        name in _NON_TEXT_ELEMENTS
        or "hidden" in attr_values
        or ("style" in attr_values and _NOT_DISPLAYED.search(attr_values["style"]))
    ):
        return parent_flags | _HIDDEN
    if name not in _ROLES or name in ("html", "body"):
        return (
            parent_flags | _LINK
            if name == "a" and "href" in attr_values
            else parent_flags
        )
    if name == "main" or attr_values.get("role") == "main":
        return parent_flags & ~(_FURNITURE | _FORM) | _IN_MAIN

    keywords = _class_and_id_words(attr_values, _ROLES[name]) if attr_values else set()
    if name == "article" and not keywords & {
        "ad",
        "comment",
        "promo",
        "related",
        "reply",
        "sponsored",
    }:
        return parent_flags & ~_FORM | _IN_MAIN | _IN_ARTICLE
    is_page_header = (name == "header" or keywords & _HEADER_WORDS) and not (
        parent_flags & _IN_ARTICLE
    )
    if (
        name in _BOILERPLATE_ELEMENTS
        or keywords & _BOILERPLATE_WORDS
        or (is_page_header and not keywords & {"entry", "post"})
    ):
        return parent_flags | _FURNITURE
    if name == "form":
        return parent_flags | _FORM
    return parent_flags & ~_FORM | _IN_MAIN if keywords & _MAIN_WORDS else parent_flags


def _class_and_id_words(attr_values: dict[str, str], role: int) -> set[str]:
    """Return the lowercased words in an element's class, role, itemprop and id attributes.

    Heading IDs are skipped because they only repeat the heading text. Names with a modifier word are also skipped:
    an element with the class ``has-sidebar`` is not itself a sidebar.
    """
    keys = (
        ("class", "role", "itemprop")
        if role >= BlockRole.SUBHEADING
        else ("class", "role", "itemprop", "id")
    )
    names = (name for key in keys for name in attr_values.get(key, "").split())
    word_sets = ({word.lower() for word in _NAME_PART.findall(name)} for name in names)
    return set().union(*(words for words in word_sets if not words & _MODIFIER_WORDS))


def _assign_regions(blocks: list[tuple[Block, int]]) -> list[Block]:
    """Determine which flag, if any, identifies the main content, and assign each block a ``PageRegion``."""
    boilerplate_mask = _FURNITURE | _FORM
    prose_counts = [
        (block.words * (1 - block.link_density), flags)
        for block, flags in blocks
        if not flags & boilerplate_mask
    ]
    article_words, main_words = (
        sum(n_words for n_words, flags in prose_counts if flags & flag)
        for flag in (_IN_ARTICLE, _IN_MAIN)
    )
    has_main_region = main_words > _MIN_MAIN_SHARE * sum(
        n_words for n_words, _ in prose_counts
    )
    main_flag = _IN_ARTICLE if article_words else _IN_MAIN if has_main_region else 0

    def get_region(flags: int) -> PageRegion:
        if flags & boilerplate_mask:
            return PageRegion.FURNITURE
        return (
            PageRegion.UNMARKED
            if not main_flag
            else PageRegion.MAIN if flags & main_flag else PageRegion.BESIDE_MAIN
        )

    return [block._replace(place=get_region(flags)) for block, flags in blocks]

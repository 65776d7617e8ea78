"""Parse a web page into a flat list of visible text blocks, tolerating badly nested markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Inline elements. Every other tag ends a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp script small span strike strong style sub sup svg time tt u var wbr".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not markup, and elements whose content is not rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements that are implicitly closed by the next sibling with the same tag.
_OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Tags and keywords that indicate the article itself, and the main content area that contains it.
_ARTICLE_KEYWORDS = frozenset("article articlebody entry post story".split())
_MAIN_CONTENT_KEYWORDS = frozenset("content main".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"""|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_LETTERS_PATTERN = re.compile("[a-z]+")
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """The text between two block-level tags.

    ``link_density`` is the fraction of its characters inside links. The remaining fields describe
    its longest text node: ``furniture`` flags boilerplate, and ``centrality`` is 2 inside an
    element marked as an article, 1 inside the page's main content area, and 0 otherwise.
    """

    text: str
    words: int
    link_density: float
    furniture: bool
    heading: bool
    centrality: int


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    form: bool = False
    heading: bool = False
    centrality: int = 0


def parse_text_blocks(html: str) -> list[Block]:
    """Return the blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag and tag not in _INLINE_TAGS:
            parser.end_block()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start()
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._texts: list[tuple[str, _Element]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS or tag == "a":
            self.close("a" if tag == "a" else "p")
        if tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        self._open.append(_make_child_element(self._open[-1], tag, attributes))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        target_count = self._open_tags[tag] - 1
        while 0 <= target_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            # Cap references at eight digits (already beyond Unicode); int() fails on thousands.
            decoded = (
                unescape(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append((decoded, self._open[-1]))

    def end_block(self) -> None:
        text_nodes, self._texts = self._texts, []
        if not (words := "".join([text for text, _ in text_nodes]).split()):
            return
        node_sizes = [(len(text.strip()), element) for text, element in text_nodes]
        total_chars = sum(size for size, _ in node_sizes)
        longest = max(node_sizes)[1]
        self.blocks.append(
            Block(
                text=" ".join(words),
                words=len(words),
                link_density=sum(size for size, element in node_sizes if element.link)
                / total_chars,
                furniture=longest.furniture or longest.form,
                heading=longest.heading,
                centrality=longest.centrality,
            )
        )


def _make_child_element(parent: _Element, tag: str, attribute_text: str) -> _Element:
    """Build an element from its tag, its attributes and the state inherited from its parent."""
    attributes = dict(_ATTRIBUTE_PATTERN.findall(attribute_text.lower()))
    keywords = {tag}
    if attributes and tag not in ("html", "body"):
        attribute_values = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        keywords.update(
            _LETTERS_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attribute_values))
        )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_page_header = (
        "header" in keywords
        and not parent.centrality
        and not keywords & _ARTICLE_KEYWORDS
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or bool(keywords & _BOILERPLATE_KEYWORDS)
        or is_page_header
    )
    centrality = (
        2
        if keywords & _ARTICLE_KEYWORDS
        else 1 if keywords & _MAIN_CONTENT_KEYWORDS else 0
    )
    return _Element(
        tag,
        unseen=parent.unseen or tag in _NON_TEXT_TAGS or is_hidden,
        link=parent.link or (tag == "a" and "href" in attributes),
        furniture=tag != "main" and (parent.furniture or is_boilerplate),
        # Some sites wrap the whole page in a form, so the article within it is exempt.
        form=tag == "form" or (parent.form and not centrality),
        heading=parent.heading or tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        centrality=max(parent.centrality, centrality),
    )

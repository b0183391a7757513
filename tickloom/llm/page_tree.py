"""Parse an HTML page into an element tree, with a subtree hash and a markup-based classification per element."""

import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from tickloom.llm.markup import (
    BLOCK_TAGS,
    read_attributes,
    normalize_whitespace,
    tokenize,
)

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
LIKELY_FURNITURE = "likely furniture"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": {"tr", "td", "th"}, "option": {"option"}}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright discussion feedback footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply responses share sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose subtree spans ``texts[first:end]`` of its page. Identical subtrees have equal digests."""

    tag: str
    parent: "Element | None"
    first: int
    purpose: str | None = None
    end: int = 0
    digest: int | None = None
    parts: list[str] = field(default_factory=list)


class PageTree:
    """A parsed HTML page. Unclosed elements are closed with their parent, and unmatched end tags are ignored.

    Attributes:
        texts: Decoded text fragments in document order, with a space at each block boundary.
        elements: The elements that contain text, in post-order (children before parents).
        root: The root element, which spans the whole page.
    """

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.elements: list[Element] = []
        self.root = self._current = Element("html", None, 0)
        self._blocks = [self.root]
        self._open_tags: Counter[str] = Counter()
        for tag, raw_attrs, text in tokenize(html):
            if tag.startswith("/"):
                self._end_tag(tag[1:])
            elif tag and not tag.startswith("!"):
                self._start_tag(tag, raw_attrs)
            if text:
                self.texts.append(text)
                if not text.isspace():
                    self._current.parts.append(normalize_whitespace(text))
        while self._current:
            self._close()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end_tag(self._blocks[-1].tag)
            self.texts.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or raw_attrs[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        in_article = bool(self._open_tags["article"] or self._open_tags["main"])
        self._current = Element(
            tag,
            self._current,
            len(self.texts),
            _classify_element(tag, raw_attrs, in_article),
        )
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(self._current)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self.texts.append(" ")

    def _close(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.texts)
        self._open_tags[element.tag] -= 1
        if element is self._blocks[-1]:
            self._blocks.pop()
            self.texts.append(" ")
        if element.parts:
            element.digest = (
                xxh3_64_intdigest("\0".join([element.tag, *element.parts]).encode())
                >> 1
            )
            element.parts.clear()
            self.elements.append(element)
            if element.parent:
                element.parent.parts.append(hex(element.digest))
        return element.tag


def _classify_element(tag: str, raw_attrs: str, in_article: bool) -> str | None:
    """Classify an element by its tag and attributes. A header inside an article is not boilerplate."""
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return FURNITURE
    tag_purpose = (
        tag if tag in (ARTICLE, MAIN) else LIKELY_FURNITURE if tag == "form" else None
    )
    if not raw_attrs:
        return tag_purpose
    attributes = read_attributes(raw_attrs)
    role = attributes.get("role", "").lower()
    if (
        role in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return FURNITURE
    words = {
        word.lower()
        for word in _NAME_WORD.findall(
            f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
    }
    # An article's classes often name its topics, so only "comment" and "reply" override the tag or role.
    if (tag_purpose or role in (ARTICLE, MAIN)) and not words & {"comment", "reply"}:
        return tag_purpose or role
    return (
        LIKELY_FURNITURE
        if words & _BOILERPLATE_WORDS or "header" in words and not in_article
        else None
    )

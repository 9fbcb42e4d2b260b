"""Parse HTML into a tree of block elements and their text runs."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags and WAI-ARIA roles, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}
# Tokens commonly found in the class or id of boilerplate elements.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer footer login masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Block:
    """A block element. Counts cover its direct text and exclude nested blocks."""

    tag: str
    parent: int
    landmark: bool = False  # tag or role is "article" or "main"
    furniture: bool = False  # tag, role, class or id indicates boilerplate
    header: bool = False  # treated as boilerplate unless inside an article
    article_name: bool = False
    chars: int = 0
    link_chars: int = 0
    stops: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page: blocks in document order (parents first) and (block index, text) runs."""

    blocks: list[Block]
    runs: list[tuple[int, str]]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, skipping text that a browser would not render."""
    builder = _PageBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    builder.close()
    builder.end_run()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Block("", -1)], [])
        self._path, self._open = [0], Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._hidden = (
            Counter()
        )  # open tag counts in the current hidden subtree, root tag first

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._hidden:
            root_tag = next(iter(self._hidden))
            closes_root = tag == root_tag == "p" or root_tag in _IMPLIED_END_TAGS.get(
                tag, ()
            )
            if not (closes_root and self._hidden.total() == 1):
                self._hidden[tag] += tag not in _VOID_TAGS
                return
            self._hidden.clear()
        attributes = {name: value or "" for name, value in attrs}
        if tag in _VOID_TAGS:
            if tag not in _INLINE_TAGS:
                self._pieces.append(" ")
        elif tag in _HIDDEN_TAGS or (attributes and _is_hidden(tag, attributes)):
            self._hidden[tag] = 1
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self._begin_block(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden[tag]:
            self._hidden[tag] -= 1
            if not next(iter(self._hidden.values())):
                self._hidden.clear()
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._hidden.clear()
            self.end_run()
            while self._end_block() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            if self._in_link:
                self.page.blocks[self._path[-1]].link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment, whereas HTMLParser may raise an error.
        return self.parse_bogus_comment(start)

    def end_run(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            block = self.page.blocks[self._path[-1]]
            block.chars += len(text)
            block.stops += text.count(". ") + text.count(", ") + (text[-1] in ".!?")
            self.page.runs.append((self._path[-1], text))

    def _begin_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_run()
        while self.page.blocks[self._path[-1]].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end_block()
        role = attributes.get("role", "").lower()
        name_tokens = set()
        if attributes and tag not in ("html", "body"):
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            name_tokens = {
                token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)
            }
        block = Block(
            tag,
            self._path[-1],
            landmark=tag in ("article", "main") or role in ("article", "main"),
            furniture=tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or not name_tokens.isdisjoint(_BOILERPLATE_NAMES),
            header=tag == "header" or "header" in name_tokens,
            article_name=not name_tokens.isdisjoint(_ARTICLE_NAMES),
        )
        self._path.append(len(self.page.blocks))
        self.page.blocks.append(block)
        self._open[tag] += 1

    def _end_block(self) -> str:
        tag = self.page.blocks[self._path.pop()].tag
        self._open[tag] -= 1
        self._in_link = False
        return tag


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Exempt <html> and <body>, since some pages hide all content until a script has run.
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(hidden) and tag not in ("html", "body")

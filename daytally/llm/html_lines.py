"""Parse a web page into text lines with the standard library's streaming parser, without building a DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is never rendered as prose.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Boilerplate indicators: tags, ARIA roles, and words in class names and ids.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# User-facing labels that introduce boilerplate.
BOILERPLATE_LABEL = re.compile(
    r"(?:(?:\d+ |reader )?comments(?: \(\d+\))?|1 comment|\d+ (?:replies|responses)|leave a (?:comment|reply)"
    r"|advertisement|sponsored(?: content| links)?|related (?:articles|posts|stories)|you (?:may|might) also like):?",
    re.IGNORECASE,
)
# Layout containers, and block elements that structure body text.
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary
    table tbody tfoot th thead tr ul""".split()
    )
)
# Open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names such as "has-sidebar", "tag-cookies" or "entry-header" contain boilerplate words but are false positives.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![a-zA-Z])(?:has|no|with)[-_]\S*|(?:article|entry|post|section|story)[-_]+header"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Block:
    """A block element spanning lines `first` to `end` (exclusive). Its `role` is "main", "article" or empty."""

    tag: str
    classes: str
    parent: "Block | None"
    is_marked: bool
    first: int
    end: int = 0
    role: str = ""

    def __post_init__(self):
        self.is_page = self.tag in ("html", "body")
        self.article = (self.parent and self.parent.article) or (
            self if self.role == "article" else None
        )
        self.container = (
            self
            if self.parent is None or self.tag in CONTAINER_TAGS
            else self.parent.container
        )


@dataclass
class Line:
    """Text between two block boundaries, with counts of its non-link characters and of tags since the previous line."""

    text: str
    plain_chars: int
    tags: int
    block: Block


@dataclass
class _OpenElement:
    tag: str
    block: Block
    is_silent: bool
    is_link: bool


class LineParser(HTMLParser):
    """Collects the `title`, plus `lines` and `blocks` in document order. Tolerates missing and unmatched end tags."""

    CDATA_CONTENT_ELEMENTS = (*HTMLParser.CDATA_CONTENT_ELEMENTS, "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, False, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._plain_chars = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and (open_tag := self._open[-1].block.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(open_tag)
        elif tag == self._open[-1].tag == "a":
            self._close(tag)
        self._tags += 1
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        # Inside code blocks, class names such as "comment" come from syntax highlighting.
        words = (
            set()
            if self._open_tags["pre"] or self._open_tags["code"]
            else _extract_name_words(tag, attributes)
        )
        parent = self._open[-1]
        is_boilerplate = _is_boilerplate(tag, attributes, words)
        block, is_link = parent.block, parent.is_link
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag in BLOCK_TAGS:
            # Per the HTML standard, a nested article that follows the enclosing article's text is a comment on it.
            is_boilerplate |= (
                tag == "article"
                and block.article is not None
                and len(self.lines) > block.article.first + 1
            )
            classes = attributes.get("class", "")
            role = _get_content_role(tag, attributes)
            self.blocks.append(
                block := Block(
                    tag, classes, block, is_boilerplate, len(self.lines), role=role
                )
            )
        else:
            is_link |= is_boilerplate or (tag == "a" and "href" in attributes)
            is_hidden |= not ADVERT_WORDS.isdisjoint(words)
        self._open.append(
            _OpenElement(
                tag,
                block,
                parent.is_silent or is_hidden or tag in NON_CONTENT_TAGS,
                is_link,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not element.is_silent:
            self._pieces.append(data)
            self._plain_chars += (
                0 if element.is_link else len(data.strip(" \t\r\n|·•»›>/,-"))
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do. The base parser would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS or not element.tag:
                self._end_line()
                element.block.end = len(self.lines)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._plain_chars, len(text)),
                    self._tags,
                    self._open[-1].block,
                )
            )
            self._tags = 0
        self._pieces, self._plain_chars = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str], name_words: set[str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    return bool(
        BOILERPLATE_WORDS & name_words
        or BOILERPLATE_LABEL.fullmatch(attributes.get("aria-label", ""))
    )


def _get_content_role(tag: str, attributes: dict[str, str]) -> str:
    role = (
        "article"
        if attributes.get("itemprop") == "articleBody"
        else attributes.get("role")
    )
    return (
        tag
        if tag in ("main", "article")
        else role if role in ("main", "article") else ""
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize class, id and itemprop. Skip headings and page-level elements, whose names describe something else."""
    if not attributes or tag in HEADING_TAGS or tag in ("html", "body", "main"):
        return set()
    names = " ".join(
        attributes[name] for name in ("class", "id", "itemprop") if name in attributes
    )
    return set(map(str.lower, _NAME_WORD.findall(_IGNORED_NAME_PATTERN.sub("", names))))

"""Split an HTML page into lines of text with tag counts, using a streaming parser."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that group blocks, and so can be the region that contains an article.
CONTAINER_TAGS = frozenset("article body div html main section td".split())

# Elements that start and end a line.
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption center dd details dialog dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li menu nav ol p pre summary table th tr "
        "ul".split()
    )
)

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that are implicitly closed by another start tag of the same name.
AUTO_CLOSING_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)

# Class/id keywords indicating that a nested header belongs to the article rather than the site.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Elements that may wrap the whole article despite being flagged as boilerplate, and the minimum
# number of body text characters they need to count as a wrapper.
WRAPPER_TAGS = CONTAINER_TAGS | {"form", "nav"}
WRAPPER_TEXT_THRESHOLD = 100

# Class names with one of these words are modifiers, such as "has-sidebar", and are ignored.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# A decimal character reference outside the Unicode range, which may be too long to parse as an int.
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+[0-9]{8,};?")

# The heading of a comment section, in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+ |readers?['’]? )?(?:comments?|kommentare?|commentaires?|comentarios?)"
    r"|\d+ (?:responses?|repl(?:y|ies))|leave a (?:comment|reply))[\d\W]*",
    re.IGNORECASE,
)


@dataclass(slots=True, eq=False)
class Furniture:
    """An element flagged as boilerplate, identified by its sequence `number` in the page.

    `prose` counts its characters, excluding links, headings and nested boilerplate.
    """

    number: int
    outer: "Furniture | None"
    may_wrap: bool = False
    has_headline: bool = False
    prose: int = 0


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with state inherited from its ancestors and the range of `lines` it spans."""

    tag: str
    classes: str = ""
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: Furniture | None = None
    header: bool = False
    story: bool = False
    code: bool = False
    heading: str = ""
    lines: range = range(0)


@dataclass(slots=True)
class Line:
    """A text block, with the tag count since the previous block and the element it starts in."""

    text: str
    link_chars: int
    tags: int
    element: Element


def _attribute_keywords(attributes: dict) -> set[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    ]
    return set().union(
        *(words for words in word_sets if words.isdisjoint(MODIFIER_KEYWORDS))
    )


def _is_hidden(attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or "display:none" in style


def _create_element(
    tag: str, attributes: dict, parent: Element, element_id: int, is_wrapper: bool
) -> Element:
    is_boilerplate = tag in BOILERPLATE_TAGS
    is_header = tag == "header"
    is_article = tag in ("article", "main")
    in_article = parent.story
    if attributes and tag not in ("html", "body"):
        # Inside code blocks, classes such as "comment" are for syntax highlighting.
        keywords = set() if parent.code else _attribute_keywords(attributes)
        role = attributes.get("role")
        has_keyword = (
            tag != "main"
            and tag not in HEADING_TAGS
            and not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        is_boilerplate = (
            is_boilerplate
            or has_keyword
            or role in BOILERPLATE_ROLES
            or _is_hidden(attributes)
        )
        is_header = is_header or "header" in keywords
        in_article = in_article or not keywords.isdisjoint(ARTICLE_KEYWORDS)
        is_article |= (
            role in ("article", "main") or attributes.get("itemprop") == "articleBody"
        )
    # `main` is content even inside a form that wraps the whole page or a menu with no end tag.
    inherits = tag != "main"
    boilerplate = parent.furniture if inherits else None
    if is_boilerplate and not is_wrapper:
        may_wrap = tag in WRAPPER_TAGS and (not boilerplate or boilerplate.may_wrap)
        boilerplate = Furniture(element_id, boilerplate, may_wrap)
    element = Element(
        tag,
        attributes.get("class") or "",
        parent if parent.tag in CONTAINER_TAGS else parent.container,
        parent.article,
        boilerplate,
        is_header or (inherits and parent.header),
        in_article or is_article,
        tag in ("code", "pre") or (parent.code and tag not in BLOCK_TAGS),
        tag if tag in HEADING_TAGS else parent.heading,
    )
    if is_article:
        element.article = element
    return element


class LineParser(HTMLParser):
    """Collect candidate content lines. Boilerplate text is skipped, but its tags are counted.

    Elements whose sequence numbers are in `wrapper_ids` are not flagged as boilerplate, regardless
    of their tag or attributes.
    """

    def __init__(self, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self.lines: list[Line] = []
        self._wrappers, self._elements = wrapper_ids, 0
        self._around_headlines: list[Furniture] = []
        self._open = [Element("html")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._began: Element | None = None
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close("p")
        if tag in AUTO_CLOSING_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag == "br":
            self._pieces.append(" ")
        if tag not in VOID_TAGS:
            element_id = self._elements = self._elements + 1
            element = _create_element(
                tag,
                dict(attrs),
                self._open[-1],
                element_id,
                element_id in self._wrappers,
            )
            element.lines = range(len(self.lines), len(self.lines))
            self._open.append(element)
            self._open_tags[tag] += 1
        if tag == "h1":
            self._note_headline(self._open[-1].furniture)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.furniture and not element.heading and not self._open_tags["a"]:
            element.furniture.prose += len(data.strip())
        # Within a header, only the article's own heading is content.
        if element.furniture or (
            element.header and not (element.heading and element.story)
        ):
            return
        self._pieces.append(data)
        if not data.isspace():
            self._began = self._began or element
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Always treat `<![` as the start of a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._close_innermost()

    def found_wrappers(self) -> set[int]:
        """Return the ids of boilerplate elements that wrap the headline and most of the text."""
        candidates = [
            ancestor for ancestor in self._around_headlines if ancestor.may_wrap
        ]
        if not candidates or any(line.element.heading == "h1" for line in self.lines):
            return set()
        wrapper = max(candidates, key=lambda candidate: candidate.prose)
        wrapper_ids = set()
        extracted_chars = sum(len(line.text) - line.link_chars for line in self.lines)
        if wrapper.prose >= max(extracted_chars, WRAPPER_TEXT_THRESHOLD):
            while wrapper:
                wrapper_ids.add(wrapper.number)
                wrapper = wrapper.outer
        return wrapper_ids

    def _note_headline(self, boilerplate: Furniture | None) -> None:
        while boilerplate and not boilerplate.has_headline:
            boilerplate.has_headline = True
            self._around_headlines.append(boilerplate)
            boilerplate = boilerplate.outer

    def _opens_comments(self, text: str, element: Element) -> bool:
        """Return whether a line is a comment section heading and comes first in its container."""
        return (
            element.heading not in ("", "h1")
            and 0 < element.container.lines.start == len(self.lines)
            and bool(_COMMENTS_HEADING.fullmatch(text))
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open.pop()
        element.lines = range(element.lines.start, len(self.lines))
        self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if self._began and (text := " ".join("".join(self._pieces).split())):
            if self._opens_comments(text, self._began):
                self._began.container.furniture = Furniture(self._elements, None)
            else:
                self.lines.append(Line(text, self._link_chars, self._tags, self._began))
                self._tags = 0
        self._pieces, self._began, self._link_chars = [], None, 0


def _parse_html(html: str, wrapper_ids: Collection[int] = ()) -> LineParser:
    parser = LineParser(wrapper_ids)
    parser.feed(html)
    parser.close()
    return parser


def extract_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    If the article is inside a form, or under a class such as "sidebar-left", the page is parsed
    twice, because a wrapper element can only be identified after a full pass.
    """
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    html = _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
    first_pass = _parse_html(html)
    wrapper_ids = first_pass.found_wrappers()
    return _parse_html(html, wrapper_ids).lines if wrapper_ids else first_pass.lines

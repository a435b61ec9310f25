"""Parse HTML into lines of text with per-line tag counts, using an event-driven parser."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article main section div td center".split())

# HTML element categories: void (no end tag), non-text (not rendered as text) and block-level (starts a new line).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure form hgroup hr legend li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
# Open elements that a start tag implicitly closes, and the enclosing elements that limit the search for them.
_IMPLIED_END_TAGS = {
    tag: group
    for group in (["li"], ["dd", "dt"], ["tr"], ["td", "th"])
    for tag in group
}
_LIST_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role that indicate boilerplate. Layout keywords can appear on a wrapper around the whole
# page, so an article nested in one still counts as content. Everything under a non-content keyword is excluded.
_LAYOUT_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "copyright foot footer header masthead menu nav navbar navigation notice pager pagination search sidebar "
    "toolbar topbar".split()
)
_NON_CONTENT_KEYWORDS = frozenset(
    "aside comment comments complementary dialog discussion modal newsletter popup promo recommended related replies "
    "reply share sharing signup social sponsor sponsored subscribe teaser".split()
)
# Keywords that identify the article on pages without a semantic element for it.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# An element with a headline and fewer prose characters than this is a site header and tagline, not a page wrapper.
_MIN_WRAPPED_CHARS = 200
# Headings (English, German, French and Spanish) that mark the end of the article content within an element.
_CLOSING_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|responses?|replies|leave a (?:comment|reply)|related(?: articles| posts)?"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# A name such as "has-sidebar" describes the page, not the element.
_PAGE_STATE = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the state inherited from its ancestors and the range of lines it contains."""

    tag: str
    classes: str
    parent: "Element | None"
    first_line: int
    position: tuple[int, int] = (0, 0)
    end_line: int | None = None
    unseen: bool = False
    in_layout: bool = False
    foreign: bool = False
    in_story: bool = False
    titles_article: bool = False
    in_link: bool = False
    list_part: str = ""
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    form: "Element | None" = None
    has_title: bool = False

    @property
    def furniture(self) -> bool:
        """Whether this element's text is boilerplate. A form containing an h1 is treated as a page wrapper."""
        return (
            self.foreign
            or self.in_layout
            or (self.form is not None and not self.form.has_title)
        )


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    tags: int
    link_share: float
    block: Element
    is_furniture: bool

    def repeats(self, title: str) -> bool:
        """Return whether this is a heading matching over half of the page title, which usually excludes site names."""
        return (
            self.block.tag in HEADING_TAGS
            and 2 * len(self.text) > len(title)
            and self.text in title
        )


def parse_page_lines(html: str) -> tuple[str, list[Line]]:
    """Return the page title and non-empty lines. A tag truncated at the end of input is dropped, as in a browser."""
    markup = (
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")) + " "
    )
    title, lines = _LineParser().read(markup)
    wrapper_positions = _wrappers(title, lines)
    return (
        _LineParser(wrapper_positions).read(markup)
        if wrapper_positions
        else (title, lines)
    )


def _wrappers(title: str, lines: list[Line]) -> set[tuple[int, int]]:
    """Return the source positions of page wrappers if the headline was classified as boilerplate.

    A wrapper contains the headline and most of the prose. Its class or id, such as "sidebar-wrap" or
    "comments-open", describes the whole page rather than a boilerplate section.
    """
    headlines = [line for line in lines if line.repeats(title)] or [
        line
        for line in lines
        if line.block.tag == "h1" and not _CLOSING_HEADING.fullmatch(line.text)
    ]
    if not headlines or not all(line.is_furniture for line in headlines):
        return set()
    prose_lengths = (
        0 if line.block.tag in HEADING_TAGS else len(line.text) * (1 - line.link_share)
        for line in lines
    )
    prefix_sums = list(accumulate(prose_lengths, initial=0))
    char_counts = {}
    for element in (line.block for line in headlines):
        while element.parent is not None and element.position not in char_counts:
            char_counts[element.position] = (
                prefix_sums[element.end_line or len(lines)]
                - prefix_sums[element.first_line]
            )
            element = element.parent
    return {
        position
        for position, count in char_counts.items()
        if count > max(prefix_sums[-1] / 2, _MIN_WRAPPED_CHARS)
    }


class _LineParser(HTMLParser):
    def __init__(self, wrapper_positions: Collection[tuple[int, int]] = ()) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", "", None, 0)
        root.block = root.container = root
        self.title: list[str] = []
        self.lines: list[Line] = []
        self._current = root
        self._open = Counter()
        self._parts: list[tuple[str, Element]] = []
        self._tags = 0
        self._wrappers = wrapper_positions

    def read(self, markup: str) -> tuple[str, list[Line]]:
        self.feed(markup)
        self.end_line()
        return " ".join("".join(self.title).split()), self.lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self.end_line()
        self._end_implied(tag)
        self._tags += not self._current.unseen
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._current = self._child(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self.end_line()
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self.end_line()
            closed.end_line = len(self.lines)
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append((data, self._current))
        elif self._current.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the buffered text as a line, dropping boilerplate mixed in with content, such as an inline ad."""
        parts, self._parts = self._parts, []
        is_boilerplate = all(
            element.furniture or data.isspace() for data, element in parts
        )
        parts = [
            (data, element)
            for data, element in parts
            if is_boilerplate or not element.furniture
        ]
        if text := " ".join("".join(data for data, _ in parts).split()):
            link_chars = sum(
                len(data.strip()) for data, element in parts if element.in_link
            )
            block = parts[0][1].block
            if (
                block.tag in HEADING_TAGS
                and block.tag != "h1"
                and _CLOSING_HEADING.fullmatch(text)
            ):
                block.parent.foreign = is_boilerplate = True
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    min(link_chars / len(text), 1),
                    block,
                    is_boilerplate,
                )
            )
            self._tags = 0

    def _end_implied(self, tag: str) -> None:
        if (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._current.block.tag == "p"
            and not self._inside_unseen_tag()
        ):
            self.handle_endtag("p")
        if tag == "a" and self._current.tag == "a":
            self.handle_endtag("a")
        if self._current.list_part in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._current.list_part)

    def _inside_unseen_tag(self) -> bool:
        return self._current.unseen and not self._current.block.unseen

    def _child(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._current
        child = Element(
            tag, attrs.get("class") or "", parent, len(self.lines), self.getpos()
        )
        label_attrs = (
            ("role",) if child.position in self._wrappers else ("class", "id", "role")
        )
        labels = _PAGE_STATE.sub(
            "", " ".join(attrs.get(key) or "" for key in label_attrs)
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(labels)}
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        if is_article:
            keywords &= {"comment", "reply", "teaser"}
        elif tag in HEADING_TAGS:
            keywords = set()
        is_header = tag == "header" or "header" in keywords
        child.unseen = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attrs)
        is_secondary = tag in ("aside", "dialog", "footer") or (
            tag == "article" and _has_preceding_text(parent.article, child)
        )
        child.foreign = (
            parent.foreign or is_secondary or bool(keywords & _NON_CONTENT_KEYWORDS)
        )
        child.in_story = (
            parent.in_story or is_article or bool(keywords & _ARTICLE_KEYWORDS)
        )
        child.titles_article = parent.titles_article or (
            is_header and child.in_story and not parent.furniture
        )
        is_exempt = is_article or (tag in HEADING_TAGS and parent.titles_article)
        child.in_layout = (
            parent.in_layout
            or tag in _BOILERPLATE_TAGS
            or bool(keywords & _LAYOUT_KEYWORDS)
        ) and not is_exempt
        child.form = child if tag == "form" else None if is_article else parent.form
        if tag == "h1" and parent.form is not None:
            parent.form.has_title = True
        child.in_link = (parent.in_link and not is_article) or (
            tag == "a" and "href" in attrs
        )
        child.list_part = (
            tag if tag in _IMPLIED_END_TAGS or tag in _LIST_TAGS else parent.list_part
        )
        child.block = child if tag in _BLOCK_TAGS else parent.block
        child.container = child if tag in CONTAINER_TAGS else parent.container
        child.article = (
            child if "article" in (tag, attrs.get("role")) else parent.article
        )
        return child


def _has_preceding_text(article: Element | None, descendant: Element) -> bool:
    """Return whether ``article`` has text before ``descendant``. In HTML, comments are articles nested this way."""
    return article is not None and article.first_line < descendant.first_line


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attrs.get("style") or "") is not None
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"

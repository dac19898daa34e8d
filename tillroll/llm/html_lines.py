"""Parse a page's visible text into one line per block, each labelled with a zone derived from the markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Zones, in order: no signal from the markup; inside the article; article prose; a part of the article whose name
# suggests boilerplate; site boilerplate around the article.
UNMARKED, IN_ARTICLE, PROSE, DOUBTFUL, FURNITURE = range(5)
ARTICLE_ZONES = (IN_ARTICLE, PROSE, DOUBTFUL)
_HIDDEN = 5

# HTML elements by role.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th figcaption".split()
)
_BOILERPLATE_TAGS = set("nav aside footer form dialog menu button".split())
_INVISIBLE_TAGS = set("noscript template svg iframe object select".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr".split())
_BLOCK_TAGS = (_PROSE_TAGS | _BOILERPLATE_TAGS) - {"button"} | set(
    "address article body caption details div dl fieldset figure header hr main ol section summary table tr ul".split()
)

# Words in `class`, `id` or `role` attributes that indicate boilerplate.
_BOILERPLATE_NAMES = """
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar
    social sponsored subscribe
""".split()
# Words in those attributes that only describe position or layout, as in `site-footer` or `share-bar`.
_NEUTRAL_NAMES = """
    area bar block bottom box buttons container form item left links list main page posts right section site slot top
    widget wrapper
""".split()
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)

# Every alternative can terminate at the end of the input, so malformed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.I | re.S | re.X,
)


@lru_cache(maxsize=4096)
def _find_boilerplate_words(names: str) -> tuple[frozenset[str], bool]:
    """Return the boilerplate words of names that are otherwise neutral, and whether any name has a boilerplate word."""
    word_sets = [
        set(re.findall("[a-z]+", name)).difference(_NEUTRAL_NAMES)
        for name in names.lower().split()
    ]
    boilerplate_words = frozenset().union(
        *(words for words in word_sets if words.issubset(_BOILERPLATE_NAMES))
    )
    return boilerplate_words, any(
        words.intersection(_BOILERPLATE_NAMES) for words in word_sets
    )


class _Element(NamedTuple):
    """An open element, identified by `number`. An article inside a `closed_off` element is never the main content."""

    tag: str
    zone: int
    number: int
    closed_off: bool


def _open_element(
    tag: str, attributes: str, element_id: int, parent: _Element, is_exempt: bool
) -> _Element:
    names = (
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        if attributes and tag not in ("html", "body")
        else ""
    )
    boilerplate_words, has_boilerplate_hint = _find_boilerplate_words(names)
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS or (
        tag == "header" and parent.zone == UNMARKED
    )
    if parent.zone == _HIDDEN or tag in _INVISIBLE_TAGS:
        zone = _HIDDEN
    elif (
        tag != "main"
        and not is_exempt
        and (parent.zone == FURNITURE or boilerplate_words or is_boilerplate_tag)
    ):
        zone = FURNITURE
    elif tag in ("main", "article"):
        zone = IN_ARTICLE
    elif parent.zone in ARTICLE_ZONES and has_boilerplate_hint:
        zone = DOUBTFUL
    else:
        zone = (
            PROSE if parent.zone == IN_ARTICLE and tag in _PROSE_TAGS else parent.zone
        )
    excludes_articles = (
        parent.closed_off
        or (is_boilerplate_tag and tag != "form")
        or not boilerplate_words.isdisjoint(("comment", "comments"))
    )
    return _Element(tag, zone, element_id, excludes_articles)


class _PageParser:
    """Tracks the stack of open elements in a page, tolerating unclosed tags.

    Elements whose ids are in `spared` are never classified as boilerplate. `burying` collects the ids of articles
    that were classified as boilerplate but could be the main content, along with the ids of their ancestors.
    """

    def __init__(self, exempt_ids: set[int]):
        self.lines: list[tuple[str, int]] = []
        self.parts: list[tuple[str, int]] = []
        self.open = [_Element("", UNMARKED, 0, False)]
        self.open_tags = Counter()
        self.spared, self.burying = exempt_ids, set()

    def text(self, text: str) -> None:
        if text and self.open[-1].zone != _HIDDEN:
            self.parts.append((text, self.open[-1].zone))

    def end_line(self) -> None:
        """Flush the buffered text as a line, dropping inline boilerplate such as a button if there is other text."""
        if self.parts:
            parts, self.parts = self.parts, []
            zone = min(
                (zone for text, zone in parts if not text.isspace()), default=FURNITURE
            )
            line = "".join(
                unescape(text)
                for text, part_zone in parts
                if part_zone != FURNITURE or zone == FURNITURE
            )
            if line := " ".join(line.split()):
                self.lines.append((line, zone))

    def close(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def start(self, tag: str, attributes: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.open[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self.open.append(
                element := _open_element(
                    tag,
                    attributes,
                    element_id,
                    self.open[-1],
                    element_id in self.spared,
                )
            )
            self.open_tags[tag] += 1
            if (
                tag == "article"
                and element.zone == FURNITURE
                and not element.closed_off
            ):
                for ancestor in reversed(self.open):
                    if ancestor.number in self.burying:
                        break
                    self.burying.add(ancestor.number)


def _parse_html(html: str, exempt_ids: set[int]) -> _PageParser:
    parser, position = _PageParser(exempt_ids), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                parser.end_line()
            if closing_slash:
                parser.close(tag)
            else:
                parser.start(tag, attributes, position)
    parser.text(html[position:])
    parser.end_line()
    return parser


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return a (text, zone) pair per block in page order, with character references decoded and whitespace collapsed.

    An article with more text than the rest of the page is not classified as boilerplate because of its own name, an
    ancestor's name or an enclosing form, unless that name indicates reader comments.
    """
    first_pass = _parse_html(html, set())
    if not first_pass.burying:
        return first_pass.lines
    reparsed_lines = _parse_html(html, first_pass.burying).lines
    chars_without_article, chars_with_article = (
        sum(len(line) for line, zone in lines if zone != FURNITURE)
        for lines in (first_pass.lines, reparsed_lines)
    )
    return (
        reparsed_lines
        if chars_with_article > 2 * chars_without_article
        else first_pass.lines
    )

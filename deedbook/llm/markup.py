"""Tokenize an HTML page into a sequence of tags and text spans."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Void elements, inline elements, and elements implicitly closed by their next sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp"
    " small span strike strong sub sup svg time tt u var wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements that contain body text.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_TEXT_CONTENT_TAGS = _INLINE_TAGS | _PROSE_TAGS | frozenset("dd dl dt li ol ul".split())
# Boilerplate is detected by tag name, or by keywords in an element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adsbygoogle|advert[a-z]*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|copyright|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|reply|share|sharing|sidebar|social|sponsor[a-z]*"
    r"|subscribe|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<!\S)(?:site[-_]?)?header(?!\S)")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Maximum distance in tokens between a headline and its body text, allowing for a byline in between.
_MAX_HEADLINE_DISTANCE = 24


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning ``tokens[first:stop]``.

    ``container`` is its nearest ancestor that is not a text content element, such as a paragraph or list.
    """

    name: str
    classes: str
    looks_like_furniture: bool
    container: "_Element | None"
    first: int
    stop: int | None = None


@dataclass(slots=True)
class Token:
    """A tag or the text between two tags, spanning code point offsets ``start`` to ``end`` in the page.

    ``is_furniture`` flags boilerplate. ``in_article`` is None if the page has no qualifying article
    element. ``in_bulk`` is true if the token is in the container that holds most of the body text.
    """

    is_tag: bool
    kind: str
    count: int
    text: str
    start: int
    end: int
    container: _Element | None = None
    is_furniture: bool = False
    in_article: bool | None = None
    in_bulk: bool = False


def tokenize_html(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments. Tolerates unbalanced or truncated markup."""
    tokenizer, position = _HtmlTokenizer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        tokenizer.add_text(html, position, match.start())
        position = match.end()
        if match["name"]:
            tokenizer.add_tag(match)
    tokenizer.add_text(html, position, len(html))
    _mark_boilerplate(tokenizer.tokens, tokenizer.regions)
    _mark_article(
        tokenizer.tokens,
        tokenizer.regions,
        _mark_largest_container(tokenizer.tokens, tokenizer.regions),
    )
    return tokenizer.tokens


class _HtmlTokenizer:
    def __init__(self):
        self.tokens: list[Token] = []
        self.regions: list[_Element] = []
        self._stack: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._prose_depth = 0
        self._container = _Element("", "", False, None, 0)

    def add_text(self, html: str, start: int, end: int) -> None:
        if start < end:
            text = unescape(html[start:end])
            kind = (
                "link"
                if self._open.get("a")
                else "prose" if self._prose_depth else "loose"
            )
            self.tokens.append(
                Token(False, kind, len(text.split()), text, start, end, self._container)
            )

    def add_tag(self, tag: re.Match) -> None:
        name = tag["name"].lower()
        kind = (
            "link"
            if name == "a"
            else (
                "prose"
                if name in _PROSE_TAGS or name in _INLINE_TAGS or name == "br"
                else "layout"
            )
        )
        is_inline = name in _INLINE_TAGS or self._open.get("svg")
        if not tag["closing"]:
            if not is_inline and name not in _VOID_TAGS:
                self._close("p")
            if (
                name in _SIBLING_CLOSED_TAGS
                and self._stack
                and self._stack[-1].name == name
            ):
                self._close(name)
            if name not in _VOID_TAGS and not (
                tag["attributes"].endswith("/") and name != "a"
            ):
                self._begin(name, tag["attributes"])
        self.tokens.append(Token(True, kind, 1, "" if is_inline else " ", *tag.span()))
        if tag["closing"]:
            self._close(name)

    def _begin(self, name: str, raw_attrs: str) -> None:
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        is_boilerplate = self._looks_like_furniture(name, attrs)
        element = _Element(
            name,
            attrs.get("class", ""),
            is_boilerplate,
            self._container,
            len(self.tokens),
        )
        if name not in _TEXT_CONTENT_TAGS:
            self._container = element
        self._stack.append(element)
        self._open[element.name] += 1
        self._prose_depth += element.name in _PROSE_TAGS
        if element.looks_like_furniture or element.name in ("article", "main", "h1"):
            self.regions.append(element)

    def _close(self, name: str) -> None:
        while self._open.get(name):
            element = self._stack.pop()
            element.stop, self._container = len(self.tokens), element.container
            self._open[element.name] -= 1
            self._prose_depth -= element.name in _PROSE_TAGS
            if element.name == name:
                break

    def _looks_like_furniture(self, name: str, attrs: dict[str, str]) -> bool:
        identifiers = " ".join(
            [attrs[key] for key in ("class", "id", "role") if key in attrs]
        )
        if (
            name in _BOILERPLATE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return True
        if name == "header" or _HEADER_NAME_PATTERN.search(identifiers):
            return not (self._open.get("article") or self._open.get("main"))
        return name not in ("html", "body") and bool(
            _BOILERPLATE_NAME_PATTERN.search(identifiers)
        )


def _count_words(tokens: list[Token]) -> int:
    return sum(token.count for token in tokens if not token.is_tag)


def _region_contains(region: _Element, token_index: int) -> bool:
    return region.first <= token_index and (
        region.stop is None or token_index < region.stop
    )


def _mark_boilerplate(tokens: list[Token], regions: list[_Element]) -> None:
    """Flag tokens in boilerplate regions.

    Skips regions that contain the main element, or both the headline and most of the page's words.
    """
    main_start, headline_start = (
        next((element.first for element in regions if element.name == name), -1)
        for name in ("main", "h1")
    )
    total_words = _count_words(tokens)
    for region in regions:
        if (
            region.looks_like_furniture
            and not tokens[region.first].is_furniture
            and not _region_contains(region, main_start)
        ):
            region_tokens = tokens[region.first : region.stop]
            if not (
                _region_contains(region, headline_start)
                and 2 * _count_words(region_tokens) > total_words
            ):
                for token in region_tokens:
                    token.is_furniture = True


def _mark_largest_container(tokens: list[Token], regions: list[_Element]) -> int:
    """Flag the container with the most words, plus its headline and similar siblings, and return its word count."""
    word_counts: Counter[_Element] = Counter()
    for token in tokens:
        if not token.is_tag and not token.is_furniture and token.kind != "link":
            word_counts[token.container] += token.count
    if not word_counts:
        return 0
    headline_starts = {
        region.first
        for region in regions
        if region.name == "h1" and not tokens[region.first].is_furniture
    }

    def find_nearby_headlines(element: _Element) -> set[int]:
        return headline_starts.intersection(
            range(
                element.first - _MAX_HEADLINE_DISTANCE,
                element.first + _MAX_HEADLINE_DISTANCE,
            )
        )

    def is_continuation(main: _Element, other: _Element) -> bool:
        is_similar_sibling = (other.container, other.name, other.classes) == (
            main.container,
            main.name,
            main.classes,
        )
        return is_similar_sibling and (
            bool(main.classes) or 4 * word_counts[other] >= word_counts[main]
        )

    largest = max(
        word_counts,
        key=lambda element: word_counts[element]
        * (2 if find_nearby_headlines(element) else 1),
    )
    sections = sorted(
        (element for element in word_counts if is_continuation(largest, element)),
        key=lambda element: element.first,
    )
    for token in tokens[
        min([sections[0].first, *find_nearby_headlines(sections[0])]) : sections[
            -1
        ].stop
    ]:
        token.in_bulk = True
    return word_counts[largest]


def _mark_article(
    tokens: list[Token], regions: list[_Element], content_word_count: int
) -> None:
    """Set ``in_article`` from the largest article element, unless it looks like a teaser (short, with no headline)."""
    articles = [
        region
        for region in regions
        if region.name == "article" and not tokens[region.first].is_furniture
    ]
    word_counts = {
        article: _count_words(tokens[article.first : article.stop])
        for article in articles
    }
    if largest := max(word_counts, key=word_counts.get, default=None):
        if 2 * word_counts[largest] >= content_word_count or any(
            region.name == "h1" and _region_contains(largest, region.first)
            for region in regions
        ):
            for token_index, token in enumerate(tokens):
                token.in_article = _region_contains(largest, token_index)

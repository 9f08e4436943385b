"""Extract the main text of web pages using line-block text density.

Stripping the markup produces one line per HTML block, with blank lines at container boundaries
and in place of menus. Density is the sum of text lengths over a sliding window of lines. Candidate
article regions reach a density threshold and end where the density drops to zero.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import with_computed_columns

# Tags grouped by structural role. All other tags are treated as inline.
_RAW_TEXT_TAGS = set("script style title textarea noscript template iframe".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p br hr li ul ol dl dt dd pre blockquote figure figcaption caption summary address".split()
)
_CONTAINER_TAGS = set(
    "html body div section article main header footer nav aside form fieldset dialog menu details "
    "center table tr td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_BOILERPLATE_TAGS = set(
    "nav aside footer form dialog menu button select label svg video audio".split()
)
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad adbox ads adsense adslot advert adverts advertisement advertising alert aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo rail recommended related replies reply "
    "respond responses share sharing side sidebar signup social sponsor sponsored subscribe "
    "teaser teasers toolbar topbar trending widget".split()
)
# Alongside a content class, as in `content sidebar-left`, these indicate layout, not boilerplate.
_LAYOUT_WORDS = set("aside rail side sidebar widget".split())
_CONTENT_WORDS = set("article blog content entry main page post story".split())
# Words that mark a class as a content or layout modifier, as in `has-sidebar`.
_QUALIFIERS = set("has with without no tag category".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Long character references are truncated because Python rejects integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
# Maps an opening tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Some pages are wrapped in a form. Detect this by a landmark tag appearing before the form closes.
_FORM_OR_LANDMARK_PATTERN = re.compile(r"</?form\b|<(h1|article|main)\b", re.IGNORECASE)

_BLANK_LINES_PER_BOUNDARY = 3
_MAX_LINK_DENSITY = 0.7
# Score multipliers for plain text, text in `main`, text in `article`, and regions with a title.
_PLAIN, _MAIN, _ARTICLE, _TITLED = 1, 8, 32, 4
# Minimum length, relative to the top-scoring region, to include a region with a matching container.
_MIN_SECTION_RATIO = 0.5


class Line(NamedTuple):
    """The text of one block. `length` excludes link text, and `home` identifies its container."""

    text: str = ""
    length: int = 0
    weight: int = _PLAIN
    is_title: bool = False
    home: str = ""


class _Element(NamedTuple):
    """An open element and the properties its text inherits from it and its ancestors."""

    name: str = ""
    block: str = ""
    home: str = ""
    furniture: bool = False
    in_link: bool = False
    weight: int = _PLAIN


def with_main_text(
    pages: DataFrame, html_column: str = "html", window: int = 3, min_density: int = 80
) -> DataFrame:
    """Add a `text` column with each page's main text, one block per line, whitespace collapsed.

    `window` is the sliding window size in lines, and `min_density` is the window sum that indicates
    content. Pages that never reach it use their peak density instead, to preserve short articles.

    Null, empty or boilerplate-only HTML produces an empty string. Malformed markup is parsed on a
    best-effort basis in linear time. Rows are processed independently.
    """

    def extract_batches(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        for chunk in chunks:
            yield {
                "text": [
                    extract_main_text(page or "", window, min_density)
                    for page in chunk.to_pylist()
                ]
            }

    return with_computed_columns(
        pages, F.make_valid_utf8(html_column), extract_batches, "text string"
    )


def extract_main_text(page: str, window: int = 3, min_density: int = 80) -> str:
    """Extract the article text from the dense regions of one HTML page."""
    lines = _LineExtractor(page).lines
    regions = [
        lines[start:stop]
        for start, stop in _find_dense_regions(lines, window, min_density)
    ]
    return "\n".join(
        line.text
        for region in _select_article_regions(regions)
        for line in region
        if line.text
    )


def _find_dense_regions(
    lines: list[Line], window: int, min_density: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) line range of each run of nonzero density that reaches the threshold."""
    scores = [line.length * line.weight + min_density * line.is_title for line in lines]
    # Entry i is the sum of the window that ends with line i.
    densities = np.convolve([*scores, 0], np.ones(window, int))
    threshold = min(min_density, densities.max())
    boundaries = np.flatnonzero(np.diff(densities > 0, prepend=False)).tolist()
    for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True):
        if densities[start:stop].max() >= threshold:
            yield start, stop - window + 1


def _select_article_regions(regions: list[list[Line]]) -> list[list[Line]]:
    """Select the top-scoring region, long regions with a matching container, and the preceding title."""
    if not regions:
        return []
    lengths = [sum(line.length for line in region) for region in regions]
    has_title = [any(line.is_title for line in region) for region in regions]
    longest_lines = [max(region, key=lambda line: line.length) for region in regions]
    indices = range(len(regions))
    best = max(
        indices,
        key=lambda i: lengths[i] * longest_lines[i].weight * _TITLED ** has_title[i],
    )
    min_length = _MIN_SECTION_RATIO * lengths[best]
    selected = [
        i
        for i in indices
        if longest_lines[i].home == longest_lines[best].home
        and lengths[i] >= min_length
    ]
    last_title = [i for i in range(selected[0] + 1) if has_title[i]][-1:]
    return [regions[i] for i in sorted({*last_title, *selected})]


class _LineExtractor:
    """Parses a page into `lines`: one per text block, with blank lines at container boundaries."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self._blocks = 0
        self._fragments: list[tuple[str, _Element]] = []
        # Each open element, with the line and block counts at the point it was opened.
        self._stack = [(_Element(), 0, 0)]
        self._depths: Counter[str] = Counter()
        for text, is_closing, name, attributes in _tokenize_html(page):
            if text and not self._current.furniture:
                self._fragments.append((_unescape_html(text), self._current))
            if name in _BLOCK_TAGS:
                self._end_block()
            if is_closing:
                self._close(name)
            elif (
                name
                and name not in _VOID_TAGS
                and not _SELF_CLOSING_PATTERN.search(attributes[-2:])
            ):
                self._open(name, attributes)
        self._end_block()

    @property
    def _current(self) -> _Element:
        return self._stack[-1][0]

    def _end_block(self) -> None:
        if self._fragments and (line := _build_line(self._fragments)):
            self.lines.append(line)
            self._blocks += 1
        self._fragments = []

    def _open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
        while self._current.block in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._current.block)
        element = _create_element(self._current, name, attributes)
        start = len(self.lines)
        if _has_boundaries(element, self._current):
            self.lines += [Line()] * _BLANK_LINES_PER_BOUNDARY
        self._stack.append((element, start, self._blocks))
        self._depths[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            element, start, blocks_before = self._stack.pop()
            self._depths[element.name] -= 1
            if not _has_boundaries(element, self._current):
                continue
            if self._blocks > blocks_before + 1 or element.weight != _PLAIN:
                self.lines += [Line()] * _BLANK_LINES_PER_BOUNDARY
            else:
                # Treat a container with a single block as a paragraph.
                self.lines[start:] = [line for line in self.lines[start:] if line.text]


def _has_boundaries(element: _Element, parent: _Element) -> bool:
    """Return True for containers, unless they are boilerplate or inherit a `main`/`article` weight."""
    is_nested_content = element.weight == parent.weight != _PLAIN
    return (
        element.name in _CONTAINER_TAGS
        and not element.furniture
        and not is_nested_content
    )


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (text, is_closing, name, attributes) for each text run and the tag that follows it."""
    pos = 0
    while tag := _MARKUP_PATTERN.search(page, pos):
        text = page[pos : tag.start()]
        pos = tag.end()
        name = (tag[2] or "").lower()
        if name in _RAW_TEXT_TAGS:
            if not tag[1] and not tag[3].endswith("/"):
                end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(page, pos)
                pos = end_tag.start() if end_tag else len(page)
            name = ""
        elif name == "form" and not tag[1]:
            next_match = _FORM_OR_LANDMARK_PATTERN.search(page, pos)
            name = "" if next_match and next_match[1] else name
        yield text, bool(tag[1]), name, tag[3] or ""
    yield page[pos:], False, "", ""


def _create_element(parent: _Element, name: str, attribute_text: str) -> _Element:
    pairs = _ATTRIBUTE_PATTERN.findall(attribute_text)
    attributes = {key.lower(): value.strip("\"'") for key, value in pairs}
    words = set() if name in ("html", "body") else _extract_attribute_words(attributes)
    is_main = name == "main" or attributes.get("role") == "main"
    is_article = name == "article" or attributes.get("itemprop") == "articleBody"
    in_article = parent.weight != _PLAIN or not words.isdisjoint(
        ("article", "entry", "post")
    )
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or ((name == "header" or "header" in words) and not in_article)
        # Treat a nested article as a comment on the outer article.
        or (name == "article" and parent.weight == _ARTICLE)
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    label = attributes.get("class") or attributes.get("id")
    return _Element(
        name,
        block=name if name in _BLOCK_TAGS else parent.block,
        home=f"{name} {label}" if name in _CONTAINER_TAGS else parent.home,
        furniture=(parent.furniture or is_boilerplate) and not is_main,
        in_link=parent.in_link or (name == "a" and "href" in attributes),
        weight=max(parent.weight, _MAIN * is_main, _ARTICLE * is_article),
    )


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    labels = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(label)] for label in labels
    ]
    labels = [set(words) for words in labels if _QUALIFIERS.isdisjoint(words[:-1])]
    has_content_label = any(
        words & _CONTENT_WORDS and not words & _BOILERPLATE_WORDS for words in labels
    )
    return set().union(*labels) - (_LAYOUT_WORDS if has_content_label else set())


def _build_line(fragments: list[tuple[str, _Element]]) -> Line | None:
    """Join a block's fragments into a line. Return None if empty, or a blank line for a link menu."""
    if not (text := " ".join("".join(text for text, _ in fragments).split())):
        return None
    element = fragments[0][1]
    link_length = sum(
        len(fragment.strip()) for fragment, source in fragments if source.in_link
    )
    is_title = element.block == "h1"
    is_prose = is_title or (
        element.weight != _PLAIN and element.block in _HEADING_TAGS | {"p"}
    )
    if link_length and not is_prose:
        non_link_text = "".join(
            fragment for fragment, source in fragments if not source.in_link
        )
        if link_length > _MAX_LINK_DENSITY * (
            link_length + sum(map(str.isalnum, non_link_text))
        ):
            return Line()
    return Line(
        text, max(1, len(text) - link_length), element.weight, is_title, element.home
    )


def _unescape_html(text: str) -> str:
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )

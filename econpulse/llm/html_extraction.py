"""Extract the main text of web pages using text-to-tag ratios.

The method follows Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). Each line's
ratio is smoothed with a Gaussian kernel and the lines are clustered into dense and sparse groups.
Content regions are then selected by the dense lines they contain, so that an article keeps its
short headings and closing lines. Pages are parsed within their partitions, with no shuffle.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts
from econpulse.llm.columns import compute_text_metrics, flatten_struct
from econpulse.llm.html_lines import CONTAINER_TAGS, Element, Line, extract_lines

# Standard deviation of the Gaussian kernel, in lines.
SIGMA = 1.0

# A line counts as a link if more than this fraction of it is link text.
MAX_LINK_DENSITY = 0.6

# Regions similar to the best one are also content if they have this fraction of its dense text.
MIN_REGION_RATIO = 0.3

# Score multiplier for text under the page's headline, so that long comments do not outweigh it.
HEADLINE_WEIGHT = 4


def gaussian_smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)
    return (np.convolve(ratios, kernel) / weights)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Split the values into two minimum-variance clusters and return the upper one's minimum.

    A zero is appended so that the lower cluster never consists only of content.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_below = np.arange(1, len(sorted_values))
    cumulative_sums = np.cumsum(sorted_values)
    n_above = len(sorted_values) - n_below
    mean_diffs = (
        cumulative_sums[-1] - cumulative_sums[:-1]
    ) / n_above - cumulative_sums[:-1] / n_below
    return sorted_values[1 + np.argmax(n_below * n_above * mean_diffs**2)]


def _count_non_link_chars(line: Line) -> int:
    return max(len(line.text) - line.link_chars, 0)


def _is_headline(line: Line) -> bool:
    return line.element.heading == "h1" and not line.link_chars


def _text_weights(lines: list[Line]) -> np.ndarray:
    """Return each line's non-link character count, or zero outside an explicitly marked article.

    Article markup is ignored if it contains no heading and little of the text, as with teasers.
    """
    chars = np.array([_count_non_link_chars(line) for line in lines])
    is_heading = np.array([bool(line.element.heading) for line in lines])
    article_tags = np.array(
        [line.element.article.tag if line.element.article else "" for line in lines]
    )
    for in_article in (article_tags == "article", article_tags != ""):
        if (
            chars[in_article & is_heading].any()
            or chars[in_article].sum() >= MIN_REGION_RATIO * chars.sum()
        ):
            return chars * in_article
    return chars


def _find_region(line: Line) -> Element:
    """Return the line's enclosing article, or else the nearest container with multiple lines."""
    region = line.element
    while region.container and (
        region.tag not in CONTAINER_TAGS or len(region.lines) <= 1
    ):
        region = region.container
    return line.element.article or region


def _element_signature(element: Element) -> tuple:
    """Return a (tag, classes, parent container) key that parts of the same article share."""
    container = element if element.tag in CONTAINER_TAGS else element.container
    return container.tag, container.classes, container.container


def _find_content_regions(lines: list[Line]) -> dict[Element, list[int]]:
    """Map the best-scoring region and its qualifying siblings to their dense line indices."""
    chars = _text_weights(lines)
    ratios = chars / [max(line.tags, 1) for line in lines]
    # Use a log scale so that one very long paragraph cannot make all the others look sparse.
    smoothed = np.log1p(gaussian_smooth(ratios))
    # Both the raw and smoothed ratios must reach the threshold. The densest line always qualifies.
    density = np.minimum(np.log1p(ratios), smoothed)
    dense_by_region = defaultdict(list)
    is_dense = density >= min(cluster_threshold(smoothed), density.max())
    for index in np.flatnonzero(is_dense & (chars > 0)).tolist():
        dense_by_region[_find_region(lines[index])].append(index)

    headline_offsets = arrays.counts_to_offsets([_is_headline(line) for line in lines])
    dense_chars = {
        region: chars[indices].sum() for region, indices in dense_by_region.items()
    }

    def score_region(region: Element) -> int:
        has_headline = (
            headline_offsets[region.lines.stop]
            > headline_offsets[max(region.lines.start - 1, 0)]
        )
        return dense_chars[region] * (HEADLINE_WEIGHT if has_headline else 1)

    best = max(dense_by_region, key=score_region, default=None)
    return {
        region: indices
        for region, indices in dense_by_region.items()
        if _element_signature(region) == _element_signature(best)
        and (
            region.tag == "section"
            or dense_chars[region] >= MIN_REGION_RATIO * dense_chars[best]
        )
    }


def _content_line_range(
    region: Element, dense_indices: list[int], lines: list[Line]
) -> range:
    """Extend the dense range to a whole marked article, or else over similar adjacent lines."""
    first, last = dense_indices[0], dense_indices[-1]

    def can_extend(index: int, boundary: int) -> bool:
        if index not in region.lines:
            return False
        element = lines[index].element
        return region is region.article or _element_signature(
            element
        ) == _element_signature(lines[boundary].element)

    while can_extend(first - 1, first):
        first -= 1
    while can_extend(last + 1, last):
        last += 1
    return range(first, last + 1)


def _drop_menu_lines(lines: list[Line]) -> list[Line]:
    """Drop consecutive, leading and trailing link lines; keep single links between paragraphs."""
    link_flags = [
        line.link_chars > MAX_LINK_DENSITY * len(line.text) and not line.element.heading
        for line in lines
    ]
    windows = zip([True, *link_flags], link_flags, [*link_flags[1:], True])
    menu_flags = [
        is_link and (prev_is_link or next_is_link)
        for prev_is_link, is_link, next_is_link in windows
    ]
    return [line for line, in_menu in zip(lines, menu_flags) if not in_menu]


def html_to_main_text(html: str) -> str:
    """Return a page's headline and content blocks, separated by blank lines."""
    lines = extract_lines(html)
    regions = _find_content_regions(lines) if lines else {}
    indices = sorted(
        {
            i
            for region, dense in regions.items()
            for i in _content_line_range(region, dense, lines)
        }
    )
    content = [lines[index] for index in indices]
    if indices and indices[0] and not any(map(_is_headline, content)):
        content[:0] = filter(_is_headline, [lines[indices[0] - 1]])
    return "\n\n".join(line.text for line in _drop_menu_lines(content))


def _extract_text_batch(pages: Texts) -> dict[str, list[str]]:
    return {
        "text": [html_to_main_text(row.decode(errors="replace")) for row in pages.rows]
    }


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from each page's full `html`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Whitespace within a block, including line breaks, collapses to one space, and blocks
    are joined by two newlines. Malformed markup is parsed on a best-effort basis. Null or empty
    HTML and pages without content produce an empty string. Rows are processed independently, so
    null ids and duplicate rows need no special handling.
    """
    return flatten_struct(
        pages, compute_text_metrics(_extract_text_batch, "text string", column="html")
    )

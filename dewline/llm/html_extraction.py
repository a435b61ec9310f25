"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering finds the threshold
between content and boilerplate. The content lines are then used to select a region of the page, which keeps the
article's title and short paragraphs and excludes text-heavy blocks elsewhere. Link text, and text marked up as
navigation, advertising or comments, does not count towards a ratio.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from dewline.llm.blocks import iter_text_blocks
from dewline.llm.frames import limit_arrow_batch_size
from dewline.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page_lines,
)

_MENU_LINK_DENSITY = 0.7
# Score multiplier for text under the page's headline, so it outranks longer text elsewhere, such as a comment thread.
_HEADLINE_BOOST = 50


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the ``html`` column with ``text``, containing the article's blocks in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. ``sigma`` is
    the standard deviation of the Gaussian smoothing kernel, in lines.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    and pages are never truncated. Each input row produces one output row, regardless of its id. Other columns are
    preserved, but an existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, block in iter_text_blocks(batch):
                yield pa.array(
                    [
                        extract_page_text(html.decode(errors="replace"), sigma)
                        for html in block
                    ],
                    pa.string(),
                )

    return pages.withColumn(
        "text", arrow_udf(extract_batches, "string")(col("html").cast("string"))
    ).drop("html")


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single page."""
    title, lines = parse_page_lines(html)
    weights = np.array(
        [
            0 if line.is_furniture else len(line.text) * (1 - line.link_share)
            for line in lines
        ]
    )
    if not weights.any():
        return ""
    ratios = gaussian_smooth(
        weights / np.maximum([line.tags for line in lines], 1), sigma
    )
    # Ratios span orders of magnitude; without log scaling, one very long paragraph would form its own cluster.
    log_ratios = np.log1p(ratios)
    is_content = (weights > 0) & (
        log_ratios
        >= min(two_means_threshold(log_ratios), log_ratios[weights > 0].max())
    )
    region = _find_content_region(
        lines, weights, np.flatnonzero(is_content), _find_headline(lines, title)
    )
    return "\n".join(lines[i].text for i in region if _is_prose(lines[i]))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalizing the weights at the array's edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(sigma, 1e-9)) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimizes squared error."""
    sorted_values = np.sort(values)
    splits = np.arange(1, len(sorted_values))
    separations = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        splits * (len(sorted_values) - splits)
    )
    return sorted_values[separations.argmax() + 1] if len(splits) else sorted_values[0]


def _find_headline(lines: list[Line], title: str) -> int | None:
    return next(
        (
            i
            for i, line in enumerate(lines)
            if line.repeats(title) and not line.is_furniture
        ),
        None,
    )


def _find_content_region(
    lines: list[Line], weights: np.ndarray, content: np.ndarray, headline: int | None
) -> list[int]:
    """Return the line indices of the top-scoring container and its matching siblings, preceded by the headline."""
    containers = [_get_scoring_container(line) for line in lines]
    scores = Counter()
    for i in content:
        scores[containers[i]] += weights[i]
    after_headline = range(len(lines) if headline is None else headline + 1, len(lines))
    lead = next(
        (i for i in after_headline if weights[i] and lines[i].block.tag == "p"), None
    )
    if lead is not None and (
        containers[lead] in scores or containers[lead] is containers[headline]
    ):
        scores[containers[lead]] = _HEADLINE_BOOST * max(
            scores[containers[lead]], weights[lead]
        )
    [(best, _)] = scores.most_common(1)
    if best.parent is None:
        anchors = [i for i in content if containers[i] is best] or [lead]
        return list(
            range(
                _expand_content_boundary(lines, anchors[0], -1),
                _expand_content_boundary(lines, anchors[-1], 1) + 1,
            )
        )

    candidates = set(containers) if best.tag == "section" else scores
    siblings = [
        el
        for el in candidates
        if (el.parent, el.tag, el.classes) == (best.parent, best.tag, best.classes)
    ]
    indices = sorted(
        i for el in siblings for i in range(len(lines))[el.first_line : el.end_line]
    )
    if headline is None and indices[0] and lines[indices[0] - 1].block.tag == "h1":
        headline = indices[0] - 1
    return (
        [headline, *indices]
        if headline is not None and headline < indices[0]
        else indices
    )


def _get_scoring_container(line: Line) -> Element:
    """Return the element credited with a line's weight. A div used as a paragraph defers to its parent container."""
    block = line.block
    is_paragraph = block.tag == "div" and block.end_line == block.first_line + 1
    return block.article or (
        block.parent.container if is_paragraph else block.container
    )


def _expand_content_boundary(lines: list[Line], index: int, step: int) -> int:
    """Extend a content boundary over adjacent plain paragraphs and headings, for pages without containers."""
    while 0 <= index + step < len(lines):
        line = lines[index + step]
        if (
            line.is_furniture
            or line.link_share >= _MENU_LINK_DENSITY
            or line.block.container.tag in CONTAINER_TAGS
        ):
            break
        index += step
    return index


def _is_prose(line: Line) -> bool:
    is_menu = (
        line.link_share >= _MENU_LINK_DENSITY
        and line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
    )
    return not line.is_furniture and not is_menu

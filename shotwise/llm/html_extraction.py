"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", WWW 2010).

Articles have high text-to-tag ratios and menus have low ones. Per-line ratios are smoothed and clustered into
dense and sparse lines. The dense lines determine the content region, which is returned including the short
lines that a threshold alone would drop.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shotwise.llm.batches import Columns, map_texts, to_python_strings
from shotwise.llm.html_lines import PROSE_TAGS, Element, Line, read_lines

# Ratio multipliers for text in elements declared as content, and in regions that contain the page's headline.
_DECLARED_WEIGHT = 10
_HEADLINE_WEIGHT = 3
_ROOT_TAGS = ("", "html", "body")


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return the number of non-link characters per tag for each line. Boilerplate lines score zero."""
    return np.array(
        [
            0.0 if line.block.furniture else line.plain_chars / max(line.tags, 1)
            for line in lines
        ]
    )


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing across adjacent lines."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def dense_cluster(ratios: np.ndarray) -> np.ndarray:
    """Split the ratios into two clusters and return a mask of the higher one.

    The lower centroid is fixed at zero so that a text-only page is not split in two.
    """
    dense = ratios > 0
    while True:
        next_dense = dense & (ratios >= ratios[dense].mean() / 2)
        if next_dense.sum() == dense.sum():
            return dense
        dense = next_dense


def _find_regions(lines: list[Line]) -> list[Element]:
    """Return each line's enclosing article element, falling back to its nearest multi-line container."""
    region_cache: dict[Element, Element] = {}
    for line in lines:
        element = line.block.article or line.block
        visited = [line.block]
        while (
            element not in region_cache
            and element.parent
            and element is not element.article
        ):
            if (
                element.block is element
                and element.tag not in PROSE_TAGS
                and element.end_line - element.first_line > 1
            ):
                break
            visited.append(element)
            element = element.parent
        region_cache.update(dict.fromkeys(visited, region_cache.get(element, element)))
    return [region_cache[line.block] for line in lines]


def _is_content_line(line: Line, region: Element, dense: bool) -> bool:
    """Return whether to keep a line of a content region. Boilerplate and link lists are excluded."""
    is_paragraph = line.block.tag in PROSE_TAGS and line.block.tag != "li"
    if (
        line.block.furniture
        or 2 * line.plain_chars < len(line.text)
        and not (is_paragraph and region.article)
    ):
        return False
    return dense or line.block.tag in PROSE_TAGS or region.tag not in _ROOT_TAGS


def _are_similar_sections(left: Element, right: Element) -> bool:
    same_signature = (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )
    return (
        left is right or same_signature and bool(left.classes or left.tag == "section")
    )


def _continues_region(line: Line, region: Element) -> bool:
    """Return whether a line adjacent to the region is its headline or prose in the same parent container."""
    container = region.parent.block
    is_sibling_prose = (
        line.block.tag in PROSE_TAGS
        and line.block.parent.block is container
        and container.tag not in _ROOT_TAGS
    )
    return _is_content_line(line, region, dense=False) and (
        line.block.tag == "h1" or is_sibling_prose and not region.article
    )


def _take_prose_lines(lines: list[Line], indices: Iterable[int]) -> Iterator[int]:
    """Iterate over ``indices`` until the first non-prose line, skipping boilerplate."""
    content_indices = (idx for idx in indices if not lines[idx].block.furniture)
    return takewhile(lambda idx: lines[idx].block.tag in PROSE_TAGS, content_indices)


def _find_article_range(
    lines: list[Line], regions: list[Element], section: Element
) -> range:
    """Return the line range of the larger article that ``section`` belongs to, or an empty range if there is none.

    The article starts at a headline connected to the section by contiguous prose, and ends with the last section
    that has the same element path.
    """
    preceding = _take_prose_lines(lines, reversed(range(section.first_line)))
    headline_idx = next(
        (idx for idx in preceding if lines[idx].block.tag == "h1"), None
    )
    if (
        headline_idx is None
        or regions[headline_idx].tag in _ROOT_TAGS
        or regions[headline_idx].end_line < section.end_line
    ):
        return range(0)
    following = _take_prose_lines(
        lines, range(section.end_line, regions[headline_idx].end_line)
    )
    end_indices = (idx + 1 for idx in following if regions[idx].path == section.path)
    return range(headline_idx, max(end_indices, default=section.end_line))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page, with one line per block element."""
    lines = read_lines(html)
    ratios = tag_ratios(lines)
    regions = _find_regions(lines)
    if not ratios.any():
        return ""
    headline_regions = {
        region for line, region in zip(lines, regions) if line.block.tag == "h1"
    }
    ratios *= [_DECLARED_WEIGHT if line.block.declared else 1 for line in lines]
    ratios *= [
        (
            _HEADLINE_WEIGHT
            if region in headline_regions and region.tag not in _ROOT_TAGS
            else 1
        )
        for region in regions
    ]
    dense = dense_cluster(np.where(ratios > 0, smooth(ratios, sigma), 0))

    region_scores = Counter()
    for idx in np.flatnonzero(dense):
        region_scores[regions[idx]] += ratios[idx]
    best_region = max(region_scores, key=region_scores.get)
    sections = {
        region for region in regions if _are_similar_sections(region, best_region)
    }
    spans = [range(section.first_line, section.end_line) for section in sections]
    if not best_region.article and best_region not in headline_regions:
        spans.append(_find_article_range(lines, regions, best_region))
    span_indices = sorted(set().union(*spans))
    before, after = (
        list(takewhile(lambda idx: _continues_region(lines[idx], best_region), indices))
        for indices in (
            reversed(range(span_indices[0])),
            range(span_indices[-1] + 1, len(lines)),
        )
    )
    selected = [
        *reversed(before),
        *(
            idx
            for idx in span_indices
            if _is_content_line(lines[idx], best_region, dense[idx])
        ),
        *after,
    ]
    return "\n".join(lines[idx].text for idx in selected)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    ``sigma`` is the smoothing width in lines. Null, empty or boilerplate-only HTML yields an empty string.
    Malformed HTML is parsed on a best-effort basis. Null ids and URLs pass through, duplicate rows are preserved,
    extra columns are ignored, and empty input returns an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(html, sigma) for html in to_python_strings(batch["text"])]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_pages = pages.select(
        col("page_id").cast("long"), "url", col("html").alias("text")
    )
    return map_texts(html_pages, extract_batch, "page_id long, url string, text string")

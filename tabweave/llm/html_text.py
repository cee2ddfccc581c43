"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

1. Compute each line's text-to-tag ratio. Link text, and text marked up as navigation, adverts,
   comments or other boilerplate, is not counted.
2. Smooth the ratios with a Gaussian kernel, so that a short line among long ones is kept and an
   isolated long line among menus does not dominate.
3. Find the threshold for dense lines by k-means clustering (k = 2), with one centroid fixed at zero.
4. Select the elements that contain most of the dense text as content regions, and return them in full.

Each page is processed within a single row, so no shuffle is required.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tabweave.llm.html_hints import (
    BOILERPLATE_TAGS,
    is_boilerplate_heading,
    has_boilerplate_hint,
)
from tabweave.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    parse_lines,
)
from tabweave.llm.texts import map_texts

_HEADLINE_WEIGHT = 4


def extract_main_text(html: Column, sigma: float = 1.0) -> Column:
    """Extract the main text of a full page, one block per line. ``sigma`` is the kernel width in lines.

    A null, empty or boilerplate-only page yields an empty string. Text without any markup is treated
    as a single block.
    """
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    kernel /= kernel.sum()

    def extract(pages: pa.Array) -> pa.Array:
        page_lines = (
            _content(*parse_lines(page), kernel) for page in pages.to_pylist()
        )
        return pa.array(
            ["\n".join(line.text for line in lines) for lines in page_lines],
            pa.string(),
        )

    return map_texts(html, extract, "string")


def _content(lines: list[Line], blocks: list[Block], kernel: np.ndarray) -> list[Line]:
    eligible = _find_content_blocks(lines, blocks)
    ratios = [
        (len(line.text) - line.link_chars)
        / max(line.n_tags, 1)
        * (line.block in eligible)
        for line in lines
    ]
    if not any(ratios):
        return []
    radius = len(kernel) // 2
    smoothed = np.convolve(np.log1p(ratios), kernel)[radius : radius + len(lines)]
    is_dense = _upper_cluster_mask(smoothed) & (np.array(ratios) > 0)
    is_dense[np.argmax(ratios)] = True
    dense_indices = np.flatnonzero(is_dense).tolist()

    region_map = _map_blocks_to_regions(lines, blocks)
    regions = _select_content_regions(
        [lines[i] for i in dense_indices],
        [x for x in lines if x.block in eligible],
        region_map,
    )
    region_blocks = _find_matching_subtrees(blocks, regions.__contains__)

    def is_content(index: int, line: Line) -> bool:
        tag = line.block.tag
        if line.block not in region_blocks:
            return tag == "h1" and any(
                region.parent is region_map[line.block] for region in regions
            )
        if _is_link_heavy(line):
            return tag == "p" or tag in HEADING_TAGS
        return (
            tag in PROSE_TAGS
            or region_map[line.block].tag == "article"
            or dense_indices[0] <= index <= dense_indices[-1]
        )

    return [
        line
        for index, line in enumerate(lines)
        if line.block in eligible and is_content(index, line)
    ]


def _upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper cluster found by k-means (k = 2) with the lower centroid fixed at zero."""
    mask = values >= values.max() / 2
    while (next_mask := values >= values[mask].mean() / 2).sum() > mask.sum():
        mask = next_mask
    return mask


def _find_content_blocks(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Return the non-boilerplate blocks, restricted to ``<article>`` or ``<main>`` when one marks the content."""
    char_counts = _sum_by_block(
        lines, blocks, lambda line: len(line.text) - line.link_chars
    )
    headline_counts = _sum_by_block(lines, blocks, lambda line: line.block.tag == "h1")
    in_article = _find_matching_subtrees(blocks, lambda block: block.tag == "article")
    in_main = _find_matching_subtrees(blocks, lambda block: block.tag == "main")
    main_line_counts = (
        _sum_by_block(lines, blocks, lambda line: line.block in in_main)
        if in_main
        else Counter()
    )
    flagged_by_heading = _find_boilerplate_by_heading(lines)

    def is_boilerplate(block: Block) -> bool:
        is_reply = block.tag == "article" and block.parent in in_article
        is_flagged = (
            is_reply
            or block.tag in BOILERPLATE_TAGS
            or block in flagged_by_heading
            or has_boilerplate_hint(block.names)
        )
        if not is_flagged or block.tag in ("body", "main"):
            return False
        wraps_main = main_line_counts[block] and block not in in_main
        has_headline = headline_counts[block] and (
            block in in_article
            or block in in_main
            or (
                block.tag != "header"
                and 2 * char_counts[block] > char_counts[blocks[0]]
            )
        )
        return not (wraps_main or has_headline)

    eligible = set(blocks) - _find_matching_subtrees(blocks, is_boilerplate)
    for scope in (in_article, in_main):
        scope_lines = [
            line for line in lines if line.block in eligible and line.block in scope
        ]
        n_other_chars = sum(
            len(line.text)
            for line in lines
            if line.block in eligible and line.block not in scope
        )
        if scope_lines and (
            any(line.block.tag == "h1" for line in scope_lines)
            or 4 * sum(len(x.text) for x in scope_lines) >= n_other_chars
        ):
            return eligible & scope
    return eligible


def _find_boilerplate_by_heading(lines: list[Line]) -> set[Block]:
    """Return the blocks whose first line is a boilerplate heading such as "Comments"."""
    visited: set[Block] = set()
    boilerplate: set[Block] = set()
    for line in lines:
        starts_boilerplate = (
            line.block.tag in HEADING_TAGS
            and line.block.tag != "h1"
            and is_boilerplate_heading(line.text)
        )
        block = line.block
        while block is not None and block not in visited:
            visited.add(block)
            if starts_boilerplate:
                boilerplate.add(block)
            block = block.parent
    return boilerplate


def _map_blocks_to_regions(
    lines: list[Line], blocks: list[Block]
) -> dict[Block, Block]:
    """Map each block to its enclosing article, falling back to the nearest container with more than one line."""
    n_lines = _sum_by_block(lines, blocks, lambda line: 1)
    region_map = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        parent_region = region_map[block.parent]
        is_region = block.tag == "article" or (
            block.tag in CONTAINER_TAGS | {"td"} and n_lines[block] > 1
        )
        region_map[block] = (
            block if is_region and parent_region.tag != "article" else parent_region
        )
    return region_map


def _select_content_regions(
    dense_lines: list[Line], eligible: list[Line], region_map: dict[Block, Block]
) -> set[Block]:
    """Select the region with the most dense text, plus any regions with a comparable score or matching markup."""
    scores: Counter[Block] = Counter()
    for line in dense_lines:
        scores[region_map[line.block]] += len(line.text) - line.link_chars
    headline_regions = {
        region_map[next_line.block]
        for line, next_line in zip(eligible, eligible[1:])
        if line.block.tag == "h1"
    }
    for region in headline_regions & scores.keys():
        scores[region] *= _HEADLINE_WEIGHT
    best, best_score = scores.most_common(1)[0]

    def has_matching_markup(region: Block) -> bool:
        if (
            region.tag == best.tag == "section"
            and region.parent is best.parent
            and not region.names
        ):
            return True
        return bool(best.names) and (region.tag, region.names) == (best.tag, best.names)

    selected = {
        region
        for region, score in scores.items()
        if 2 * score >= best_score or has_matching_markup(region)
    }
    if best.parent is not None and _is_sectioned(
        parent_region := region_map[best.parent], best, eligible, region_map
    ):
        selected.add(parent_region)
    return selected


def _is_sectioned(
    region: Block, section: Block, eligible: list[Line], region_map: dict[Block, Block]
) -> bool:
    """Return whether ``region`` has a headline, only subregions marked up like ``section``, and no link-heavy lines."""
    subtree = _find_matching_subtrees(list(region_map), lambda block: block is region)
    lines = [line for line in eligible if line.block in subtree]
    subregions = {region_map[line.block] for line in lines} - {region}
    return (
        region.tag != "body"
        and any(
            line.block.tag == "h1" and region_map[line.block] is region
            for line in lines
        )
        and all(
            (sub.tag, sub.names, sub.parent)
            == (section.tag, section.names, section.parent)
            for sub in subregions
        )
        and not any(_is_link_heavy(line) for line in lines)
    )


def _is_link_heavy(line: Line) -> bool:
    return line.link_chars > 0.8 * len(line.text)


def _sum_by_block(
    lines: list[Line], blocks: list[Block], value_fn: Callable[[Line], int]
) -> dict[Block, int]:
    """Sum ``value_fn`` over the lines in each block and its descendants."""
    totals = dict.fromkeys(blocks, 0)
    for line in lines:
        totals[line.block] += value_fn(line)
    for block in reversed(blocks[1:]):
        totals[block.parent] += totals[block]
    return totals


def _find_matching_subtrees(
    blocks: list[Block], predicate: Callable[[Block], bool]
) -> set[Block]:
    """Return the blocks that satisfy ``predicate``, along with all their descendants."""
    matches: set[Block] = set()
    for block in blocks:
        if block.parent in matches or predicate(block):
            matches.add(block)
    return matches

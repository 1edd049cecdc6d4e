"""Content character counts for each line's text-to-tag ratio. Menus, marked boilerplate and threads count as zero."""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from daytally.llm.html_lines import BOILERPLATE_LABEL, HEADING_TAGS, Block, Line

# A line with less than this fraction of its characters outside links is treated as a menu entry.
MIN_NON_LINK_RATIO = 0.1
# This many similar siblings, each starting with a link to an author or another page, form a thread or a teaser list.
MIN_THREAD_BLOCKS = 3
_LONG_SENTENCE = re.compile(r".{60}[.!?]$")


def count_content_chars(
    lines: list[Line], blocks: list[Block], is_headline: np.ndarray
) -> np.ndarray:
    """Count the characters in each line that may be article text."""
    is_heading = np.array([line.block.tag in HEADING_TAGS for line in lines], bool)
    char_counts = np.array(list(map(_count_prose_chars, lines)), int)
    link_blocks = _find_link_blocks(blocks, char_counts, is_heading & ~is_headline)

    boilerplate = _find_marked_boilerplate(blocks, char_counts, is_headline)
    main_blocks = [block for block in blocks if block.role == "main"]
    article_blocks = [
        block
        for block in blocks
        if block.role == "article" and block not in boilerplate
    ]
    section_headers = [
        block
        for block in boilerplate
        if block.tag == "header" and _is_section_header(block, lines)
    ]
    is_exempt = is_headline & _covered_line_mask(
        main_blocks + article_blocks + section_headers, len(lines)
    )
    char_counts[
        _covered_line_mask([*boilerplate, *link_blocks], len(lines)) & ~is_exempt
    ] = 0
    for start, end in _find_boilerplate_spans(lines, is_headline):
        char_counts[start:end] = 0
    char_counts[
        _covered_line_mask(
            _find_comment_threads(blocks, char_counts, is_heading, is_headline),
            len(lines),
        )
    ] = 0

    # If the markup identifies the article, and it is more than a teaser, treat everything else as boilerplate.
    for candidates, teaser_ratio in ((main_blocks, 0), (article_blocks, 1 / 3)):
        totals = _sum_by_block(char_counts, candidates)
        if np.any(
            (totals > 0)
            & (
                (_sum_by_block(is_headline, candidates) > 0)
                | (totals > teaser_ratio * char_counts.sum())
            )
        ):
            char_counts[~_covered_line_mask(candidates, len(lines)) & ~is_headline] = 0
    return char_counts


def _sum_by_block(line_values: np.ndarray, blocks: list[Block]) -> np.ndarray:
    prefix_sums = [0, *np.cumsum(line_values).tolist()] if blocks else []
    return np.array(
        [prefix_sums[block.end] - prefix_sums[block.first] for block in blocks], int
    )


def _count_prose_chars(line: Line) -> int:
    """Count prose characters. Headings count in full; a fully linked sentence counts as 1 to keep it amid prose."""
    if line.block.tag in HEADING_TAGS:
        return len(line.text)
    if line.plain_chars >= MIN_NON_LINK_RATIO * len(line.text):
        return line.plain_chars
    return int(line.block.tag == "p" and bool(_LONG_SENTENCE.search(line.text[-61:])))


def _find_marked_boilerplate(
    blocks: list[Block], char_counts: np.ndarray, is_headline: np.ndarray
) -> set[Block]:
    """Return blocks marked as boilerplate, excluding main content wrappers such as a form or a "sidebar-layout"."""
    marked = [block for block in blocks if block.is_marked]
    has_headline = _sum_by_block(is_headline, marked) > 0
    remaining = char_counts * ~_covered_line_mask(
        [block for block, flag in zip(marked, has_headline) if not flag],
        len(char_counts),
    )
    is_wrapper = has_headline & (2 * _sum_by_block(remaining, marked) > remaining.sum())
    main_ancestors = set()
    for block in reversed(blocks):
        if block.role == "main" or block in main_ancestors:
            main_ancestors |= {block, block.parent}
    return {
        block
        for block, wraps in zip(marked, is_wrapper)
        if not wraps or block.tag == "header"
    } - main_ancestors


def _is_section_header(header: Block, lines: list[Line]) -> bool:
    """Return whether a header is below page level and directly followed by text in the same container."""
    container = header.parent.container
    return (
        not container.is_page
        and header.end < len(lines)
        and lines[header.end].block.container is container
    )


def _find_link_blocks(
    blocks: list[Block], char_counts: np.ndarray, is_caption: np.ndarray
) -> list[Block]:
    """Return the containers that consist only of links and their caption."""
    containers = [block for block in blocks if block.container is block]
    n_links = _sum_by_block(char_counts == 0, containers)
    n_chars = _sum_by_block(char_counts * ~is_caption, containers)
    return [
        container
        for container, is_link_list in zip(containers, (n_links > 1) & (n_chars == 0))
        if is_link_list
    ]


def _find_boilerplate_spans(
    lines: list[Line], is_headline: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a line span for each label such as "Comments": the container or section it starts, or just its own line."""
    end = 0
    for start, line in enumerate(lines):
        if (
            start < end
            or is_headline[start]
            or not BOILERPLATE_LABEL.fullmatch(line.text)
        ):
            continue
        container = line.block.container
        tag = line.block.tag
        end = start + 1
        starts_container = (
            container.first == start
            and not container.is_page
            and not container.role
            and line.plain_chars > 0
        )
        while (
            (starts_container or tag in HEADING_TAGS)
            and end < container.end
            and not is_headline[end]
        ):
            block = lines[end].block
            if (
                not starts_container
                and block.tag in HEADING_TAGS
                and block.tag <= tag
                and block.container is container
            ):
                break
            end += 1
        yield start, end


def _find_comment_threads(
    blocks: list[Block],
    char_counts: np.ndarray,
    is_heading: np.ndarray,
    is_headline: np.ndarray,
) -> list[Block]:
    """Return thread blocks after the start of an article. If there is no article, the thread is the content."""
    prose_indices = np.flatnonzero(
        (np.cumsum(is_headline & (char_counts > 0)) > 0)
        & (char_counts > 0)
        & ~is_heading
    )
    sibling_groups = defaultdict(list)
    for block in blocks if len(prose_indices) else ():
        if (
            block.container is block or block.tag == "li"
        ) and block.end - block.first > 1:
            sibling_groups[block.parent, block.tag, block.classes].append(block)
    return [
        thread_block
        for siblings in sibling_groups.values()
        if len(siblings) >= MIN_THREAD_BLOCKS
        and not any(char_counts[sibling.first] for sibling in siblings)
        if prose_indices[0] < siblings[0].first
        and not is_headline[siblings[0].first : siblings[-1].end].any()
        for thread_block in siblings
    ]


def _covered_line_mask(blocks: list[Block], line_count: int) -> np.ndarray:
    depth_deltas = np.zeros(line_count + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0

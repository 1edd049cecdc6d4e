"""Extract the main content of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line is scored by its text-to-tag ratio; link lists and marked boilerplate count as having no text. Gaussian
smoothing factors in neighboring lines, and clustering finds the threshold between content and non-content. The
highest-scoring region above the threshold is the article. Smoothing blurs that region's boundaries, so they are
aligned with its containing elements, which preserves short headings and closing lines. Adjacent regions of body text
above the threshold are merged into the article.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import to_valid_utf8, with_struct_fields
from daytally.llm.html_furniture import count_content_chars
from daytally.llm.html_lines import HEADING_TAGS, Block, Line, LineParser

# Score multiplier for the region that follows the headline, so that a long comment thread can't outweigh it.
HEADLINE_BONUS = 8
# A headline up to this many lines above the article is included in it.
MAX_HEADLINE_DISTANCE = 3
# Python rejects integers with thousands of digits. References over eight digits are outside the Unicode range anyway.
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
# A separate container with less text than this is treated as a label, a date or a byline.
_MIN_PART_CHARS = 60


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, html: str = "html"
) -> DataFrame:
    """Add each page's article as `text` and its code point count as `n_chars`, replacing columns with these names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with "\\n" in
    document order. `sigma` is the smoothing width in lines. Null, empty and boilerplate-only pages yield an empty
    string; input without markup is one block. Page length and depth are unlimited. Ties between regions go to the
    first. Rows are processed independently, including duplicates, and empty input returns an empty DataFrame.
    """

    @F.arrow_udf("string")
    def extract_article(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), sigma) for page in html_batch], pa.string()
        )

    extracted_df = with_struct_fields(
        pages, F.struct(extract_article(to_valid_utf8(html)).alias("text"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    parser = LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    lines, blocks = parser.lines, parser.blocks
    is_headline = _headline_mask(lines, parser.title)
    char_counts = count_content_chars(lines, blocks, is_headline)
    if not char_counts.any():
        return ""
    # The square root prevents one huge paragraph from raising the threshold above all the others.
    smoothed = gaussian_smooth(
        np.sqrt(char_counts / np.maximum(1, [line.tags for line in lines])), sigma
    )
    dense_indices = np.flatnonzero(
        (smoothed >= content_threshold(smoothed[char_counts > 0])) & (char_counts > 0)
    )
    headlines = np.flatnonzero(is_headline & (char_counts > 0))
    containers = [line.block.article or line.block.container for line in lines]
    region = _select_main_region(containers, dense_indices, char_counts, headlines)
    members = {
        container for container in set(containers) if _region_key(container) == region
    }
    start, end = _region_line_span(
        members | _find_continuation_blocks(members, lines, dense_indices, headlines),
        blocks,
        containers,
        char_counts,
    )
    is_dense = np.bincount(dense_indices, minlength=len(lines)) > 0
    if not is_headline[start:end].any():
        start = _extend_article_boundary(
            start, -1, lines, containers, char_counts, is_dense, is_headline
        )
    end = (
        _extend_article_boundary(
            end - 1, 1, lines, containers, char_counts, is_dense, is_headline
        )
        + 1
    )
    for headline in headlines[headlines < end][-1:]:
        if (
            0 < start - headline <= MAX_HEADLINE_DISTANCE
            and char_counts[headline:start].all()
        ):
            start = headline
    return "\n".join(lines[i].text for i in range(start, end) if char_counts[i])


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def content_threshold(values: np.ndarray) -> float:
    """Return the two-cluster threshold that minimizes squared error, with the markup centroid fixed at zero."""
    totals = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    return (totals / sizes)[np.argmax(totals**2 / sizes)] / 2


def _headline_mask(lines: list[Line], title: str) -> np.ndarray:
    """Return a line mask of headings that make up most of the page title, falling back to `h1` headings."""
    headings = [line.text if line.block.tag in HEADING_TAGS else "" for line in lines]
    matches_title = [
        2 * len(heading) > len(title) and heading in title for heading in headings
    ]
    return np.array(
        (
            matches_title
            if any(matches_title)
            else [line.block.tag == "h1" for line in lines]
        ),
        bool,
    )


def _select_main_region(
    containers: list[Block],
    dense_indices: np.ndarray,
    char_counts: np.ndarray,
    headlines: np.ndarray,
) -> Hashable:
    """Return the region with the most dense text. All but its largest part get half weight, as they may be a list."""
    chars_by_region = defaultdict(Counter)
    for i in dense_indices:
        chars_by_region[_region_key(containers[i])][containers[i]] += char_counts[i]
    scores = {
        region: max(counts.values()) + counts.total()
        for region, counts in chars_by_region.items()
    }
    for headline in headlines[headlines < dense_indices[-1]][-1:]:
        start = dense_indices[dense_indices > headline][0]
        if (
            containers[start] is containers[headline]
            or np.count_nonzero(char_counts[headline:start] == 0) <= 1
        ):
            scores[_region_key(containers[start])] *= HEADLINE_BONUS
    return max(scores, key=scores.get)


def _find_continuation_blocks(
    members: set[Block],
    lines: list[Line],
    dense_indices: np.ndarray,
    headlines: np.ndarray,
) -> set[Block]:
    """Find the rest of a split article: direct children of the headline's container with multiple dense paragraphs."""
    candidates = members | {
        member.parent.container for member in members if member.parent
    }
    headline_blocks = {
        block
        for i in headlines
        if (block := lines[i].block.container) in candidates and not block.is_page
    }
    paragraph_counts = Counter(
        lines[i].block.container for i in dense_indices if lines[i].block.tag == "p"
    )
    return {
        block
        for block, count in paragraph_counts.items()
        if count > 1 and block.parent and block.parent.container in headline_blocks
    }


def _region_line_span(
    members: set[Block],
    blocks: list[Block],
    containers: list[Block],
    char_counts: np.ndarray,
) -> tuple[int, int]:
    """Return the start and exclusive end line of a region's containers.

    Sections and tables belong to the surrounding text. Other containers are included only in the middle of the article.
    """
    members = members | {
        block.parent.container for block in members if block.tag == "section"
    }
    for block in blocks:
        if (
            block.tag in ("section", "td")
            and not block.classes
            and block.parent.container in members
        ):
            members.add(block)
    indices = np.flatnonzero(
        char_counts * [container in members for container in containers]
    )
    table_ends = [
        block.end
        for block in blocks
        if block.tag == "table" and indices[0] < block.first <= indices[-1]
    ]
    return indices[0], max([indices[-1] + 1, *table_ends])


def _extend_article_boundary(
    boundary: int,
    step: int,
    lines: list[Line],
    containers: list[Block],
    char_counts: np.ndarray,
    is_dense: np.ndarray,
    is_headline: np.ndarray,
) -> int:
    """Extend `boundary` over adjacent regions in direction `step` and return the index of the last included line.

    A region is merged if most of its text is dense and it has several consecutive lines, or one paragraph with no
    boilerplate in between. A headline marks the start of an article, and article elements are never extended.
    """
    candidates = [
        i
        for i in range(boundary + step, len(lines) if step > 0 else -1, step)
        if char_counts[i]
    ]
    for _, run in groupby(candidates, key=lambda i: _region_key(containers[i])):
        run = list(run)
        has_headline = is_headline[run].any()
        if (
            containers[boundary].article
            or containers[run[0]].article
            or (has_headline and step > 0)
        ):
            break
        prose_indices = [i for i in run if lines[i].block.tag not in HEADING_TAGS]
        if prose_indices:
            is_adjacent = char_counts[
                min(boundary, run[0]) + 1 : max(boundary, run[0])
            ].all()
            is_multiline = any(
                char_counts[start:end].all()
                for start, end in pairwise(sorted(prose_indices))
            )
            is_body_text = is_multiline or (
                (is_adjacent or has_headline)
                and lines[prose_indices[0]].block.tag == "p"
            )
            dense_chars = char_counts[prose_indices] @ is_dense[prose_indices]
            if not is_body_text or dense_chars < max(
                _MIN_PART_CHARS, char_counts[prose_indices].sum() / 2
            ):
                break
            boundary = run[-1]
        if has_headline:
            break
    return boundary


def _region_key(container: Block) -> Hashable:
    """Return a key grouping similar siblings into one region: sections, same-class or single-line containers."""
    is_part = (
        container.tag == "section"
        or container.classes
        or container.end - container.first == 1
    )
    return (
        (container.parent, container.tag, container.classes)
        if is_part and container.role != "article"
        else container
    )

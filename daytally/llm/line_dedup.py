"""Corpus-wide removal of exact and near-duplicate lines, using a deletion-neighborhood join.

Two lines are within one edit if and only if deleting at most one character from each, at the same position, makes them
equal. Each deletion variant is hashed into a key. The key includes the position, so all lines that share it are within
one edit of each other. Each is compared only with the earliest of them, which avoids enumerating all pairs.

A line has twice as many variants as characters. To reduce the shuffle, two lossless filters first prune the variants
that cannot match: lines one edit apart must share their first or last half, and must be equal outside one short
window. All variants of the remaining windows are emitted.

The same approach applies to word-level edits. For a bound of k edits, k - 1 positions of each line are masked in every
possible way. Two lines are within the bound if and only if two of their masked variants are within one edit.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import (
    has_word,
    let,
    text_or_empty,
    positions,
    unused_column_name,
    with_struct_fields,
)
from daytally.llm.groups import join_group_totals
from daytally.llm.tables import write_staging_table
from daytally.operators.skew import HotKeys


@dataclass(frozen=True)
class _EditUnit:
    """The unit of edit distance (character or word), with operations on sequences of that unit."""

    split: Callable[[Column], Column]
    size: Callable[[Column], Column]
    slice: Callable[[Column, Column, Column], Column]
    single: Callable[[Column], Column]
    # Segment widths are rounded down to a multiple of this, so lines of similar length mostly use the same widths.
    piece_step: int

    def cut(self, units: Column, start: Column, count: Column | None = None) -> Column:
        count = self.size(units) if count is None else F.greatest(count, F.lit(0))
        return self.slice(units, F.greatest(start, F.lit(0)) + 1, count)

    def left(self, units: Column, count: Column) -> Column:
        return self.slice(units, F.lit(1), count)

    def right(self, units: Column, count: Column) -> Column:
        return self.cut(units, self.size(units) - count, count)


_CHAR = _EditUnit(lambda line: line, F.length, F.substr, lambda char: char, 8)
_WORD = _EditUnit(
    lambda line: F.regexp_extract_all(line, F.lit(r"\S+"), 0),
    F.size,
    F.slice,
    F.array,
    2,
)


@dataclass(frozen=True)
class _EditBound:
    """An edit distance threshold: lines of at least `min_size` units match if their distance is at most `edits`."""

    unit: _EditUnit
    edits: int
    min_size: int


def dedup_lines(
    documents: DataFrame,
    min_fuzzy_chars: int = 16,
    doc_id: str = "doc_id",
    text: str = "text",
    max_char_edits: int = 1,
    max_word_edits: int = 0,
    min_fuzzy_words: int = 8,
) -> DataFrame:
    """Remove from `text` every line that is within either edit bound of an earlier line anywhere in the corpus.

    Lines are split on "\\n" and ordered by `doc_id`, then by position in the document. An edit inserts, deletes or
    replaces one code point or one word (a run of anything but ASCII whitespace). Because an edit can change the meaning
    of a short line, `max_char_edits` applies only to lines of at least `min_fuzzy_chars`, and `max_word_edits` to
    lines of at least `min_fuzzy_words`. Set a bound to 0 to disable it; exact duplicates always match. Each edit beyond
    the first multiplies the work on similar lines by up to twice their length. An earlier line counts as a match even
    if it is itself removed. Blank lines are always kept.

    Every row is returned, with `n_lines` (original count), `n_exact_lines` and `n_near_lines` (removed counts) added.
    Input columns with these names are overwritten, and the others pass through. Null text stays null and, like empty
    text, has no lines. A document may end up empty. Lines are never truncated. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash, and null ids
    sort last. Empty input returns an empty DataFrame.
    """
    if min(max_char_edits, max_word_edits) < 0:
        raise ValueError("an edit bound must not be negative")
    bounds = [
        _EditBound(_CHAR, max_char_edits, min_fuzzy_chars),
        _EditBound(_WORD, max_word_edits, min_fuzzy_words),
    ]
    full_text = text_or_empty(text)
    document_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(full_text).alias("hash"),
    )
    texts = documents.select(document_key.alias("document"), full_text.alias("text"))

    first_lines = write_staging_table(_first_occurrences(texts, bounds), "first-lines")
    candidates = write_staging_table(
        _find_candidate_lines(first_lines, texts), "suspect-lines"
    )
    matches = [
        _find_near_duplicates(candidates.where(F.col("bound") == i), bound)
        for i, bound in enumerate(bounds)
        if bound.edits
    ]
    near_duplicates = reduce(
        DataFrame.union, matches, first_lines.select("place").limit(0)
    )
    results = _collect_line_numbers(first_lines, "firsts").join(
        _collect_line_numbers(near_duplicates, "near"), "document", "left"
    )

    temp_name = unused_column_name(documents)
    result_col = F.col(temp_name)
    joined = documents.join(
        results.select(F.struct("*").alias(temp_name)),
        document_key == result_col["document"],
        "left",
    )
    first_indices, near_dup_indices = (
        F.coalesce(result_col[name], F.array()) for name in ("firsts", "near")
    )
    return with_struct_fields(
        joined, _rebuild_text(text, first_indices, near_dup_indices)
    ).drop(temp_name)


def _first_occurrences(texts: DataFrame, bounds: list[_EditBound]) -> DataFrame:
    """Return the earliest `place` and the segment hashes (`pieces`) of each distinct line, without shuffling text."""
    line = F.col("line")
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).where(has_word(line))
    segment_hashes = F.concat(
        *(_pieces(line, bound, index) for index, bound in enumerate(bounds))
    )
    # Identify each line by two differently seeded hashes, since 64 bits would collide across billions of lines.
    hashed = lines.select(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.lit(1), line).alias("low"),
        F.struct(_line_position(), segment_hashes.alias("pieces")).alias("occurrence"),
    )
    return (
        hashed.groupBy("high", "low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _pieces(line: Column, bound: _EditBound, bound_index: int) -> Column:
    """Return segment hashes such that any two lines within the bound share one. The lowest bit stores `bound_index`.

    k edits leave at least one of k + 1 segments intact: segment i, shifted by at most i units, or the last segment.
    """
    unit, edits = bound.unit, bound.edits

    def hash_segments(units: Column) -> Column:
        def hashes_for_size(size: Column) -> Column:
            def hashes_for_width(width: Column) -> Column:
                starts = [
                    (i, i * width + shift)
                    for i in range(edits)
                    for shift in range(-i, i + 1)
                ]
                starts.append((edits, size - width))
                hashes = (
                    F.xxhash64(F.lit(i), unit.cut(units, start, width))
                    for i, start in starts
                )
                return F.array(
                    *(
                        F.shiftleft(segment_hash, 1) + bound_index
                        for segment_hash in hashes
                    )
                )

            steps = (
                F.floor((size + insertions) / ((edits + 1) * unit.piece_step))
                for insertions in range(edits + 1)
            )
            widths = F.array_distinct(
                F.array(*(count.cast("int") * unit.piece_step for count in steps))
            )
            return F.when(
                size >= bound.min_size, F.flatten(F.transform(widths, hashes_for_width))
            ).otherwise(empty_array)

        return let(unit.size(units), hashes_for_size)

    empty_array = F.array().cast("array<bigint>")
    return let(unit.split(line), hash_segments) if edits else empty_array


def _find_candidate_lines(first_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `place` and `line` of each line that shares a segment hash with another, once per matching `bound`."""
    segments = first_lines.select("place", F.explode("pieces").alias("key"))
    shared_segments = join_group_totals(segments, "key", "place", min_rows=2).select(
        "place.*", F.pmod("key", 2).alias("bound")
    )
    candidates = shared_segments.groupBy("document").agg(
        F.collect_set(F.struct("number", "bound")).alias("wanted")
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField("line", lines[candidate["number"]]),
        )

    lines = texts.join(candidates, "document").select(
        "document", F.inline(let(F.split("text", "\n"), attach_line_text))
    )
    return lines.select(_line_position(), "bound", "line").distinct()


def _find_near_duplicates(lines: DataFrame, bound: _EditBound) -> DataFrame:
    """Return the `place` of each of the distinct `lines` that is within the edit bound of an earlier line."""
    unit = bound.unit
    lines = _generate_masked_variants(
        lines.select("place", unit.split(F.col("line")).alias("line")),
        unit,
        bound.edits - 1,
    )
    position, earliest = (
        F.col(name).dropFields("form") for name in ("place", "earliest")
    )
    windows = join_group_totals(
        write_staging_table(_windows(lines, unit), "line-windows"),
        "outside",
        "place",
        min_rows=2,
    )
    variants = write_staging_table(
        _generate_deletion_keys(windows, unit), "line-variants"
    )
    matches = join_group_totals(
        variants, "variant", "place", F.min("place").alias("earliest"), min_rows=2
    )
    pairs = matches.where(earliest < position).select("place", "earliest").distinct()
    pairs = write_staging_table(pairs.join(lines, "place"), "line-pairs")
    earlier_lines = lines.select(
        F.col("place").alias("earliest"), F.col("line").alias("earlier_line")
    )
    joined = HotKeys.find(pairs, ["earliest"]).join(pairs, earlier_lines)
    return joined.where(
        within_one_edit(F.col("line"), F.col("earlier_line"), unit)
    ).select(position.alias("place"))


def _generate_masked_variants(
    lines: DataFrame, unit: _EditUnit, num_masks: int
) -> DataFrame:
    """Generate all variants with `num_masks` masks inserted or substituted. The mask is a newline, which no line has."""
    line, offset = F.col("line"), F.col("at")
    masked_line = F.concat(
        unit.left(line, offset),
        unit.single(F.lit("\n")),
        unit.cut(line, offset + F.col("covered")),
    )
    for _ in range(num_masks):
        mask_positions = lines.withColumn(
            "at", F.explode(positions(unit.size(line) + 1))
        )
        mask_positions = mask_positions.withColumn("covered", F.explode(F.lit([0, 1])))
        variants = mask_positions.select(
            F.col("place").withField("form", F.xxhash64(masked_line)).alias("place"),
            masked_line.alias("line"),
        )
        lines = write_staging_table(variants.distinct(), "masked-lines")
    return lines


def within_one_edit(a: Column, b: Column, unit: _EditUnit = _CHAR) -> Column:
    """Check whether the edit distance is at most 1 by comparing the suffixes after the first mismatch.

    The mismatch is found by binary search. Spark's `levenshtein` takes quadratic time even when given a threshold.
    """

    def extend_prefix(length: Column, step: Column) -> Column:
        prefixes_match = (length + step <= min_length) & (
            unit.left(a, length + step) == unit.left(b, length + step)
        )
        return F.when(prefixes_match, length + step).otherwise(length)

    min_length, max_length = (
        func(unit.size(a), unit.size(b)) for func in (F.least, F.greatest)
    )
    powers = F.sequence(F.length(F.bin(min_length)) - 1, F.lit(0))
    prefix_length = F.aggregate(
        F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int")),
        F.lit(0),
        extend_prefix,
    )
    suffixes_match = let(
        max_length - prefix_length - 1,
        lambda length: unit.right(a, length) == unit.right(b, length),
    )
    return (max_length - min_length <= 1) & suffixes_match


def _windows(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """Split each line into windows of about sqrt(length) units and hash the content `outside` each window.

    Matching lines need the same window boundaries, so boundaries are based on a frame as long as the longer line. Each
    line is therefore split twice: at its own length, and at length + 1, where each window is one unit short of `width`.
    """
    line, size, frame, start, step, width = map(
        F.col, ("line", "size", "frame", "start", "step", "width")
    )
    windows = (
        lines.withColumn("size", unit.size(line))
        .withColumn("frame", F.explode(F.array(size, size + 1)))
        .withColumn("step", F.ceil(F.sqrt(frame)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), frame - 1, step)))
        .withColumn("width", F.least(step, frame - start))
    )
    window_length = width - (frame - size)
    outside_hash = F.xxhash64(
        frame,
        start,
        unit.left(line, start),
        unit.cut(line, start + window_length, size),
    )
    return windows.select(
        "place",
        outside_hash.alias("outside"),
        width,
        unit.cut(line, start, window_length).alias("window"),
    )


def _generate_deletion_keys(windows: DataFrame, unit: _EditUnit) -> DataFrame:
    """Generate a key for each position in each window, identifying the line with that unit deleted.

    For a line shorter than its frame, nothing is deleted and every key represents the unchanged line.
    """
    window = F.col("window")
    width = F.col("width")
    offset = F.col("at")
    num_deleted = unit.size(window) - width + 1
    variant = F.xxhash64(
        "outside",
        offset,
        F.concat(
            unit.left(window, offset), unit.cut(window, offset + num_deleted, width)
        ),
    )
    return windows.withColumn("at", F.explode(positions(width))).select(
        "place", variant.alias("variant")
    )


def _rebuild_text(text: str, first_indices: Column, near_dup_indices: Column) -> Column:
    def rebuild_from_lines(lines: Column) -> Column:
        def build_result(deduped_indices: Column) -> Column:
            retained_lines = F.transform(
                F.sort_array(F.array_except(deduped_indices, near_dup_indices)),
                lambda index: lines[index],
            )
            return F.struct(
                F.when(F.isnotnull(text), F.array_join(retained_lines, "\n")).alias(
                    text
                ),
                F.size(lines).alias("n_lines"),
                (F.size(lines) - F.size(deduped_indices)).alias("n_exact_lines"),
                F.size(near_dup_indices).alias("n_near_lines"),
            )

        blank_indices = F.filter(
            positions(F.size(lines)), lambda index: ~has_word(lines[index])
        )
        return let(F.concat(first_indices, blank_indices), build_result)

    return let(
        F.when(text_or_empty(text) != "", F.split(text_or_empty(text), "\n")).otherwise(
            F.array()
        ),
        rebuild_from_lines,
    )


def _line_position() -> Column:
    return F.struct("document", "number").alias("place")


def _collect_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's line numbers into an array, whose size is bounded by the document's line count."""
    return (
        lines.select("place.*")
        .groupBy("document")
        .agg(F.collect_set("number").alias(output_col))
    )

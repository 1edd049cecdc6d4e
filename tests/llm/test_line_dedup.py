import os
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from daytally.llm.line_dedup import dedup_lines, within_one_edit
from daytally.llm.queries import deduplicated_lines
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import (
    collect_by_id,
    get_executed_plan,
    random_sentence,
    create_texts_df,
    with_clashing_columns,
)


def is_within_one_edit(left: str, right: str) -> bool:
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        left[prefix_len + i :] == right[prefix_len + j :]
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(texts: list[str], min_fuzzy_chars: int) -> list[str]:
    seen, deduped_texts = [], []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            candidates = [
                earlier
                for earlier in seen
                if min(len(line), len(earlier)) >= min_fuzzy_chars
            ]
            if not line.strip(" "):
                output_lines.append(line)
                continue
            if line not in seen and not any(
                is_within_one_edit(line, earlier) for earlier in candidates
            ):
                output_lines.append(line)
            seen.append(line)
        deduped_texts.append("\n".join(output_lines))
    return deduped_texts


def edited(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [
                0,
                len(line) // 2,
                max(0, len(line) - 1),
                len(line),
                rng.randint(0, len(line)),
            ]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_dedup_matches_brute_force(spark, tight_limits):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices("ab é", k=length))
        for length in [*range(70), 143, 144, 145, 255, 256]
    ]
    lines = [
        edited(rng, line, rng.randint(0, 2)) for line in originals for _ in range(6)
    ]
    # Add skew: one line with many exact duplicates, and one with many single-edit variants.
    lines += ["the same line in every document"] * 150
    lines += [f"a counter that reads {chr(300 + n)} now" for n in range(150)]
    lines += ["two letters are swapped here", "two letters are swappde here"]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    results = collect_by_id(
        dedup_lines(create_texts_df(spark, enumerate(texts)), min_fuzzy_chars=3)
    )

    assert [results[doc_id].text for doc_id in range(len(texts))] == brute_force_dedup(
        texts, 3
    )


def distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


@pytest.mark.parametrize(("chars", "words"), [(0, 0), (1, 1), (3, 0), (0, 2)])
def test_custom_edit_distance_limits_match_brute_force(spark, chars, words):
    def is_within_distance(left, right, max_edits: int, min_length: int) -> bool:
        return (
            max_edits > 0
            and min(len(left), len(right)) >= min_length
            and distance(left, right) <= max_edits
        )

    def is_duplicate(left: str, right: str) -> bool:
        return (
            left == right
            or is_within_distance(left, right, chars, 16)
            or is_within_distance(left.split(), right.split(), words, 8)
        )

    rng, lines = random.Random(3), []
    tokens, separator = (
        (["a", "bé", "😀cd", "efgh", "ij"], " ") if words else ("abé😀", "")
    )
    for length in [7, 8, 11, 12, 15, 16, 31, 32] * 8:
        line = random.Random(length).choices(tokens, k=length)
        for _ in range(rng.randint(0, max(chars, words) + 2)):
            pos = rng.choice([0, len(line) - 1, rng.randint(0, len(line))])
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                tokens, k=rng.randint(0, 1)
            )
        lines.append(separator.join(line))
    deduped_df = dedup_lines(
        create_texts_df(spark, enumerate(lines)),
        max_char_edits=chars,
        max_word_edits=words,
    )
    expected = [
        "" if any(is_duplicate(line, earlier) for earlier in lines[:i]) else line
        for i, line in enumerate(lines)
    ]

    assert [row.text for row in sorted(deduped_df.collect())] == expected


def test_query_removes_lines_within_one_word_or_character_edit(spark, tmp_path):
    line = "the ferry leaves the old harbor at noon on every working day"
    replacements = [
        ("noon", "midnight"),
        ("old ", ""),
        ("old harbor", "oldharbor"),
        ("at noon", "before dawn"),
    ]
    lines = [line, *(line.replace(*replacement) for replacement in replacements)]
    create_texts_df(spark, enumerate(lines)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = sorted(deduplicated_lines(spark, str(tmp_path)).collect())

    assert [row.text for row in results] == [line, "", "", "", lines[4]]


def test_within_one_edit_matches_levenshtein_on_all_short_pairs(spark):
    texts = [
        "".join(chars) for length in range(6) for chars in product("a😀", repeat=length)
    ]
    pairs_df = create_literal_df(
        spark, product(texts, texts), "one string, other string"
    )

    assert pairs_df.where(
        within_one_edit(F.col("one"), F.col("other"))
        != (F.levenshtein("one", "other") <= 1)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    long_line = random_sentence(random.Random(2), 40_000)
    rows = [
        (1, f"{long_line}\n\nYes.\n\nYes."),
        (2, f"{long_line[:99_999]}{long_line[100_000:]}\nYet."),
        (3, None),
        (4, ""),
        (5, "a row that comes twice\nYes."),
        (5, "a row that comes twice\nYes."),
        (6, "a row that comes twice!"),
        (None, "Yet.\nno id"),
    ]
    deduped_df = dedup_lines(with_clashing_columns(create_texts_df(spark, rows)))
    results = deduped_df.orderBy("doc_id").collect()

    assert [
        (row.doc_id, row.text, row.n_lines, row.n_exact_lines, row.n_near_lines)
        for row in results
    ] == [
        (None, "no id", 2, 1, 0),
        (1, f"{long_line}\n\nYes.\n", 5, 1, 0),
        (2, "Yet.", 2, 0, 1),
        (3, None, 0, 0, 0),
        (4, "", 0, 0, 0),
        (5, "a row that comes twice", 2, 1, 0),
        (5, "a row that comes twice", 2, 1, 0),
        (6, "", 1, 0, 1),
    ]
    assert {(row.document, row._held0, row["with.dot"]) for row in results} == {
        ("extra",) * 3
    }
    assert not re.search("Python|Arrow|Cartesian", get_executed_plan(deduped_df))


def test_handles_empty_input(spark):
    assert dedup_lines(create_texts_df(spark, [])).collect() == []

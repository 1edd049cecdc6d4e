import random
import re
from collections import Counter

import pytest

from daytally.llm.duckdb_sql import BASE_QUALITY_COUNTS_SQL
from daytally.llm.quality_rules import QualityRules, apply_quality_rules
from daytally.llm.queries import quality_verdicts
from daytally.llm.tables import read_corpus_table
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    get_executed_plan,
    random_text,
    create_texts_df,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a b",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        " ",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "x " * 5,
        "x " * 6,
        random_text(rng, 2000) + "\n" + "one two three four five six\n" * 2,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) * rng.randint(1, 3)
        for _ in range(150)
    ]
    results = collect_by_id(
        apply_quality_rules(create_texts_df(spark, enumerate(texts))).select(
            "doc_id", *BASE_COLUMNS
        )
    )

    assert [results[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )


def test_removes_failing_lines_and_rejects_documents_with_high_lost_share(spark):
    clean_text = random_text(random.Random(2), 6)
    # Synthetic page boilerplate and spam.
    junk_lines = [
        "Home | News | Sport",
        "» Read more",
        "We use cookies.",
        "BUY!! NOW!! $$$",
        "a caption without an end",
    ]
    texts = [
        clean_text,
        "\n".join([*junk_lines[:3], clean_text, "", *junk_lines[3:]]),
        clean_text[:99] + ".\n" + clean_text[99:].replace(" ", " | "),
        None,
    ]
    results = collect_by_id(
        apply_quality_rules(create_texts_df(spark, enumerate(texts)))
    )

    assert [results[doc_id].kept for doc_id in range(4)] == [True, True, False, False]
    assert [results[doc_id].clean_text for doc_id in (0, 1, 3)] == [
        clean_text,
        clean_text + "\n",
        "",
    ]
    assert (
        results[1].n_navigation_lines,
        results[1].n_boilerplate_lines,
        results[1].n_punctuation_lines,
    ) == (2, 1, 2)
    assert (
        results[0].lost_share == 0
        and results[2].lost_share > 0.8
        and not results[2].base_failed
    )


def test_line_rules_apply_to_long_lines(spark):
    clean_text = random_text(random.Random(2), 12).replace("\n", " ")
    # Synthetic cookie notice, placeholder paragraph, keyword list and button.
    junk_lines = [
        "We use cookies to remember your settings and to count the visits to these pages. By going on you agree to our "
        "privacy policy. You can change your mind at any time in the settings of your account or your browser.",
        "Lorem ipsum dolor sit amet. "
        + "Ut enim ad minim veniam, quis nostrud exercitation. " * 8,
        " ".join(f"keyword{i}" for i in range(50)),
        "-" * 100 + " Read more... " + "-" * 100,
    ]
    valid_line = f"{clean_text} The court also read the privacy policy."
    result = apply_quality_rules(
        create_texts_df(spark, [(1, "\n".join([valid_line, *junk_lines]))])
    ).first()

    assert min(map(len, [valid_line, *junk_lines])) > QualityRules().short_line_chars
    assert result.clean_text == valid_line
    assert (
        result.n_navigation_lines,
        result.n_boilerplate_lines,
        result.n_punctuation_lines,
    ) == (1, 2, 1)
    assert result.lost_share == pytest.approx(
        len("".join(junk_lines)) / len("".join([valid_line, *junk_lines]))
    )


@pytest.mark.parametrize(("lost_chars", "kept"), [(20, True), (21, False)])
def test_thresholds_are_inclusive(spark, lost_chars, kept):
    docs_df = create_texts_df(spark, [(1, "a b c d e f g h iii.\n" + "x" * lost_chars)])
    assert (
        apply_quality_rules(docs_df, QualityRules(max_lost_share=0.5)).first().kept
        is kept
    )


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    text = random_text(random.Random(3))
    docs_df = with_clashing_columns(
        create_texts_df(spark, [(1, text), (1, text), (None, text)])
    )
    result_df = apply_quality_rules(docs_df)

    assert [(row.kept, row.line, row["with.dot"]) for row in result_df.collect()] == [
        (True, "extra", "extra")
    ] * 3
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    assert apply_quality_rules(docs_df.limit(0)).collect() == []


def test_quality_verdicts_match_sql_and_labels(spark, small_dir):
    verdicts_df = quality_verdicts(spark, small_dir)
    labelled_rows = (
        verdicts_df.where("NOT base_failed")
        .join(read_corpus_table(spark, small_dir, "labels"), "doc_id")
        .collect()
    )

    assert_matches_sql(
        verdicts_df.select("doc_id", *BASE_COLUMNS), small_dir, BASE_QUALITY_COUNTS_SQL
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) >= 0.98 * len(
        labelled_rows
    )

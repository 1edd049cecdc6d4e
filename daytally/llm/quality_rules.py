"""Rule-based quality filtering: remove failing lines, then reject documents that lose too much of their text.

All rules are row-level column expressions, so they need no shuffle and no Python UDFs.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.columns import (
    has_word,
    let,
    text_or_empty,
    positions,
    with_struct_fields,
)

WINDOW_WORDS = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISY_PUNCTUATION_PATTERN = r"[#*$%&|<>!?]"
MENU_SEPARATOR = r" [|>»›·•] "
SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(\s|$)|[。！？।؟]"""

# A line containing only one of these phrases is a button or menu entry.
NAVIGATION_PHRASES = (
    "back to top",
    "contact us",
    "home",
    "load more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Sentences containing one of these phrases are site notices or placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)
# Placeholder text is only recognizable by its first sentence, regardless of its length.
PLACEHOLDER_PREFIX = "lorem ipsum dolor"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Lengths are in code points."""

    # Lines up to this length fail on a single boilerplate phrase. Longer lines use `max_boilerplate_share`.
    short_line_chars: int = 200
    # A line is a menu if its separator-delimited entries average at most this length.
    menu_entry_chars: int = 25
    # A line fails if at least three of its characters, and more than this fraction, are symbols, "!" or "?".
    max_mark_share: float = 0.1
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20
    # A line fails if sentences with a boilerplate phrase make up more than this fraction of it.
    max_boilerplate_share: float = 0.3


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Clean each document line by line and flag whether to keep it.

    Words are split on ASCII whitespace and lines on "\\n". Adds these columns:

    * `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier one) and `n_repeat_words` (words covered by repeated 5-grams), all computed before cleaning;
    * `base_failed`: the text has too few words or too many repeated words;
    * `clean_text`: the text with failing lines removed. Blank lines are preserved;
    * `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`: removed line counts, by first failed rule;
    * `lost_share`: the fraction of characters removed, excluding newlines;
    * `kept`: `base_failed` is false and `lost_share` is at most `max_lost_share`.

    Rows are evaluated independently, so duplicates get identical results and nulls in other columns have no effect.
    Null text is treated as empty: it has no words and is rejected. Values exactly at a threshold pass. Text is never
    truncated. Existing columns with these names are replaced. Empty input returns an empty DataFrame.
    """

    def add_filter_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        is_kept = ~base_failed & (metrics["lost_share"] <= rules.max_lost_share)
        return metrics.withField("base_failed", base_failed).withField("kept", is_kept)

    def compute_metrics(parsed: Column) -> Column:
        return F.struct(
            *_text_counts(full_text, parsed["words"], parsed["lines"]["text"]),
            *_cleaning_columns(parsed["lines"]),
        )

    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("failed")
        )

    full_text = text_or_empty(text)
    words = F.regexp_extract_all(full_text, F.lit(r"\S+"), 0)
    parsed = F.struct(
        words.alias("words"),
        F.transform(F.split(full_text, "\n"), evaluate_line).alias("lines"),
    )
    return with_struct_fields(
        documents, let(let(parsed, compute_metrics), add_filter_flags)
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule the line fails ("navigation", "boilerplate" or "punctuation"), or null if it passes."""

    def is_boilerplate(lowered: Column, n_chars: Column) -> Column:
        def has_phrase(text: Column) -> Column:
            return reduce(or_, map(text.contains, BOILERPLATE_PHRASES))

        def exceeds_max_share(sentences: Column) -> Column:
            boilerplate_sentences = F.filter(sentences, has_phrase)
            return _total_length(
                boilerplate_sentences
            ) > rules.max_boilerplate_share * _total_length(sentences)

        is_short = n_chars <= rules.short_line_chars
        is_placeholder = lowered.contains(PLACEHOLDER_PREFIX)
        return has_phrase(lowered) & (
            is_short
            | is_placeholder
            | let(F.split(lowered, SENTENCE_END), exceeds_max_share)
        )

    def evaluate_rules(lowered: Column, n_chars: Column) -> Column:
        is_menu = let(
            _count_matches(line, MENU_SEPARATOR),
            lambda n: (n > 0) & (n_chars <= (n + 1) * rules.menu_entry_chars),
        )
        is_noisy = let(
            _count_matches(line, NOISY_PUNCTUATION_PATTERN),
            lambda n: (n >= 3) & (n > n_chars * rules.max_mark_share),
        )
        is_button = lowered.rlike(
            rf"^\P{{L}}*{_alternation_pattern(NAVIGATION_PHRASES)}\P{{L}}*$"
        )
        return (
            F.when(~has_word(line), None)
            .when(is_button | is_menu, "navigation")
            .when(is_boilerplate(lowered, n_chars), "boilerplate")
            .when(is_noisy | ~line.rlike(SENTENCE_END), "punctuation")
        )

    return let(
        F.lower(line),
        lambda lowered: let(
            F.length(line), lambda n_chars: evaluate_rules(lowered, n_chars)
        ),
    )


def _cleaning_columns(lines: Column) -> list[Column]:
    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    passed = F.filter(lines, lambda line: line["failed"].isNull())["text"]
    removed = F.filter(lines, lambda line: line["failed"].isNotNull())["text"]
    lost_share = F.when(
        F.size(removed) > 0, _total_length(removed) / _total_length(lines["text"])
    ).otherwise(0.0)
    return [
        F.array_join(passed, "\n").alias("clean_text"),
        *map(count_failures, ("navigation", "boilerplate", "punctuation")),
        lost_share.alias("lost_share"),
    ]


def _text_counts(text: Column, words: Column, lines: Column) -> list[Column]:
    counts = {
        "n_words": F.size(words),
        "word_chars": _total_length(words),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": let(F.filter(lines, has_word), _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have none, so a cheap check for duplicate hashes runs first. If it finds any, the n-grams themselves are
    sorted to make duplicates adjacent.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    ngram_starts = positions(F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(ngram_starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = let(
        let(
            F.sort_array(F.transform(ngram_starts, to_ngram_struct)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
    return F.when(let(hashes, _count_duplicates) > 0, exact_count).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _total_length(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})"

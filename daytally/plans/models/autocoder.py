"""Predict activity codes from respondents' free-text descriptions.

The model is a decision list (Yarowsky, 1994). Each unigram, bigram and full text seen in training yields a rule: its
most frequent code and a reliability score for that code. An episode is assigned the code of the most reliable matching
rule. There is one rule per feature, so inference is a simple lookup regardless of the number of codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import is_activity_code
from daytally.notices import notify
from daytally.operators.skew import lookup_join
from daytally.plans.models.holdout import TEST, TRAIN, split_label
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

# Smoothing pseudocounts per feature kind, which prevent overconfidence in rules seen only once or twice. A rare word
# is usually informative, while a rare phrase is usually noise. Every text has the fallback feature "any".
SMOOTHING_BY_KIND = {"word": 1.0, "pair": 6.0, "text": 6.0, "any": 0.0}
# A full-text rule overrides the unigram and bigram rules if the text has at least WELL_KNOWN_TEXT examples, or if its
# most frequent code outnumbers all others combined by at least CLEAR_LEAD examples.
WELL_KNOWN_TEXT, CLEAR_LEAD = 200, 2
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_text_features(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `text` into one row per distinct feature, with `keep_cols`, `kind` and the feature hash `clue`."""
    words = F.col("words")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    features_by_kind = {
        "word": F.array_distinct(words),
        "pair": F.array_distinct(F.array_compact(bigrams)),
        "text": F.array("text"),
        "any": F.array(F.lit("")),
    }
    feature_groups = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), features.alias("clues"))
            for kind, features in features_by_kind.items()
        ]
    )
    return (
        texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select(*keep_cols, F.inline(feature_groups))
        .select(*keep_cols, "kind", F.explode("clues").alias("clue"))
        .withColumn("clue", F.xxhash64("kind", "clue"))
    )


def _argmax_code(score: Column, code_col: str) -> Column:
    """Return the `code_col` value with the highest score, breaking ties by the lowest code."""
    return F.min(F.struct(-score, code_col))[code_col]


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn a `code` and `reliability` for each feature (`clue`) from examples with `text` and `activity_code`."""
    text_counts = examples.groupBy("text", "activity_code").count()
    features = _extract_text_features(text_counts, "activity_code", "count")
    feature_counts = features.groupBy("kind", "clue", "activity_code").agg(
        F.sum("count").alias("n")
    )
    smoothing = F.create_map(
        *[F.lit(entry) for pair in SMOOTHING_BY_KIND.items() for entry in pair]
    )[F.col("kind")]
    margin = 2 * F.max("n") - F.sum("n")
    is_text_override = (F.col("kind") == "text") & (
        (F.sum("n") >= WELL_KNOWN_TEXT) | (margin >= CLEAR_LEAD)
    )
    reliability = F.when(is_text_override, 2.0).otherwise(
        F.max("n") / (F.sum("n") + smoothing)
    )
    top_code = _argmax_code(F.col("n"), "activity_code")
    rules = feature_counts.groupBy("kind", "clue").agg(
        top_code.alias("code"), reliability.alias("reliability")
    )
    return rules.drop("kind")


def predict_codes(episodes: DataFrame) -> DataFrame:
    """Return `split`, `activity_code` and `predicted_code` for each test or uncoded episode with non-blank text."""
    text_episodes = episodes.where(F.trim("verbatim") != "").select(
        "episode_id",
        "activity_code",
        split_label(is_activity_code(F.col("activity_code")), "uncoded"),
        F.lower(F.trim("verbatim")).alias("text"),
    )
    text_episodes = materialize(text_episodes.distinct())
    rules = learn_rules(text_episodes.where(F.col("split") == TRAIN))
    keys = ("episode_id", "split", "activity_code")
    features = _extract_text_features(
        text_episodes.where(F.col("split") != TRAIN), *keys
    )
    candidates = lookup_join(features, rules, ["clue"], "left").fillna(
        0.0, ["reliability"]
    )
    return candidates.groupBy(*keys).agg(
        _argmax_code(F.col("reliability"), "code").alias("predicted_code")
    )


def measure_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test episode count and test accuracy from the output of `predict_codes`."""
    is_correct = (
        F.col("predicted_code").eqNullSafe(F.col("activity_code")).cast("double")
    )
    test_df = predictions.where(F.col("split") == TEST)
    return test_df.agg(
        F.count("*").alias("test_episodes"), F.avg(is_correct).alias("accuracy")
    )


def activity_autocoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict activity codes for episodes without a valid code and for the test episodes."""
    predictions = materialize(predict_codes(read_table(spark, data_dir, "episodes")))
    notify(
        "autocoder on %d test episodes: accuracy %s",
        *measure_accuracy(predictions).first()
    )
    return predictions.drop("activity_code")


def autocoder_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the autocoder's accuracy on the test episodes."""
    return measure_accuracy(predict_codes(read_table(spark, data_dir, "episodes")))

"""Train the license scan's paragraph classifier: a sparse logistic regression on word unigrams and bigrams."""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.wide import array_sum, constant_array
from daytally.llm.columns import let, text_or_empty
from daytally.llm.license_notices import HARD_NEGATIVES, UNKNOWN, build_notices
from daytally.sources.tables import create_literal_df

# N-grams consisting only of these words carry no signal about the license.
STOP_WORDS = frozenset(
    "a an and are at be by can for from has in is it may no of on or that the this to was we who with you".split()
)
EXAMPLES_PER_FAMILY = 120
# Hold out every nth example from training for calibration.
_CALIBRATION_STEP = 5


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters. Class 0 is unknown. `weights` has a row of class weights per n-gram in `vocabulary`.

    `templates` lists the n-gram indices of each class's notices. `slope` and `offset` calibrate the raw log odds of the
    unknown class using Platt scaling (Platt, 1999).
    """

    families: list[str]
    vocabulary: list[str]
    templates: list[list[list[int]]]
    weights: list[list[float]]
    intercepts: list[float]
    slope: float = 1.0
    offset: float = 0.0


def tokenize_words(paragraph: Column) -> Column:
    """Tokenize into lowercase words. Numbers are dropped, since years and versions don't affect the license family."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"\p{L}[\p{L}\d]*"), 0)


def ngrams_of(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words, F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
    )


def unknown_log_odds(logits: Column) -> Column:
    """Return the uncalibrated log odds of class 0 (unknown) against all known families combined."""
    known = F.slice(logits, 2, F.size(logits))
    return let(
        F.array_max(known),
        lambda max_logit: logits[0]
        - max_logit
        - F.log(softmax_denominator(known, max_logit)),
    )


def softmax_denominator(logits: Column, max_logit: Column) -> Column:
    return array_sum(F.transform(logits, lambda logit: F.exp(logit - max_logit)))


def train_license_model(
    documents: DataFrame,
    max_paragraphs: int = 1000,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> LicenseModel:
    """Fit the classifier on the known notices, with up to `max_paragraphs` random corpus paragraphs as negatives.

    Notices are augmented to mimic real data: words are dropped, a copyright line is prepended, and half are mixed with
    a sampled paragraph. The unknown class covers unlisted licenses, hard negatives, and sampled paragraphs that
    resemble no notice. Null and empty texts add nothing; with no documents, only the built-in examples are used.
    """
    spark = documents.sparkSession
    rng = random.Random(seed)
    base_texts = build_notices() + [(UNKNOWN, negative) for negative in HARD_NEGATIVES]
    families = [UNKNOWN, *sorted({family for family, _ in base_texts} - {UNKNOWN})]
    augmented_texts = []
    for family in families:
        notices = [
            notice for notice_family, notice in base_texts if notice_family == family
        ]
        count = EXAMPLES_PER_FAMILY * (4 if family == UNKNOWN else 1)
        augmented_texts += [
            (family, _augment_notice(notice, family, rng))
            for notice in islice(cycle(notices), count)
        ]
    labels = [families.index(family) for family, _ in base_texts + augmented_texts]
    ngram_sets = _extract_ngram_sets(
        spark, [notice for _, notice in base_texts + augmented_texts]
    )
    originals, variants = (
        list(zip(labels, ngram_sets))[: len(base_texts)],
        list(zip(labels, ngram_sets))[len(base_texts) :],
    )

    vocabulary = sorted(set().union(*(ngrams for _, ngrams in originals)))
    negatives = [
        sample
        for sample in _sample_paragraph_ngrams(
            documents, doc_id, text, vocabulary, max_paragraphs, seed
        )
        if not any(
            label and 2 * len(sample & ngrams) > len(ngrams)
            for label, ngrams in originals
        )
    ]
    variants = [
        (label, ngrams | rng.choice([set(), rng.choice(negatives or [set()])]))
        for label, ngrams in variants
    ]
    examples = variants + [(0, sample) for sample in negatives]
    rng.shuffle(examples)
    holdout = examples[::_CALIBRATION_STEP]
    del examples[::_CALIBRATION_STEP]

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="ngrams", outputCol="features", binary=True
    )

    def vectorize(rows: Iterable[tuple[int, set[str]]]) -> DataFrame:
        records = [(label, sorted(ngrams)) for label, ngrams in rows]
        return vectorizer.transform(
            create_literal_df(spark, records, "label int, ngrams array<string>")
        )

    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    classifier = estimator.fit(vectorize(originals + examples))
    ngram_ids = {ngram: i for i, ngram in enumerate(vocabulary)}
    templates = [
        [
            sorted(map(ngram_ids.get, ngrams))
            for label, ngrams in originals
            if label == i
        ]
        for i in range(len(families))
    ]
    weights = classifier.coefficientMatrix.toArray().T.round(3).tolist()
    model = LicenseModel(
        families,
        vocabulary,
        templates,
        weights,
        classifier.interceptVector.toArray().tolist(),
    )

    log_odds = let(vector_to_array(F.col("rawPrediction")), unknown_log_odds)
    is_unknown = (F.col("label") == 0).cast("int").alias("label")
    calibration_df = classifier.transform(vectorize(holdout)).select(
        array_to_vector(F.array(log_odds)).alias("features"), is_unknown
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=10).fit(calibration_df)
    return replace(
        model, slope=float(calibrator.coefficients[0]), offset=calibrator.intercept
    )


def _augment_notice(notice: str, family: str, rng: random.Random) -> str:
    words = notice.split()
    if len(words) > 4:
        words = [word for word in words if not word.islower() or rng.random() > 0.25]
    prefixes = ["", "", "Copyright the authors."] + [
        "Copyright the authors. All rights reserved."
    ] * (family != UNKNOWN)
    return " ".join([rng.choice(prefixes), *words])


def _extract_ngram_sets(spark: SparkSession, texts: Sequence[str]) -> list[set[str]]:
    texts_df = create_literal_df(spark, enumerate(texts), "number int, text string")
    rows = sorted(
        texts_df.select(
            "number", let(tokenize_words(F.col("text")), ngrams_of)
        ).collect()
    )
    return [
        {ngram for ngram in ngrams if not STOP_WORDS.issuperset(ngram.split())}
        for _, ngrams in rows
    ]


def _sample_paragraph_ngrams(
    documents: DataFrame,
    doc_id: str,
    text: str,
    vocabulary: list[str],
    sample_size: int,
    seed: int,
) -> list[set[str]]:
    """Return the in-vocabulary n-grams of one random paragraph from each of up to `sample_size` random documents."""
    doc_hash = F.xxhash64(F.lit(seed), doc_id)
    sampled_df = documents.where(
        doc_hash % max(1, documents.count() // sample_size) == 0
    )
    paragraph = let(
        F.split(text_or_empty(text), "\n"),
        lambda lines: lines[F.pmod(F.hash(doc_hash), F.size(lines))],
    )
    known_ngrams = F.array_intersect(
        let(tokenize_words(paragraph), ngrams_of), constant_array(vocabulary, "string")
    )
    ngrams_df = sampled_df.select(
        doc_hash.alias("draw"), known_ngrams.alias("ngrams")
    ).orderBy("draw", "ngrams")
    return [set(row.ngrams) for row in ngrams_df.take(sample_size)]

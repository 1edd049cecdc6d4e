"""License detection: a trained classifier predicts each paragraph's license family, and template matching confirms it.

The model has a fixed size and is embedded in the column expressions, so each document is scanned within its own
row, with no shuffle and no Python execution in tasks.
"""

import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.wide import array_sum, constant_array
from daytally.llm.columns import let, text_or_empty, with_struct_fields
from daytally.llm.license_model import (
    STOP_WORDS,
    LicenseModel,
    ngrams_of,
    softmax_denominator,
    unknown_log_odds,
    tokenize_words,
)
from daytally.llm.license_notices import UNKNOWN

# A newline ends a paragraph, unless the line is long and stops mid-sentence, as in hard-wrapped license texts.
PARAGRAPH_BREAK = r"\n(?<![^\n]{40}[^.!?\r\n]\r?\n)"
_LOOKUP_BUCKETS = 1024


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    max_unknown: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = PARAGRAPH_BREAK,
    text: str = "text",
) -> DataFrame:
    """Split each text on the `paragraph_break` regex and classify every paragraph. Adds these columns:

    * `findings`: the paragraphs whose calibrated probability of being unknown is below `max_unknown`. Each has a
      zero-based `paragraph` index, the most likely `family` and its `probability`, a `similarity` (the paragraph's
      highest coverage of any template in that family), and `confirmed` (whether similarity reaches `min_similarity`);
    * `licenses`: the confirmed families, sorted by name;
    * `license`: the family with the highest total probability over confirmed findings (ties by name), or "unknown";
    * `confidence`: the highest probability among that family's confirmed findings, or null.

    Null and empty texts have no findings. Texts and paragraphs are never truncated. Rows are scanned independently,
    so duplicate rows get identical results and nulls in other columns have no effect. Input columns with the same
    name as an output column are overwritten. Empty input returns an empty DataFrame.
    """

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_features(features: Column) -> Column:
            finding = let(
                _compute_logits(features, model),
                lambda logits: _build_finding(features, logits, model, max_unknown),
            )
            return F.when(F.size(features) > 0, finding)

        def annotate_finding(finding: Column) -> Column:
            return finding.withField("paragraph", index).withField(
                "confirmed", finding["similarity"] >= min_similarity
            )

        return let(
            let(_extract_features(paragraph, model), classify_features),
            annotate_finding,
        )

    def summarize_findings(findings: Column) -> Column:
        def get_probabilities(family: Column) -> Column:
            return F.filter(confirmed, lambda finding: finding["family"] == family)[
                "probability"
            ]

        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        families = F.sort_array(F.array_distinct(confirmed["family"]))
        top_family = F.array_min(
            F.transform(
                families,
                lambda name: F.struct(
                    -array_sum(get_probabilities(name)), name.alias("name")
                ),
            )
        )
        return F.struct(
            F.coalesce(top_family["name"], F.lit(UNKNOWN)).alias("license"),
            F.array_max(let(top_family["name"], get_probabilities)).alias("confidence"),
            families.alias("licenses"),
            findings.alias("findings"),
        )

    paragraph_findings = F.transform(
        F.split(text_or_empty(text), paragraph_break), classify_paragraph
    )
    return with_struct_fields(
        documents,
        let(
            F.filter(paragraph_findings, lambda finding: finding.isNotNull()),
            summarize_findings,
        ),
    )


def _extract_features(paragraph: Column, model: LicenseModel) -> Column:
    """Return the vocabulary indices of a paragraph's n-grams, or null if it has no non-stop word from the vocabulary.

    Spark map lookups are linear scans, so the vocabulary is hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(_LOOKUP_BUCKETS)]
    for index, ngram in enumerate(model.vocabulary):
        buckets[zlib.crc32(ngram.encode()) % _LOOKUP_BUCKETS][ngram] = index
    lookup_maps = constant_array(buckets, "map<string,int>")
    keywords = sorted(
        {word for ngram in model.vocabulary for word in ngram.split()} - STOP_WORDS
    )

    def lookup_index(ngram: Column) -> Column:
        return F.try_element_at(
            lookup_maps[(F.crc32(ngram) % _LOOKUP_BUCKETS).cast("int")], ngram
        )

    def to_feature_indices(words: Column) -> Column:
        indices = F.array_compact(
            F.array_distinct(F.transform(ngrams_of(words), lookup_index))
        )
        return F.when(F.exists(words, lambda word: word.isin(keywords)), indices)

    return let(tokenize_words(paragraph), to_feature_indices)


def _compute_logits(features: Column, model: LicenseModel) -> Column:
    weights = constant_array(model.weights, "array<double>")

    def add_feature_weights(logits: Column, feature: Column) -> Column:
        return F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        )

    return F.aggregate(
        features, constant_array(model.intercepts, "double"), add_feature_weights
    )


def _build_finding(
    features: Column, logits: Column, model: LicenseModel, max_unknown: float
) -> Column:
    family_logits = F.slice(logits, 2, len(model.families))
    max_logit = F.array_max(family_logits)
    label = F.array_position(family_logits, max_logit).cast("int")
    similarity = _template_similarity(features, label, model).alias("similarity")

    def build_if_known(unknown_probability: Column) -> Column:
        family = constant_array(model.families, "string")[label].alias("family")
        probability = (
            (1 - unknown_probability) / softmax_denominator(family_logits, max_logit)
        ).alias("probability")
        return F.when(
            unknown_probability < max_unknown, F.struct(family, probability, similarity)
        )

    return let(
        1 / (1 + F.exp(-model.slope * unknown_log_odds(logits) - model.offset)),
        build_if_known,
    )


def _template_similarity(
    features: Column, label: Column, model: LicenseModel
) -> Column:
    """Return the best template coverage, weighting n-grams by inverse class frequency to discount boilerplate."""
    class_counts = Counter(
        feature for templates in model.templates for feature in set().union(*templates)
    )
    feature_weights = constant_array(
        [1 / class_counts[feature] for feature in range(len(model.vocabulary))],
        "double",
    )

    def sum_weights(ngrams: Column) -> Column:
        return array_sum(F.transform(ngrams, lambda feature: feature_weights[feature]))

    templates = constant_array(model.templates, "array<array<int>>")[label]
    return F.array_max(
        F.transform(
            templates,
            lambda template: sum_weights(F.array_intersect(template, features))
            / sum_weights(template),
        )
    )

"""Tests for the toxicity and quality classifiers. The insults, misspellings and low-quality texts are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daytally.llm.quality_model import (
    NUM_HASHED_FEATURES,
    FACTOR_RANK,
    Features,
    QualityModel,
    score_quality,
    train_quality,
)
from daytally.llm.queries import quality_scores, toxicity_scores
from daytally.llm.tables import read_corpus_table
from daytally.llm.text_structure import NUM_STATISTICS
from daytally.llm.toxicity import (
    BUCKET_BITS,
    EMBEDDING_DIM,
    SubwordBags,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from daytally.llm.training import Sample, is_held_out, sample_labelled_rows, sigmoid
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import (
    collect_by_id,
    random_text,
    create_texts_df,
    with_clashing_columns,
)

CLASSIFIERS = {
    "toxic": (train_toxicity, score_toxicity),
    "quality": (train_quality, score_quality),
}


@pytest.fixture(scope="module")
def insult_model() -> ToxicityModel:
    rng = random.Random(1)
    labels = np.array([1, 0, 0] * 100)
    texts = [
        random_text(rng, 2)
        + f" {rng.choice(['grumblesnort', 'quaxwazzock'])}" * 2 * label
        for label in labels
    ]
    return ToxicityModel.fit(
        Sample(pa.record_batch({"text": texts}), labels, np.full(300, 1 / 300))
    )


def test_detects_unseen_misspellings(insult_model):
    base_text = random_text(random.Random(2), 2)
    texts = [
        base_text,
        *(
            f"{base_text} {word} {word}"
            for word in ("grumb1esnort", "GRUMBLESNOORT!", "quaxwazock")
        ),
    ]
    clean_score, *misspelled_scores = insult_model.probabilities(
        SubwordBags.of(pa.array(texts))
    )

    assert clean_score < 0.1 and min(misspelled_scores) > 0.5


def test_toxicity_score_is_invariant_to_line_repetition(insult_model):
    short_score, long_score = insult_model.probabilities(
        SubwordBags.of(pa.array(["a grumble\n" * 2, "a grumble\n" * 500]))
    )
    assert short_score == long_score


def test_toxicity_score_matches_softmax_of_mean_embedding(insult_model):
    bags = SubwordBags.of(
        pa.array(["", "?!", "é grumble", random_text(random.Random(3))])
    )
    embeddings = np.zeros((EMBEDDING_DIM, 2**BUCKET_BITS))
    embeddings[:, insult_model.buckets] = insult_model.embeddings.T
    hidden = np.column_stack([bags.mean(dimension) for dimension in embeddings])
    exp_logits = np.exp(hidden @ insult_model.output + insult_model.bias)

    assert insult_model.probabilities(bags) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-3
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(4)
    num_features = NUM_HASHED_FEATURES + NUM_STATISTICS
    weights = rng.normal(0, 0.1, num_features)
    factors = rng.normal(0, 0.1, (FACTOR_RANK, num_features))
    model = QualityModel(
        (),
        np.zeros(NUM_STATISTICS),
        np.ones(NUM_STATISTICS),
        np.array([0.3]),
        weights,
        factors,
    )
    features = Features.of(
        pa.array(["One two two, three!\nFour | five"]), pa.array([[7, -8]])
    )
    active = [
        *zip(features.column, features.value),
        *enumerate(features.statistics[0], start=NUM_HASHED_FEATURES),
    ]
    interactions = sum(
        factors[:, i] @ factors[:, j] * x * y
        for (i, x), (j, y) in itertools.combinations(active, 2)
    )

    expected = sigmoid(
        np.array([0.3 + sum(weights[i] * x for i, x in active) + interactions])
    )
    assert model.probabilities(features) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(toxicity_scores, "toxic", 0.3), (quality_scores, "quality", 0.7)],
)
def test_held_out_accuracy_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, threshold
):
    labels_df, documents_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("labels", "documents")
    )
    flipped_df = labels_df.withColumn(
        label, F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = collect_by_id(query(spark, medium_dir))
    correct = [
        scores[row.doc_id].predicted == row[label]
        for row in labels_df.collect()
        if scores[row.doc_id].held_out
    ]

    assert np.mean(correct) >= 0.93
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in scores.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scores.values()
    )
    assert collect_by_id(query(spark, str(tmp_path))) == scores


def test_toxicity_model_generalizes_from_few_labels_to_unseen_corpus(
    spark, medium_dir, large_dir
):
    documents_df, labels_df = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    unseen_df = read_corpus_table(spark, large_dir, "documents").join(
        documents_df, "text", "anti"
    )
    unseen_df = unseen_df.join(
        read_corpus_table(spark, large_dir, "labels").where(is_held_out()), "doc_id"
    )
    scored_df = score_toxicity(
        unseen_df, train_toxicity(documents_df, labels_df.where(~is_held_out()))
    )
    positive_rates = dict(
        scored_df.groupBy("toxic")
        .agg(F.avg((F.col("score") >= 0.3).cast("int")))
        .collect()
    )

    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.03


def test_sample_respects_limits_and_weights_preserve_class_proportions(spark):
    input_df = create_literal_df(
        spark, [(i, "x" * 10) for i in range(1000)], "id bigint, text string"
    )
    input_df = input_df.union(
        create_literal_df(spark, [(0, "a" * 20_000)], "id bigint, text string")
    )
    labels_df = create_literal_df(
        spark, [(i, int(i < 20)) for i in range(1200)], "id bigint, label int"
    )
    sample = sample_labelled_rows(input_df, labels_df, max_rows=100, max_bytes=10_000)

    assert np.bincount(sample.labels).tolist() == [50, 20]
    assert sample.weights[sample.labels == 1].sum() == pytest.approx(0.02)
    assert (
        len(
            sample_labelled_rows(
                input_df, labels_df, max_rows=100, max_bytes=305
            ).labels
        )
        == 30
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_handles_edge_case_rows(spark, label):
    train, score = CLASSIFIERS[label]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "same text"),
        (4, "same text"),
        (None, "same text"),
    ]
    rows.append((5, "😀 " * 500_000))
    documents_df = with_clashing_columns(create_texts_df(spark, rows))
    labels = [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (5, 0), (99, 1)]
    model = train(
        documents_df,
        with_clashing_columns(
            create_literal_df(spark, labels, f"doc_id bigint, {label} int")
        ),
    )
    scored_df = score(documents_df, model)
    scores = collect_by_id(scored_df)

    assert scored_df.count() == len(rows) and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert scores[1].score == scores[2].score < scores[4].score == scores[None].score
    assert score(documents_df.limit(0), model).collect() == []
    assert (
        0
        < score(spark.sql("SELECT string(x'61ff62') AS text"), model).first().score
        < 1
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_score_is_one_half_without_training_labels(spark, label):
    train, score = CLASSIFIERS[label]
    model = train(
        create_texts_df(spark, []),
        create_literal_df(spark, [], f"doc_id bigint, {label} int"),
    )

    assert score(
        create_texts_df(spark, [(1, "Some text.")]), model
    ).first().score == pytest.approx(0.5, abs=0.05)

"""Document quality scoring with a factorization machine (Rendle, 2010) over hashed words, text statistics and metadata.

Every feature i has a weight and a latent vector v_i, and every pair of features interacts through <v_i, v_j> x_i x_j.
The sum over all pairs is (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2, so scoring is linear in the non-zero features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import Words, iter_byte_slices
from daytally.llm.columns import to_valid_utf8, with_struct_fields
from daytally.llm.text_structure import NUM_STATISTICS, compute_structure_statistics
from daytally.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    Adam,
    Sample,
    sample_labelled_rows,
    sigmoid,
)
from daytally.operators.matrices import flatten_lists, parent_row_indices

WORD_BUCKETS = 2**14
METADATA_BUCKETS = 2**10
NUM_HASHED_FEATURES = WORD_BUCKETS + METADATA_BUCKETS
FACTOR_RANK = 4
NUM_BATCHES = 16
TRAINING_STEPS = 240
LEARNING_RATE = 0.03
# L2 penalties on the weights of the hashed features and the statistics. Latent factors are penalized ten times as much.
HASHED_PENALTY = 1e-3
STATISTICS_PENALTY = 1e-4
FACTOR_PENALTY_RATIO = 10


@dataclass(frozen=True)
class Features:
    """Feature matrix, one row per text: `NUM_HASHED_FEATURES` sparse word and metadata columns, then dense `statistics`."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    statistics: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array) -> "Features":
        """Extract features. Words are weighted by the square root of their relative frequency to normalize for length."""
        words = Words.of(texts)
        lowercase_vocab = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        buckets = (
            np.fromiter(map(xxhash.xxh32_intdigest, lowercase_vocab), np.int64)
            % WORD_BUCKETS
        )
        flat_indices, counts = np.unique(
            words.text * WORD_BUCKETS + buckets[words.entry], return_counts=True
        )
        row, column = np.divmod(flat_indices, WORD_BUCKETS)
        metadata_cols = WORD_BUCKETS + flatten_lists(metadata) % METADATA_BUCKETS
        return cls(
            np.append(row, parent_row_indices(metadata)).astype(np.int32),
            np.append(column, metadata_cols).astype(np.int32),
            np.append(
                np.sqrt(counts / np.bincount(words.text)[row]),
                np.ones(len(metadata_cols)),
            ).astype(np.float32),
            compute_structure_statistics(texts, words),
        )

    def scaled(self, mean: np.ndarray, std: np.ndarray) -> "Features":
        return Features(
            self.row,
            self.column,
            self.value,
            np.clip((self.statistics - mean) / std, -5, 5),
        )

    def squared(self) -> "Features":
        return Features(self.row, self.column, self.value**2, self.statistics**2)

    def times(self, vector: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.row, self.value * vector[self.column], len(self.statistics)
        )
        return sparse_product + (self.statistics * vector[NUM_HASHED_FEATURES:]).sum(
            axis=1
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(
                self.column, self.value * vector[self.row], NUM_HASHED_FEATURES
            ),
            vector @ self.statistics,
        )


@dataclass(frozen=True)
class QualityModel:
    metadata: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, sample: Sample, metadata: Sequence[str] = (), seed: int = 0
    ) -> "QualityModel":
        batches = [
            (Features.of(*batch.inputs.columns), batch.labels, batch.weights)
            for batch in sample.batches(NUM_BATCHES)
        ]
        train_stats = np.vstack(
            [
                np.zeros(NUM_STATISTICS),
                *(features.statistics for features, _, _ in batches),
            ]
        )
        factors = np.random.default_rng(seed).normal(
            0, 0.01, (FACTOR_RANK, NUM_HASHED_FEATURES + NUM_STATISTICS)
        )
        bias = np.array([sample.prior_log_odds()])
        weights = np.zeros(NUM_HASHED_FEATURES + NUM_STATISTICS)
        model = cls(
            tuple(metadata),
            train_stats.mean(axis=0),
            train_stats.std(axis=0) + 0.02,
            bias,
            weights,
            factors,
        )

        penalty = np.repeat(
            [HASHED_PENALTY, STATISTICS_PENALTY], [NUM_HASHED_FEATURES, NUM_STATISTICS]
        )
        optimizers = [
            Adam(params, LEARNING_RATE, damping=1e-3)
            for params in (bias, weights, factors)
        ]
        for raw_features, labels, sample_weights in batches * (
            TRAINING_STEPS // max(1, len(batches))
        ):
            features = raw_features.scaled(model.center, model.spread)
            log_odds, factor_sums = model._forward(features)
            errors = sample_weights * (sigmoid(log_odds) - labels)
            factor_sum_grads = np.array(
                [
                    features.transposed_times(errors * factor_sum)
                    for factor_sum in factor_sums
                ]
            )
            gradients = (
                errors.sum(),
                features.transposed_times(errors) + penalty * weights,
                factor_sum_grads
                + (
                    FACTOR_PENALTY_RATIO * penalty
                    - features.squared().transposed_times(errors)
                )
                * factors,
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        return model

    def probabilities(self, features: Features) -> np.ndarray:
        return sigmoid(self._forward(features.scaled(self.center, self.spread))[0])

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and its sum of v_i x_i, which is reused to compute the gradient."""
        factor_sums = np.array([features.times(factor) for factor in self.factors])
        interactions = (
            (factor_sums**2).sum(axis=0)
            - features.squared().times((self.factors**2).sum(axis=0))
        ) / 2
        return self.bias + features.times(self.weights) + interactions, factor_sums


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a quality model on a random sample of at most `max_rows` labelled documents and `max_bytes` of text.

    Each `metadata` column is categorical, with null as its own category. Null ids and labels are ignored. Duplicate ids
    count once, with their highest label. With no labels, the model scores every text about 0.5.
    """
    inputs = documents.select(
        F.col(doc_id).alias("id"),
        to_valid_utf8(text).alias("text"),
        _tags(metadata).alias("tags"),
    )
    targets = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    return QualityModel.fit(
        sample_labelled_rows(inputs, targets, max_rows, max_bytes), metadata
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the document is high quality.

    The score depends only on the untruncated text and the model's metadata columns. Null text is scored like empty
    text, from its metadata and all-zero statistics. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        scores, offset = np.empty(len(texts)), 0
        for batch in iter_byte_slices(texts):
            rows = slice(offset, offset := offset + len(batch))
            scores[rows] = model.probabilities(
                Features.of(batch, metadata_hashes[rows])
            )
        return pa.array(scores)

    return with_struct_fields(
        documents,
        F.struct(
            predict_quality(to_valid_utf8(text), _tags(model.metadata)).alias("score")
        ),
    )


def _tags(metadata: Sequence[str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    ).cast("array<bigint>")

"""Shared text classifier training utilities: bounded sampling of labelled documents and the Adam optimizer."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.draws import uniform
from daytally.llm.tables import write_staging_table

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 32 * 1024**2


class Sample(NamedTuple):
    """Shuffled model inputs, their labels, and weights that sum to one and restore the original class proportions."""

    inputs: pa.RecordBatch
    labels: np.ndarray
    weights: np.ndarray

    def batches(self, num_batches: int) -> list["Sample"]:
        """Split into at most `num_batches` stratified mini-batches, rescaling weights to match the full sample."""
        sorted_indices = np.argsort(self.labels, kind="stable")
        splits = [
            sorted_indices[offset::num_batches]
            for offset in range(min(num_batches, len(sorted_indices)))
        ]
        return [
            Sample(
                self.inputs.take(split),
                self.labels[split],
                self.weights[split] * len(splits),
            )
            for split in splits
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds of label 1, with add-one smoothing to keep the result finite."""
        positives, negatives = (
            len(self.labels) * self.weights[self.labels == label].sum() + 1
            for label in (1, 0)
        )
        return float(np.log(positives / negatives))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set used for model evaluation."""
    return (F.crc32(F.col(id_column).cast("string")) % 4).eqNullSafe(2)


def sample_labelled_rows(
    inputs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to `max_rows` / 2 random rows per class, with untruncated texts totalling at most `max_bytes`.

    `inputs_df` has `id`, a non-null `text` and any other model inputs; `labels_df` has `id` and `label`. Null ids and
    labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the highest label and the inputs that
    sort first. Texts larger than a quarter of `max_bytes` are skipped.
    """
    labelled_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    labelled_df = write_staging_table(
        labelled_df.join(inputs_df, "id", "semi").withColumn(
            "draw", uniform("training", "id")
        ),
        "labelled",
    )
    class_counts = dict(labelled_df.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Scale the key so that roughly the target number of rows per class is below 1. The filter keeps the sort small.
        sort_key = F.col("draw") * max(1.0, 2 * class_counts.get(label, 0) / max_rows)
        class_df = labelled_df.where(F.col("label") == label).select(
            "id", "label", sort_key.alias("turn")
        )
        return class_df.where(F.col("turn") < 2).orderBy("turn").limit(max_rows // 2)

    sampled_ids_df = F.broadcast(reduce(DataFrame.union, map(sample_class, (0, 1))))
    model_inputs = F.min(F.struct(*inputs_df.drop("id").columns)).alias("inputs")
    eligible_df = inputs_df.where(4 * F.octet_length("text").cast("long") <= max_bytes)
    sample_df = write_staging_table(
        eligible_df.join(sampled_ids_df, "id")
        .groupBy("id", "label", "turn")
        .agg(model_inputs),
        "training-sample",
    )

    text_sizes = np.array(
        sorted(sample_df.select("turn", F.octet_length("inputs.text")).collect())
    ).reshape(-1, 2)
    max_sort_key = text_sizes[np.cumsum(text_sizes[:, 1]) <= max_bytes, 0].max(
        initial=0
    )
    table = (
        sample_df.where(F.col("turn") <= float(max_sort_key)).toArrow().sort_by("turn")
    )
    labels = table["label"].to_numpy()
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)])[labels]
        / np.bincount(labels)[labels]
    )
    return Sample(
        pa.RecordBatch.from_struct_array(table["inputs"].combine_chunks()),
        labels,
        weights / weights.sum(),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds.astype(np.float64)))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place.

    Gradients well below `damping` produce only small updates, which keeps rare features from overfitting single texts.
    """

    def __init__(self, values: np.ndarray, learning_rate: float, damping: float = 1e-8):
        self.values = values
        self.rate = learning_rate
        self.damping = damping
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        gradient = np.asarray(gradient, self.values.dtype)
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        denominator = np.sqrt(self.square / (1 - 0.99**self.steps)) + self.damping
        self.values -= self.rate / (1 - 0.9**self.steps) * self.mean / denominator

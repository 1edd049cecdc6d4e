"""A fastText-style bag-of-subwords toxicity classifier, following Joulin et al. and Bojanowski et al. (2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and passed to a linear
softmax layer, and both layers are trained jointly. An unseen misspelling shares most n-grams, and therefore most
embeddings, with the correctly spelled word.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import Words, iter_byte_slices, code_points, flatten_bytes
from daytally.llm.columns import to_valid_utf8, with_struct_fields
from daytally.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    Adam,
    Sample,
    sample_labelled_rows,
    sigmoid,
)

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 21
EMBEDDING_DIM = 8
# Smaller bags are zero-padded to this size, so one spurious n-gram can't dominate the score of a short text.
MIN_BAG_SIZE = 1000
NUM_BATCHES = 8
TRAINING_STEPS = 400
EMBEDDING_LEARNING_RATE = 0.5
OUTPUT_LEARNING_RATE = 0.05
# Soft threshold applied to embeddings after each step. Only n-grams with consistent gradients stay non-zero.
SHRINKAGE = 0.1
# Each step drops up to this fraction of the n-grams, which makes the model robust to misspellings.
MAX_DROPOUT = 0.6
# Minimum frequency ratio between classes for an n-gram to get an embedding. Topic or language alone rarely reaches it.
MIN_RATIO = 4
# Its G statistic must also reach this value. Small samples lack significance, so the top toxic n-grams are always kept.
MIN_G_STATISTIC = 20
MIN_TRAINED_BUCKETS = 400
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordBags:
    """Hashed n-grams for a batch of texts. Each distinct word is split once, and word i has `sizes[i]` items in `buckets`."""

    buckets: np.ndarray
    sizes: np.ndarray
    word_entry: np.ndarray
    word_text: np.ndarray
    bag_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SubwordBags":
        words = _dedup_word_bigrams(Words.of(texts))
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary.cast(pa.string())), string.punctuation
        )
        delimited = pc.binary_join_element_wise("<", normalized, ">", "")
        char_codes = code_points(flatten_bytes(delimited)[0].tobytes().decode())
        lengths = pc.utf8_length(delimited).to_numpy()
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(char_codes)
        )

        hashes = []
        rolling_hash = np.zeros(len(char_codes), np.uint32)
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            rolling_hash = (
                rolling_hash ^ np.roll(char_codes, 1 - length)
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                hashes.append(rolling_hash >> (32 - BUCKET_BITS))
        buckets = np.column_stack(hashes)[remaining_chars[:, None] >= NGRAM_LENGTHS]
        sizes = np.maximum(0, lengths[:, None] + 1 - NGRAM_LENGTHS).sum(axis=1)
        bag_sizes = np.maximum(
            MIN_BAG_SIZE, np.bincount(words.text, sizes[words.entry], len(texts))
        )
        return cls(buckets, sizes, words.entry, words.text.astype(np.int32), bag_sizes)

    def narrowed(self, bucket_to_row: np.ndarray) -> "SubwordBags":
        """Remap buckets through `bucket_to_row`. Those with a negative row are dropped but still count toward bag size."""
        remapped = bucket_to_row[self.buckets]
        has_embedding = remapped >= 0
        sizes = np.diff(
            np.searchsorted(
                np.flatnonzero(has_embedding), np.append(0, np.cumsum(self.sizes))
            )
        )
        has_ngrams = sizes[self.word_entry] > 0
        word_fields = {
            "word_entry": self.word_entry[has_ngrams],
            "word_text": self.word_text[has_ngrams],
        }
        return replace(
            self, buckets=remapped[has_embedding], sizes=sizes, **word_fields
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's bag, returning zero for an empty bag."""
        word_sums = np.zeros(len(self.sizes))
        starts = np.cumsum(self.sizes) - self.sizes
        word_sums[self.sizes > 0] = np.add.reduceat(
            bucket_values[self.buckets], starts[self.sizes > 0]
        )
        return (
            np.bincount(self.word_text, word_sums[self.word_entry], len(self.bag_sizes))
            / self.bag_sizes
        )

    def spread(self, text_grads: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate gradients from texts to buckets. This is the transpose of `mean`."""
        word_grads = np.bincount(
            self.word_entry,
            (text_grads / self.bag_sizes)[self.word_text],
            len(self.sizes),
        )
        return np.bincount(self.buckets, np.repeat(word_grads, self.sizes), n_buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one `embeddings` row per bucket in `buckets`. All other n-grams map to the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, seed: int = 0) -> "ToxicityModel":
        rng = np.random.default_rng(seed)
        batches = [
            (SubwordBags.of(batch.inputs["text"]), batch.labels, batch.weights)
            for batch in sample.batches(NUM_BATCHES)
        ]
        buckets = _select_discriminative_buckets(batches)
        embeddings = np.zeros((len(buckets), EMBEDDING_DIM))
        output = rng.normal(size=(EMBEDDING_DIM, 2))
        model = cls(buckets, embeddings, output, np.array([0, sample.prior_log_odds()]))
        batches = [
            (bags.narrowed(model.rows()), labels, weights)
            for bags, labels, weights in batches
        ]
        optimizers = (
            Adam(model.embeddings, EMBEDDING_LEARNING_RATE, damping=1e-6),
            Adam(model.output, OUTPUT_LEARNING_RATE),
            Adam(model.bias, OUTPUT_LEARNING_RATE),
        )
        for bags, labels, weights in batches * (TRAINING_STEPS // max(1, len(batches))):
            keep_mask = rng.random(len(buckets)) >= rng.uniform(0, MAX_DROPOUT)
            errors = weights * (model._softmax(bags, keep_mask) - labels)
            bucket_grads = bags.spread(errors, len(buckets)) * keep_mask
            class_signs = np.array([-1, 1])
            gradients = (
                np.outer(bucket_grads, model.output @ class_signs),
                np.outer(
                    np.einsum("i,ij->j", bucket_grads, model.embeddings), class_signs
                ),
                errors.sum() * class_signs,
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
            model.embeddings[:] -= np.clip(model.embeddings, -SHRINKAGE, SHRINKAGE)
        return model

    def rows(self) -> np.ndarray:
        """Return a lookup array that maps each bucket to its row in `embeddings`, or -1 if it has none."""
        bucket_to_row = np.full(2**BUCKET_BITS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_row

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self._softmax(bags.narrowed(self.rows()))

    def _softmax(
        self, remapped_bags: SubwordBags, keep_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return the softmax probability of the toxic class, using only the embeddings selected by `keep_mask`.

        A two-class softmax depends only on the difference of the logits. Averaging is linear, so the embeddings are
        projected onto that difference first, and one scalar per n-gram is averaged instead of a vector.
        """
        bucket_logits = (
            np.einsum("ij,j->i", self.embeddings, self.output[:, 1] - self.output[:, 0])
            * keep_mask
        )
        return sigmoid(remapped_bags.mean(bucket_logits) + self.bias[1] - self.bias[0])


def _dedup_word_bigrams(words: Words) -> Words:
    """Deduplicate each text's words by (previous word, word), so that repetitive text can't inflate n-gram counts."""
    radix = len(words.vocabulary) + 1
    previous_word = np.where(
        np.diff(words.text, prepend=-1) == 0, np.roll(words.entry, 1), radix - 1
    )
    _, first_indices = np.unique(
        (words.text * radix + words.entry) * radix + previous_word, return_index=True
    )
    first_indices.sort()
    return words._replace(
        entry=words.entry[first_indices], text=words.text[first_indices]
    )


def _select_discriminative_buckets(
    batches: list[tuple[SubwordBags, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Select the buckets that are much more frequent in one class, using a G-test that counts each word once per text."""
    counts = np.zeros((2, 2**BUCKET_BITS))
    for bags, labels, _ in batches:
        text_idx, vocab_idx = np.divmod(
            np.unique(bags.word_text.astype(np.int64) << 32 | bags.word_entry), 2**32
        )
        for label in (0, 1):
            doc_freq = np.bincount(
                vocab_idx[labels[text_idx] == label], minlength=len(bags.sizes)
            )
            counts[label] += np.bincount(
                bags.buckets, np.repeat(doc_freq, bags.sizes), 2**BUCKET_BITS
            )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, seen_buckets] + 1e-9
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    pmi = np.log(counts / expected)
    g_statistic = 2 * (counts * pmi).sum(axis=0)
    log_class_ratio = (pmi[1] - pmi[0]) / np.log(MIN_RATIO)
    toxic = np.flatnonzero(log_class_ratio >= 1)
    top_toxic = toxic[
        np.argsort(-g_statistic[toxic], kind="stable")[:MIN_TRAINED_BUCKETS]
    ]
    return np.union1d(
        seen_buckets[top_toxic],
        seen_buckets[(g_statistic >= MIN_G_STATISTIC) & (np.abs(log_class_ratio) >= 1)],
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on a random sample of at most `max_rows` labelled documents and `max_bytes` of text.

    Null ids and labels are ignored. Duplicate ids count once, as toxic if any of their labels is toxic. With no
    labels, the model scores every text 0.5.
    """
    inputs = documents.select(
        F.col(doc_id).alias("id"), to_valid_utf8(text).alias("text")
    )
    targets = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    return ToxicityModel.fit(sample_labelled_rows(inputs, targets, max_rows, max_bytes))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `score` column with the probability that the document is toxic.

    The score depends only on the untruncated text, so nulls in other columns have no effect. Null and empty texts
    produce empty bags and are scored from the bias alone. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(SubwordBags.of(batch))
                    for batch in iter_byte_slices(texts)
                ]
            )
        )

    return with_struct_fields(
        documents, F.struct(predict_toxicity(to_valid_utf8(text)).alias("score"))
    )

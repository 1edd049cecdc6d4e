"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.bpe import encode_and_decode, load_vocabulary
from daytally.llm.columns import text_or_empty
from daytally.llm.html_text import extract_main_text
from daytally.llm.license_model import train_license_model
from daytally.llm.licenses import scan_licenses
from daytally.llm.line_dedup import dedup_lines
from daytally.llm.mixing import compute_damped_weights, mix_sources
from daytally.llm.nearest_neighbors import nearest_neighbors
from daytally.llm.quality_model import score_quality, train_quality
from daytally.llm.quality_rules import apply_quality_rules
from daytally.llm.simhash import simhash_groups
from daytally.llm.tables import read_corpus_table
from daytally.llm.toxicity import score_toxicity, train_toxicity
from daytally.llm.training import is_held_out

NUM_NEIGHBORS = 10
QUERY_ID_STEP = 100
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MAX_WORD_EDITS = 1
MIX_BLOCK_DOCUMENTS = 4


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license families and the paragraphs that declare them."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, train_license_model(documents))
    return scanned.select("doc_id", "license", "confidence", "licenses", "findings")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each vector whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        embeddings,
        embeddings.where(F.col("vec_id") % QUERY_ID_STEP == 0),
        NUM_NEIGHBORS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Held-out labels are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(documents, _read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training.

    The metadata features are a size bucket and an ASCII flag. Language and source are excluded to avoid bias.
    """
    n_bytes = F.octet_length(text_or_empty("text"))
    n_chars = F.length(text_or_empty("text"))
    metadata = {
        "size_class": F.floor(F.log2(n_bytes + 1)),
        "is_ascii": n_bytes == n_chars,
    }
    documents = read_corpus_table(spark, data_dir, "documents").withColumns(metadata)
    model = train_quality(
        documents, _read_training_labels(spark, data_dir), list(metadata)
    )
    return _select_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    decoded = encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary()
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights larger-than-average sources."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        documents,
        compute_damped_weights(documents, block_size=MIX_BLOCK_DOCUMENTS),
        MIX_BLOCK_DOCUMENTS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, removed line counts and whether it passes the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = apply_quality_rules(documents).withColumn(
        "clean_chars", F.length("clean_text").cast("long")
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
            "clean_chars",
        ),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and the number of lines removed."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(documents, max_word_edits=MAX_WORD_EDITS)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )

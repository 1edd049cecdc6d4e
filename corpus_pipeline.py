"""Convert raw documents to token ids in five stages, each of which writes its output to the shared directory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Every stage takes `(spark, docs, sf_dir)` and selects only the five `documents` columns, so extra columns can't cause
name collisions. All but the last return that schema, with `n_chars` kept in sync with the text. Empty input produces
empty output, texts are never truncated, and nulls in `lang` and `source` are preserved.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.bpe import encode_and_decode, load_vocabulary
from daytally.llm.columns import has_word, text_or_empty
from daytally.llm.line_dedup import dedup_lines
from daytally.llm.mixing import compute_damped_weights, mix_sources
from daytally.llm.quality_rules import apply_quality_rules
from daytally.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_WORD_EDITS,
    MIX_BLOCK_DOCUMENTS,
    SHINGLE_WORDS,
)
from daytally.llm.simhash import simhash_groups
from daytally.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, write_staging_table
from daytally.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules.

    Null and empty texts are rejected. Duplicate rows and rows with a null id are evaluated like any other row.
    """
    return _replace_text(
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS)).where("kept"),
        F.col("clean_text"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents with null text or no remaining words.

    Duplicate rows are treated as one document and are all kept. Rows with a null id are ordered last.
    """
    deduplicated = dedup_lines(
        docs.select(*DOCUMENT_COLUMNS), max_word_edits=MAX_WORD_EDITS
    )
    return _replace_text(deduplicated.where(has_word(F.col("text"))), F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster.

    Among rows with the same id, the first is kept, ordering by the remaining columns. Rows with a null id can't
    represent a cluster and are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*DOCUMENT_COLUMNS[1:])
    )
    unique_docs = (
        docs.withColumn("turn", row_number).where(F.col("turn") == 1).drop("turn")
    )
    return unique_docs.join(
        clusters.where(F.col("doc_id") == F.col("component_id")), "doc_id", "semi"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents selected for the mixture, in mixture order. Sources above the mean size are downweighted.

    Null is treated as a separate source, and the text is ignored. Rows with the same id and source, including null
    ids, share a position and are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixture = mix_sources(
        docs,
        compute_damped_weights(docs, block_size=MIX_BLOCK_DOCUMENTS),
        MIX_BLOCK_DOCUMENTS,
    )
    join_key = F.struct("doc_id", "source")
    positions = mixture.where("selected").select(join_key.alias("member"), "position")
    return (
        docs.join(positions, join_key == F.col("member"))
        .orderBy("position")
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed `token_ids`, `n_tokens` and a `round_trip` flag that is true if the ids decode to the input text.

    Null text is treated as empty and produces no tokens. All rows are kept, including duplicates.
    """
    decoded = encode_and_decode(docs.select(*DOCUMENT_COLUMNS), load_vocabulary())
    return decoded.withColumn(
        "round_trip", F.col("decoded") == text_or_empty("text")
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_to_target_weights),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`. Each stage reads the previous stage's Parquet output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_staging_table(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)

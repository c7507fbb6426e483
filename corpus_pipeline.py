"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes (spark, docs, sf_dir). Its output is written as Parquet to shared storage and read
back as the next stage's input, so losing an executor recomputes at most one stage's tasks.

All stages process texts of any length without truncation and return empty output for empty input.
Rows with the same id and text are treated identically, and all but the last stage pass extra
columns through unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from slotledger.llm import bpe
from slotledger.llm.expressions import WORD_PATTERN
from slotledger.llm.jaccard_join import drop_near_duplicates
from slotledger.llm.line_dedup import dedup_lines
from slotledger.llm.mixing import mix, assign_cyclic_weights
from slotledger.llm.quality_rules import drop_rejected
from slotledger.llm.queries import SOURCE_WEIGHTS, read_documents, read_vocabulary
from slotledger.operators.frames import materialize_with_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Null and empty texts are dropped as too short. Documents with no source are checked individually.
    """
    return drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop any documents left empty as a result.

    The first occurrence by id is kept. Texts that were already null or empty are retained, and
    ``n_chars`` is recomputed for modified texts. Any ``n_lines_removed`` input column is dropped.
    """
    is_unchanged = col("n_lines_removed") == 0
    return (
        dedup_lines(docs)
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .drop("n_lines_removed")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicate documents.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Documents
    with no words or no id never match and are retained.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words.

    Null is treated as its own source. Repeated documents keep their id, and empty texts are
    included only in full epochs.
    """
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids and the SHA-256 digest of the decoded text.

    A null or empty text has no tokens.
    """
    return bpe.round_trip(docs, read_vocabulary()).select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs

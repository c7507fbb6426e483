"""Queries that run each corpus operator over the full tables in a source directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from slotledger.llm import bpe
from slotledger.llm.fingerprints import fingerprint_documents
from slotledger.llm.jaccard_join import find_similar_groups
from slotledger.llm.licenses import scan_licenses
from slotledger.llm.line_dedup import dedup_lines
from slotledger.llm.mixing import plan_mix, assign_cyclic_weights
from slotledger.llm.quality_classifier import fit_quality_model, score_quality
from slotledger.llm.quality_rules import evaluate_documents
from slotledger.llm.secret_samples import generate_labelled_samples
from slotledger.llm.secret_scan import SECRET_KINDS, find_secrets, fit_randomness_model
from slotledger.llm.sharding import write_shards
from slotledger.sources.files import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"

# Ordinal grades derived from a document's quality and toxicity labels.
TOXIC, JUNK, CLEAN = range(3)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics, failed rules and ``kept`` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    host_cols = ["host", "host_failure_rate", "host_rejected"]
    results = evaluate_documents(read_documents(spark, source))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", *host_cols
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, source)
    return bpe.round_trip(docs, read_vocabulary(tokenizer_dir), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-document sampling plan for a data mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, source)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("draw")


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labels, predict expected grades and mark likely clean documents as kept."""
    docs = read_documents(spark, source)
    grades = labels_to_grades(spark.read.parquet(f"{source}/labels.parquet"))
    return score_quality(docs, fit_quality_model(docs, grades), min_grade=CLEAN)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map labels to grades, or null if ambiguous. Toxic text is harmful, so it ranks below junk."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when((toxic == 0) & (quality == 0), JUNK)
        .when((toxic == 0) & (quality == 1), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return scan_licenses(read_documents(spark, source))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_similar_groups(
        read_documents(spark, source), width=3, similarity=0.9
    ).drop("text_hash")


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return a fingerprint for each document that can be used to match edited copies."""
    return fingerprint_documents(read_documents(spark, source))


def shard_assignments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the documents to ``target`` in shards and return each document's shard assignment."""
    shards = write_shards(
        read_documents(spark, source), target or scratch_path(spark, "shards")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    return shards.select(
        "doc_id", n_bytes, "shard_id", "depth", "shard_documents", "shard_bytes"
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with previously seen line sequences removed."""
    return dedup_lines(read_documents(spark, source).select("doc_id", "text"))


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the known-format spans."""
    docs = read_documents(spark, source)
    findings = find_secrets(docs, fit_randomness_model(generate_labelled_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    *regex_kinds, model_kind = SECRET_KINDS
    return findings.select(
        "doc_id",
        *map(count_secrets, regex_kinds),
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(model_kind),
    )


QUERIES = (
    quality_verdicts,
    token_digests,
    source_mix,
    quality_grades,
    license_findings,
    near_duplicate_groups,
    document_fingerprints,
    shard_assignments,
    deduplicated_lines,
    secret_findings,
)

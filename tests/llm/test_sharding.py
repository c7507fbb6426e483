"""Test shard assignment against a reference that recursively splits by hash prefix."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit, octet_length, xxhash64

from slotledger.llm.sharding import assign_shards, write_shards
from tests.builders import index_by_key


def reference_shards(
    docs: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict:
    """Recursively split ``(doc_id, hash_bits, size_in_bytes)`` tuples into shards by hash prefix."""
    total_bytes = sum(size for *_, size in docs)
    if total_bytes <= max_bytes or len(docs) == 1:
        return {
            doc_id: (int(f"1{prefix}", 2), len(prefix), len(docs), total_bytes)
            for doc_id, *_ in docs
        }
    left, right = (
        reference_shards(
            [doc for doc in docs if doc[1].startswith(child_prefix)],
            max_bytes,
            child_prefix,
        )
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    )
    return left | right


def make_skewed_length_texts(count: int) -> list[str]:
    rng = Random(0)
    return ["é" * int(rng.paretovariate(0.9) * 5) for _ in range(count)]


@pytest.mark.parametrize("limit", [15, 1_000, 10**9])
def test_only_oversized_buckets_split(corpus, spark_at_scale, limit):
    docs = corpus(make_skewed_length_texts(400), spark_at_scale)
    hashed_rows = docs.select(
        "doc_id", xxhash64("doc_id", "text"), octet_length("text")
    ).collect()
    docs_with_hash_bits = [
        (doc_id, f"{doc_hash % 2**64:064b}", size)
        for doc_id, doc_hash, size in hashed_rows
    ]
    expected = reference_shards(docs_with_hash_bits, limit)
    columns = ("shard_id", "depth", "shard_documents", "shard_bytes")
    assert index_by_key(assign_shards(docs, limit).rows, "doc_id", *columns) == expected


def test_corpus_growth_moves_documents_only_to_descendant_shards(corpus):
    before, after = (
        index_by_key(
            assign_shards(corpus(make_skewed_length_texts(count)), 2_000).rows,
            "doc_id",
            "shard_id",
        )
        for count in (200, 400)
    )
    assert before.items() - after.items()
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard_id:b}")
        for doc_id, shard_id in before.items()
    )


def test_shard_at_size_limit_is_not_split(corpus):
    docs = corpus(["ab", "é"])
    assert assign_shards(docs, 4).directory.shards.collect() == [(1, 0, 2, 4)]
    assert assign_shards(docs, 3).directory.shards.count() == 2


def test_edge_case_rows_are_written_once_with_one_file_per_shard(odd, tmp_path):
    written = write_shards(
        odd.withColumn("depth", lit("mine")), str(tmp_path / "shards"), 100
    )
    assert Counter(written.select(odd.columns).collect()) == Counter(odd.collect())
    assert len(written.inputFiles()) == written.select("shard_id").distinct().count()
    oversized = written.filter("shard_bytes > 100").select("doc_id", "shard_documents")
    assert sorted(oversized.collect()) == [(4, 1), (4, 1), (5, 1)]


def test_duplicate_rows_exceeding_size_limit_are_spread_across_shards(corpus):
    docs = corpus([(7, "x" * 10, "a")] * 300 + ["y" * 10] * 100)
    counts, repartitioned_counts = (
        Counter(row.shard_id for row in assign_shards(df, 200).rows.collect())
        for df in (docs, docs.repartition(5))
    )
    assert (
        counts == repartitioned_counts
        and counts.total() == 400
        and max(counts.values()) <= 20
    )

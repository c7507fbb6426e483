"""Assign documents to size-bounded shards using extendible hashing.

A shard holds all documents with a given hash prefix. Only shards that exceed the byte limit are
split on the next bit, so as the corpus grows a document either stays in its shard or moves to a
child shard. Only built-in Spark functions are used. The directory grows with the corpus, so it is
stored in DataFrames and never collected to a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from slotledger.llm.expressions import doc_id, text_or_empty
from slotledger.operators.frames import materialize, union_all
from slotledger.operators.joins import lookup
from slotledger.operators.running import sum_before, with_running_in_blocks

MAX_SHARD_BYTES = 16 * 2**20
HASH_BITS = 62

# Split levels resolved per pass over the sizes, beyond the depth that uniform hashes would need.
BITS_PER_PAGE = 4

_SHARD_COLUMNS = ("shard_id", "depth", "shard_documents", "shard_bytes")


@dataclass(frozen=True)
class ShardDirectory:
    """Mapping from hash prefixes to shards, stored in pages of increasing depth.

    A page has one row per occupied ``slot``, a prefix with that page's number of bits. Oversized
    slots overflow to the next page, so a deep split does not double the rest of the directory.
    """

    pages: dict[int, DataFrame]

    @property
    def shards(self) -> DataFrame:
        """One row per shard. In binary, ``shard_id`` is a 1 followed by the shard's prefix."""
        return union_all(self.pages.values()).select("shard.*").distinct()

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column by ``hash``. The directory must have been built for these rows."""
        df = df.withColumn("shard", lit(None))
        for bits, page in self.pages.items():
            df = (
                df.withColumn("slot", _hash_prefix(col("hash"), bits))
                .join(page.withColumnRenamed("shard", "found"), "slot", "left")
                .withColumn("shard", coalesce("shard", "found"))
                .select(df.columns)
            )
        return df


class ShardAssignment(NamedTuple):
    rows: DataFrame
    directory: ShardDirectory


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> ShardAssignment:
    """Assign each row a ``shard_id`` and add the shard's ``depth``, document count and byte size.

    A shard holds up to and including ``max_bytes`` of UTF-8 text. The only exception is a single
    document larger than the limit, which gets its own shard.

    Existing shard columns are replaced and other columns are preserved. Null text counts as zero
    bytes, null ids are hashed like any other, and empty input gives empty output. Duplicate rows
    are each counted and share a shard unless their combined size exceeds the limit.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    columns = (
        struct("*"),
        _hash_key(doc_id(), text_or_empty()),
        octet_length(text_or_empty()),
    )
    hashed = docs.select(*columns).toDF("row", "hash", "bytes")
    directory = _split_buckets(hashed, max_bytes)

    needs_salting = (col("shard_bytes") > max_bytes) & (col("shard_documents") > 1)
    if not directory.shards.filter(needs_salting).isEmpty():
        assigned = directory.look_up(hashed).select(*hashed.columns, "shard.*")
        hashed = union_all(
            [
                assigned.filter(~needs_salting),
                _salt_duplicates(assigned.filter(needs_salting)),
            ]
        )
        directory = _split_buckets(hashed, max_bytes)

    doc_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _SHARD_COLUMNS
    ]
    return ShardAssignment(
        directory.look_up(hashed).select(*doc_cols, "shard.*"), directory
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard, partitioned by ``shard_id``, and read the result back.

    ``path`` must not already exist.
    """
    sharded, directory = assign_shards(docs, max_bytes)
    n_partitions = max(directory.shards.count(), 1)
    # Shard ids at the same depth are consecutive, so nearly every shard gets its own partition.
    sharded = sharded.repartitionById(
        n_partitions, (col("shard_id") % n_partitions).cast("int")
    )
    sharded.write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _split_buckets(df: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split buckets until each fits within ``max_bytes`` or contains a single distinct hash."""
    pending = materialize(df.select("hash", "bytes"))
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    pages = {}
    min_depth = 0
    bits = (total_bytes // max_bytes).bit_length()
    while not pages or not pending.isEmpty():
        bits = min(bits + BITS_PER_PAGE, HASH_BITS)
        with_slots = pending.withColumn("slot", _hash_prefix(col("hash"), bits))
        pages[bits] = materialize(
            _build_directory_page(with_slots, range(min_depth, bits + 1), max_bytes)
        )
        resolved_slots = pages[bits].select("slot")
        pending = materialize(
            lookup(with_slots, resolved_slots, ["slot"], "anti", spread_by=["hash"])
        )
        min_depth = bits + 1
    return ShardDirectory(pages)


def _salt_duplicates(duplicates: DataFrame) -> DataFrame:
    """Salt the hashes of duplicate rows with a row number so they can be split across shards."""
    duplicates = materialize(
        duplicates.withColumn("arrival", monotonically_increasing_id())
    )
    numbered = with_running_in_blocks(
        duplicates, ["hash"], ["arrival"], number=sum_before(lit(1))
    )
    return numbered.withColumn("hash", _hash_key("hash", "number"))


def _build_directory_page(df: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Map each slot to its shard: the shallowest ancestor bucket that needs no split, if any.

    A bucket id is its hash prefix with a leading 1 bit, which keeps ids unique across depths.
    """
    slots = materialize(
        df.groupBy("slot").agg(
            count("*").alias("documents"),
            F.sum("bytes").alias("bytes"),
            F.min("hash").alias("least"),
            F.max("hash").alias("greatest"),
        )
    )
    ancestors = [
        struct(_hash_prefix(slots.least, depth) + 2**depth, lit(depth))
        for depth in depths
    ]
    slot_ancestors = slots.select(
        "*", inline(array(*ancestors)).alias("shard_id", "depth")
    )
    candidate_shards = (
        slot_ancestors.groupBy("shard_id")
        .agg(
            F.sum("documents").alias("shard_documents"),
            F.sum("bytes").alias("shard_bytes"),
            (F.min("least") == F.max("greatest")).alias("is_indivisible"),
        )
        .filter((col("shard_bytes") <= max_bytes) | col("is_indivisible"))
    )
    return (
        lookup(
            slot_ancestors, candidate_shards, ["shard_id"], "inner", spread_by=["slot"]
        )
        .groupBy("slot")
        .agg(F.min(struct(*_SHARD_COLUMNS)).alias("shard"))
    )


def _hash_key(*cols: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - HASH_BITS)


def _hash_prefix(hash_col: Column, bits: int) -> Column:
    return shiftright(hash_col, HASH_BITS - bits)

"""Compute the document frequency of each shingle and look frequencies up per document.

A frequency is stored as a magnitude: floor(log2(frequency)), or 0 for a rare shingle. The most
frequent shingles are broadcast. Any frequent shingles that exceed the broadcast limit are looked up
with a join, which excludes the hot keys already broadcast. Both paths yield the same ordering.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from slotledger.llm.batches import list_column, map_batches
from slotledger.llm.selection import DOCUMENT_KEY
from slotledger.llm.shingles import compute_shingle_sets
from slotledger.operators.frames import materialize
from slotledger.operators.skew import get_shuffle_partitions

MIN_FREQUENT_DOCUMENTS = 4

# Each broadcast shingle takes nine bytes.
MAX_BROADCAST_SHINGLES = 8_000_000

# There are far fewer documents than shingles, so a document hash (``address``) can be this many
# bits shorter than a shingle key.
ADDRESS_BITS_SAVED = 12


@dataclass(frozen=True)
class TopShingles:
    """A broadcast lookup table of the most frequent shingles' sorted keys and magnitudes.

    A key is a shingle's hash without its lowest ``dropped_bits`` bits. The few shingles whose keys
    collide are counted together, which affects their sort order but not the results.
    """

    dropped_bits: int
    table: Broadcast[tuple[np.ndarray, np.ndarray]]

    def keys_to_look_up(self, shingles: np.ndarray, required_rare: int) -> np.ndarray:
        """Return the first ``2 * required_rare`` keys missing from the broadcast table.

        A prefix consists of the first rare shingles, so twice the required count usually suffices.
        """
        keys = _to_shingle_keys(shingles, self.dropped_bits)
        return keys[_lookup_magnitudes(keys, *self.table.value) == 0][
            : 2 * required_rare
        ]

    def magnitudes(
        self, shingles: np.ndarray, looked_up: pa.Array | None, required_rare: int
    ) -> np.ndarray | None:
        """Return a document's shingle magnitudes, or None if too few looked-up keys are rare."""
        keys = _to_shingle_keys(shingles, self.dropped_bits)
        broadcast = _lookup_magnitudes(keys, *self.table.value)
        if looked_up is None:
            return broadcast
        joined = _lookup_magnitudes(
            keys, *(column.to_numpy() for column in looked_up.flatten())
        )
        queried, skipped = np.split(joined[broadcast == 0], [2 * required_rare])
        return (
            None
            if len(skipped) and np.count_nonzero(queried) > required_rare
            else broadcast + joined
        )


def find_frequent_shingles(
    docs: DataFrame, width: int
) -> tuple[TopShingles, DataFrame | None]:
    """Return the top shingles, and the ``key`` and ``magnitude`` of any other frequent ones."""
    spark = docs.sparkSession
    partitions = 2 * get_shuffle_partitions(spark)
    dropped_bits = max(32 - (4 * partitions).bit_length(), 1)
    frequent = materialize(_count(docs, width, dropped_bits, partitions))

    histogram = sorted(frequent.groupBy("magnitude").count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    top_bins = [
        row[0]
        for row, total in zip(histogram, totals)
        if total <= MAX_BROADCAST_SHINGLES
    ]
    is_broadcast = col("magnitude").isin(top_bins)
    table = frequent.filter(is_broadcast).toArrow().sort_by("key")
    arrays = tuple(column.to_numpy() for column in table.columns)
    top_shingles = TopShingles(dropped_bits, spark.sparkContext.broadcast(arrays))
    return top_shingles, (
        frequent.filter(~is_broadcast) if len(top_bins) < len(histogram) else None
    )


def with_shingle_frequencies(
    docs: DataFrame,
    width: int,
    top_shingles: TopShingles,
    overflow_shingles: DataFrame | None,
    get_required_rare: Callable[[int], int],
) -> DataFrame:
    """Add ``looked_up``: the ``overflow_shingles`` matching a document's lookup keys, or null.

    Each key is shuffled with a short hash of its document (``address``). Documents whose hashes
    collide also receive each other's results, which are valid for both.

    Args:
        get_required_rare: returns the number of rare shingles required for a set of a given size.
    """
    if overflow_shingles is None:
        return docs.withColumn("looked_up", lit(None).cast("array<int>"))

    def build_lookup_keys(doc_hashes: pa.Array, texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, width)
        keys = [
            top_shingles.keys_to_look_up(s, get_required_rare(len(s)))
            for s in shingle_sets
        ]
        return [doc_hashes, list_column(keys)]

    shift = top_shingles.dropped_bits + ADDRESS_BITS_SAVED
    hashed_docs = docs.withColumn(
        "address", shiftrightunsigned(xxhash64(*DOCUMENT_KEY), shift)
    )
    lookup_results = materialize(
        map_batches(
            hashed_docs.select("address", "text"),
            build_lookup_keys,
            "address bigint, key array<bigint>",
        )
        .withColumn("key", explode("key"))
        .join(overflow_shingles, "key")
        .groupBy("address")
        .agg(sort_array(collect_set(struct("key", "magnitude"))).alias("looked_up"))
    )
    return hashed_docs.join(lookup_results, "address", "left").drop("address")


def _count(
    docs: DataFrame, width: int, dropped_bits: int, partitions: int
) -> DataFrame:
    """Return the ``key`` and ``magnitude`` of every frequent shingle.

    Most shingles occur once, so a row for each would make the shuffle far larger than the corpus.
    Instead, each batch emits one row per key range, holding the low 32 bits of each key.
    """

    def count_batch(texts: pa.Array) -> list:
        keys = _to_shingle_keys(
            np.concatenate(compute_shingle_sets(texts, width)), dropped_bits
        )
        keys, counts = np.unique(keys, return_counts=True)
        key_ranges, range_sizes = np.unique(keys >> 32, return_counts=True)
        offsets = np.append(0, range_sizes.cumsum()).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, arr.astype(np.int32))
            for arr in (keys, counts)
        ]
        return [key_ranges, *lists]

    schema = "range bigint, rest array<int>, documents array<int>"
    key = shiftleft("range", 32) + col("rest").cast("bigint").bitwiseAND(2**32 - 1)
    return (
        map_batches(docs.select("text"), count_batch, schema)
        .repartition(partitions, "range")
        .select("range", inline(arrays_zip("rest", "documents")))
        .groupBy("range", "rest")
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") >= MIN_FREQUENT_DOCUMENTS)
        .select(
            key.alias("key"),
            floor(log2("documents")).cast("tinyint").alias("magnitude"),
        )
    )


def _to_shingle_keys(shingles: np.ndarray, dropped_bits: int) -> np.ndarray:
    return (shingles >> np.uint64(dropped_bits)).view(np.int64)


def _lookup_magnitudes(
    keys: np.ndarray, table_keys: np.ndarray, magnitudes: np.ndarray
) -> np.ndarray:
    if not len(table_keys):
        return np.zeros(len(keys), np.int8)
    indices = table_keys[:-1].searchsorted(keys)
    return magnitudes[indices] * (table_keys[indices] == keys)

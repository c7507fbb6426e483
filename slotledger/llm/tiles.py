"""Verify near-duplicate candidates by comparing shingle sets in tiles that each fit one task.

A cell is a group of potentially similar documents. One cell can hold a third of the corpus, so
cells are hash-partitioned into blocks, and a tile compares documents within one block or between
two. Candidate pairs are never materialized as rows; tasks emit only similarity edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from slotledger.llm.prefixes import JaccardThreshold
from slotledger.llm.shingles import compute_shingle_sets
from slotledger.operators.joins import lookup

# Target block size in documents and in shingles; whichever is reached first applies.
BLOCK_DOCUMENTS = 100
BLOCK_SHINGLES = 1_000_000

# Larger blocks reduce text replication in many-to-many block comparisons.
LARGE_BLOCK_DOCUMENTS = 3_000

TILE_KEY = ("cell", "probe_block", "block")

_LINKS_PER_BATCH = 10_000


def count_required_blocks(
    condition: Column, docs_per_block: Column | None = None
) -> Column:
    """Return an aggregate for the number of blocks needed by the rows matching ``condition``."""
    by_documents = count_if(condition) / (
        BLOCK_DOCUMENTS if docs_per_block is None else docs_per_block
    )
    by_shingles = F.sum(when(condition, col("n_shingles"))) / BLOCK_SHINGLES
    return ceil(greatest(by_documents, by_shingles))


def with_cell(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join ``members`` to ``cells`` to add the cell-level columns."""
    return lookup(members, cells, ["cell"], "inner", spread_by=["doc_id"])


def build_single_block_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Build one tile for each of a cell's ``blocks``, replicating the cell's leader to all of them."""
    is_leader = col("doc_id") == col("cell")
    block_ids = when(is_leader, _all_block_ids("blocks")).otherwise(
        array(_hash_to_block("blocks", seed))
    )
    return members.withColumns(
        {"probe_block": lit(0), "block": explode(block_ids), "is_probe": lit(True)}
    )


def build_probe_tiles(members: DataFrame, is_probe: Column) -> DataFrame:
    """Build tiles that pair every probe with every member of its cell."""
    target_size = greatest(count_if(is_probe), lit(BLOCK_DOCUMENTS))
    docs_per_block = least(target_size, lit(LARGE_BLOCK_DOCUMENTS))
    cells = members.groupBy("cell").agg(
        count_required_blocks(is_probe, docs_per_block).alias("probe_blocks"),
        count_required_blocks(lit(True), docs_per_block).alias("blocks"),
    )
    members = with_cell(members.drop("blocks"), cells)
    probes = members.filter(is_probe).withColumns(
        {
            "probe_block": _hash_to_block("probe_blocks"),
            "block": explode(_all_block_ids("blocks")),
        }
    )
    targets = members.withColumns(
        {
            "probe_block": explode(_all_block_ids("probe_blocks")),
            "block": _hash_to_block("blocks"),
        }
    )
    return probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False))
    )


def verify(
    tiles: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    spanning: bool,
) -> DataFrame:
    """Return edges (``a``, ``b``, ``jaccard``) between the labels of similar documents.

    Args:
        tiles: the ``TILE_KEY`` columns, ``doc_id``, ``is_probe`` and ``label``. Each probe is
            compared with the documents in its tile that have a different label.
        texts: ``doc_id`` and ``text``. A text is half the size of its shingle hashes, so the
            hashes are recomputed after the shuffle.
        spanning: skip edges between documents that are already connected within the tile.
    """
    sorted_tiles = (
        tiles.join(texts, "doc_id")
        .select(*TILE_KEY, "is_probe", "label", "text")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, desc("is_probe"), "label")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            {**member, "shingles": shingles}
            for batch in batches
            for member, shingles in zip(
                batch.drop_columns("text").to_pylist(),
                compute_shingle_sets(batch["text"], width),
            )
        )
        edges = (
            edge
            for _, tile in groupby(members, itemgetter(*TILE_KEY))
            for edge in _find_tile_links(list(tile), threshold, spanning)
        )
        while batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    return sorted_tiles.mapInArrow(
        verify_partition, "a bigint, b bigint, jaccard double"
    )


def _hash_to_block(block_count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _find_tile_links(
    members: list[dict], threshold: JaccardThreshold, spanning: bool
) -> Iterator[dict]:
    """Yield the similarity edges within one tile. Probes must come first in ``members``."""
    shingle_sets = [member["shingles"] for member in members]
    labels = np.array([member["label"] for member in members])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.append(0, sizes.cumsum())
    distinct_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )

    for probe in range(sum(member["is_probe"] for member in members)):
        candidates = slice(probe + 1, len(members))
        if (labels[candidates] == labels[probe]).all():
            continue
        end = offsets[probe + 1]
        in_probe = np.zeros(len(distinct_shingles), bool)
        in_probe[codes[offsets[probe] : end]] = True
        overlap = np.add.reduceat(
            in_probe[codes[end:]], offsets[candidates] - end, dtype=np.int64
        )
        is_similar = sizes[candidates] <= threshold.largest_partner(
            sizes[probe], overlap
        )
        jaccard = overlap / (sizes[probe] + sizes[candidates] - overlap)
        _, first_per_label = np.unique(
            labels[candidates][is_similar], return_index=True
        )
        for match_index in np.flatnonzero(is_similar)[first_per_label]:
            a, b = sorted((int(labels[probe]), int(labels[candidates][match_index])))
            if a != b:
                yield {"a": a, "b": b, "jaccard": float(jaccard[match_index])}
                if spanning:
                    labels[labels == b] = a

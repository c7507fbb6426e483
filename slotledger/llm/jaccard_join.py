"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

1. Compute the document frequency of each shingle (``frequencies``).
2. Compute each set's signatures from the tokens and token combinations of its prefix
   (``prefixes``). Identical sets are deduplicated.
3. Keep the signatures shared with a set of compatible size. Assign each signature's documents to
   the cell of the most central one, so the many signatures of near duplicates map to few cells.
4. Verify each cell's candidates on the full sets (``tiles``), and find the connected components.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. No step caps or samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, struct, when

from slotledger.llm import tiles
from slotledger.llm.batches import list_column, map_batches
from slotledger.llm.expressions import WORD_PATTERN, doc_id, text_or_empty
from slotledger.llm.frequencies import find_frequent_shingles, with_shingle_frequencies
from slotledger.llm.prefixes import JaccardThreshold, compute_signatures
from slotledger.llm.selection import (
    DOCUMENT_KEY,
    filter_by_keys,
    text_hash,
    exclude_documents,
)
from slotledger.llm.shingles import compute_shingle_sets
from slotledger.operators.frames import materialize
from slotledger.operators.graph import find_connected_components
from slotledger.operators.joins import lookup
from slotledger.operators.running import max_before, min_after, with_running

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_similar_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``similarity``. Documents known to be connected are not compared again, so the cost of
    a large near-duplicate group scales with its size rather than its number of pairs.

    A text with fewer than ``width`` words is one shingle. A null or wordless text has no shingles
    and matches nothing. A row with a null id also matches nothing, and its component is null. Rows
    with the same id share a component. Other columns are ignored; empty input gives empty output.
    """
    with _enable_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidates(docs, width, JaccardThreshold.at(similarity))
        labeled = candidates.membership.withColumn("label", col("representative"))
        for components in _iter_label_components(candidates):
            labeled = materialize(_relabel(labeled, components))
    return labeled.select(
        "doc_id", "n_shingles", col("label").alias("component_id"), "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id per ``find_similar_groups`` group, with all columns."""
    groups = find_similar_groups(docs, width, similarity)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame holds ``a`` < ``b`` and their ``jaccard``. Both are representatives: the
    smallest ids among documents with identical sets. The second maps each ``doc_id`` to its
    ``representative``. Edge cases are handled as in ``find_similar_groups``, which is preferable
    when there are many near duplicates.
    """
    with _enable_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidates(docs, width, JaccardThreshold.at(similarity))
    pairs = candidates.verify(
        tiles.build_probe_tiles(candidates.members, lit(True)), spanning=False
    )
    return pairs.distinct(), candidates.membership.select(
        "doc_id", "n_shingles", "representative"
    )


@dataclass(frozen=True)
class _Candidates:
    """Candidate cell ``members`` and their ``texts``. Any similar representatives share a cell."""

    width: int
    threshold: JaccardThreshold
    membership: DataFrame
    members: DataFrame
    texts: DataFrame

    def verify(self, tile_rows: DataFrame, spanning: bool = True) -> DataFrame:
        return tiles.verify(tile_rows, self.texts, self.width, self.threshold, spanning)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each step, unless the session already configures this.

    Every step is materialized, so its shuffle files are never reread. The disk then holds only one
    step's shuffle files at a time, rather than all those since the last garbage collection.
    """
    if is_unset := spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _find_candidates(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> _Candidates:
    if width < 1:
        raise ValueError("a shingle has at least one word")
    signatures = _compute_document_signatures(docs, width, threshold)
    membership = materialize(
        _with_representatives(signatures.drop("signature", "reach"))
    )
    duplicates = membership.filter(col("doc_id") != col("representative"))
    postings = (
        filter_by_keys(signatures, duplicates.select("doc_id", "digest"), "anti")
        .filter(col("doc_id").isNotNull())
        .select("doc_id", "n_shingles", inline(arrays_zip("signature", "reach")))
    )
    members = _assign_cells(materialize(_filter_postings_by_size(postings)))
    candidates = filter_by_keys(docs, members.select("doc_id").distinct(), "semi")
    texts = materialize(
        candidates.select(doc_id(), "text").filter(col("text").rlike(WORD_PATTERN))
    )
    if not texts.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        # Deduplicate, since tiles need only one copy of each row.
        texts = materialize(texts.distinct())
    return _Candidates(width, threshold, membership, members, texts)


def _compute_document_signatures(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute and materialize the size, digest and signatures of each row's shingle set.

    If a document's first lookup finds too few rare shingles, its ``text`` is retained for a second
    pass that looks up all of them. The full corpus is therefore shuffled at most once.
    """
    keyed_docs = docs.select(doc_id(), text_hash(), text_or_empty().alias("text"))
    top_shingles, overflow_shingles = find_frequent_shingles(keyed_docs, width)

    def run_pass(df: DataFrame, get_required_rare: Callable[[int], int]) -> DataFrame:
        def build_signatures(shingles: np.ndarray, looked_up: pa.ListScalar) -> tuple:
            magnitudes = top_shingles.magnitudes(
                shingles, looked_up.values, get_required_rare(len(shingles))
            )
            if magnitudes is None:
                return True, np.empty(0, np.int64), np.empty(0, np.int64)
            return False, *compute_signatures(shingles, magnitudes, threshold)

        def process_batch(
            ids: pa.Array, hashes: pa.Array, texts: pa.Array, lookups: pa.Array
        ) -> list:
            shingle_sets = compute_shingle_sets(texts, width)
            needs_retry, *prefixes = zip(*map(build_signatures, shingle_sets, lookups))
            sizes = list(map(len, shingle_sets))
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            retry_texts = pc.if_else(pa.array(needs_retry), texts, None)
            return [
                ids,
                hashes,
                sizes,
                digests,
                *map(list_column, prefixes),
                retry_texts,
            ]

        schema = (
            "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary,"
            " signature array<bigint>, reach array<bigint>, text string"
        )
        df = with_shingle_frequencies(
            df, width, top_shingles, overflow_shingles, get_required_rare
        )
        return materialize(map_batches(df, process_batch, schema))

    signatures = run_pass(keyed_docs, threshold.to_prove)
    if overflow_shingles is not None:
        is_done = col("text").isNull()
        retried = run_pass(
            signatures.filter(~is_done).select(keyed_docs.columns), lambda size: size
        )
        signatures = signatures.filter(is_done).unionByName(retried)
    return signatures.drop("text")


def _with_representatives(shingle_sets: DataFrame) -> DataFrame:
    """Add ``representative``, the smallest id with an identical set. Empty sets never match."""
    duplicate_sets = (
        shingle_sets.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least"), F.count("doc_id").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    representative = when(col("doc_id") > col("least"), col("least"))
    return (
        lookup(
            shingle_sets,
            duplicate_sets,
            ["digest"],
            spread_by=DOCUMENT_KEY,
            likely_small=True,
        )
        .withColumn("representative", coalesce(representative, "doc_id"))
        .drop("least")
    )


def _filter_postings_by_size(postings: DataFrame) -> DataFrame:
    """Keep the postings that share a signature with another set of compatible size.

    Sizes are compatible if the larger set's size does not exceed the smaller set's ``reach``.
    """
    windowed_postings = with_running(
        postings,
        ["signature"],
        ["n_shingles", "doc_id"],
        reach_from_below=max_before("reach"),
        next_size=min_after("n_shingles"),
    )
    return windowed_postings.filter(
        (col("n_shingles") <= col("reach_from_below"))
        | (col("next_size") <= col("reach"))
    ).select(postings.columns)


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Return one row per cell and document, with the cell's ``blocks`` and the id as ``label``.

    A signature is assigned to the cell of the document with the fewest rarer tokens before it.
    Among near duplicates this is the least edited document, which most of the others match.
    """
    centrality = struct((-col("reach") / col("n_shingles")).alias("rank"), "doc_id")
    signature_cells = postings.groupBy("signature").agg(
        F.min(centrality)["doc_id"].alias("cell")
    )
    members = materialize(
        lookup(postings, signature_cells, ["signature"], "inner", spread_by=["doc_id"])
        .select("cell", "doc_id", "n_shingles")
        .distinct()
    )
    cells = (
        members.groupBy("cell")
        .agg(
            tiles.count_required_blocks(lit(True)).alias("blocks"),
            F.count("*").alias("documents"),
        )
        .filter(col("documents") > 1)
        .drop("documents")
    )
    return materialize(tiles.with_cell(members, cells)).withColumn(
        "label", col("doc_id")
    )


def _iter_label_components(candidates: _Candidates) -> Iterator[DataFrame]:
    """Yield connected components of labels, each to be applied on top of the previous ones.

    Comparing within blocks takes linear work and resolves all but the largest cells. Reassigning
    their members to new blocks merges components across blocks, and repeats while it makes enough
    progress. Members still outside a cell's largest component are compared with the whole cell.
    """
    members = candidates.members
    n_unresolved = math.inf
    for iteration in count():
        components = find_connected_components(
            candidates.verify(tiles.build_single_block_tiles(members, iteration))
        )
        yield components
        members = _find_unresolved_members(
            materialize(_relabel(members.filter(col("blocks") > 1), components))
        )
        n_unresolved, n_previous = (
            members.filter("is_outside").select("label").distinct().count(),
            n_unresolved,
        )
        if n_unresolved <= tiles.BLOCK_DOCUMENTS or n_unresolved > n_previous * 0.75:
            break
    if n_unresolved:
        yield find_connected_components(
            candidates.verify(tiles.build_probe_tiles(members, col("is_outside")))
        )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-label cells; ``is_outside`` flags all but the most common label."""
    cells = (
        members.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.max(struct("count", "label"))["label"].alias("commonest"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    is_outside = col("label") != col("commonest")
    return materialize(
        tiles.with_cell(members, cells)
        .withColumn("is_outside", is_outside)
        .drop("commonest", "n")
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.withColumnRenamed("node", "label")
    return (
        lookup(df, label_mapping, ["label"], spread_by=["doc_id"])
        .withColumn("label", coalesce("group_id", "label"))
        .drop("group_id")
    )

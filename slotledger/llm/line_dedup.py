"""Line-level deduplication: remove runs of consecutive lines seen earlier in the corpus.

1. Winnow: select the minimum line hash in every minimal window that qualifies as a run. Identical
   runs contain identical windows, so they are guaranteed to select the same fingerprints.
2. Join the selected positions on fingerprint and keep those that occur more than once.
3. Expand each position to the windows that selected it. Windows with identical content are
   duplicates. They are grouped rather than compared pairwise, however frequent the line is.
4. Remove all but the first occurrence. Overlapping windows together cover the whole duplicate run.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting",
SIGMOD 2003. Only hashes and line numbers are shuffled before the last step.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from slotledger.llm.batches import map_batches
from slotledger.llm.expressions import doc_id, let, text_or_empty
from slotledger.llm.selection import DOCUMENT_KEY, join_decisions, text_hash
from slotledger.operators.frames import materialize
from slotledger.operators.joins import join_on, lookup


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: both ``min_lines`` and ``min_words``, or ``passage_words`` alone.

    A single long paragraph therefore qualifies, while a few closing braces do not.
    """

    min_lines: int = 3
    min_words: int = 12
    passage_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words, self.passage_words) < 1:
            raise ValueError("a run has at least one line and one word")

    def windows(self, word_counts: Sequence[int]) -> set[tuple[int, int]]:
        """Return slice bounds for the shortest runs that start or end at each line."""
        word_offsets = [0, *accumulate(word_counts)]
        bounds = set()
        for i, offset in enumerate(word_offsets):
            end = max(
                i + self.min_lines, bisect_left(word_offsets, offset + self.min_words)
            )
            bounds.add(
                (i, min(end, bisect_left(word_offsets, offset + self.passage_words)))
            )
            start = min(
                i - self.min_lines,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            bounds.add(
                (
                    max(
                        start,
                        bisect_right(word_offsets, offset - self.passage_words) - 1,
                    ),
                    i,
                )
            )
        return {
            (start, end)
            for start, end in bounds
            if start >= 0 and end < len(word_offsets)
        }


def dedup_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and add ``n_lines_removed``.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines don't break a run and are
    kept or removed with the preceding line. Occurrences are ordered by ``doc_id`` (nulls first),
    then line number, and the first of every line is kept. A fully duplicated text becomes empty.

    Null texts stay null. Rows with the same ID and text count as one document and get the same
    result; different texts sharing an ID are ordered by hash. Other columns pass through, but an
    existing ``n_lines_removed`` is overwritten. Empty input produces empty output.
    """
    join_keys = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    joined_df, decision = join_decisions(
        docs, repeated_lines(docs, thresholds), join_keys, "left"
    )
    removed_lines = decision["lines"]
    text = when(removed_lines.isNull(), col("text")).otherwise(
        _drop_lines(removed_lines)
    )
    removed_count = zeroifnull(array_size(removed_lines)).cast("bigint")
    return joined_df.withColumns({"text": text, "n_lines_removed": removed_count}).drop(
        decision
    )


def repeated_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return the zero-based line numbers to remove, as ``lines``, for each affected document."""
    winnowed_df = materialize(_winnow_documents(docs, thresholds))
    runs_df = materialize(
        _expand_to_windows(winnowed_df, _find_shared_positions(winnowed_df))
    )
    position = F.struct(*DOCUMENT_KEY, "first_line")
    duplicates_df = (
        runs_df.groupBy("fingerprint", "extension")
        .agg(F.min(position).alias("earliest"), count("*").alias("places"))
        .filter(col("places") > 1)
    )
    return (
        lookup(
            runs_df,
            duplicates_df,
            ["fingerprint", "extension"],
            "inner",
            spread_by=[position],
        )
        .filter(position > col("earliest"))
        .select(
            *DOCUMENT_KEY, explode(sequence("first_line", "last_line")).alias("line")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def winnow(
    hashes: list[int], word_counts: Sequence[int], thresholds: RunThresholds
) -> Iterator[dict]:
    """Yield each window with the position of its minimum hash, taking the leftmost on ties."""
    for start, end in sorted(thresholds.windows(word_counts)):
        yield {
            "start": start,
            "end": end,
            "pick": hashes.index(min(hashes[start:end]), start),
        }


def _winnow_documents(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Compute the ``hashes`` of each document's non-blank lines and the ``windows`` over them.

    ``numbers`` holds the original line numbers of those lines, followed by the total line count.
    """

    def winnow_text(text: bytes) -> tuple[list, list, list]:
        lines = {
            i: line
            for i, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        }
        hashes = [xxhash.xxh3_64_intdigest(line) - 2**63 for line in lines.values()]
        # Cap the split, since words beyond passage_words don't affect any window.
        word_counts = [
            len(line.split(maxsplit=thresholds.passage_words))
            for line in lines.values()
        ]
        return (
            [*lines, text.count(b"\n") + 1],
            hashes,
            list(winnow(hashes, word_counts, thresholds)),
        )

    def winnow_batch(ids: pa.Array, text_hashes: pa.Array, texts: pa.Array) -> list:
        return [ids, text_hashes, *zip(*map(winnow_text, texts.to_pylist()))]

    return map_batches(
        docs.select(
            doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
        ),
        winnow_batch,
        "doc_id bigint, text_hash bigint, numbers array<int>, hashes array<bigint>,"
        " windows array<struct<start: int, end: int, pick: int>>",
    )


def _find_shared_positions(winnowed_df: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint was also selected at another position."""
    fingerprints_df = winnowed_df.select(
        *DOCUMENT_KEY,
        inline(
            transform(
                array_distinct("windows.pick"),
                lambda pos: F.struct(
                    pos.alias("pick"), col("hashes")[pos].alias("fingerprint")
                ),
            )
        ),
    )
    shared_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    return lookup(
        fingerprints_df,
        shared_df,
        ["fingerprint"],
        "semi",
        spread_by=[*DOCUMENT_KEY, "pick"],
    )


def _expand_to_windows(winnowed_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the line range and combined hash of each window that selected a given position."""
    shared_df = positions_df.groupBy(*DOCUMENT_KEY).agg(
        collect_set("pick").alias("shared")
    )
    matched_df = join_on(winnowed_df, shared_df, DOCUMENT_KEY, "inner", null_safe=True)

    def expand_row(
        line_numbers: list, hashes: list, windows: list, positions: list
    ) -> list[tuple]:
        shared_positions = set(positions)
        return [
            (
                hashes[pos],
                _hash_sequence(hashes[start:end]),
                line_numbers[start],
                line_numbers[end] - 1,
            )
            for start, end, pos in map(dict.values, windows)
            if pos in shared_positions
        ]

    def expand_batch(ids: pa.Array, text_hashes: pa.Array, *columns: pa.Array) -> list:
        return [
            ids,
            text_hashes,
            list(map(expand_row, *(column.to_pylist() for column in columns))),
        ]

    expanded_df = map_batches(
        matched_df,
        expand_batch,
        "doc_id bigint, text_hash bigint, runs array<struct<"
        "fingerprint: bigint, extension: bigint, first_line: int, last_line: int>>",
    )
    return expanded_df.select(*DOCUMENT_KEY, inline("runs"))


def _hash_sequence(hashes: list[int]) -> int:
    return xxhash.xxh3_64_intdigest(struct.pack(f"<{len(hashes)}q", *hashes)) - 2**63


def _drop_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return let(split("text", "\n"), join_remaining_lines)

"""Document fingerprints built from closed syncmers and compared by anchor position.

A k-character substring (k-mer) is an anchor if its s-character substring (s-mer) with the smallest
hash is its first or last. This depends only on the k-mer itself, so an edit elsewhere never removes
an anchor, and at least one of any k - s consecutive k-mers is selected. Texts with a common
substring of 2k - s - 1 characters therefore share an anchor.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences", PeerJ 2021.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, inline, lit, make_valid_utf8

from slotledger.llm.batches import combine_hashes, list_column, map_batches, map_texts
from slotledger.llm.expressions import doc_id

# A fingerprint is a Base64-encoded array of anchors: (hash, distance from the previous anchor).
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])

# Two matches count as aligned if their offsets differ by at most this many characters.
MAX_DRIFT = 64

# Anchors do not depend on context, so long texts are processed in chunks to bound memory use.
CHARS_AT_ONCE = 2**16


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of ``k`` code points based on their substrings of length ``s``."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor positions and 32-bit hashes, using the whole text if it has no anchor."""
        chunk_starts = range(0, len(text) - self.k + 1, CHARS_AT_ONCE)
        chunk_anchors = [self._anchors_from(text, start) for start in chunk_starts]
        if any(len(positions) for positions, _ in chunk_anchors):
            return tuple(map(np.concatenate, zip(*chunk_anchors)))
        fallback_hashes = [xxhash.xxh32_intdigest(text.encode())] if text else []
        return np.zeros(len(fallback_hashes), np.int64), np.array(
            fallback_hashes, np.uint32
        )

    def inner_hashes(self, text: str) -> np.ndarray:
        """Hash each sliding window of ``s`` code points."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.zeros(len(code_points) - self.s + 1, np.uint64)
        for offset in range(self.s):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        return hashes

    def fingerprint(self, text: str) -> str:
        positions, hashes = self.anchors(text)
        packed = np.empty(len(hashes), _ANCHOR_DTYPE)
        packed["hash"] = hashes
        packed["step"][:1] = positions[:1]
        packed["step"][1:] = positions[1:] - positions[:-1]
        return base64.b64encode(packed.tobytes()).decode()

    def fingerprints(self, texts: pa.Array) -> list[str]:
        return list(map(self.fingerprint, texts.to_pylist()))

    def _anchors_from(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray]:
        smers = self.inner_hashes(text[start : start + CHARS_AT_ONCE + self.k - 1])
        last_offset = self.k - self.s
        mins = _rolling_min(smers, last_offset + 1)
        positions = np.flatnonzero(
            (mins == smers[:-last_offset]) | (mins == smers[last_offset:])
        )
        hashes = smers[positions + last_offset]
        for offset in range(0, last_offset, self.s):
            hashes = combine_hashes(hashes, smers[positions + offset])
        return start + positions, (hashes >> np.uint64(32)).astype(np.uint32)


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    Identical texts have identical fingerprints, whose size grows with the text. Null or empty text
    yields the empty string. Other columns are ignored, and there is no shuffle.
    """
    return map_texts(
        docs, lambda texts: [syncmers.fingerprints(texts)], "fingerprint string"
    )


def list_anchors(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return one row per anchor: ``doc_id``, code point ``position`` and the hash as a join key."""

    def extract_anchors(texts: pa.Array) -> list:
        return list(map(list_column, zip(*map(syncmers.anchors, texts.to_pylist()))))

    anchors = map_texts(
        docs, extract_anchors, "position array<bigint>, anchor array<bigint>"
    )
    return anchors.select("doc_id", inline(arrays_zip("position", "anchor")))


def compare_texts(
    df: DataFrame,
    other_columns: Sequence[str],
    keep: Sequence[str] = (),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Fingerprint and compare each row's ``text`` and ``other_columns``, such as later versions.

    Returns ``doc_id``, the ``keep`` columns and ``fingerprint``. Each other text column adds
    ``<name>_fingerprint`` and ``near_<name>``, its similarity to ``text`` (see ``likeness``).
    Null text is treated as empty, and there is one output row per input row.
    """
    passthrough_schema = df.select(doc_id(), *keep).schema
    texts = [
        make_valid_utf8(coalesce(name, lit(""))) for name in ("text", *other_columns)
    ]

    def compare_batch(*columns: pa.Array) -> list:
        baseline, *variants = map(
            syncmers.fingerprints, columns[len(passthrough_schema) :]
        )
        similarities = [list(map(likeness, baseline, variant)) for variant in variants]
        return [*columns[: len(passthrough_schema)], baseline, *variants, *similarities]

    schema = [
        passthrough_schema.toNullable().toDDL(),
        "fingerprint string",
        *[f"`{name}_fingerprint` string" for name in other_columns],
        *[f"`near_{name}` double" for name in other_columns],
    ]
    return map_batches(
        df.select(doc_id(), *keep, *texts), compare_batch, ", ".join(schema)
    )


def likeness(first: str, second: str) -> float:
    """Return the fraction of two fingerprints' anchors that align, from 0 to 1 (1 if identical).

    The n-th occurrence of a hash matches its n-th occurrence in the other fingerprint. A match is
    aligned if another has a similar offset between the texts, which is typical of a shared passage
    but not of a chance match.
    """
    if first == second:
        return 1.0
    (keys, positions), (other_keys, other_positions) = _unpack_fingerprint(
        first
    ), _unpack_fingerprint(second)
    if not len(keys) or not len(other_keys):
        return 0.0
    indices = other_keys[:-1].searchsorted(keys)
    offsets = np.sort(
        (positions - other_positions[indices])[other_keys[indices] == keys]
    )
    n_matches = len(offsets)
    if n_matches and min(len(keys), len(other_keys)) > 1:
        is_close = offsets[1:] - offsets[:-1] <= MAX_DRIFT
        n_matches = np.count_nonzero(
            np.append(is_close, False) | np.append(False, is_close)
        )
    return float(n_matches / (len(keys) + len(other_keys) - n_matches))


def _unpack_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into sorted (hash, occurrence) anchor keys and their positions."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    positions = anchors["step"].cumsum(dtype=np.int64)
    sorted_anchors = np.sort(anchors["hash"].astype(np.int64) << 31 | positions)
    hashes = sorted_anchors >> 31
    occurrence = np.arange(len(hashes)) - hashes.searchsorted(hashes)
    return hashes << 31 | occurrence, sorted_anchors & (2**31 - 1)


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values

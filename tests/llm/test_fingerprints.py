"""Test syncmer anchors against their definition, and similarity scores for edited text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotledger.llm.fingerprints import (
    Syncmers,
    compare_texts,
    fingerprint_documents,
    likeness,
    list_anchors,
)
from tests.llm.texts import make_random_text

TEXT = make_random_text(400, "text") + " é😀字 " + make_random_text(400, "more")
fingerprint = Syncmers().fingerprint


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(k=11, s=4), Syncmers(k=2, s=1)]
)
def test_anchors_are_closed_syncmers(syncmers):
    def is_closed_syncmer(kmer: str) -> bool:
        smer_hashes = syncmers.inner_hashes(kmer).tolist()
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    kmers = [TEXT[i : i + syncmers.k] for i in range(len(TEXT) - syncmers.k + 1)]
    positions, hashes = syncmers.anchors(TEXT)
    assert positions.tolist() == [
        i for i, kmer in enumerate(kmers) if is_closed_syncmer(kmer)
    ]
    assert hashes.tolist() == [syncmers.anchors(kmers[i])[1][0] for i in positions]
    assert np.diff(positions).max() <= syncmers.k - syncmers.s


def test_fingerprint_is_independent_of_chunk_size(monkeypatch):
    expected = fingerprint(TEXT)
    monkeypatch.setattr("slotledger.llm.fingerprints.CHARS_AT_ONCE", 7)
    assert fingerprint(TEXT) == expected


def test_similarity_approximates_text_overlap():
    half = len(TEXT) // 2
    unrelated_text = make_random_text(800, "other")
    expected = {
        TEXT: 1,
        "A new opening. " + TEXT: 1,
        TEXT[half:] + TEXT[:half]: 1,
        TEXT[:half]: 1 / 2,
        TEXT[:half] + unrelated_text[:half]: 1 / 3,
        TEXT * 4: 1 / 4,
        unrelated_text: 0,
        "": 0,
    }
    for text, overlap in expected.items():
        similarity = likeness(fingerprint(TEXT), fingerprint(text))
        assert similarity == pytest.approx(overlap, abs=0.05) and 0 <= similarity <= 1
        assert similarity == likeness(fingerprint(text), fingerprint(TEXT))


def test_similarity_ignores_misaligned_anchors():
    positions, _ = Syncmers().anchors(TEXT)
    reordered_text = "#".join(TEXT[i : i + 32] for i in positions[::-40])
    assert set(Syncmers().anchors(reordered_text)[1]) & set(Syncmers().anchors(TEXT)[1])
    assert likeness(fingerprint(TEXT), fingerprint(reordered_text)) == 0


def test_short_texts_match_only_themselves():
    fingerprints = [fingerprint(text) for text in ("", "a", "b", "a" * 31)]
    assert [[likeness(a, b) for b in fingerprints] for a in fingerprints] == np.eye(
        4
    ).tolist()


def test_anchor_join_recovers_passage_offset(corpus):
    anchors = list_anchors(corpus([TEXT, "😀" * 7 + TEXT[100:900]]))
    left, right = (anchors.filter(col("doc_id") == i).alias(f"d{i}") for i in (0, 1))
    offsets = (
        left.join(right, "anchor").selectExpr("d0.position - d1.position").collect()
    )
    assert len(offsets) > 30 and set(offsets) == {(93,)}


def test_fingerprinting_handles_edge_case_rows(odd):
    expected = Counter(
        (row.doc_id, fingerprint(row.text or "")) for row in odd.collect()
    )
    assert Counter(fingerprint_documents(odd).collect()) == expected
    versions = odd.withColumns({"same": col("text"), "lost": lit(None).cast("string")})
    comparisons = compare_texts(versions, ["same", "lost"], keep=["label"])
    assert Counter(comparisons.select("doc_id", "fingerprint").collect()) == expected
    for row in comparisons.collect():
        assert (row.label, row.near_same, row.near_lost) == (
            "mine",
            1,
            row.doc_id in (1, 2),
        )

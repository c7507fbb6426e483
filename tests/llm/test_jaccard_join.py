"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from slotledger.llm import frequencies, jaccard_join, selection, tiles
from slotledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from slotledger.llm.prefixes import JaccardThreshold, compute_signatures
from slotledger.llm.queries import near_duplicate_groups, read_documents
from tests.builders import index_by_key
from tests.llm.texts import make_random_words, make_random_text, split_words


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + bool(words))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingle_sets: dict, similarity: float) -> dict:
    threshold = Fraction(str(similarity))
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a] and 0.4 < len(shingle_sets[b]) / len(shingle_sets[a]) < 2.5
    )
    return {
        (a, b): overlap / (total_size - overlap)
        for a, b, overlap, total_size in overlaps
        if overlap and overlap >= threshold * (total_size - overlap)
    }


def reference_clusters(texts: dict, width: int, similarity: float) -> dict:
    shingle_sets = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in reference_similar_pairs(shingle_sets, similarity):
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def make_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates of varied lengths, with many pairs close to the thresholds."""
    rng, texts = Random(seed), []
    for length in (1, 2, 3, 4, 6, 9, 12, 18, 34, 66, 130, 130, 260):
        base_words = make_random_words(length, rng.random())
        for _ in range(25):
            words = list(base_words)
            for _ in range(rng.randrange(1 + length // 25 + 2)):
                position = rng.randrange(len(words) + 1)
                inserted = rng.choices("xyXÉé", k=rng.randrange(2))
                words[position : position + rng.randrange(2)] = inserted
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_sets_at_threshold_share_a_signature_within_size_bounds(similarity):
    rng = np.random.default_rng(0)
    threshold = JaccardThreshold.at(similarity)
    for _ in range(500):
        union_size = int(rng.integers(1, 150))
        tokens = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        magnitudes = rng.choice(
            [0, 2, 5, 10, 14], union_size, p=rng.dirichlet([0.4] * 5)
        )
        # Tokens unique to one set sort first, which is the worst case for prefix filtering.
        unshared = magnitudes.argsort(kind="stable")[
            : union_size - threshold.least_overlap(union_size)
        ]
        mask = rng.random(len(unshared)) < rng.random()
        index_sets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in (unshared[mask], unshared[~mask])
        ]
        (a, max_size_a), (b, max_size_b) = (
            compute_signatures(tokens[indices], magnitudes[indices], threshold)
            for indices in index_sets
        )
        assert set(a[max_size_a >= len(index_sets[1])]) & set(
            b[max_size_b >= len(index_sets[0])]
        )


def test_single_shared_token_yields_candidate_pair_only_if_rare():
    first, second = (
        np.array([1, *range(start, start + 39)], np.uint64) for start in (100, 200)
    )

    def get_shared_signatures(magnitude: int) -> set:
        magnitudes = np.full(40, magnitude)
        threshold = JaccardThreshold.at(0.8)
        a, b = (
            compute_signatures(tokens, magnitudes, threshold)[0]
            for tokens in (first, second)
        )
        return set(a) & set(b)

    assert (
        get_shared_signatures(0)
        and not get_shared_signatures(5)
        and not get_shared_signatures(12)
    )


def test_signature_count_is_linear_in_set_size():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    assert len(
        compute_signatures(tokens, np.full(len(tokens), 12), JaccardThreshold.at(0.8))[
            0
        ]
    ) < 2 * len(tokens)


@pytest.mark.parametrize(
    ("width", "similarity", "block"), [(3, 0.9, 4), (5, 0.8, 100), (1, 0.5, 9)]
)
def test_groups_match_brute_force(
    corpus, spark_at_scale, monkeypatch, width, similarity, block
):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(tiles, "LARGE_BLOCK_DOCUMENTS", block + 1)
    texts = make_near_duplicates(width)
    groups = find_similar_groups(corpus(texts, spark_at_scale), width, similarity)
    expected = reference_clusters(dict(enumerate(texts)), width, similarity)
    assert index_by_key(groups, "doc_id", "n_shingles", "component_id") == expected


def test_pairs_match_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(tiles, "LARGE_BLOCK_DOCUMENTS", 6)
    texts = make_near_duplicates(0)
    representatives = {
        reference_shingles(text, 3): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    pairs, membership = find_similar_pairs(corpus(texts), 3, 0.8)
    expected = reference_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}, 0.8
    )
    assert {(a, b): jaccard for a, b, jaccard in pairs.collect()} == expected
    assert index_by_key(membership, "doc_id", "representative") == {
        doc_id: representatives[reference_shingles(text, 3)] if text else doc_id
        for doc_id, text in enumerate(texts)
    }


def test_signatures_are_independent_of_broadcast_limit(corpus, monkeypatch):
    passages = [make_random_text(40, i) for i in range(8)]
    texts_with_passage = [
        f"{passages[i % 8]} {make_random_text(i, 'own' * i)}" for i in range(100)
    ]
    docs = corpus([*make_near_duplicates(0), *texts_with_passage, None])

    def collect_signatures() -> list:
        return sorted(
            jaccard_join._compute_document_signatures(
                docs, 3, JaccardThreshold.at(0.9)
            ).collect()
        )

    expected = collect_signatures()
    for broadcast_limit in (0, 700):
        monkeypatch.setattr(frequencies, "MAX_BROADCAST_SHINGLES", broadcast_limit)
        assert collect_signatures() == expected
    # Shrink the address space so that most document addresses collide.
    monkeypatch.setattr(frequencies, "ADDRESS_BITS_SAVED", 32)
    assert collect_signatures() == expected


def test_groups_match_brute_force_with_broadcast_disabled(
    corpus, spark_at_scale, monkeypatch
):
    monkeypatch.setattr(frequencies, "MAX_BROADCAST_SHINGLES", 0)
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 0)
    texts = [*make_near_duplicates(2), None]
    groups = find_similar_groups(corpus(texts, spark_at_scale))
    expected = reference_clusters(dict(enumerate(texts)), 5, 0.8)
    assert index_by_key(groups, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("own", [None, "false"])
def test_shuffle_cleanup_setting_is_preserved_on_error(corpus, spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(jaccard_join.SHUFFLE_CLEANUP_SETTING, own)
    with pytest.raises(ValueError, match="at least one word"):
        find_similar_groups(corpus(["text"], session), width=0)
    assert session.conf.get(jaccard_join.SHUFFLE_CLEANUP_SETTING, None) == own


def test_full_table_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = reference_clusters(
        index_by_key(read_documents(spark, data_dir), "doc_id", "text"), 3, 0.9
    )
    groups = near_duplicate_groups(spark, data_dir)
    assert index_by_key(groups, "doc_id", "n_shingles", "component_id") == expected


def test_drops_transitive_duplicates_but_keeps_documents_sharing_a_passage(corpus):
    words = make_random_words(300, 0)
    passage = make_random_text(60, "passage")
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts_with_passage = [f"{passage} {make_random_text(30, i)}" for i in range(1, 40)]
    deduplicated = drop_near_duplicates(
        corpus(chain + texts_with_passage + [(3, chain[3], "a")] * 50)
    )
    assert sorted(row.text for row in deduplicated.collect()) == sorted(
        [chain[0], *texts_with_passage]
    )


def test_handles_edge_case_rows(odd):
    copies = odd.selectExpr("doc_id + 10 AS doc_id", "* EXCEPT (doc_id)")
    groups = find_similar_groups(odd.unionByName(copies)).select(
        "doc_id", "n_shingles", "component_id"
    )
    singletons = {(doc_id, 0, doc_id): 1 for doc_id in (1, 2, 3, 11, 12, 13)}
    clustered = {(4, 56, 4): 2, (14, 56, 4): 2, (5, 199_996, 5): 1, (15, 199_996, 5): 1}
    assert Counter(groups.collect()) == {**singletons, **clustered, (None, 1, None): 2}
    deduplicated = drop_near_duplicates(odd.unionByName(copies.filter("doc_id > 13")))
    assert Counter(deduplicated.collect()) == Counter(odd.collect())

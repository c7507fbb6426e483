"""Prefix filtering with k-wise signatures: two similar sets always share at least one signature.

A set's tokens are sorted by ascending frequency and partitioned into groups. Each rare token is
its own signature; in a group of frequent tokens, every k-combination is a signature. Two sets
with no common signature share fewer than k tokens per group, so each token from a group's k-th
onward raises the lower bound on tokens missing from the other set (the prefix's coverage) by one.
The prefix is extended until its coverage exceeds the number of missing tokens the threshold allows.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text",
SIGMOD 2016.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from slotledger.llm.batches import combine_hashes

# Frequent tokens form pairs, or triples once their document frequency reaches 2 ** 10.
MIN_TRIPLE_MAGNITUDE = 10


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as an integer ratio, so pairs exactly at the threshold match."""

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> JaccardThreshold:
        ratio = Fraction(similarity).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*ratio.as_integer_ratio())

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any matching set, which is also its minimum size."""
        return -(-size * self.shared // self.of)

    def to_prove(self, size: int) -> int:
        """Return how many of a set's tokens a candidate must be missing to be pruned."""
        return size - self.least_overlap(size) + 1

    def largest_partner(self, size: int, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum candidate size that meets the threshold with the given ``overlap``."""
        return overlap * (self.of + self.shared) // self.shared - size


def compute_signatures(
    tokens: np.ndarray, log_frequencies: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a sorted set of ``tokens`` and the maximum candidate size for each.

    That is the size of the largest matching set for which it can be the first shared signature.

    Larger sets partition their frequent tokens into more groups, keeping the combination count
    proportional to the prefix length. Two sets are compared using the smaller one's grouping, so a
    set near the lower bound of its size class also gets signatures for the class below.
    """
    size = len(tokens)
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = log_frequencies.argsort(kind="stable")
    tokens = tokens[order]
    log_frequencies = log_frequencies[order]
    signatures, missing_counts = [], []
    for size_class in range(
        threshold.least_overlap(size).bit_length(), size.bit_length() + 1
    ):
        num_groups = _groups_per_class(2 ** (size_class - 1), threshold)
        for hashes, min_missing in _iter_prefix_signatures(
            tokens, log_frequencies, threshold.to_prove(size), num_groups
        ):
            signatures.append(combine_hashes(hashes, np.uint64(size_class)))
            missing_counts.append(min_missing)
    max_candidate_sizes = threshold.largest_partner(
        size, size - np.concatenate(missing_counts)
    )
    return np.concatenate(signatures).view(np.int64), max_candidate_sizes


def _groups_per_class(min_size: int, threshold: JaccardThreshold) -> int:
    """Return the group count: about one per allowed missing token, or 0 if too small to combine.

    The first token of a pair group and the first two of a triple group add no coverage. Their
    total must stay below the minimum overlap, or no prefix may reach the required coverage.
    """
    return min(
        threshold.to_prove(min_size), (threshold.least_overlap(min_size) - 1) // 3
    )


def _iter_prefix_signatures(
    tokens: np.ndarray,
    log_frequencies: np.ndarray,
    required_coverage: int,
    num_groups: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures with the minimum tokens missing from a set sharing no earlier signature."""
    num_singles = (
        min(required_coverage, int(log_frequencies.searchsorted(1)))
        if num_groups
        else required_coverage
    )
    yield tokens[:num_singles], np.arange(num_singles)
    if num_singles == required_coverage:
        return

    tokens = tokens[num_singles:]
    arity = np.where(log_frequencies[num_singles:] >= MIN_TRIPLE_MAGNITUDE, 3, 2)
    group_ids = arity * num_groups + (tokens % np.uint64(num_groups)).astype(np.int64)
    group_order = group_ids.argsort(kind="stable")
    rank_in_group = np.empty_like(group_order)
    rank_in_group[group_order] = np.arange(len(tokens)) - group_ids[
        group_order
    ].searchsorted(group_ids[group_order])
    adds_coverage = rank_in_group >= arity - 1
    coverage_before = num_singles + adds_coverage.cumsum() - adds_coverage

    prefix_indices = group_order[coverage_before[group_order] < required_coverage]
    tokens, arity, rank_in_group, coverage_before = (
        array[prefix_indices]
        for array in (tokens, arity, rank_in_group, coverage_before)
    )
    for k in (2, 3):
        indices = np.flatnonzero(arity == k)
        for offsets in combinations(
            range(1, rank_in_group[indices].max(initial=0) + 1), k - 1
        ):
            last_indices = indices[rank_in_group[indices] >= offsets[-1]]
            hashes = tokens[last_indices]
            for offset in offsets:
                hashes = combine_hashes(hashes, tokens[last_indices - offset])
            yield hashes, coverage_before[last_indices]

"""Compute hashed word shingle sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotledger.llm.batches import (
    combine_hashes,
    hash_strings,
    sorted_distinct,
    split_words,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text shorter than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    ngram_hashes = word_hashes
    short_text_hashes = np.zeros(len(texts), np.uint64)
    for length in range(1, width):
        short_text_hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
        ngram_hashes = combine_hashes(ngram_hashes[:-1], word_hashes[length:])

    shingle_sets = []
    for i, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if end - start >= width:
            shingle_sets.append(sorted_distinct(ngram_hashes[start : end - width + 1]))
        else:
            shingle_sets.append(short_text_hashes[i : i + (end > start)])
    return shingle_sets

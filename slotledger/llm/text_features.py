"""Feature hashing for text, covering word presence and document-level statistics."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotledger.llm.batches import hash_strings, sorted_distinct, split_words

NUM_FEATURES = 2**20

# Word prefixes are also features, so the model generalises to unseen inflections.
STEM_CHARS = 5

# Word shapes whose relative frequencies describe a text's surface form.
WORD_SHAPE_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "no_letters": r"^\PL+$",
    "digits": r"\pN",
    "symbols": r"[^\pL\pN]{2}|[#*$%&|<>]",
    "long": r"^.{20}",
}

# A ratio sets one binary feature per threshold it exceeds, which allows a nonlinear effect.
SHARE_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def extract_hashed_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature indices for each text, or an empty array if it has no words.

    Word features are binary, so a toxic word has the same weight regardless of its frequency or
    the text's length. Case and surrounding punctuation are captured by the shape features instead.
    """
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
    word_buckets = _hash_to_buckets(normalized)
    stem_buckets = _hash_to_buckets(pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS))
    shape_matches = np.stack(
        [
            pc.match_substring_regex(words.distinct, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in WORD_SHAPE_PATTERNS.values()
        ],
        axis=1,
    )
    metrics = [*WORD_SHAPE_PATTERNS, "repeated_words", "repeated_pairs"]
    threshold_buckets = _hash_to_buckets(
        pa.array(
            [
                f"{name} > {threshold}"
                for name in metrics
                for threshold in SHARE_THRESHOLDS
            ]
        )
    )

    def extract_features(codes: np.ndarray) -> np.ndarray:
        if not len(codes):
            return word_buckets[:0]
        word_features = sorted_distinct(word_buckets[codes])
        bigrams = codes[:-1].astype(np.int64) << 32 | codes[1:]
        repeat_counts = [
            len(codes) - len(word_features),
            len(bigrams) - len(sorted_distinct(bigrams)),
        ]
        ratios = np.append(shape_matches[codes].sum(axis=0), repeat_counts) / len(codes)
        ratio_features = threshold_buckets[
            np.greater.outer(ratios, SHARE_THRESHOLDS).ravel()
        ]
        return sorted_distinct(
            np.concatenate([word_features, stem_buckets[codes], ratio_features])
        )

    return [
        extract_features(words.codes[start:end])
        for start, end in pairwise(words.bounds)
    ]


def _hash_to_buckets(strings: pa.Array) -> np.ndarray:
    return (hash_strings(strings) % np.uint64(NUM_FEATURES)).astype(np.int32)

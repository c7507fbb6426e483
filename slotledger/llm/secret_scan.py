"""Detect credentials in text using known patterns and a randomness model.

Two character-level Markov chains are fitted to labelled samples, one to random strings and one to
ordinary identifiers. A long token is flagged when it is far more likely under the first chain.
The scan uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from slotledger.llm.expressions import (
    doc_id,
    let,
    extract_matches,
    running_sums,
    text_or_empty,
)

# Known secret formats: credential assignments, cloud access keys and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"

# Candidate tokens for the randomness model, and their character classes.
TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    "+/_-",
)

SECRET_KINDS = ("assign", "access", "hex", "random")

# Ordinary tokens far outnumber secrets, so require a likelihood ratio of about 3,000.
MIN_LOG_RATIO = 8.0

# Pseudocount for smoothing a character's transition probabilities towards those of its class.
CLASS_PRIOR_WEIGHT = 100

# An embedded image can be a single multi-megabyte token. Score in chunks to bound memory usage.
TRANSITIONS_PER_CHUNK = 256

_CLASS_BY_CHAR = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}
_CODE_POINTS = range(ord(min(_CLASS_BY_CHAR)), ord(max(_CLASS_BY_CHAR)) + 1)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character transition."""

    log_ratios: dict[str, float]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a ``TOKEN_PATTERN`` match; positive favours random."""
        ratios = [
            self.log_ratios.get(chr(a) + chr(b), 0.0)
            for a in _CODE_POINTS
            for b in _CODE_POINTS
        ]
        # A NumPy array becomes a single literal; a list would add an expression node per entry.
        ratio_lookup = lit(np.array(ratios))

        def add_bigram_score(acc: Column, bigram: Column) -> Column:
            first, second = (
                F.ascii(substring(bigram, pos, 1)) - _CODE_POINTS.start
                for pos in (1, 2)
            )
            return acc + zeroifnull(
                get(ratio_lookup, first * len(_CODE_POINTS) + second)
            )

        def add_chunk_score(acc: Column, chunk: Column) -> Column:
            return aggregate(_extract_bigrams(chunk), acc, add_bigram_score)

        return aggregate(_split_overlapping_chunks(token), lit(0.0), add_chunk_score)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``sample`` and ``is_random``, skipping rows where either is null.

    Transitions are counted in Spark, and the alphabet limits the collected result to a few
    thousand bigrams. A model fitted on empty input flags no tokens as random.
    """
    counts = (
        samples.select(
            "is_random", explode(_extract_bigrams(col("sample"))).alias("pair")
        )
        .filter(translate("pair", "".join(_CLASS_BY_CHAR), "") == "")
        .groupBy("is_random", "pair")
        .count()
        .collect()
    )
    random_probs, identifier_probs = (
        _estimate_transition_probabilities(
            {bigram: count for label, bigram, count in counts if label is is_random}
        )
        for is_random in (True, False)
    )
    return RandomnessModel(
        {
            bigram: round(math.log(random_probs[bigram] / identifier_probs[bigram]), 3)
            for bigram in random_probs
        }
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including duplicates and null ids.

    Each secret has a ``kind``, ``start`` and exclusive ``end``, with offsets in code points.
    Secrets are sorted by start, then in ``SECRET_KINDS`` order. Spans of the same kind never
    overlap, but spans of different kinds may. Text is never truncated, and null text yields no
    secrets. Other columns are ignored.
    """
    text = text_or_empty()
    spans = concat(
        _find_match_spans(
            text,
            "assign",
            ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS,
        ),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(
            text,
            "random",
            TOKEN_PATTERN,
            lambda token: model.log_ratio(token) > min_log_ratio,
        ),
    )
    secrets = transform(
        sort_array(spans),
        lambda span: struct(
            lit(list(SECRET_KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.select(doc_id(), secrets.alias("secrets"))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda match: lit(True),
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        fields = [
            start.alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
        ]
        return when(match.isNotNull() & predicate(match), struct(*fields))

    def locate_matches(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + zeroifnull(length(match)),
        )
        spans = array_compact(
            zip_with(matches, running_sums(segment_lengths), build_span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(extract_matches(text, pattern), locate_matches)


def _split_overlapping_chunks(token: Column) -> Column:
    """Split a token into chunks overlapping by one character, so each bigram is in exactly one."""
    pattern = (
        f"(?s)(?=(.{{2,{TRANSITIONS_PER_CHUNK + 1}}})).{{1,{TRANSITIONS_PER_CHUNK}}}"
    )
    return regexp_extract_all(token, lit(pattern), 1)


def _extract_bigrams(token: Column) -> Column:
    return regexp_extract_all(token, lit("(?s)(?=(..))"), 1)


def _estimate_transition_probabilities(
    bigram_counts: dict[str, int],
) -> dict[str, float]:
    """Estimate P(second character | first character) for every bigram.

    Estimates are smoothed towards the class-level probabilities, so unusual words with rarely
    seen characters are not misclassified as random.
    """
    class_transitions = Counter()
    class_totals = Counter()
    char_totals = Counter()
    for (first, second), count in bigram_counts.items():
        class_transitions[_CLASS_BY_CHAR[first], _CLASS_BY_CHAR[second]] += count
        class_totals[_CLASS_BY_CHAR[first]] += count
        char_totals[first] += count

    def estimate_probability(first: str, second: str) -> float:
        from_class = _CLASS_BY_CHAR[first]
        to_class = _CLASS_BY_CHAR[second]
        class_prob = (class_transitions[from_class, to_class] + 1) / (
            class_totals[from_class] + len(CHARACTER_CLASSES)
        )
        smoothed = bigram_counts.get(
            first + second, 0
        ) + CLASS_PRIOR_WEIGHT * class_prob / len(to_class)
        return smoothed / (char_totals[first] + CLASS_PRIOR_WEIGHT)

    return {
        a + b: estimate_probability(a, b)
        for a in _CLASS_BY_CHAR
        for b in _CLASS_BY_CHAR
    }

"""Rule-based quality filtering at the document and host level.

Raw failure rates are unreliable for hosts with few documents, so they are shrunk towards a beta
prior fitted across all hosts (empirical Bayes). Hosts are rejected based on the smoothed rate.
The text column is read once and never shuffled, and only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from slotledger.llm.expressions import (
    WORD_PATTERN,
    doc_id,
    let,
    extract_matches,
    text_or_empty,
)
from slotledger.llm.selection import DOCUMENT_KEY, text_hash, exclude_documents
from slotledger.operators.frames import materialize
from slotledger.operators.joins import lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Keep the prior at least as strong as a uniform prior so one document cannot dominate a host's rate.
MIN_PRIOR_DOCUMENTS = 2.0
MAX_PRIOR_DOCUMENTS = 1e6


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the document and host quality rules."""

    min_words: int = 20
    repeat_words_pct: int = 30
    dup_lines_pct: int = 50
    symbols_per_100_words: int = 25
    capitals_pct: int = 50
    host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on ``compute_text_statistics`` output."""

        def exceeds_pct(count_col: str, max_pct: int, total_col: str) -> Column:
            return 100 * col(count_col) > max_pct * col(total_col)

        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": exceeds_pct(
                "n_repeat_words", self.repeat_words_pct, "n_words"
            ),
            "repeated_lines": exceeds_pct("n_dup_lines", self.dup_lines_pct, "n_lines"),
            "symbols": exceeds_pct("n_symbols", self.symbols_per_100_words, "n_words"),
            "capitals": exceeds_pct("n_capitals", self.capitals_pct, "word_chars"),
        }


@dataclass(frozen=True)
class BetaPrior:
    alpha: float
    beta: float

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (n_failed + self.alpha) / (n_documents + self.alpha + self.beta)


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return text statistics, ``failed_rules`` and the host's result for each input row.

    ``base_failed`` flags texts that are too short or too repetitive. ``kept`` is true when a
    document passes every rule and its host is not rejected.

    Null text is treated as empty and fails as too short. Documents with a null host skip the host
    check. Duplicate rows each count towards their host, and null ids are passed through. Values
    exactly at a threshold pass. Other columns are ignored, and empty input gives empty output.

    Args:
        host: column name or expression for the domain, such as
            ``F.try_parse_url("url", F.lit("HOST"))``.
    """
    failures = limits.failures()
    failed_rules = array_compact(
        array(*[when(failed, name) for name, failed in failures.items()])
    )
    doc_results = materialize(compute_text_statistics(docs, host)).withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "failed_rules": failed_rules,
        }
    )
    host_results = evaluate_hosts(doc_results, limits.host_failure_rate).drop(
        "n_documents", "n_failed"
    )
    return (
        lookup(doc_results, host_results, ["host"], spread_by=DOCUMENT_KEY)
        .fillna({"host_rejected": False})
        .withColumn("kept", (size("failed_rules") == 0) & ~col("host_rejected"))
    )


def drop_rejected(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all columns unchanged."""
    return exclude_documents(
        docs, evaluate_documents(docs, host, limits).filter(~col("kept"))
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return document and failure counts, smoothed failure rate and rejection flag per ``host``."""
    host_counts = materialize(
        doc_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    rate = fit_prior(host_counts).shrink(col("n_failed"), col("n_documents"))
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior for the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so a very large host cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance.
    """
    rate = col("n_failed") / col("n_documents")
    moments = [avg(rate), var_samp(rate), avg(1 / col("n_documents"))]
    # Round so that floating-point summation order cannot change which hosts are rejected.
    mean, variance, mean_inverse_n = host_counts.agg(
        *[F.round(moment, 12) for moment in moments]
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    strength = MAX_PRIOR_DOCUMENTS
    if variance and 0 < mean < 1 and mean_inverse_n < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
            1 - mean_inverse_n
        )
        if correlation > 0:
            strength = min(
                max(1 / correlation - 1, MIN_PRIOR_DOCUMENTS), MAX_PRIOR_DOCUMENTS
            )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def compute_text_statistics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Compute the per-document counts used by the quality rules. Lengths are in code points.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an eight-word window that occurs more
    than once in the text.
    """
    text = text_or_empty()
    tokenized = docs.select(
        doc_id(),
        text_hash(),
        (col(host) if isinstance(host, str) else host).alias("host"),
        text.alias("text"),
        extract_matches(text, WORD_PATTERN).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return tokenized.select(
        *DOCUMENT_KEY,
        "host",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Most texts have no duplicate hashes and skip the sort."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    window_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda pos: xxhash64(F.slice(hashes, pos, REPEAT_WINDOW))
        ),
    )
    windows = transform(
        starts,
        lambda pos: struct(
            concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW)).alias("words"),
            pos.alias("start"),
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(window_hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(let(sort_array(windows), _find_repeat_starts), _count_covered_words)
        )
    )


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, i: Column) -> Column:
        prev_words, next_words = (
            get(sorted_windows, i + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(sorted_windows, has_adjacent_duplicate)["start"])


def _count_covered_words(sorted_starts: Column) -> Column:
    newly_covered = transform(
        sorted_starts,
        lambda start, i: least(start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(newly_covered, lit(0), lambda acc, x: acc + x)

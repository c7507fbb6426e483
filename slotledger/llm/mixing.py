"""Mix data sources according to target weights, with a cap on document repetition.

Capped water-filling converts the weights into a target word count per source. Each document is
repeated once per full epoch of its source, and a seeded sample fills the fractional epoch.
Planning runs on a narrow table of sizes; the text is read only to count words and emit copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from slotledger.llm.expressions import WORD_PATTERN, doc_id, text_or_empty
from slotledger.llm.selection import join_decisions
from slotledger.operators.frames import materialize
from slotledger.operators.joins import join_on, lookup
from slotledger.operators.running import sum_before, with_running_in_blocks
from slotledger.operators.skew import get_shuffle_partitions

# A long document at the end of the sample can make a small source miss its target. While the
# relative error exceeds this tolerance, shorter documents are added or removed to compensate.
TARGET_TOLERANCE = 0.002
MAX_DRAWS = 4


@dataclass(frozen=True)
class MixConfig:
    """Size limits and sampling seed for the data mix.

    Attributes:
        budget: word count of the mix, as a multiple of the total input word count.
        max_epochs: maximum contribution of a source, as a multiple of its own word count.
        seed: seed for sampling the documents of the fractional epochs.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per input row with the number of ``copies`` to include in the mix.

    ``size`` is the document's word count and ``taken`` is the total across its copies;
    ``source_size`` and ``target`` describe its source. Documents are never split, so a source
    misses its target by at most half a document. The result is deterministic for a given seed and
    input, regardless of row order or partitioning.

    A null source is treated like any other. Null or empty texts have size 0 and get only full
    epochs. Sources without a positive weight get no copies; if the rest cannot fill the budget,
    they are all capped at ``max_epochs``. Duplicate rows count separately and get the same number
    of copies. Null IDs pass through and other columns are ignored. Empty input gives empty output.

    Args:
        weights_df: ``source`` and ``weight`` columns; multiple weights for a source are summed.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    sizes_df = materialize(
        docs.select(
            doc_id(), "source", word_count.alias("size"), _sampling_hash(config)
        )
    )
    sources_df = materialize(
        compute_source_targets(sizes_df, weights_df, config).withColumn(
            "epochs", floor(zeroifnull(try_divide("target", "source_size")))
        )
    )
    sizes_df = _with_source(_sample_fractional_epochs(sizes_df, sources_df), sources_df)
    copies = col("epochs") + col("is_drawn").cast("bigint")
    return sizes_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "draw",
    )


def mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, as many times as ``plan_mix`` specifies."""
    selected_df = plan_mix(docs, weights_df, config).filter(col("copies") > 0)
    plan_df = selected_df.select("doc_id", "draw", "copies").distinct()
    join_keys = {"doc_id": col("doc_id"), "draw": _sampling_hash(config)}
    joined_df, decision = join_decisions(docs, plan_df, join_keys, "inner")
    row = struct(docs["*"])
    return joined_df.select(inline(array_repeat(row, decision["copies"].cast("int"))))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = docs.select("source").distinct().withColumn("all", lit(0))
    order_by = [col("source").isNull(), "source"]
    ranked_df = with_running_in_blocks(
        sources_df, ["all"], order_by, rank=sum_before(lit(1))
    )
    weight = lit(list(map(float, weights)))[ranked_df.rank % len(weights)]
    return ranked_df.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sum ``size`` by ``source`` into ``source_size`` and compute each ``target`` word count.

    Uses capped water-filling on the number of words per unit of weight. Sources that would exceed
    their cap are clamped and the excess is redistributed, until no further source is clamped.
    """
    sources_df = materialize(
        join_on(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights_df.groupBy("source").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            ["source"],
            "left",
            null_safe=True,
        )
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_clamped = weight * words_per_weight >= cap
        total_words, clamped_words, unclamped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)),
            # Sum as decimals so the result doesn't depend on row order.
            F.sum(when(~is_clamped, weight.cast("decimal(38,18)"))),
        ).first()
        if not unclamped_weight:
            break
        remaining_budget = (
            config.budget * total_words - config.max_epochs * clamped_words
        )
        if remaining_budget / float(unclamped_weight) <= words_per_weight:
            break
        words_per_weight = remaining_budget / float(unclamped_weight)
    return sources_df.select(
        "source", "source_size", least(weight * words_per_weight, cap).alias("target")
    )


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), doc_id(), "source", text_or_empty()).alias("draw")


def _with_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return lookup(df, sources_df, ["source"], spread_by=["draw"], null_safe=True)


def _sample_fractional_epochs(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add ``is_drawn``, flagging the documents sampled to fill each target after full epochs."""
    remaining_words = col("target") - col("epochs") * col("source_size")
    df = df.withColumn("is_drawn", lit(False))
    for tolerance in [0.0, *[TARGET_TOLERANCE] * (MAX_DRAWS - 1)]:
        sample_sizes_df = (
            df.filter("is_drawn").groupBy("source").agg(F.sum("size").alias("drawn"))
        )
        gaps_df = materialize(
            join_on(sources_df, sample_sizes_df, ["source"], "left", null_safe=True)
            .withColumn("gap", remaining_words - zeroifnull("drawn"))
            .filter(F.abs("gap") > tolerance * col("target"))
            .select("source", "gap")
        )
        if gaps_df.isEmpty():
            break
        df = materialize(
            _adjust_sample_to_targets(_with_source(df, gaps_df)).select(df.columns)
        )
    return df


def _adjust_sample_to_targets(df: DataFrame) -> DataFrame:
    """Add or remove sampled documents in hash order as long as that reduces the absolute ``gap``.

    The running sum is computed within ranges of the sampling hash and offset by the total of the
    preceding ranges, so no task has to sort an entire source.
    """
    abs_gap = F.abs("gap")
    reduces_gap = (col("is_drawn") == (col("gap") < 0)) & (col("size") < 2 * abs_gap)
    is_candidate = coalesce(reduces_gap & (col("size") > 0), lit(False))
    range_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    candidates_df = df.filter(is_candidate).withColumn(
        "range", shiftright("draw", 64 - range_bits)
    )

    source_window = Window.partitionBy("source").orderBy("range")
    offsets_df = (
        candidates_df.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            "range",
            (F.sum("words").over(source_window) - col("words")).alias("before"),
        )
    )
    range_window = Window.partitionBy("source", "range").orderBy("draw")
    same_hash_words = F.sum("size").over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = col("before") + F.sum("size").over(range_window) - same_hash_words / 2
    return (
        join_on(candidates_df, offsets_df, ["source", "range"], "inner", null_safe=True)
        .withColumn("is_drawn", col("is_drawn") != (midpoint < abs_gap))
        .select(df.columns)
        .unionByName(df.filter(~is_candidate))
    )

"""Test mix targets against hand-computed and exact water-filling, and check sampling accuracy."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from slotledger.llm.mixing import (
    MixConfig,
    mix,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from slotledger.llm.queries import read_documents, source_mix
from slotledger.operators.frames import create_local_df
from tests.builders import index_by_key
from tests.llm.texts import split_words


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, word_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        level = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if level * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | {
                source: float(level * weights[source]) for source in uncapped
            }
        targets |= newly_capped


@pytest.fixture
def weights(spark):
    return lambda source_weights: create_local_df(
        spark, source_weights.items(), "source string, weight double"
    )


@pytest.mark.parametrize(
    ("by_source", "expected"),
    [
        ({"a": 1, "b": 3, None: 6}, {"a": 150, "b": 450, None: 900}),
        # Redistributing the excess from source "a" pushes "b" over its own cap.
        ({"a": 5, "b": 2, None: 1}, {"a": 200, "b": 600, None: 700}),
        ({"a": 1, "b": 0}, {"a": 200, "b": 0, None: 0}),
    ],
)
def test_excess_is_redistributed_until_no_source_exceeds_its_cap(
    spark, weights, by_source, expected
):
    sizes = [("a", 100), ("b", 300), (None, 600), ("empty", 0)]
    sizes = create_local_df(spark, sizes, "source string, size bigint")
    targets = compute_source_targets(sizes, weights({**by_source, "empty": 9}))
    assert index_by_key(targets, "source", "target") == {**expected, "empty": 0}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(corpus):
    sources = ["", "B", "a", "src10", "src2", "～", "😀", None]
    docs = corpus([(1, "", source) for source in reversed(sources)])
    actual = index_by_key(assign_cyclic_weights(docs, (5, 2, 1)), "source", "weight")
    assert actual == dict(zip(sources, cycle((5, 2, 1))))


def test_full_table_sample_approximates_exact_targets(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    sizes = Counter()
    for row in read_documents(spark, data_dir).collect():
        sizes[row.source] += len(split_words(row.text))
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))

    plan = source_mix(spark, data_dir)
    assert plan.filter("taken <> copies * size OR copies NOT BETWEEN 0 AND 2").isEmpty()
    source_totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert index_by_key(source_totals, "source", "source_size") == sizes
    assert index_by_key(source_totals, "source", "target") == pytest.approx(
        targets, rel=1e-12
    )
    assert index_by_key(source_totals, "source", "taken") == pytest.approx(
        targets, rel=0.01
    )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, spark_at_scale):
    def get_copy_counts(docs, seed: int) -> dict:
        plan = plan_mix(docs, assign_cyclic_weights(docs, (1,)), MixConfig(seed=seed))
        return index_by_key(plan, "doc_id", "copies")

    texts = ["word " * (1 + i % 17) for i in range(300)]
    baseline = get_copy_counts(corpus(texts), seed=1)
    assert set(baseline.values()) == {1, 2}
    assert (
        get_copy_counts(corpus(texts, spark_at_scale).repartition(7), seed=1)
        == baseline
    )
    assert get_copy_counts(corpus(texts), seed=2) != baseline


def test_handles_edge_case_rows(odd, weights):
    source_weights = weights({"a": 1, "b": 1, None: 1})
    config = MixConfig(budget=1.2)
    plan = Counter(
        plan_mix(odd, source_weights, config)
        .select("doc_id", "size", "copies")
        .collect()
    )
    blank_rows = {(1, 0, 1): 1, (2, 0, 0): 1, (3, 0, 0): 1}
    assert plan == {**blank_rows, (4, 60, 2): 2, (5, 200_000, 1): 1, (None, 2, 2): 1}
    mixed = mix(odd, source_weights, config)
    assert mixed.columns == odd.columns and set(mixed.collect()) <= set(odd.collect())
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 1, 4: 4, 5: 1, None: 2}

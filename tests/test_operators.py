"""Test skew-resistant operators against brute-force results on data with a hot key and nulls."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, spark_partition_id

from slotledger.operators import skew
from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import (
    create_local_df,
    materialize,
    materialize_with_cleanup,
)
from slotledger.operators.graph import find_connected_components, find_terminal_nodes
from slotledger.operators.joins import lookup
from slotledger.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_next_event,
    with_running,
    with_running_in_blocks,
)
from slotledger.operators.skew import build_hot_key_predicate
from tests.builders import index_by_key
from tests.comparison import assert_same_rows


def make_skewed_rows(seed: int, size: int = 300) -> list[tuple]:
    rng = Random(seed)
    keys = [1] * 10 + [None] * 6 + list(range(2, 16))
    values = [None, *range(9)]
    return [(row_id, rng.choice(keys), rng.choice(values)) for row_id in range(size)]


def make_df(spark, rows):
    return create_local_df(spark, rows, "id bigint, key bigint, value bigint")


def max_partition_share(df) -> float:
    counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(counts.values()) / counts.total()


def test_hot_key_predicate_matches_only_frequent_keys(spark):
    df = make_df(spark, make_skewed_rows(0))
    assert {
        row.key for row in df.filter(build_hot_key_predicate(df, ["key"])).collect()
    } == {1, None}
    assert build_hot_key_predicate(df, ["id"]) is None
    assert build_hot_key_predicate(df.limit(0), ["key"]) is None


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark_at_scale, how, null_safe):
    rows = make_skewed_rows(1)
    names = {1: "hot", 2: "cold", None: "null", 99: "unused"}
    right_df = create_local_df(spark_at_scale, names.items(), "key bigint, name string")
    joined_df = lookup(
        make_df(spark_at_scale, rows),
        right_df,
        ["key"],
        how,
        spread_by=["id"],
        null_safe=null_safe,
    )
    if not null_safe:
        del names[None]
    expected = {
        "left": [(*row, names.get(row[1])) for row in rows],
        "inner": [(*row, names[row[1]]) for row in rows if row[1] in names],
        "semi": [row for row in rows if row[1] in names],
        "anti": [row for row in rows if row[1] not in names],
    }
    assert_same_rows(joined_df.collect(), expected[how])


def test_lookup_joins_small_left_side_to_large_right_side(spark):
    large_df = spark.range(2_000_000).select(
        col("id").alias("key"), (-col("id")).alias("name")
    )
    joined_df = lookup(
        make_df(spark, [(1, 5, 0), (2, -1, 0), (3, None, 0)]), large_df, ["key"]
    )
    assert index_by_key(joined_df, "id", "name") == {1: -5, 2: None, 3: None}


def test_hot_key_is_distributed_across_partitions(spark_at_scale):
    df = spark_at_scale.range(4_000).withColumn("key", col("id") % 1)
    right_df = create_local_df(spark_at_scale, [(0, "hot")], "key bigint, name string")
    assert max_partition_share(lookup(df, right_df, ["key"], spread_by=["id"])) < 0.5
    assert (
        max_partition_share(with_running(df, ["key"], ["id"], before=sum_before("id")))
        < 0.5
    )


@pytest.mark.parametrize("operator", [with_running, with_running_in_blocks])
def test_running_aggregates(spark_at_scale, operator):
    rows = make_skewed_rows(2)
    result_df = operator(
        make_df(spark_at_scale, rows),
        ["key"],
        ["id"],
        total=sum_before("value"),
        highest=max_before("value"),
        lowest_ahead=min_after("value"),
    )

    def get_values(window_rows: list[tuple], key: int | None) -> list[int]:
        return [
            value
            for _, row_key, value in window_rows
            if row_key == key and value is not None
        ]

    expected = []
    for row_id, key, value in rows:
        preceding = get_values(rows[:row_id], key)
        following = get_values(rows[row_id + 1 :], key)
        aggregates = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((row_id, key, value, *aggregates))
    assert_same_rows(result_df.collect(), expected)


def test_next_event_is_strictly_later_and_breaks_ties_by_lowest_id(spark_at_scale):
    rows, events = (
        [row for row in make_skewed_rows(seed) if row[2] is not None] for seed in (3, 4)
    )
    matched_df = with_next_event(
        make_df(spark_at_scale, rows),
        make_df(spark_at_scale, events),
        ["key"],
        "value",
        "id",
        "next",
    )
    expected = {
        row_id: min(
            ((t, i) for i, k, t in events if k == key and t > time), default=None
        )
        for row_id, key, time in rows
    }
    assert index_by_key(matched_df, "id", "next") == expected


def test_find_terminal_nodes_handles_chains_merges_and_cycles(spark_at_scale):
    rng = Random(5)
    edges = {node: rng.randrange(90) for node in range(80)}
    edges |= {node: node + 1 for node in range(100, 170)}
    edges |= {node: 200 + (node + 1) % 37 for node in range(200, 260)}
    edges |= {node: 100 for node in range(300, 400)} | {500: 500}

    def traverse(node: int) -> tuple:
        for hops in range(1, len(edges) + 1):
            node = edges[node]
            if node not in edges:
                return False, node, hops
        return True, None, None

    result_df = find_terminal_nodes(
        create_local_df(spark_at_scale, edges.items(), "node bigint, next bigint")
    )
    assert index_by_key(result_df, "node", "is_endless", "last", "hops") == {
        n: traverse(n) for n in edges
    }


def test_find_connected_components(spark):
    rng = Random(6)
    path = rng.sample(range(100, 200), 100)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    edges += [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 500),
    ]

    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )

    result_df = find_connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert index_by_key(result_df, "node", "group_id") == {
        node: min(members) for node, members in components.items()
    }


def test_run_concurrently_finishes_remaining_tasks_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]


def test_default_sampling_distributes_hot_key(spark, shipped_sampling, monkeypatch):
    for name, value in shipped_sampling.items():
        monkeypatch.setattr(skew, name, value)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    df = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup(df, session.range(60_000).toDF("key"), ["key"], spread_by=["id"])
    assert joined_df.count() == 60_000 and max_partition_share(joined_df) < 2 / 16


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_df():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert materialize_with_cleanup(spark, build_df).count() == 2
    assert intermediate_files and not any(file.exists() for file in intermediate_files)

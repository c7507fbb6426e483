"""Tests for atomic warehouse writes and scratch space under the configured checkpoint directory."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import create_local_df
from slotledger.sources.files import scratch_path, short_lived_scratch
from slotledger.sources.layouts import PartitionLayout
from slotledger.sources.warehouse import Warehouse, WriteConflictError
from tests.builders import index_by_key

KEY_RANGE_LAYOUT = PartitionLayout("key div 10")


@pytest.fixture
def rows(spark):
    return lambda values: create_local_df(
        spark, values.items(), "key bigint, value string"
    )


def read_values_by_key(tables, table_name: str = "t") -> dict:
    return index_by_key(tables.read(table_name), "key", "value")


def test_transaction_commits_changes_atomically(warehouse, rows):
    warehouse.publish("t", rows({1: "old"}))
    with warehouse.transaction() as txn:
        txn.replace("t", rows({1: "new"}))
        txn.replace("u", rows({2: "new"}))
        assert read_values_by_key(txn) == {1: "new"}
        assert (
            read_values_by_key(warehouse) == {1: "old"}
            and "u" not in warehouse.snapshot()
        )
    assert (read_values_by_key(warehouse), read_values_by_key(warehouse, "u")) == (
        {1: "new"},
        {2: "new"},
    )
    assert read_values_by_key(warehouse.snapshot(version=1)) == {1: "old"}


def test_failed_transaction_rolls_back(warehouse, rows):
    warehouse.publish("t", rows({1: "old"}))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.merge("t", rows({1: "new"}), ["key"])
        raise ZeroDivisionError
    assert read_values_by_key(warehouse) == {1: "old"}


def test_concurrent_write_raises_conflict_and_preserves_first_commit(
    spark, warehouse, rows
):
    with pytest.raises(WriteConflictError), warehouse.transaction() as txn:
        txn.replace("t", rows({1: "slow"}))
        Warehouse(spark, warehouse.root).publish("t", rows({1: "fast"}))
    assert read_values_by_key(warehouse) == {1: "fast"}


@pytest.mark.parametrize(
    "layout",
    [None, KEY_RANGE_LAYOUT, PartitionLayout("key div 10", folders_by="value")],
)
def test_merge_upserts_and_deletes_rows(warehouse, rows, layout):
    expected = {1: "a", 12: "a", None: "a"}
    warehouse.publish("t", rows(expected), layout)
    for changes in (
        {1: "b", None: "b", 23: "b"},
        {1: None, 12: None, 99: None},
        {},
        {1: "d/é"},
    ):
        with warehouse.transaction() as txn:
            txn.merge("t", rows(changes), ["key"], remove_if=col("value").isNull())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert read_values_by_key(warehouse) == expected
    assert warehouse.superseded_folders(keep_commits=1)
    assert warehouse.superseded_folders(keep_commits=4) == []


def test_merge_rewrites_only_affected_partitions_and_read_avoids_shuffle(
    spark_at_scale, warehouse, rows, capsys
):
    warehouse.publish("t", rows({1: "a", 11: "a", 21: "a"}), KEY_RANGE_LAYOUT)
    unaffected_df = warehouse.snapshot().read("t", near=rows({5: None, 25: None}))
    assert index_by_key(unaffected_df, "key", "value") == {1: "a", 21: "a"}
    for i in range(20):
        with warehouse.transaction() as txn:
            txn.merge("t", rows({12: str(i)}), ["key"])
    merged_df = Warehouse(spark_at_scale, warehouse.root).read("t")
    assert index_by_key(merged_df, "key", "value") == {
        1: "a",
        11: "a",
        12: "19",
        21: "a",
    }
    assert len(merged_df.inputFiles()) == 3 and set(unaffected_df.inputFiles()) < set(
        merged_df.inputFiles()
    )
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_append_does_not_rewrite_existing_files(warehouse, rows):
    existing_files = set(warehouse.publish("t", rows({1: "a"})).inputFiles())
    with warehouse.transaction() as txn:
        assert txn.append("t", rows({2: "b"})) == 1
        assert txn.append("t", rows({})) == 0
    assert read_values_by_key(warehouse) == {1: "a", 2: "b"}
    assert existing_files < set(warehouse.read("t").inputFiles())


def test_new_reader_sees_latest_commit(spark, warehouse):
    for commit_number in range(1, 12):
        with warehouse.transaction() as txn:
            txn.marks["number"] = commit_number
        assert Warehouse(spark, warehouse.root).snapshot().marks == {
            "number": commit_number
        }


def test_reading_unknown_table_raises_key_error(warehouse):
    with pytest.raises(KeyError, match="no table t"):
        warehouse.read("t")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    session_dir = Path(scratch_path(session, "step")).parent
    with short_lived_scratch(session):
        scoped_dir = Path(
            *run_concurrently(session, [lambda: scratch_path(session, "step")])
        ).parent
        assert scoped_dir.is_relative_to(tmp_path) and scoped_dir.exists()
    assert (
        session_dir.is_relative_to(tmp_path)
        and session_dir.exists()
        and not scoped_dir.exists()
    )

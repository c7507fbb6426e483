"""Test the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from slotledger.catalog import get_all_jobs
from slotledger.models.views import Views
from slotledger.operators.running import sum_before, with_running_in_blocks

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("stg_appointments", 0),
        ("stg_billing", 0),
        ("billing_signals", 1),
        ("reschedule_chains", 2),
        ("appointment_status", 5),
        ("bridge_additive", 1),
        ("rolling_no_show_rate", 2),
        ("check_relationships", 6),
        ("approx_frequent_no_show_patients", 1),
    ],
)
def test_plan_limits_shuffles_and_avoids_broadcasts_cartesian_joins_and_python_udfs(
    spark_at_scale, messy, plan_of, job, most
):
    plan = plan_of(JOBS[job](spark_at_scale, messy))
    assert count_shuffles(plan) <= most
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, messy, plan_of):
    plan = plan_of(JOBS["keying_habits_by_clinic"](spark, messy))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["location", "scheduled_for", "status", "rescheduled_to_id"]
    assert "IsNotNull(rescheduled_to_id)" in re.search("PushedFilters: .*", plan)[0]


def test_reminder_list_applies_window_group_limit_before_shuffle(
    spark_at_scale, messy, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["reminder_list"](spark_at_scale, messy)
    )


def test_fact_table_prunes_partitions_by_month(spark, messy, plan_of):
    fact_df = JOBS["fct_appointments"](spark, messy)
    plan = plan_of(fact_df.filter("appointment_month = timestamp_ntz '2024-07-01'"))
    assert "appointment_month" in re.search("PartitionFilters: .*", plan)[0]


def test_running_in_blocks_adds_shuffles_only_for_carry_over(spark_at_scale, plan_of):
    df = spark_at_scale.range(100).withColumn("key", col("id") % 2)
    plan = plan_of(with_running_in_blocks(df, ["key"], ["id"], before=sum_before("id")))
    carry_over_shuffles = 2
    assert count_shuffles(plan) == 1 + carry_over_shuffles


def test_fact_plan_shuffles_free_text_column_once(spark_at_scale, messy, plan_of):
    plan = plan_of(Views(spark_at_scale, messy).fact())
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert sum("cancel_reason" in columns for columns in exchange_inputs) == 1

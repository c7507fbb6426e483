"""Tests that building and refreshing the marts avoids unnecessary shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotledger.models import facts, marts, release
from slotledger.models.views import Views
from slotledger.operators import blocks, id_sets
from slotledger.operators.frames import create_local_df
from slotledger.plans import late_billing, refresh, slot_updates
from slotledger.review.decisions import with_audit_entries
from slotledger.sources import warehouse as storage
from slotledger.sources.feeds import RUN_TIME
from slotledger.sources.layouts import BY_SLOT, PARTITION_COLUMN
from slotledger.sources.warehouse import Transaction, Warehouse
from tests.builders import (
    at,
    index_by_key,
    decision,
    make_doctor,
    line,
    make_patient,
    slot,
    update,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the minimum rows per task so that small tables span multiple blocks."""
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 10)


@pytest.fixture
def warehouse(spark_at_scale, tmp_path) -> Warehouse:
    return Warehouse(spark_at_scale, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffles_with(capsys):
    """Count the shuffles in a DataFrame's physical plan whose input includes a given column."""

    def count_shuffles(column: str, df: DataFrame) -> int:
        df.explain("formatted")
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
        )
        return sum(bool(re.search(rf"\b{column}#", exchange)) for exchange in exchanges)

    return count_shuffles


@pytest.fixture
def filtering_joins(capsys):
    """Get the join strategies used for semi and anti joins in a DataFrame's physical plan."""

    def get_join_strategies(df: DataFrame) -> set[str]:
        df.explain("formatted")
        return set(re.findall(r"(\w+Join) Left(?:Semi|Anti)", capsys.readouterr().out))

    return get_join_strategies


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to the file writer for each table."""
    captured, original_write = {}, Transaction._write

    def spy_write(txn, name, rows, layout):
        captured[name] = layout.cluster(rows) if layout else rows
        return original_write(txn, name, rows, layout)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    return captured


@pytest.fixture
def merged(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame merged into each table."""
    captured, original_merge = {}, Transaction.merge

    def spy_merge(txn, name, rows, *args, **kwargs):
        captured[name] = rows
        return original_merge(txn, name, rows, *args, **kwargs)

    monkeypatch.setattr(Transaction, "merge", spy_merge)
    return captured


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=repr)


def test_mart_writes_add_no_extra_shuffle(warehouse, messy, written, shuffles_with):
    with warehouse.transaction() as txn:
        release.build_marts(txn, Views(warehouse.spark, messy), RUN_TIME)
    assert shuffles_with("booked_at", written[release.staging_name(release.FACT)]) == 1
    assert shuffles_with("dq_reason", written[release.staging_name(release.QUEUE)]) == 0
    assert (
        shuffles_with(
            "engagement_risk", written[release.staging_name(release.ENGAGEMENT)]
        )
        == 0
    )


def test_block_joins_match_regular_joins(spark, spark_at_scale, feeds, monkeypatch):
    monkeypatch.setattr(facts, "MAX_BROADCAST_PROVIDERS", 0)
    slot_ids = [*range(60), 7, None, -5, 2**63 - 1, -(2**63)]
    source = feeds(
        raw_appointments=[
            slot(
                slot_id,
                patient_id=[1, 1, None, index][index % 4],
                doctor_id=index % 3 or None,
            )
            for index, slot_id in enumerate(slot_ids)
        ],
        raw_patients=[
            make_patient(1),
            make_patient(3),
            make_patient(3),
            make_patient(None),
        ],
        raw_doctors=[make_doctor(1)],
        raw_billing=[
            line(line_id, slot_id)
            for line_id, slot_id in enumerate([7] * 30 + slot_ids[50:])
        ],
    )
    views = Views(spark_at_scale, source)
    expected_df = Views(spark, source).facts.select(*facts.FACT_COLUMNS)
    assert collect_sorted(views.fact().select(expected_df.columns)) == collect_sorted(
        expected_df
    )
    assert collect_sorted(
        marts.engagement_in_blocks(views.resolved, views.patients)
    ) == collect_sorted(marts.patient_engagement(views.resolved, views.patients))


@pytest.mark.parametrize(
    ("billed", "decided", "is_sorted"), [(1, 1, False), (200, 1, True), (1, 200, True)]
)
def test_slots_are_sorted_only_when_ids_per_task_exceed_hash_join_limit(
    spark, spark_at_scale, feeds, monkeypatch, capsys, billed, decided, is_sorted
):
    monkeypatch.setattr(blocks, "MAX_HASHED_IDS", 20)
    source = feeds(
        raw_appointments=[
            *(slot(1, "rescheduled", to=2), slot(2, back=1), slot(None, None)),
            *[slot(3, "void")] * 2,
        ],
        raw_billing=[
            line(1, slot_id) for slot_id in (*[3] * 50, None, *range(10, 10 + billed))
        ],
        review_decisions=[
            decision(slot_id, "no_show") for slot_id in (None, *range(3, 4 + decided))
        ],
    )
    views = Views(spark_at_scale, source)
    baseline_views = Views(spark, source)
    fact_df = views.fact(views.feeds.decisions).drop(PARTITION_COLUMN)
    fact_df.explain("formatted")
    sort_nodes = re.findall(
        r"^\(\d+\) Sort\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    assert any("booked_at" in node for node in sort_nodes) == is_sorted
    expected_df = with_audit_entries(
        baseline_views.facts, baseline_views.feeds.decisions
    )
    assert collect_sorted(fact_df) == collect_sorted(
        expected_df.select(fact_df.columns)
    )


@pytest.mark.parametrize(
    "number", ["id", "id * 4096", "if(id < 3990, id, id * 1000000000)"]
)
def test_blocks_are_balanced_regardless_of_id_distribution(spark, number):
    df = spark.range(4000).select(expr(number).alias("key"))
    partitioner = blocks.IdBlockPartitioner.fitted_to(df, "key")
    sizes = [
        size
        for _, size in partitioner.deal(df)
        .groupBy(blocks.BLOCK_COLUMN)
        .count()
        .collect()
    ]
    assert (
        len(sizes) == partitioner.tasks > 1
        and max(sizes) < 1.2 * 4000 / partitioner.tasks
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("max_bitmaps", [0, id_sets.MAX_BITMAPS])
def test_id_set_membership_is_exact(
    spark_at_scale, monkeypatch, null_safe, max_bitmaps
):
    monkeypatch.setattr(id_sets, "MAX_BITMAPS", max_bitmaps)
    members = [63, 64, 1023, 1024, -1, -1025, 2**63 - 1, -(2**63)]
    non_members = [0, 1, 31, 62, 65, 1087, 2047, -2, -1024, 2**63 - 2]
    ids_df, df = (
        create_local_df(spark_at_scale, zip(slot_ids), "appointment_id bigint")
        for slot_ids in ([*members, 63, None], [*members, *non_members, None])
    )
    (members if null_safe else non_members).append(None)
    id_set = id_sets.IdSet(ids_df, null_safe)
    assert id_set.is_broadcast == bool(max_bitmaps)
    for actual_df, expected in (
        (id_set.keep(df), members),
        (id_set.drop(df), non_members),
    ):
        assert sorted(repr(slot_id) for (slot_id,) in actual_df.collect()) == sorted(
            map(repr, expected)
        )


def test_late_claims_shuffle_only_affected_slots(
    warehouse, feeds, written, shuffles_with
):
    slots = [slot(1), slot(2)]
    lines = [line(1, 1), line(2, 2, posted_at=at("2025-01-20"))]
    initial_views, updated_views = (
        Views(warehouse.spark, feeds(raw_appointments=slots, raw_billing=billing_lines))
        for billing_lines in (lines[:1], lines)
    )
    release.publish_fact(warehouse, initial_views)
    with warehouse.transaction() as txn:
        late_billing.refresh_claims(txn, updated_views.billing, RUN_TIME)
    assert index_by_key(
        txn.read(release.FACT), "appointment_id", "billing_line_count"
    ) == {1: 1, 2: 1}
    assert shuffles_with("booked_at", written[release.FACT]) == 1
    unchanged_and_updated_files = txn.read(release.FACT).inputFiles()
    assert len(unchanged_and_updated_files) == 2


@pytest.fixture
def then_and_now(warehouse, feeds):
    """Build the billing diff report: slots 1 and 2 start with a line, then 2 and 3 get a late one."""

    def build_report(slots: list[dict]) -> DataFrame:
        initial_lines = [line(1, 1), line(2, 2)]
        late_lines = [
            line(3, slot_id, posted_at=at("2025-01-20"))
            for slot_id in (2, 3, None, 404)
        ]
        initial_views, updated_views = (
            Views(
                warehouse.spark,
                feeds(raw_appointments=slots, raw_billing=billing_lines),
            )
            for billing_lines in (initial_lines, initial_lines + late_lines)
        )
        with warehouse.transaction() as initial_txn:
            release.build_marts(initial_txn, initial_views, RUN_TIME)
        with warehouse.transaction() as refresh_txn:
            changed = late_billing.refresh_claims(
                refresh_txn, updated_views.billing, RUN_TIME
            )
        return late_billing.compare_billing_snapshots(
            initial_txn, refresh_txn, [changed]
        )

    return build_report


def test_unchanged_slots_are_reported_without_a_shuffle(
    then_and_now, filtering_joins, shuffles_with
):
    report_df = then_and_now(
        [slot(1), slot(2), slot(3, "void"), slot(4, "void"), slot(5)]
    )
    assert filtering_joins(report_df) == {"BroadcastHashJoin"}
    affected_slot_shuffles = 1
    assert shuffles_with("final_status", report_df) == affected_slot_shuffles
    totals = index_by_key(
        report_df, "appointment_id", "old_total_billed", "total_billed"
    )
    assert totals == {1: (100, 100), 2: (100, 200), 3: (0, 100), 4: (0, 0), 5: (0, 0)}


@pytest.mark.parametrize("max_bitmaps", [0, id_sets.MAX_BITMAPS])
def test_late_claims_report_handles_null_and_duplicate_ids(
    then_and_now, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(id_sets, "MAX_BITMAPS", max_bitmaps)
    slots = [
        slot(1),
        slot(2),
        slot(3, "void"),
        slot(4, None),
        slot(5),
        slot(5),
        slot(None),
    ]
    report_df = then_and_now(slots).select(
        "appointment_id",
        *(
            "old_billing_line_count",
            "billing_line_count",
            "old_billing_hint",
            "billing_hint",
        ),
        "last_refresh",
    )
    assert collect_sorted(report_df) == [
        (1, 1, 1, None, None, 0),
        (2, 1, 2, None, None, 1),
        (3, 0, 1, "no_billing_signal", "likely_attended", 1),
        (4, 0, 0, "no_billing_signal", "no_billing_signal", 0),
        *[(5, 0, 0, None, None, 0)] * 4,
        (None, None, 0, None, None, 0),
    ]


def test_late_claims_report_without_slots_is_empty(then_and_now):
    assert then_and_now([]).isEmpty()


def test_file_count_stays_bounded_across_merges(warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FILES_PER_FOLDER", 2)
    for slot_id in range(5):
        batch_df = create_local_df(
            warehouse.spark, [(slot_id,)], "appointment_id bigint"
        )
        with warehouse.transaction() as txn:
            txn.merge("t", batch_df, ["appointment_id"], layout=BY_SLOT)
        assert len(txn.read("t").inputFiles()) <= 3
    assert collect_sorted(txn.read("t")) == list(zip(range(5)))


def test_decisions_add_no_shuffle_for_unaffected_slots(
    spark_at_scale, feeds, filtering_joins, shuffles_with
):
    source = feeds(
        raw_appointments=[
            slot(1, "rescheduled", to=9),
            slot(2, "rescheduled"),
            slot(3),
        ],
        raw_billing=[line(1, 1), line(2, 2)],
        review_decisions=[decision(1, "no_show"), decision(3, "no_show")],
    )
    views = Views(spark_at_scale, source)
    assert filtering_joins(views.flagged_with_entries) == {"BroadcastHashJoin"}
    assert index_by_key(
        views.flagged_with_entries, "appointment_id", "dq_reason", "billing_hint"
    ) == {1: ("broken_chain", "likely_attended")}
    fact_df = views.fact(views.feeds.decisions)
    assert shuffles_with("booked_at", fact_df) == 1
    statuses = index_by_key(fact_df, "appointment_id", "final_status")
    assert statuses == {1: "no_show", 2: "flagged_dq", 3: "attended"}


@pytest.fixture
def updated(spark_at_scale, feeds) -> Views:
    """Views whose change feed deletes slot 2 (breaking 1's reschedule chain), updates 3 and inserts 5."""
    slots = [
        slot(1, "rescheduled", to=2),
        slot(2, back=1),
        slot(3),
        slot(4, patient_id=2),
    ]
    source = feeds(
        raw_patients=[make_patient(1), make_patient(2)],
        raw_appointments=slots,
        raw_billing=[line(1, 3), line(2, 4)],
        appointment_updates=[
            update(1, slot(2), is_deleted=True),
            update(2, slot(3, "no_show")),
            update(3, slot(5)),
        ],
    )
    return Views(spark_at_scale, source)


def test_changes_are_applied_without_shuffling_the_snapshot(updated, filtering_joins):
    changes_df = slot_updates.latest_changes(updated.feeds.updates)
    slots_df = slot_updates.apply_changes(updated.appointments, changes_df)
    assert filtering_joins(slots_df) == {"BroadcastHashJoin"}
    statuses = index_by_key(slots_df, "appointment_id", "status")
    assert statuses == {1: "rescheduled", 3: "no_show", 4: "attended", 5: "attended"}


def test_engagement_refresh_shuffles_only_slots_of_affected_patients(
    warehouse, updated, merged, filtering_joins
):
    with warehouse.transaction() as txn:
        release.build_marts(txn, updated, RUN_TIME)
        refresh.refresh_marts(txn, updated, updated.feeds.updates, RUN_TIME)
    assert filtering_joins(merged[release.ENGAGEMENT]) == {"BroadcastHashJoin"}
    count_cols = ("total_appointments", "true_no_show_count")
    assert index_by_key(txn.read(release.ENGAGEMENT), "patient_id", *count_cols) == {
        1: (3, 1),
        2: (1, 0),
    }


def test_refresh_filters_slots_and_billing_lines_with_broadcast_joins(
    warehouse, updated, merged, filtering_joins
):
    release.publish_fact(warehouse, updated)
    with warehouse.transaction() as txn:
        result = refresh.refresh_marts(txn, updated, updated.feeds.updates, RUN_TIME)
    assert filtering_joins(result.before) == {"BroadcastHashJoin"}
    assert filtering_joins(merged[release.FACT]) == {"BroadcastHashJoin"}
    assert index_by_key(
        txn.read(release.FACT), "appointment_id", "final_status", "total_billed"
    ) == {
        1: ("flagged_dq", 0),
        3: ("no_show", 100),
        4: ("attended", 100),
        5: ("attended", 0),
    }

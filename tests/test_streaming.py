"""Test file-source streams with late-arriving matches, crashes and duplicate file deliveries."""

from __future__ import annotations

import shutil
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from slotledger.models.jobs import dim_flagged_dq
from slotledger.plans.landing import QUARANTINE
from slotledger.review.audit import AUDIT_TRAIL
from slotledger.sources import schemas
from slotledger.sources.feeds import RUN_TIME
from slotledger.sources.warehouse import Transaction
from slotledger.streaming import ledgers, matching, rollups
from slotledger.streaming.live import get_stream_for_table
from slotledger.streaming.runner import Stream
from tests.builders import at, index_by_key, decision, line, slot, make_slots


@pytest.fixture
def deliver(tmp_path, warehouse):
    """Return a helper that writes an input file, runs the stream and reads its output table."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def ingest_rows(stream: Stream, rows: list[dict]):
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(schemas.BY_TABLE[stream.feed])
        )
        pq.write_table(table, input_dir / f"{next(file_ids)}.parquet")
        stream.start(str(input_dir), warehouse).awaitTermination()
        return warehouse.read(stream.name)

    return ingest_rows


def test_crash_before_commit_does_not_lose_data(deliver, warehouse):
    stream = rollups.DAILY_COUNTS

    def store_and_crash(txn, batch_df):
        stream.store(txn, batch_df)
        raise OSError

    deliver(stream, [slot(1)])
    with pytest.raises(StreamingQueryException):
        deliver(replace(stream, store=store_and_crash), [slot(2, "missed")])
    assert warehouse.read(stream.name).first().slots == 1
    assert index_by_key(deliver(stream, [slot(3)]), "clinic", "slots", "misses") == {
        "north": (3, 1)
    }


def test_crash_between_commit_and_checkpoint_does_not_duplicate_data(
    deliver, monkeypatch
):
    stream = rollups.BILLING_HINTS
    original_commit = Stream.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Stream, "commit", commit_and_crash)
        deliver(stream, [line(1, 7, "no_show_fee")])
    hints_df = deliver(stream, [line(1, 7, "no_show_fee"), line(1, 7)])
    actual = index_by_key(hints_df, "appointment_id", "line_count", "billing_hint")
    assert actual == {7: (2, "likely_attended")}


def test_reschedule_link_waits_for_late_arriving_target(deliver):
    def ingest_and_get_states(*slots: dict) -> dict:
        return index_by_key(
            deliver(matching.LINK_VALIDATION, slots), "appointment_id", "chain_state"
        )

    assert ingest_and_get_states(slot(1, "rescheduled", to=2), slot(4, back=9)) == {
        1: "waiting"
    }
    assert ingest_and_get_states(slot(2, back=1), slot(3, "rescheduled", to=4)) == {
        1: "validated",
        3: "unreciprocated",
    }


def test_late_arriving_earlier_booking_becomes_original_of_duplicate_group(deliver):
    def ingest_and_get_duplicates(*slots: dict) -> dict:
        duplicates_df = deliver(matching.DUPLICATE_BOOKINGS, slots)
        return index_by_key(
            duplicates_df, "appointment_id", "original_appointment_id", "seconds_after"
        )

    assert ingest_and_get_duplicates(slot(1), slot(2)) == {2: (1, 0)}
    assert ingest_and_get_duplicates(
        slot(3, booked_at=at("2024-12-31 08:59:58.5"))
    ) == {1: (3, 1), 2: (3, 1)}


def test_unmatched_decisions_are_rejected_until_slots_are_queued(
    spark, feeds, deliver, warehouse
):
    dim_flagged_dq(
        spark, feeds(raw_appointments=[slot(1, "void"), slot(2)]), warehouse.root
    )
    decisions = [
        decision(1, "attended"),
        decision(1, None, is_reviewed=None),
        decision(2, "no_show"),
    ]
    stream = get_stream_for_table(AUDIT_TRAIL, RUN_TIME)
    audit_trail = deliver(stream, decisions)
    assert index_by_key(audit_trail, "appointment_id", "confirmed_status") == {
        1: "attended"
    }
    rejected = index_by_key(
        warehouse.read(ledgers.REJECTED_DECISIONS), "appointment_id", "reason"
    )
    assert rejected == {1: "draft", 2: "not_queued"}

    dim_flagged_dq(
        spark,
        feeds(raw_appointments=make_slots("void", "void", "void")),
        warehouse.root,
    )
    audit_trail = index_by_key(
        deliver(stream, [decision(3, "attended")]), "appointment_id", "confirmed_status"
    )
    assert audit_trail == {1: "attended", 2: "no_show", 3: "attended"}


@pytest.mark.parametrize(
    "stream", [matching.LINK_VALIDATION, matching.DUPLICATE_BOOKINGS]
)
def test_micro_batch_scans_only_affected_partitions(
    deliver, warehouse, monkeypatch, stream
):
    def make_linked_slots(origin_id: int, day: str) -> list[dict]:
        origin = slot(origin_id, "rescheduled", to=origin_id + 1, scheduled_for=at(day))
        return [origin, slot(origin_id + 1, back=origin_id, scheduled_for=at(day))]

    deliver(stream, make_linked_slots(1, "2023-05-05"))
    scanned_paths = set()
    original_scan = Transaction._scan
    monkeypatch.setattr(
        Transaction,
        "_scan",
        lambda *args: scanned_paths.update(args[2]) or original_scan(*args),
    )
    assert deliver(stream, make_linked_slots(10**9, "2024-05-05")).count() == 2
    assert scanned_paths and not any("=00000001-" in path for path in scanned_paths)


def test_redelivered_file_is_loaded_once(deliver, warehouse):
    lines = [{"line_id": 1, "file_name": "a.txt", "line_text": "cut|off"}]
    deliver(ledgers.EXPORT_FILES, lines)
    ledger_df = deliver(ledgers.EXPORT_FILES, lines)
    assert index_by_key(ledger_df, "file_name", "lines", "bad_field_count") == {
        "a.txt": (1, 1)
    }
    assert warehouse.read(QUARANTINE).count() == 1


def test_processing_time_trigger_resumes_after_catch_up_run(
    deliver, tmp_path, warehouse
):
    stream = rollups.BILLING_HINTS
    deliver(stream, [line(1, 7)])
    shutil.copy(tmp_path / "inbox/0.parquet", tmp_path / "inbox/again.parquet")
    query = stream.start(str(tmp_path / "inbox"), warehouse, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert deliver(stream, [line(2, 7)]).first().line_count == 2


def test_stream_preserves_session_config(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(rollups.BILLING_HINTS, [line(1, 7)])
    assert spark.conf.getAll == original_conf

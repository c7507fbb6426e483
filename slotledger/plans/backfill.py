"""Backfill the marts with historical slots from a directory of text exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from slotledger.models import release
from slotledger.models.facts import has_review_decisions
from slotledger.models.views import Views
from slotledger.operators.frames import max_row_per_key, materialize, union_all
from slotledger.operators.joins import lookup
from slotledger.review.audit import AUDIT_TRAIL
from slotledger.sources import schemas
from slotledger.sources.export import ACCEPTED, SKIPPED, parse_lines, read_text_files
from slotledger.sources.feeds import RUN_TIME, Feeds
from slotledger.sources.warehouse import Snapshot, Transaction, Warehouse

# Tables for all ingested lines, deduplicated backfill slots, and rejected rows with their reasons.
LANDED_LINES = "backfill_lines"
BACKFILLED_SLOTS = "backfill_slots"
QUARANTINE = "backfill_quarantine"

UNKNOWN_PATIENT = "unknown_patient"

_SLOT_COLUMNS = schemas.APPOINTMENTS.names
_LINEAGE_COLUMNS = ("file_name", "line_number")
_REPORT_COLUMNS = (
    *(
        "patient_id",
        "doctor_id",
        "location",
        "appointment_type",
        "scheduled_for",
        "cancel_reason",
    ),
    *("appointment_month", "final_status", "is_true_no_show", "is_intended_visit"),
    *("specialty", "age_band", "total_billed"),
)


def backfill_exports(
    spark: SparkSession,
    source: str,
    exports: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest the text files in ``exports`` and rebuild the marts from exported and snapshot slots.

    Each file is ingested once, identified by name, and retained for later runs. Malformed lines
    and slots with an unknown patient are quarantined. The rest are deduplicated per slot: the
    source snapshot takes precedence, then the last line of the file whose name sorts last.
    Returns the fact table's slots with their lineage columns.
    """
    feeds = Feeds(spark, source)
    with Warehouse(spark, output).transaction() as tables:
        _land_new_files(tables, read_text_files(spark, exports))
        classified_df = materialize(_classify_backfill_rows(tables, feeds))
        is_accepted = col("verdict") == ACCEPTED
        is_exported = col("file_name").isNotNull()
        tables.replace(QUARANTINE, classified_df.filter(~is_accepted))

        current_df = classified_df.filter(is_accepted & ~is_exported)
        exported_df = classified_df.filter(is_accepted & is_exported)
        latest_df = max_row_per_key(exported_df, ["appointment_id"], _LINEAGE_COLUMNS)
        backfill_df = latest_df.join(current_df, "appointment_id", "anti")
        tables.replace(
            BACKFILLED_SLOTS, backfill_df.select(*_SLOT_COLUMNS, *_LINEAGE_COLUMNS)
        )

        slots_df = union_all([current_df, tables.read(BACKFILLED_SLOTS)]).select(
            _SLOT_COLUMNS
        )
        views, audit_df = Views(spark, source, slots_df), None
        if release.FACT in tables and has_review_decisions(tables.read(release.FACT)):
            audit_df = tables.read(AUDIT_TRAIL)
        release.build_marts(tables, views, run_time, audit_df)
    lineage_df = tables.read(BACKFILLED_SLOTS).select(
        "appointment_id", *_LINEAGE_COLUMNS
    )
    fact_df = tables.read(release.FACT).join(lineage_df, "appointment_id", "left")
    return fact_df.select(*lineage_df.columns, *_REPORT_COLUMNS)


def views_with_backfilled_slots(tables: Snapshot, source: str) -> Views:
    """Return model views over the source snapshot's slots and any backfilled slots."""
    if BACKFILLED_SLOTS not in tables:
        return Views(tables.spark, source)
    current_df = Feeds(tables.spark, source).appointments
    backfill_df = tables.read(BACKFILLED_SLOTS).join(
        current_df, "appointment_id", "anti"
    )
    return Views(
        tables.spark, source, current_df.unionByName(backfill_df.select(_SLOT_COLUMNS))
    )


def _land_new_files(tables: Transaction, lines_df: DataFrame) -> None:
    if LANDED_LINES in tables:
        landed_files_df = tables.read(LANDED_LINES).select("file_name").distinct()
        lines_df = lookup(
            lines_df, landed_files_df, ["file_name"], "anti", spread_by=["line_id"]
        )
    tables.append(
        LANDED_LINES, parse_lines(lines_df).withColumnRenamed("line_id", "line_number")
    )


def _classify_backfill_rows(tables: Snapshot, feeds: Feeds) -> DataFrame:
    """Union ingested lines and snapshot slots, with each row's validation status in ``verdict``."""
    lines_df = tables.read(LANDED_LINES).filter(col("verdict") != SKIPPED)
    df = union_all([lines_df, feeds.appointments.withColumn("verdict", lit(ACCEPTED))])
    patients_df = feeds.patients.select("patient_id", lit(True).alias("is_known"))
    is_orphan = (col("verdict") == ACCEPTED) & col("is_known").isNull()
    return (
        lookup(
            df,
            patients_df,
            ["patient_id"],
            spread_by=["appointment_id", *_LINEAGE_COLUMNS],
        )
        .withColumn(
            "verdict", when(is_orphan, UNKNOWN_PATIENT).otherwise(col("verdict"))
        )
        .drop("is_known")
    )

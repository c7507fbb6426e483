"""Append-only streams for the audit trail and export file ingestion."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id, when

from slotledger.functions.statuses import is_true
from slotledger.models.release import QUEUE
from slotledger.operators.concurrency import run_concurrently
from slotledger.operators.frames import materialize, union_all
from slotledger.operators.joins import lookup
from slotledger.plans.landing import store_parsed
from slotledger.review.audit import AUDIT_TRAIL, append_entries, build_audit_entries
from slotledger.sources.export import ACCEPTED, PARSE_ERRORS, SKIPPED, parse_lines
from slotledger.sources.warehouse import Transaction
from slotledger.streaming.runner import Stream

REJECTED_DECISIONS = "decisions_set_aside"
FILE_LEDGER = "export_ledger"


def audit_stream(run_time: datetime, static_queue: DataFrame | None = None) -> Stream:
    """Build a stream that appends decisions on queued slots to the audit trail used by batch jobs.

    Without ``static_queue``, each micro-batch reads the currently published queue. It also retries
    decisions that were rejected because their slots had not been queued yet.
    """

    def process_batch(tables: Transaction, decisions: DataFrame) -> None:
        queue = tables.read(QUEUE) if static_queue is None else static_queue
        candidates = union_all(
            [decisions, tables.read(REJECTED_DECISIONS, or_empty=decisions.schema)]
        )
        writes = [
            partial(
                append_entries, tables, build_audit_entries(queue, candidates, run_time)
            ),
            partial(
                tables.append,
                REJECTED_DECISIONS,
                find_rejected_decisions(queue, decisions),
            ),
        ]
        run_concurrently(tables.spark, writes)

    return Stream(AUDIT_TRAIL, "review_decisions", process_batch)


def find_rejected_decisions(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return drafts and decisions for slots not in the queue, with a rejection ``reason``."""
    queued = queue.select("appointment_id", lit(True).alias("is_queued"))
    reason = when(~is_true(col("is_reviewed")), "draft")
    reason = reason.when(col("is_queued").isNull(), "not_queued")
    return (
        lookup(decisions, queued, ["appointment_id"], spread_by=[spark_partition_id()])
        .select(*decisions.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def land_files(tables: Transaction, lines: DataFrame) -> None:
    """Ingest the batch's files and record them in the ledger, skipping any already ingested."""
    if FILE_LEDGER in tables:
        ingested_files = tables.read(FILE_LEDGER).select("file_name")
        lines = lookup(
            lines, ingested_files, ["file_name"], "anti", spread_by=["line_id"]
        )
    parsed = materialize(parse_lines(lines))
    verdicts = (SKIPPED, ACCEPTED, *PARSE_ERRORS)
    ledger = parsed.groupBy("file_name").agg(
        count("*").alias("lines"),
        *[count_if(col("verdict") == verdict).alias(verdict) for verdict in verdicts],
    )
    writes = [
        partial(store_parsed, tables, parsed),
        partial(tables.append, FILE_LEDGER, ledger),
    ]
    run_concurrently(tables.spark, writes)


EXPORT_FILES = Stream(FILE_LEDGER, "appointment_export", land_files)

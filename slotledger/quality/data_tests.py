"""Data tests that must pass before marts are published.

Each test queries the models for violations: rows with the offending ``key`` and a
``discrepancy``, the number of failures that the row represents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from slotledger.functions.statuses import FINAL_STATUSES
from slotledger.models.facts import has_review_decisions
from slotledger.models.marts import bridge, patient_engagement
from slotledger.models.release import BRIDGE, ENGAGEMENT, FACT, QUEUE
from slotledger.models.views import Views
from slotledger.operators.frames import (
    sum_by_key,
    materialize,
    explode_mappings,
    union_all,
)

RESULTS = "data_test_results"
PATIENTS = "stg_patients"
DOCTORS = "stg_doctors"

Models = Mapping[str, DataFrame]

_LABELS = ("model", "column_name", "test")

# Fact table columns required by the tests and the marts under test.
_TESTED_FACT_COLUMNS = (
    "appointment_id",
    "patient_id",
    "scheduled_for",
    "cancel_reason",
    "rescheduled_to_id",
    "final_status",
    "is_true_no_show",
    "is_intended_visit",
    "is_confirmed_reschedule_origin",
)


class DataTestsFailed(UserWarning):
    """At least one blocking test found violations. Issued as a warning, or raised."""


@dataclass(frozen=True)
class DataTest:
    """A named test of one model; ``row_rule`` is set for row-level tests."""

    model: str
    column_name: str
    test: str
    violations: Callable[[Models], DataFrame]
    row_rule: Callable[[], Column] | None = None

    @property
    def labels(self) -> dict[str, Column]:
        return {name: lit(getattr(self, name)) for name in _LABELS}


def row_test(
    model: str,
    column_name: str,
    test_name: str,
    is_violation: Callable[[], Column],
    key: str,
) -> DataTest:
    """Build a row-level test, which can share a scan with other row-level tests."""

    def find_violations(models: Models) -> DataFrame:
        invalid_rows = models[model].filter(is_violation())
        return invalid_rows.select(
            col(key).alias("key"), lit(1).cast("bigint").alias("discrepancy")
        )

    return DataTest(model, column_name, test_name, find_violations, is_violation)


def not_null(model: str, column: str) -> DataTest:
    return row_test(model, column, "not_null", lambda: col(column).isNull(), column)


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    return row_test(
        model, column, "accepted_values", lambda: ~col(column).isin(*values), column
    )


def unique(model: str, column: str) -> DataTest:
    """Build a uniqueness test that counts one failure per duplicated non-null value."""

    def find_violations(models: Models) -> DataFrame:
        duplicates = _value_counts(models[model], column).filter(col("count") > 1)
        return duplicates.select("key", lit(1).cast("bigint").alias("discrepancy"))

    return DataTest(model, column, "unique", find_violations)


def relationships(model: str, column: str, parent: str) -> DataTest:
    """Build a foreign key test: one failure per row whose non-null key is not in ``parent``."""

    def find_violations(models: Models) -> DataFrame:
        parent_keys = models[parent].select(col(column).alias("key"))
        orphans = _value_counts(models[model], column).join(parent_keys, "key", "anti")
        return orphans.withColumnRenamed("count", "discrepancy")

    return DataTest(model, column, "relationships", find_violations)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNotNull()).groupBy(col(column).alias("key")).count()


def _queue_bridge_mismatch(models: Models) -> DataFrame:
    """Compare queue and bridge counts, computed separately so an empty queue cannot mask a gap."""
    counts = sum_by_key(
        [
            models[BRIDGE].select("flagged_dq_count"),
            models[QUEUE].select(lit(1).alias("queue_rows")),
        ]
    )
    difference = F.abs(col("flagged_dq_count") - col("queue_rows"))
    return counts.filter(difference > 0).select(
        lit(None).cast("bigint").alias("key"), difference.alias("discrepancy")
    )


def _is_intended_origin() -> Column:
    return col("is_confirmed_reschedule_origin") & col("is_intended_visit")


def _is_linked_no_show() -> Column:
    return col("is_true_no_show") & col("rescheduled_to_id").isNotNull()


_LINK_RULES = (
    row_test(
        FACT, "", "origins_not_in_denominator", _is_intended_origin, "appointment_id"
    ),
    row_test(
        FACT, "", "true_no_show_has_no_link", _is_linked_no_show, "appointment_id"
    ),
)
_RECONCILIATION_TEST = DataTest(
    QUEUE, "", "flagged_count_ties_out", _queue_bridge_mismatch
)

# A failure here means the classification logic is broken and the no-show rate is wrong.
BUSINESS_RULES = (*_LINK_RULES, _RECONCILIATION_TEST)

BLOCKING_TESTS = (
    unique(PATIENTS, "patient_id"),
    not_null(PATIENTS, "patient_id"),
    unique(DOCTORS, "doctor_id"),
    not_null(DOCTORS, "doctor_id"),
    unique(FACT, "appointment_id"),
    not_null(FACT, "appointment_id"),
    not_null(FACT, "patient_id"),
    relationships(FACT, "patient_id", PATIENTS),
    not_null(FACT, "final_status"),
    accepted_values(FACT, "final_status", FINAL_STATUSES),
    unique(ENGAGEMENT, "patient_id"),
    not_null(ENGAGEMENT, "patient_id"),
    not_null(QUEUE, "appointment_id"),
    *BUSINESS_RULES,
)


def models_under_test(views: Views, marts: Models) -> Models:
    return {PATIENTS: views.patients, DOCTORS: views.doctors, **marts}


def build_test_marts(views: Views, run_time: datetime) -> Models:
    """Build the marts under test as a run would, at a fraction of the cost of writing them."""
    fact = materialize(views.facts.select(*_TESTED_FACT_COLUMNS))
    return {
        FACT: fact,
        ENGAGEMENT: patient_engagement(fact, views.patients),
        QUEUE: materialize(views.queue(run_time).select("appointment_id")),
        BRIDGE: bridge(fact),
    }


def get_applicable_tests(tests: Sequence[DataTest], models: Models) -> list[DataTest]:
    """Return the ``tests`` that apply to these models, adjusted for manual review decisions.

    Queue reconciliation is skipped if there is no bridge. Link rules exclude reviewed slots,
    because a reviewer may mark a linked slot as attended or as a no-show.
    """

    def exclude_reviewed_slots(test: DataTest) -> DataTest:
        if test in _LINK_RULES and has_review_decisions(models[FACT]):
            return row_test(
                FACT,
                test.column_name,
                test.test,
                lambda: test.row_rule() & col("confirmed_at").isNull(),
                "appointment_id",
            )
        return test

    return [
        exclude_reviewed_slots(test)
        for test in tests
        if test != _RECONCILIATION_TEST or BRIDGE in models
    ]


def run_tests(models: Models, tests: Sequence[DataTest] = BLOCKING_TESTS) -> DataFrame:
    """Return one row per test with rows_checked, failures and status, using a single query.

    Each model's row count and row-level tests share one scan.
    """
    tests = get_applicable_tests(tests, models)
    scan_results = [
        models[model].agg(
            explode_mappings(
                {
                    **test.labels,
                    "rows_checked": count("*"),
                    "failures": count_if(test.row_rule()) if test.row_rule else None,
                }
                for test in tests
                if test.model == model
            )
        )
        for model in dict.fromkeys(test.model for test in tests)
    ]
    table_level_failures = [
        test.violations(models)
        .select(col("discrepancy").alias("failures"))
        .withColumns(test.labels)
        for test in tests
        if not test.row_rule
    ]
    return sum_by_key([*scan_results, *table_level_failures], _LABELS).withColumn(
        "status", when(col("failures") == 0, "pass").otherwise("error")
    )


def describe_failures(results: DataFrame) -> str:
    """Format failed tests as a one-line alert message, or an empty string if all passed."""
    failed = sorted(results.filter(col("status") == "error").collect())
    return "; ".join(
        f"{row.test} on {'.'.join(filter(None, (row.model, row.column_name)))}: {row.failures}"
        for row in failed
    )


def list_violations(
    models: Models, rules: Sequence[DataTest] = BUSINESS_RULES
) -> DataFrame:
    """Return all business rule violations, with the appointment ID where applicable."""
    return union_all(
        rule.violations(models).select(
            lit(rule.test).alias("rule"),
            col("key").alias("appointment_id"),
            "discrepancy",
        )
        for rule in get_applicable_tests(rules, models)
    )

"""Tests for the CLI and the SQL views."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from slotledger.catalog import get_all_jobs
from slotledger.cli import build_parser, main, rule_violations
from slotledger.models.jobs import stg_appointments
from slotledger.review.audit import AUDIT_TRAIL
from slotledger.sources.feeds import Feeds
from tests.builders import at, decision, make_patient, slot
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(feeds) -> str:
    return feeds(
        raw_patients=[make_patient(1)], raw_appointments=[slot(1), slot(2, "missed")]
    )


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (build_parser().format_help(), readme):
        assert [name for name in get_all_jobs() if name not in text] == []


def test_options_are_parsed_to_expected_types():
    parse = build_parser().parse_args
    loads = ["open..2025-01-10", "2025-01-10..open"]
    merge_args = parse(["merge_slot_updates", "--source", "in", "--loads", *loads])
    assert merge_args.loads == [(None, date(2025, 1, 10)), (date(2025, 1, 10), None)]
    run_args = parse("daily_run --source in --run-time 2025-02-01T06:00".split())
    assert (run_args.run_time, run_args.output, run_args.strict) == (
        at("2025-02-01 06:00"),
        None,
        True,
    )


def test_run_compact_and_query_end_to_end(source, warehouse, capsys):
    path_args = ["--source", source, "--output", warehouse.root]
    assert main(["daily_run", *path_args]) == 0
    assert (
        main(["compact", "--output", warehouse.root, "--table", "fct_appointments"])
        == 0
    )
    query = """
        SELECT concat(count_if(is_true_no_show), ' of ', count(*))
        FROM fct_appointments JOIN stg_patients USING (patient_id)
    """
    assert main(["sql", "--query", query, *path_args]) == 0
    assert "|1 of 2" in capsys.readouterr().out

    main(["superseded_folders", "--output", warehouse.root, "--keep-commits", "1"])
    (superseded,) = capsys.readouterr().out.splitlines()
    assert (
        Path(superseded).parents[1].name == "fct_appointments"
        and Path(superseded).exists()
    )
    assert rule_violations(warehouse.spark, warehouse.root).isEmpty()


def test_follow_processes_existing_inbox_files(source, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{source}/raw_appointments.parquet", inbox)
    path_args = ["--inbox", str(inbox), "--output", warehouse.root]
    assert main(["follow", "--table", "daily_status_counts", *path_args]) == 0
    assert warehouse.read("daily_status_counts").first().no_show_rate == 0.5


def test_import_trail_rejects_shorter_audit_trail(feeds, warehouse, tmp_path):
    def save_and_import(*decisions: dict) -> int:
        source = feeds(raw_appointments=[slot(1, "void")], review_decisions=decisions)
        trail_path = str(tmp_path / f"trail_of_{len(decisions)}")
        main(
            [
                "dim_confirmed_dq",
                "--source",
                source,
                "--cutoffs",
                "open",
                "--save",
                trail_path,
            ]
        )
        return main(["import_trail", "--trail", trail_path, "--output", warehouse.root])

    assert save_and_import(decision(1, "attended")) == 0
    assert save_and_import() == 1
    assert warehouse.read(AUDIT_TRAIL).count() == 1


def test_halted_run_returns_nonzero_exit_code(source, capsys):
    assert (
        main(["daily_run", "--source", source, "--run-time", "2025-02-01T06:00"]) == 1
    )
    assert "stale_source" in capsys.readouterr().err


def test_save_option_writes_result_as_csv(source, tmp_path):
    output_dir = tmp_path / "bridge"
    main(
        [
            "bridge_policy",
            "--source",
            source,
            "--save",
            str(output_dir),
            "--format",
            "csv",
        ]
    )
    (csv_path,) = output_dir.glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "2,1,1,0,0,2,50.0,50.0"


def test_catalog_tables_are_cast_to_feed_schema(spark, source):
    appointments_df = Feeds(spark, source).appointments
    string_typed_df = appointments_df.withColumn(
        "booked_at", appointments_df.booked_at.cast("string")
    )
    spark.sql("CREATE DATABASE clinic")
    string_typed_df.write.saveAsTable("clinic.raw_appointments", format="orc")
    catalog_df = stg_appointments(spark, "catalog:clinic")
    assert_same_rows(catalog_df.collect(), stg_appointments(spark, source).collect())

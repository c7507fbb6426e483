"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from slotledger.catalog import get_all_jobs
from slotledger.models.release import read_published_marts
from slotledger.plans.backfill import backfill_exports
from slotledger.plans.daily import RunHalted
from slotledger.quality.data_tests import DataTestsFailed, list_violations
from slotledger.review.audit import TrailShrank, import_audit_trail, restored_on_failure
from slotledger.session import build_session
from slotledger.sources.feeds import RUN_TIME
from slotledger.sources.warehouse import Warehouse
from slotledger.sql_views import register_views
from slotledger.streaming.live import get_stream_for_table


def sql(
    spark: SparkSession,
    query: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a query over the feeds and models of ``source`` and the tables stored at ``output``."""
    register_views(spark, source, output)
    return spark.sql(query)


def follow(
    spark: SparkSession,
    table: str,
    inbox: str,
    output: str,
    every: str | None = None,
    run_time: datetime = RUN_TIME,
) -> None:
    """Stream new files from ``inbox`` into ``table``, once or at the trigger interval ``every``."""
    get_stream_for_table(table, run_time).start(
        inbox, Warehouse(spark, output), every
    ).awaitTermination()


def rule_violations(spark: SparkSession, output: str) -> DataFrame:
    """List the slots in the published marts that violate a business rule."""
    return list_violations(read_published_marts(Warehouse(spark, output).snapshot()))


def import_trail(
    spark: SparkSession, trail: str, output: str, run_time: datetime = RUN_TIME
) -> None:
    """Import a full audit trail from Parquet, unless it is shorter than the existing trail."""
    warehouse = Warehouse(spark, output)
    with restored_on_failure(warehouse, run_time):
        print(import_audit_trail(warehouse, spark.read.parquet(trail), run_time))


def compact(spark: SparkSession, output: str, table: str) -> None:
    """Compact a table fragmented by many small incremental loads."""
    with Warehouse(spark, output).transaction() as txn:
        txn.compact(table)


def superseded_folders(
    spark: SparkSession, output: str, keep_commits: int = 50
) -> None:
    """List the folders no longer referenced by the latest commits, without deleting them."""
    for folder in Warehouse(spark, output).superseded_folders(keep_commits):
        print(folder)


_TOOLS = (
    sql,
    follow,
    backfill_exports,
    rule_violations,
    import_trail,
    compact,
    superseded_folders,
)


def main(argv: Sequence[str] | None = None, commands: Sequence[Callable] = ()) -> int:
    """Run one command and return its exit code, which is 1 if a data quality check stopped it."""
    options = vars(build_parser(commands).parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save", None)
    file_format = options.pop("format", None)
    num_rows = options.pop("show", None)
    try:
        result = command(SparkSession.getActiveSession() or build_session(), **options)
    except (RunHalted, DataTestsFailed, TrailShrank) as error:
        print(*error.args, sep=": ", file=sys.stderr)
        return 1
    if save_path:
        result.write.save(save_path, file_format, header=True)
    elif result is not None:
        result.show(num_rows, truncate=False)
    return 0


def build_parser(commands: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for ``commands``, defaulting to all jobs and tools."""
    parser = argparse.ArgumentParser(prog="slotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands or (*get_all_jobs().values(), *_TOOLS):
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    type_hints = get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        type_hint = type_hints[name]
        if type_hint is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(type_hint) is Sequence:
            option_kwargs = {
                "nargs": "+",
                "type": _get_value_parser(get_args(type_hint)[0]),
            }
        else:
            option_kwargs = {"type": _get_value_parser(type_hint)}
        if parameter.default is parameter.empty:
            option_kwargs["required"] = True
        else:
            # Default to strict mode: schedulers detect failed checks only through the exit code.
            default = True if name == "strict" else parameter.default
            option_kwargs |= {"default": default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        parser.add_argument(
            "--save", help="write the result to this new folder instead"
        )
        parser.add_argument(
            "--format", default="parquet", help="parquet, csv, json or orc"
        )


def _get_value_parser(type_hint: type) -> Callable[[str], object]:
    """Return a function that parses an option value of the given type.

    Dates and times use ISO format, ranges are written ``from..to``, and ``open`` means None.
    """
    if get_origin(type_hint) is UnionType:
        parse = _get_value_parser(get_args(type_hint)[0])
        return lambda text: None if text == "open" else parse(text)
    if get_origin(type_hint) is tuple:
        parsers = [_get_value_parser(item_type) for item_type in get_args(type_hint)]
        return lambda text: tuple(
            parse(part) for parse, part in zip(parsers, text.split(".."), strict=True)
        )
    return type_hint.fromisoformat if type_hint in (date, datetime) else type_hint

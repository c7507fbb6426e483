"""Readers for the raw feeds from the scheduling, billing and review systems."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotledger.session import apply_defaults
from slotledger.sources import schemas
from slotledger.sources.files import HadoopPath

# The raw snapshot was taken at midnight on this date, and the daily job runs at 06:00.
# Both are only defaults. No job reads the system clock, so reruns are deterministic.
SNAPSHOT_DATE = date(2025, 1, 1)
RUN_TIME = datetime(2025, 1, 1, 6)

SNAPSHOT_TABLES = ("raw_patients", "raw_doctors", "raw_appointments", "raw_billing")

_CATALOG = "catalog:"


@dataclass(frozen=True)
class Feeds:
    """Lazy access to the feeds at ``source``; only the feeds a job reads need to exist.

    ``source`` is a directory with one ``<table>.parquet`` file or directory per feed,
    or ``catalog:<database>`` for tables of any format in the session catalog.
    """

    spark: SparkSession
    source: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def read(self, table: str) -> DataFrame:
        """Read a feed with its declared schema."""
        schema = schemas.BY_TABLE[table]
        if not self.source.startswith(_CATALOG):
            return self.spark.read.schema(schema).parquet(self._path(table))
        df = self.spark.table(f"{self.source.removeprefix(_CATALOG)}.{table}")
        return df.select([col(field.name).cast(field.dataType) for field in schema])

    def signature(self, *tables: str) -> str:
        """Return a fingerprint that changes when any of the tables is refreshed.

        Catalogs don't expose modification times, so catalog sources get a new value on every call.
        """
        if self.source.startswith(_CATALOG):
            return uuid.uuid4().hex
        return " ".join(
            HadoopPath(self.spark, self._path(table)).signature() for table in tables
        )

    def _path(self, table: str) -> str:
        return f"{self.source}/{table}.parquet"

    @property
    def patients(self) -> DataFrame:
        return self.read("raw_patients")

    @property
    def doctors(self) -> DataFrame:
        return self.read("raw_doctors")

    @property
    def appointments(self) -> DataFrame:
        return self.read("raw_appointments")

    @property
    def billing(self) -> DataFrame:
        return self.read("raw_billing")

    @property
    def decisions(self) -> DataFrame:
        return self.read("review_decisions")

    @property
    def updates(self) -> DataFrame:
        return self.read("appointment_updates")

    @property
    def export(self) -> DataFrame:
        return self.read("appointment_export")

    @property
    def sessions(self) -> DataFrame:
        return self.read("provider_sessions")

"""Parser for the scheduling system's export: a header followed by pipe-delimited slot records.

Fields are not quoted or trimmed, and empty fields are read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import DataType

from slotledger.operators.frames import materialize
from slotledger.sources import schemas
from slotledger.sources.files import HadoopPath

SKIPPED = "skipped"
ACCEPTED = "accepted"
PARSE_ERRORS = ("bad_field_count", "bad_id", "bad_timestamp")

_HEADER_START = "appointment_id|"

# Validation regex per data type. Casting alone would also accept "+7" or a date without a time.
_FORMATS = {
    schemas.ID: r"\A[0-9]{1,18}\z",
    schemas.TIME: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``line_id``, relative ``file_name`` and ``line_text``.

    ``line_id`` is the 1-based line number within the file. Large files are read as parallel
    splits, so each split is offset by the line count of the preceding splits.
    """
    # The path is a URI, where "+" is literal and must not be decoded as a space.
    decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    path = regexp_replace(decoded_uri, "^[^:]+:(//[^/]*)?", "")
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            substr(path, lit(len(HadoopPath(spark, folder).absolute()) + 2)).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            "file_name", "split", (cumulative_lines - col("last_row")).alias("offset")
        )
    )
    return lines.join(offsets, ["file_name", "split"]).select(
        (col("row") + col("offset")).alias("line_id"), "file_name", "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and set its ``verdict`` to skipped, accepted or its first parse error.

    Accepted lines get typed slot columns. Malformed lines never raise and keep their ``line_text``.
    """
    schema = schemas.APPOINTMENTS
    raw_cols = {
        field.name: nullif(get("fields", position), lit(""))
        for position, field in enumerate(schema)
    }
    typed = lines.withColumn("fields", split("line_text", r"\|")).withColumns(
        {
            field.name: _try_parse_field(raw_cols[field.name], field.dataType)
            for field in schema
        }
    )

    def has_parse_error(data_type: DataType) -> Column:
        names = [field.name for field in schema if field.dataType == data_type]
        return greatest(
            *[raw_cols[name].isNotNull() & col(name).isNull() for name in names]
        )

    line = col("line_text")
    verdict = (
        when((line == "") | line.startswith(_HEADER_START), SKIPPED)
        .when(size("fields") != len(schema), "bad_field_count")
        .when(col("appointment_id").isNull() | has_parse_error(schemas.ID), "bad_id")
        .when(has_parse_error(schemas.TIME), "bad_timestamp")
        .otherwise(ACCEPTED)
    )
    return typed.withColumn("verdict", verdict).select(
        "line_id",
        "file_name",
        "verdict",
        when(col("verdict").isin(*PARSE_ERRORS), line).alias("line_text"),
        *[
            when(col("verdict") == ACCEPTED, col(name)).alias(name)
            for name in schema.names
        ],
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("verdict") == ACCEPTED).drop("verdict", "line_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    malformed = parsed.filter(col("verdict").isin(*PARSE_ERRORS))
    return malformed.select("line_id", "file_name", "verdict", "line_text")


def _try_parse_field(text: Column, data_type: DataType) -> Column:
    return (
        when(text.rlike(_FORMATS[data_type]), text.try_cast(data_type))
        if data_type in _FORMATS
        else text
    )

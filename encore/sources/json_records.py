"""Flat plays as JSON records, one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import HISTORY, HISTORY_COLUMNS

# Microseconds and an explicit offset, so times survive the round trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_records(plays: DataFrame, path: str) -> None:
    """Write the five play columns as JSON lines; NULL fields are written as null."""
    (
        plays.select(*HISTORY_COLUMNS)
        .write.mode("errorifexists")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON play records back with the declared schema."""
    return spark.read.schema(HISTORY).option("timestampFormat", TIMESTAMP_FORMAT).json(path)

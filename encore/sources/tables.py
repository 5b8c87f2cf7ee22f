"""Read the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from encore import schemas
from encore.session import table_path

STORED_RECAPS_TABLE = "weekly_wrapped"

DECLARED: dict[str, StructType] = {
    "history": schemas.HISTORY,
    "play_pages": schemas.PLAY_PAGES,
    "listeners": schemas.LISTENERS,
    STORED_RECAPS_TABLE: schemas.STORED_RECAPS,
    "templates": schemas.TEMPLATES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, read with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(tables_dir, name))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history")


def play_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_pages")


def listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listeners")


def templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "templates")


def stored_recaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_RECAPS_TABLE)

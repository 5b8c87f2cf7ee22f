"""History in a relational database, reached over JDBC by every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import HISTORY_COLUMNS


def append_history_jdbc(plays: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append the five play columns to a database table; each task opens its own connection."""
    plays.select(*HISTORY_COLUMNS).write.jdbc(url, table, mode="append", properties=properties or {})


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a history table in parallel, split into ``num_partitions`` ranges of user_id.

    The range bounds come from one MIN/MAX query; rows with a NULL user_id are
    read by the first range, so nothing is lost.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(user_id) AS lo, MAX(user_id) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props).select(*HISTORY_COLUMNS)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(
        url,
        table,
        column="user_id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    ).select(*[F.col(c) for c in HISTORY_COLUMNS])

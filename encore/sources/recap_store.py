"""Stored week recaps, one partition per recap date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import RECAPS
from encore.session import store_once


def store_recaps(recaps: DataFrame, path: str) -> None:
    """Write recaps (user_id, recap, time_added) partitioned by time_added.

    Dynamic partition overwrite replaces only the dates present in ``recaps``:
    re-running a date replaces that date and leaves every other date alone.
    All listeners of one date must therefore be written together. Ranges of
    (date, listener) spread one date's rows over many tasks and files.
    """
    (
        recaps.select("user_id", "recap", "time_added")
        .repartitionByRange("time_added", "user_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time_added")
        .parquet(path)
    )


def read_recaps(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECAPS).parquet(path)


def store_outbox(outbox: DataFrame, path: str, date: str) -> None:
    """Write the ready-to-send messages of one date, in place of any stored for it before.

    A date without messages is left with none, so a re-run never leaves old ones to be sent."""
    messages = outbox.where(F.col("time_added") == F.lit(date).cast("date")).drop("time_added")
    messages.repartitionByRange("user_id").write.mode("overwrite").parquet(f"{path}/time_added={date}")


def correct_recaps(changed: DataFrame, path: str) -> None:
    """Put changed recaps (user_id, recap, time_added) in place of those stored for the same
    listener and date, and leave every other stored recap as it is.

    The dates concerned are written anew from a copy, so a run that stops midway can be repeated."""
    spark = changed.sparkSession
    dates = [row["time_added"] for row in changed.select("time_added").distinct().collect()]
    if not dates:
        return
    try:
        stored = read_recaps(spark, path).where(F.col("time_added").isin(dates))
        kept = stored.join(changed, ["user_id", "time_added"], "left_anti").select("user_id", "recap", "time_added")
        changed = store_once(kept.unionByName(changed.select("user_id", "recap", "time_added")), "corrected-recaps")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    store_recaps(changed, path)

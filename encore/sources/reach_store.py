"""Stored daily summaries of who listened to whom.

For every UTC day and artist the table holds a sketch of the day's listeners. Sketches of any days
unite into one of their different listeners, so a range of days is answered from a few small rows
and never from plays. A sketch that is united twice changes nothing: plays that arrive late, or
that are loaded again, are simply appended as one more row of their day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_date

SCHEMA = "artist_name string, listeners binary, day date"
PRECISION = 13  # 2^13 registers: a standard error of 1.2 %, and at most 8 KB a day and artist


def add_daily_reach(plays: DataFrame, path: str) -> None:
    """Add plays to the summaries of their days. Plays without artist, listener or time are in none."""
    known = plays.where(
        F.col("artist_name").isNotNull() & F.col("user_id").isNotNull() & F.col("played_at").isNotNull()
    )
    daily = known.groupBy(utc_date("played_at").alias("day"), "artist_name").agg(
        F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("listeners")
    )
    daily.repartitionByRange("day", "artist_name").write.mode("append").partitionBy("day").parquet(path)


def listener_reach(spark: SparkSession, path: str, last_day: dt.date | str, ranges: list[int]) -> DataFrame:
    """days, artist_name, listeners: about how many different listeners each artist had in the
    last ``days`` days up to and including ``last_day``, for each length in ``ranges``."""
    last = dt.date.fromisoformat(str(last_day))
    first = last - dt.timedelta(days=max(ranges) - 1)
    stored = spark.read.schema(SCHEMA).parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
    age = F.date_diff(F.lit(last), "day")
    within = F.filter(F.array(*[F.lit(days) for days in ranges]), lambda days: age < days)
    united = stored.select("artist_name", "listeners", F.explode(within).alias("days")).groupBy("days", "artist_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners")
    )
    return united.select("days", "artist_name", "listeners")

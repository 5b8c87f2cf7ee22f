"""Which times of a listener's day the landed responses show, and which they leave open.

A request asks for the plays of the 24 hours before its cursor. A response with fewer items
than a full page shows them all; a full page was cut off and reaches back only to its oldest
item. What no response shows is a gap, to be fetched again.

Intervals are merged twice: within each listener and day, then within each listener. A listener
whose responses are a large share of the table is so spread over many tasks, and the second
merge sees only a few intervals per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import parse_played_at, utc_date

REACH = dt.timedelta(hours=24)


def shown_intervals(typed: DataFrame, page_limit: int = 50) -> DataFrame:
    """user_id, start, end of the time that each answered request shows, one row per listener
    and cursor: of several responses to one cursor, the one reaching furthest back counts."""
    end = F.timestamp_millis("cursor_ms")
    oldest = F.array_min(F.transform("items", lambda item: parse_played_at(item["played_at"])))
    start = F.when(F.col("n_items") < page_limit, end - F.lit(REACH)).otherwise(oldest)
    answered = typed.where((F.col("status") == 200) & F.col("items").isNotNull() & F.col("user_id").isNotNull())
    shown = answered.select("user_id", start.alias("start"), end.alias("end")).where(F.col("start") < F.col("end"))
    return shown.groupBy("user_id", "end").agg(F.min("start").alias("start")).select("user_id", "start", "end")


def _with_reached(intervals: DataFrame, by: list[str]) -> DataFrame:
    """Add ``reached``: the latest end of the intervals that start earlier, NULL for the first."""
    earlier = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    return intervals.withColumn("reached", F.max("end").over(earlier))


def merge_intervals(intervals: DataFrame, by: list[str]) -> DataFrame:
    """Unite intervals that overlap or touch, within each group of ``by``."""
    opens = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    order = Window.partitionBy(*by).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    numbered = _with_reached(intervals, by).withColumn("_run", F.sum(opens).over(order))
    return numbered.groupBy(*by, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def fetch_gaps(requests: DataFrame, typed: DataFrame, page_limit: int = 50) -> DataFrame:
    """user_id, gap_start, gap_end: every longest stretch that no response shows.

    ``requests`` are the landed rows, of which only the cursors are read, and ``typed`` the same
    rows with parsed bodies. A listener is watched from 24 hours before the lowest cursor up to
    the highest, whatever came back. Rows without a listener are left out.
    """
    shown = shown_intervals(typed, page_limit).withColumn("_day", utc_date("end"))
    by_day = merge_intervals(shown, ["user_id", "_day"]).select("user_id", "start", "end")
    cursor = F.timestamp_millis("cursor_ms")
    watched = requests.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.array(F.min(cursor) - F.lit(REACH), F.max(cursor)).alias("ends")
    )
    # an empty interval at either end of the watched time turns what is missing there into gaps
    edges = watched.select("user_id", F.explode("ends").alias("start")).withColumn("end", F.col("start"))
    reached = _with_reached(by_day.unionByName(edges), ["user_id"])
    return reached.where(F.col("start") > F.col("reached")).select(
        "user_id", F.col("reached").alias("gap_start"), F.col("start").alias("gap_end")
    )

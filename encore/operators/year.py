"""A listener's year in a few numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import day_start, utc_date
from encore.schemas import HISTORY_COLUMNS


def longest_streaks(days: DataFrame) -> DataFrame:
    """user_id, active_days, longest_streak, streak_start from distinct (user_id, day) rows.

    Consecutive days less their number in order give one date, which names the streak. Of
    streaks equally long the earliest counts."""
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = days.withColumn("_streak", F.date_sub("day", number)).groupBy("user_id", "_streak").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    best = F.min(F.struct((-F.col("length")).alias("length"), "start"))
    return streaks.groupBy("user_id").agg(F.sum("length").alias("active_days"), best.alias("best")).select(
        "user_id", "active_days", (-F.col("best.length")).alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
    )


def year_recap(history: DataFrame, year: int) -> DataFrame:
    """One row per listener with a play in the UTC year: plays, active_days, longest_streak,
    streak_start, artists, top_artist, top_plays.

    Repeated rows are one play. A NULL artist counts as a play but is no artist. After the plays
    are counted per listener, artist and day, a listener has few rows however much they play.
    """
    start, end = day_start(f"{year}-01-01"), day_start(f"{year + 1}-01-01")
    plays = history.where(
        (F.col("played_at") >= F.lit(start)) & (F.col("played_at") < F.lit(end)) & F.col("user_id").isNotNull()
    )
    if "played_date" in history.columns:
        plays = plays.where((F.col("played_date") >= F.lit(start.date())) & (F.col("played_date") < F.lit(end.date())))
    daily = (
        plays.select(*HISTORY_COLUMNS).dropDuplicates()
        .groupBy("user_id", "artist_name", utc_date("played_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    )
    by_artist = daily.groupBy("user_id", "artist_name").agg(F.sum("n").alias("n"))
    named = F.when(F.col("artist_name").isNotNull(), F.struct((-F.col("n")).alias("n"), "artist_name"))
    totals = by_artist.groupBy("user_id").agg(
        F.sum("n").alias("plays"), F.count("artist_name").alias("artists"), F.min(named).alias("top")
    )
    days = longest_streaks(daily.select("user_id", "day").distinct())
    return totals.join(days, "user_id").select(
        "user_id", "plays", "active_days", "longest_streak", "streak_start", "artists",
        F.col("top.artist_name").alias("top_artist"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_plays"),
    )

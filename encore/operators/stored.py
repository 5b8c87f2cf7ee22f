"""Recaps stored by earlier week runs: read them back, compare them with the
history, and render messages from them.

Stored lists are JSON text made by older code: spaces after separators,
non-ASCII escaped as \\uXXXX, a truncated text now and then, some weeks stored
twice and a few rows dated on a weekday. Parsing goes through the declared
recap schema, so formatting differences never matter and broken text becomes
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.recap_json import recap_from_json

EMPTY_RECAP = "array<struct<artist_name:string,count:bigint>>"


def parse_stored(wrapped: DataFrame) -> DataFrame:
    """user_id, time_added, wrapped, recap (parsed list; NULL when unreadable)."""
    return wrapped.select("user_id", "time_added", "wrapped", recap_from_json(F.col("wrapped")).alias("recap"))


def recomputed_weeks(ranked: DataFrame) -> DataFrame:
    """user_id, week_end, recap: backfill rankings folded into ordered lists."""
    folded = ranked.groupBy("user_id", "week_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", "artist_name", "count"))).alias("_ranked")
    )
    return folded.select(
        "user_id",
        "week_end",
        F.transform(
            "_ranked", lambda e: F.struct(e["artist_name"].alias("artist_name"), e["count"].alias("count"))
        ).alias("recomputed"),
    )


def recap_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare every stored recap row with the list recomputed for its week.

    stored: parse_stored output. recomputed: recomputed_weeks output. One row per
    stored row, plus one per recomputed (listener, week) of a stored week that
    has no stored row. verdict is the first that applies of:
    missing (no stored row), undated (no date to compare by), unreadable (NULL or broken JSON), not_sunday (dated on a weekday),
    same, different. A stored "[]" is the same as no
    plays in that week.
    """
    weeks = stored.where(F.dayofweek("time_added") == 1).select(F.col("time_added").alias("week_end")).distinct()
    relevant = recomputed.join(weeks, "week_end", "left_semi")
    s = stored.withColumn("is_stored", F.lit(True)).alias("s")
    r = relevant.alias("r")
    joined = s.join(
        r,
        F.col("s.user_id").eqNullSafe(F.col("r.user_id")) & (F.col("s.time_added") == F.col("r.week_end")),
        "full_outer",
    )
    recomputed_list = F.coalesce(F.col("r.recomputed"), F.array().cast(EMPTY_RECAP))
    verdict = (
        F.when(F.col("s.is_stored").isNull(), F.lit("missing"))
        .when(F.col("s.time_added").isNull(), F.lit("undated"))
        .when(F.col("s.recap").isNull(), F.lit("unreadable"))
        .when(F.dayofweek("s.time_added") != 1, F.lit("not_sunday"))
        .when(F.col("s.recap") == recomputed_list, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select(
        F.coalesce(F.col("s.user_id"), F.col("r.user_id")).alias("user_id"),
        F.coalesce(F.col("s.time_added"), F.col("r.week_end")).alias("time_added"),
        F.col("s.wrapped").alias("stored"),
        F.to_json(recomputed_list, {"ignoreNullFields": "false"}).alias("recomputed"),
        verdict.alias("verdict"),
    )


def _per_week(stored: DataFrame) -> DataFrame:
    text = F.to_json("recap", {"ignoreNullFields": "false"})
    return (
        stored.where(F.col("recap").isNotNull())
        .groupBy("user_id", "time_added")
        .agg(F.count_distinct(text).alias("n_lists"), F.min(text).alias("recap"))
    )


def agreed_recaps(stored: DataFrame) -> DataFrame:
    """user_id, time_added, recap (JSON text) where all readable rows of that
    listener and date hold the same list; ``conflicting`` lists the others."""
    return _per_week(stored).where(F.col("n_lists") == 1).select("user_id", "time_added", "recap")


def conflicting(stored: DataFrame) -> DataFrame:
    """user_id, time_added, n_lists: dates stored more than once with different lists."""
    return _per_week(stored).where(F.col("n_lists") > 1).select("user_id", "time_added", "n_lists")

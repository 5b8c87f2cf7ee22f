"""What the service's "recently played" pages would show at each cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def play_order() -> list:
    """Newest first, then name, album and artist ascending, NULLs last."""
    return [
        F.col("played_at").desc(),
        F.col("name").asc_nulls_last(),
        F.col("album_name").asc_nulls_last(),
        F.col("artist_name").asc_nulls_last(),
    ]


def plays_before_cursor(history: DataFrame, cursors: DataFrame, limit: int = 50) -> DataFrame:
    """For every listener and cursor: the ``limit`` latest plays strictly before
    the cursor, newest first, numbered ``pos`` 1..limit. History is read once.

    A naive plan joins every play to every cursor and ranks the copies. Here the
    cursors cut time into intervals: interval b holds the plays at or after
    cursor b+1 and before cursor b, and the last interval everything older.
    The plays before cursor s are exactly those of intervals s and later, so
    the ``limit`` latest before cursor s are among the ``limit`` latest of each
    of those intervals. Only those few rows per listener and interval survive
    the first, map-side-limited ranking; they alone are copied to the cursors
    they precede and ranked again. Work stays proportional to the plays read
    plus listeners x cursors x limit, whatever one listener's volume.

    ``cursors`` is small and of fixed size (slot, cursor_ms), so it is broadcast.
    """
    grid = cursors.select(
        F.col("slot").cast("int").alias("slot"),
        F.col("cursor_ms").cast("bigint").alias("cursor_ms"),
        F.timestamp_micros(F.col("cursor_ms").cast("bigint") * 1000).alias("cursor_at"),
    )
    ordered = Window.orderBy(F.col("cursor_at").desc())
    bounds = grid.select(
        F.row_number().over(ordered).alias("interval"),
        F.col("cursor_at").alias("upper"),
        F.lead("cursor_at").over(ordered).alias("lower"),
    )
    plays = history.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull()).select(
        "user_id", "played_at", "name", "album_name", "artist_name"
    )
    in_interval = plays.join(
        F.broadcast(bounds),
        (F.col("played_at") < F.col("upper"))
        & (F.col("lower").isNull() | (F.col("played_at") >= F.col("lower"))),
    )
    per_interval = Window.partitionBy("user_id", "interval").orderBy(*play_order())
    candidates = (
        in_interval.withColumn("_r", F.row_number().over(per_interval))
        .where(F.col("_r") <= limit)
        .drop("_r", "upper", "lower")
    )
    # an interval's plays precede every cursor at or above its upper bound
    ranked_grid = grid.withColumn("_k", F.row_number().over(ordered))
    copied = candidates.join(F.broadcast(ranked_grid), F.col("_k") <= F.col("interval"))
    per_slot = Window.partitionBy("user_id", "slot").orderBy(*play_order())
    return (
        copied.withColumn("pos", F.row_number().over(per_slot))
        .where(F.col("pos") <= limit)
        .select(
            "user_id", "slot", "cursor_ms", "pos", "played_at", "name", "album_name", "artist_name"
        )
    )

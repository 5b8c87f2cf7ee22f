"""Every week's top-k charts in one pass over the whole history.

Each play is assigned to the Sunday that closes its week, and the counts and
ranks are computed per (listener, week) at once instead of once per Sunday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import week_end_of
from encore.operators.week_charts import ARTIST_KEYS, SONG_KEYS, count_by_artist, count_by_song, rank_within


def with_week_end(history: DataFrame) -> DataFrame:
    """Plays with a time, tagged with the Sunday closing their recap week."""
    return history.where(F.col("played_at").isNotNull()).withColumn(
        "week_end", week_end_of("played_at")
    )


def week_ends(history: DataFrame) -> DataFrame:
    """played_at, week_end for every distinct non-NULL play time."""
    return with_week_end(history.select("played_at")).dropDuplicates(["played_at"])


def recap_backfill(history: DataFrame, k: int = 3) -> DataFrame:
    """user_id, week_end, rank, artist_name, count: every listener's top-k artists
    of every week holding at least one of their plays."""
    counts = count_by_artist(with_week_end(history), by=("user_id", "week_end"))
    return rank_within(counts, ["user_id", "week_end"], ARTIST_KEYS, k).select(
        "user_id", "week_end", "rank", "artist_name", "count"
    )


def song_recap_backfill(history: DataFrame, k: int = 3) -> DataFrame:
    """user_id, week_end, rank, name, artist_name, album_name, count per listener and week."""
    counts = count_by_song(with_week_end(history), by=("user_id", "week_end"))
    return rank_within(counts, ["user_id", "week_end"], SONG_KEYS, k).select(
        "user_id", "week_end", "rank", *SONG_KEYS, "count"
    )

"""Week charts: the plays of a recap week, counted and ranked.

The recap week for ``as_of`` is (as_of - 7 days, as_of] at UTC midnights: a
play at exactly the start is out, one at exactly the end is in, and a play with
no time is in no week. Counts use ``count(column)``: a group whose key column
is NULL still forms a group, with count 0. Ties rank by the group keys
ascending in code-point order, NULLs last, so every ranking is deterministic.

Plan shape: the week filter reaches the Parquet scan (and prunes ``played_date``
partitions when the table has them); counting is a partial + final hash
aggregate; ranking is a window whose group limit runs before its shuffle, so
a listener with a tenth of all plays still ships only k rows per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import week_bounds

ARTIST_KEYS = ["artist_name"]
SONG_KEYS = ["name", "artist_name", "album_name"]


def filter_trailing_week(
    history: DataFrame, as_of: dt.date | str, days: int = 7, bounded: bool = True
) -> DataFrame:
    """Plays strictly after midnight ``days`` before ``as_of`` and, when
    ``bounded``, at or before midnight starting ``as_of``."""
    start, end = week_bounds(as_of, days)
    cond = F.col("played_at") > F.lit(start)
    if bounded:
        cond = cond & (F.col("played_at") <= F.lit(end))
    if "played_date" in history.columns:
        # a played_at bound alone prunes no partition; state the date bound too
        cond = cond & (F.col("played_date") >= F.lit(start.date()))
        if bounded:
            cond = cond & (F.col("played_date") <= F.lit(end.date()))
    return history.where(cond)


def count_by_artist(week: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Plays per artist string (a NULL artist is a group with count 0)."""
    return week.groupBy(*by, *ARTIST_KEYS).agg(F.count(F.col("artist_name")).alias("count"))


def count_by_song(week: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Plays per song, a song being title, artist string and album together."""
    return week.groupBy(*by, *SONG_KEYS).agg(F.count(F.col("name")).alias("count"))


def _order(keys: list[str]) -> list[Column]:
    return [F.col("count").desc()] + [F.col(k).asc_nulls_last() for k in keys]


def rank_within(counts: DataFrame, by: list[str], keys: list[str], k: int) -> DataFrame:
    """Keep the k best groups per ``by`` partition, numbered 1..k as ``rank``."""
    window = Window.partitionBy(*by).orderBy(*_order(keys))
    return (
        counts.withColumn("rank", F.row_number().over(window).cast("bigint"))
        .where(F.col("rank") <= k)
    )


def top_artists(history: DataFrame, as_of: dt.date | str, k: int = 3) -> DataFrame:
    """The week's k most played artists over all listeners: rank, artist_name, count."""
    counts = count_by_artist(filter_trailing_week(history, as_of))
    return rank_within(counts, [], ARTIST_KEYS, k).select("rank", "artist_name", "count")


def top_songs(history: DataFrame, as_of: dt.date | str, k: int = 3) -> DataFrame:
    """The week's k most played songs over all listeners."""
    counts = count_by_song(filter_trailing_week(history, as_of))
    return rank_within(counts, [], SONG_KEYS, k).select("rank", *SONG_KEYS, "count")


def top_artists_per_user(history: DataFrame, as_of: dt.date | str, k: int = 3) -> DataFrame:
    """Every listener's k most played artists of the week; a NULL user_id is one listener."""
    counts = count_by_artist(filter_trailing_week(history, as_of), by=("user_id",))
    return rank_within(counts, ["user_id"], ARTIST_KEYS, k).select(
        "user_id", "rank", "artist_name", "count"
    )


def top_songs_per_user(history: DataFrame, as_of: dt.date | str, k: int = 3) -> DataFrame:
    """Every listener's k most played songs of the week."""
    counts = count_by_song(filter_trailing_week(history, as_of), by=("user_id",))
    return rank_within(counts, ["user_id"], SONG_KEYS, k).select(
        "user_id", "rank", *SONG_KEYS, "count"
    )


MAX_ITEMS_TRACKED = 200_000


def approx_top(week: DataFrame, keys: list[str], k: int, max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """The k most frequent key combinations of ``week`` with their estimated counts, in one scan.

    A mergeable frequent-items sketch folds each task's rows into at most
    ``max_items_tracked`` counters, and only the sketches meet. Counts are exact while there
    are fewer distinct keys, and else off by no more than about rows / max_items_tracked.
    """
    as_key = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    sketch = week.select(as_key.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    items = sketch.select(F.inline("top"))
    fields = F.from_json("item", ", ".join(f"{c} string" for c in keys)) if len(keys) > 1 else None
    chosen = [F.col("item").alias(keys[0])] if fields is None else [fields[c].alias(c) for c in keys]
    return items.select(*chosen, F.col("count").cast("double").alias("est_count"))


def approx_top_artists(
    history: DataFrame, as_of: dt.date | str, k: int = 3, max_items_tracked: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """The week's k most played artists from a frequent-items sketch (see
    ``approx_top``). NULL artists are not counted."""
    week = filter_trailing_week(history, as_of).where(F.col("artist_name").isNotNull())
    return approx_top(week.select(*ARTIST_KEYS), ARTIST_KEYS, k, max_items_tracked)


def approx_top_songs(
    history: DataFrame, as_of: dt.date | str, k: int = 3, max_items_tracked: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """The week's k most played songs (see ``approx_top``); songs with a NULL
    title are not counted."""
    week = filter_trailing_week(history, as_of).where(F.col("name").isNotNull())
    return approx_top(week.select(*SONG_KEYS), SONG_KEYS, k, max_items_tracked)

"""Which recaps newly loaded plays change."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.backfill import with_week_end
from encore.schemas import HISTORY_COLUMNS
from encore.sources.history_store import plays_on

KEYS = ["user_id", "week_end"]


def _days_of_weeks(week_ends: list[dt.date]) -> list[dt.date]:
    """UTC dates that hold plays of the weeks: a play at midnight closing a week is of the next date."""
    return sorted({end - dt.timedelta(days=back) for end in week_ends for back in range(8)})


def _top(k: int, held: str, count: str) -> Column:
    """The ranked list of a listener's week from its counts per artist; ``held`` marks the rows
    that take part."""
    order = [F.desc(held), F.desc(count), F.asc_nulls_last("artist_name")]
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*order))
    return F.when(F.col(held) & (rank <= k), F.struct(rank.alias("rank"), "artist_name", F.col(count).alias("count")))


def _in_order(entries: str) -> Column:
    ranked = F.array_sort(F.collect_list(entries))
    return F.transform(ranked, lambda e: F.struct(e["artist_name"].alias("artist_name"), e["count"].alias("count")))


def recap_changes(new_plays: DataFrame, history: list[DataFrame], k: int = 3) -> DataFrame:
    """user_id, week_end, old_recap, new_recap for every recap that ``new_plays`` change.

    ``history`` lists the tables of plays loaded before. Of them only the days of the touched
    weeks are read, and of those only the plays of listeners with a new play in that week. One
    count per artist gives both lists. Plays without listener or time change no recap."""
    fresh = with_week_end(new_plays.where(F.col("user_id").isNotNull()).select(*HISTORY_COLUMNS))
    touched = fresh.select(*KEYS).distinct()
    weeks = [row["week_end"] for row in touched.select("week_end").distinct().collect()]  # one value per calendar week
    loaded = [with_week_end(plays_on(table, _days_of_weeks(weeks))).join(touched, KEYS, "left_semi") for table in history]
    tagged = [plays.select(*KEYS, "artist_name", F.lit(True).alias("old")) for plays in loaded]
    tagged.append(fresh.select(*KEYS, "artist_name", F.lit(False).alias("old")))
    counts = reduce(DataFrame.unionByName, tagged).groupBy(*KEYS, "artist_name").agg(
        F.max("old").alias("was"), F.lit(True).alias("is"), F.count("artist_name").alias("now"),
        F.count(F.when(F.col("old"), F.col("artist_name"))).alias("before"),
    )
    placed = counts.select(*KEYS, _top(k, "was", "before").alias("old"), _top(k, "is", "now").alias("new"))
    lists = placed.groupBy(*KEYS).agg(_in_order("old").alias("old_recap"), _in_order("new").alias("new_recap"))
    return lists.where(F.col("old_recap") != F.col("new_recap"))

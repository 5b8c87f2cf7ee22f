"""Results stay exact when one listener holds a third of the rows and one play
is copied many times. All rows are made up for the test."""

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions.time import cursor_grid
from encore.operators import plays, week_charts
from encore.operators.cursors import play_order, plays_before_cursor
from encore.sources import history_store
from tests.builders import history_df, ts


def skewed_rows():
    start = ts("2025-12-15 00:00")
    rows = []
    for i in range(1500):  # the hot listener: a third of all rows
        rows.append((1, f"S{i % 40}", start + dt.timedelta(minutes=7 * i), "Al", f"A{i % 9}"))
    for u in range(2, 52):  # fifty quieter listeners
        for i in range(20):
            rows.append((u, f"S{i}", start + dt.timedelta(hours=5 * i, minutes=u), "Al", f"A{(u + i) % 6}"))
    copy = (3, "Loop", ts("2025-12-20 12:00"), "Al", "A1")
    rows += [copy] * 1000  # one play copied many times
    rows += [(None, "N", start, "Al", None), (4, None, None, None, None)]
    return rows


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_rankings_exact_under_skew(spark):
    h = history_df(spark, skewed_rows()).repartition(7)
    week = week_charts.filter_trailing_week(h, "2025-12-21")
    counts = week.groupBy("user_id", "artist_name").agg(F.count("artist_name").alias("count"))
    w = Window.partitionBy("user_id").orderBy(F.col("count").desc(), F.col("artist_name").asc_nulls_last())
    want = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).where("rank <= 3")
    assert bag(week_charts.top_artists_per_user(h, "2025-12-21")) == bag(want.select("user_id", "rank", "artist_name", "count"))


def test_cursor_pages_exact_under_skew(spark):
    h = history_df(spark, skewed_rows()).repartition(7)
    grid = cursor_grid(spark, "2025-12-21T00:00:00+00:00", 12, 3_600_000)
    pairs = h.where(F.col("user_id").isNotNull()).crossJoin(grid).where(
        F.unix_micros("played_at") < F.col("cursor_ms") * 1000
    )
    w = Window.partitionBy("user_id", "slot").orderBy(*play_order())
    brute = pairs.withColumn("pos", F.row_number().over(w)).where("pos <= 50").select(
        "user_id", "slot", "cursor_ms", "pos", "played_at", "name", "album_name", "artist_name"
    )
    want = bag(brute)
    assert bag(plays_before_cursor(h, grid, 50)) == want


def test_copies_collapse_and_append_once(spark, scratch_dir):
    h = history_df(spark, skewed_rows()).repartition(7)
    copies = {r["copies"] for r in plays.dedup_plays(h).where(F.col("name") == "Loop").collect()}
    assert copies == {1000}
    path = scratch_dir + "/history"
    first = history_store.append_history(h, path)
    assert first.count() == h.distinct().count()
    assert history_store.append_history(h, path).count() == 0


def test_dedup_holds_no_table_of_plays_before_they_are_spread(spark, capsys):
    h = history_df(spark, [(1, "S", ts("2025-12-20 10:00"), None, "A")] * 3)
    plays.dedup_plays(h).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")

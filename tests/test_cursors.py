"""The cursor pages against a brute-force plan that ranks every play per cursor."""

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions.time import cursor_grid
from encore.operators.cursors import play_order, plays_before_cursor
from encore.sources import tables
from tests.builders import history_df, ts
from tests.conftest import tables_dir


def brute_force(history, grid, limit):
    pairs = history.where(F.col("user_id").isNotNull()).crossJoin(grid).where(
        F.unix_micros("played_at") < F.col("cursor_ms") * 1000
    )
    w = Window.partitionBy("user_id", "slot").orderBy(*play_order())
    return (
        pairs.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= limit)
        .select("user_id", "slot", "cursor_ms", "pos", "played_at", "name", "album_name", "artist_name")
    )


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_cursor_grid(spark):
    rows = cursor_grid(spark, "2025-12-28T00:00:00+00:00", 12, 7_200_000).orderBy("slot").collect()
    assert len(rows) == 12 and (rows[0]["cursor_ms"] - rows[-1]["cursor_ms"]) == 22 * 3_600_000
    short = cursor_grid(spark, "2025-12-28T00:00:00+00:00").orderBy("slot").collect()
    assert short[0]["cursor_ms"] - short[-1]["cursor_ms"] == 79_200


def test_matches_brute_force_on_tables(spark):
    h = tables.history(spark, tables_dir("sf0.01"))
    for step in (7200, 3_600_000 * 6):
        grid = cursor_grid(spark, "2025-12-28T00:00:00+00:00", 12, step)
        want = bag(brute_force(h, grid, 50))
        assert bag(plays_before_cursor(h, grid, 50)) == want


def test_dense_listener_ties_and_repeats(spark):
    # one listener plays far more than the limit inside the cursor span, with repeats and equal times
    start = ts("2025-12-27 00:00")
    rows = []
    for i in range(400):
        t = start + dt.timedelta(minutes=3 * i)
        rows.append((1, f"S{i % 7}", t, "Al", "A"))
        if i % 5 == 0:
            rows.append((1, f"S{i % 7}", t, "Al", "A"))
        if i % 9 == 0:
            rows.append((1, None, t, "Al", None))
    rows += [(2, "Q", start - dt.timedelta(days=40), "Al", "B"), (None, "Z", start, "Al", "C"), (3, "N", None, "Al", "D")]
    h = history_df(spark, rows)
    grid = cursor_grid(spark, "2025-12-28T00:00:00+00:00", 12, 3_600_000)
    got = plays_before_cursor(h, grid, 20)
    assert bag(got) == bag(brute_force(h, grid, 20))
    assert got.where(F.col("user_id") == 2).count() == 12
    assert got.where(F.col("user_id").isNull() | (F.col("user_id") == 3)).count() == 0

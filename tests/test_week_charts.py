"""Week bounds, counting, tie-breaking and per-listener ranking."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from encore.functions.time import week_end_of
from encore.operators import backfill, week_charts
from encore.sources import tables
from tests.builders import history_df, ts
from tests.conftest import tables_dir

AS_OF = "2025-12-21"


def test_week_edges(spark):
    times = [ts("2025-12-14 00:00"), ts("2025-12-14 00:00:00.000001"), ts("2025-12-21 00:00"),
             ts("2025-12-21 00:00:00.000001"), None]
    h = history_df(spark, [(1, f"S{i}", t, "Al", "A") for i, t in enumerate(times)])
    inside = sorted(r["name"] for r in week_charts.filter_trailing_week(h, AS_OF).collect())
    assert inside == ["S1", "S2"]
    unbounded = sorted(r["name"] for r in week_charts.filter_trailing_week(h, AS_OF, bounded=False).collect())
    assert unbounded == ["S1", "S2", "S3"]


def test_ties_rank_by_name(spark):
    rows = [(1, "S", ts("2025-12-20 10:00") + dt.timedelta(minutes=i), "Al", a) for i, a in enumerate("DDCCBBAA")]
    top = [(r["rank"], r["artist_name"], r["count"]) for r in week_charts.top_artists(history_df(spark, rows), AS_OF).orderBy("rank").collect()]
    assert top == [(1, "A", 2), (2, "B", 2), (3, "C", 2)]


def test_null_artist_is_a_group_with_count_zero(spark):
    rows = [(1, "S", ts("2025-12-20 10:00"), "Al", "A")]
    rows += [(1, "S", ts("2025-12-20 11:00") + dt.timedelta(minutes=i), "Al", None) for i in range(5)]
    h = history_df(spark, rows)
    counts = {r["artist_name"]: r["count"] for r in week_charts.count_by_artist(week_charts.filter_trailing_week(h, AS_OF)).collect()}
    assert counts == {"A": 1, None: 0}
    top = [(r["rank"], r["artist_name"]) for r in week_charts.top_artists(h, AS_OF).orderBy("rank").collect()]
    assert top == [(1, "A"), (2, None)]


def test_collaborations_and_case_are_distinct_artists(spark):
    artists = ["A B", "B A", "A", "", "a", "A "]
    rows = [(1, "S", ts("2025-12-20 10:00") + dt.timedelta(minutes=i), "Al", a) for i, a in enumerate(artists)]
    counts = week_charts.count_by_artist(week_charts.filter_trailing_week(history_df(spark, rows), AS_OF))
    assert sorted(r["artist_name"] for r in counts.collect()) == sorted(artists)


def test_same_title_on_two_albums_is_two_songs_and_null_title_counts_zero(spark):
    t = ts("2025-12-20 10:00")
    rows = [(1, "S", t, "Al1", "A"), (1, "S", t + dt.timedelta(minutes=1), "Al2", "A"), (1, None, t, "Al1", "A")]
    counts = {(r["name"], r["album_name"]): r["count"] for r in
              week_charts.count_by_song(week_charts.filter_trailing_week(history_df(spark, rows), AS_OF)).collect()}
    assert counts == {("S", "Al1"): 1, ("S", "Al2"): 1, (None, "Al1"): 0}


def test_two_listeners_same_instant(spark):
    t = ts("2025-12-20 10:00")
    h = history_df(spark, [(1, "S", t, "Al", "A"), (2, "S", t, "Al", "A")])
    assert [r["count"] for r in week_charts.top_artists(h, AS_OF).collect()] == [2]
    per_user = {r["user_id"]: r["count"] for r in week_charts.top_artists_per_user(h, AS_OF).collect()}
    assert per_user == {1: 1, 2: 1}


def test_null_user_is_one_listener_and_repeats_count(spark):
    t = ts("2025-12-20 10:00")
    rows = [(None, "S", t, "Al", "A")] * 3 + [(None, "S", t, "Al", "B")]
    per_user = [(r["user_id"], r["rank"], r["artist_name"], r["count"]) for r in
                week_charts.top_artists_per_user(history_df(spark, rows), AS_OF).orderBy("rank").collect()]
    assert per_user == [(None, 1, "A", 3), (None, 2, "B", 1)]


def test_one_listener_per_user_equals_global(spark):
    h = tables.history(spark, tables_dir("sf0.01"))
    some_user = h.where(F.col("user_id").isNotNull()).select("user_id").first()["user_id"]
    one = h.where(F.col("user_id") == some_user)
    per_user = Counter((r["rank"], r["artist_name"], r["count"]) for r in week_charts.top_artists_per_user(one, AS_OF).collect())
    overall = Counter((r["rank"], r["artist_name"], r["count"]) for r in week_charts.top_artists(one, AS_OF).collect())
    assert per_user == overall


def test_week_end_of_edges(spark):
    rows = [(ts("2025-12-21 00:00"),), (ts("2025-12-21 00:00:00.000001"),), (ts("2025-12-20 23:59"),),
            (ts("2025-12-15 00:00:00.000001"),), (ts("2025-12-14 00:00"),)]
    df = spark.createDataFrame(rows, "t timestamp").select(week_end_of("t").alias("d"))
    assert [r["d"] for r in df.collect()] == [dt.date(2025, 12, 21), dt.date(2025, 12, 28), dt.date(2025, 12, 21),
                                             dt.date(2025, 12, 21), dt.date(2025, 12, 14)]


def test_week_end_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(ts("2025-12-20 23:00"),)], "t timestamp").select(week_end_of("t").alias("d"))
        assert df.first()["d"] == dt.date(2025, 12, 21)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_backfill_week_equals_week_ranking(spark):
    h = tables.history(spark, tables_dir("sf0.01"))
    all_weeks = backfill.recap_backfill(h).cache()
    for sunday in ["2025-11-30", "2025-12-21"]:
        week = all_weeks.where(F.col("week_end") == F.lit(dt.date.fromisoformat(sunday)))
        got = Counter(tuple(r) for r in week.select("user_id", "rank", "artist_name", "count").collect())
        want = Counter(tuple(r) for r in week_charts.top_artists_per_user(h, sunday).collect())
        assert got == want and got
    all_weeks.unpersist()


def test_approx_top_within_bounds(spark):
    for folder in ["sf0.01", "sf0.1"]:
        h = tables.history(spark, tables_dir(folder))
        exact = {r["artist_name"]: r["count"] for r in
                 week_charts.count_by_artist(week_charts.filter_trailing_week(h, AS_OF)).where(F.col("artist_name").isNotNull()).collect()}
        c3 = sorted(exact.values(), reverse=True)[2]
        approx = {r["artist_name"]: r["est_count"] for r in week_charts.approx_top_artists(h, AS_OF).collect()}
        assert len(approx) <= 3
        for artist, est in approx.items():
            assert exact[artist] >= 0.99 * c3
            assert abs(est - exact[artist]) <= 0.01 * exact[artist]
        assert {a for a, c in exact.items() if c > 1.01 * c3} <= set(approx)


def test_approx_top_songs_within_bounds(spark):
    # sf0.1 holds more distinct songs in the week than the sketch tracks
    h = tables.history(spark, tables_dir("sf0.1"))
    exact = {(r["name"], r["artist_name"], r["album_name"]): r["count"] for r in
             week_charts.count_by_song(week_charts.filter_trailing_week(h, AS_OF)).where(F.col("name").isNotNull()).collect()}
    c3 = sorted(exact.values(), reverse=True)[2]
    approx = {(r["name"], r["artist_name"], r["album_name"]): r["est_count"] for r in week_charts.approx_top_songs(h, AS_OF).collect()}
    for song, est in approx.items():
        assert exact[song] >= 0.99 * c3 and abs(est - exact[song]) <= 0.01 * exact[song]
    assert {s for s, c in exact.items() if c > 1.01 * c3} <= set(approx)


def test_approx_top_with_a_tiny_sketch_still_ranks_heavy_hitters(spark):
    t = ts("2025-12-20 10:00")
    rows = [(1, "S", t, "Al", "Hot")] * 300 + [(1, "S", t, "Al", "Warm")] * 200 + [(1, "S", t, "Al", "Mild")] * 100
    rows += [(1, "S", t, "Al", f"Tail{i}") for i in range(400)]
    week = week_charts.filter_trailing_week(history_df(spark, rows), AS_OF).select("artist_name")
    got = {r["artist_name"]: r["est_count"] for r in week_charts.approx_top(week, ["artist_name"], 3, 64).collect()}
    assert set(got) == {"Hot", "Warm", "Mild"}
    # off by no more than a sketch of 64 counters allows for 1000 rows
    assert all(abs(got[name] - n) <= 1000 / 48 for name, n in (("Hot", 300), ("Warm", 200), ("Mild", 100)))

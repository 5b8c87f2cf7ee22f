"""Streaming jobs against their batch counterparts, including restarts."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from encore.functions.time import week_end_of
from encore.operators.checks import split_user_fk
from encore.schemas import HISTORY
from encore.sources import tables
from encore.sources.pages import read_play_pages
from encore.streaming.week_counts import start_week_counts
from tests.builders import history_df, ts
from tests.conftest import tables_dir


def batch_week_counts(h):
    return (
        h.where(F.col("played_at").isNotNull())
        .groupBy("user_id", week_end_of("played_at").alias("week_end"), "artist_name")
        .agg(F.count("artist_name").alias("count"))
    )


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def run_week_counts(spark, source, sink, checkpoint, glob=None):
    q = start_week_counts(spark, os.path.join(source, "[h]istory.parquet") if glob else source, sink, checkpoint, "2 days")
    q.awaitTermination()
    return spark.read.parquet(sink)


def test_closed_weeks_equal_batch_counts(spark, scratch_dir):
    source = tables_dir("sf0.01")
    h = tables.history(spark, source)
    top = h.agg(F.max("played_at")).first()[0]
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    got = run_week_counts(spark, source, sink, cp, "history.parquet")
    closing = F.col("week_end").cast("timestamp") + F.expr("INTERVAL 2 DAYS")
    want = batch_week_counts(h).where(closing <= F.lit(top))
    cols = ["user_id", "week_end", "artist_name", "count"]
    assert bag(got, cols) == bag(want, cols)
    # the week holding the latest play is still open
    open_week = h.where(F.col("played_at") == F.lit(top)).select(week_end_of("played_at")).first()[0]
    assert got.where(F.col("week_end") == F.lit(open_week)).count() == 0
    # a restart over the same checkpoint emits nothing again
    again = run_week_counts(spark, source, sink, cp, "history.parquet")
    assert again.count() == got.count()


def test_late_play_is_left_to_the_backfill(spark, scratch_dir):
    source = os.path.join(scratch_dir, "plays")
    sink, cp = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "cp")
    first = [(1, "S", ts("2025-12-10 10:00"), "Al", "A"), (1, "S", ts("2025-12-24 10:00"), "Al", "A")]
    history_df(spark, first).coalesce(1).write.parquet(os.path.join(source, "batch=1"))
    got = run_week_counts(spark, source, sink, cp)
    assert [(r["week_end"], r["count"]) for r in got.collect()] == [(dt.date(2025, 12, 14), 1)]
    late = [(1, "S", ts("2025-12-11 10:00"), "Al", "A"), (1, "S", ts("2025-12-30 10:00"), "Al", "A")]
    history_df(spark, late).coalesce(1).write.parquet(os.path.join(source, "batch=2"))
    got = run_week_counts(spark, source, sink, cp)
    assert sorted((r["week_end"], r["count"]) for r in got.collect()) == [
        (dt.date(2025, 12, 14), 1), (dt.date(2025, 12, 28), 1)]


def test_week_top_stream_equals_backfill_on_closed_weeks(spark, scratch_dir):
    from encore.operators.backfill import recap_backfill
    from encore.streaming.week_counts import read_week_tops, start_week_tops

    source = tables_dir("sf0.01")
    h = tables.history(spark, source)
    top = h.agg(F.max("played_at")).first()[0]
    sink, cp = os.path.join(scratch_dir, "top"), os.path.join(scratch_dir, "cp")
    for _ in range(2):
        start_week_tops(spark, os.path.join(source, "[h]istory.parquet"), sink, cp, 3, "2 days").awaitTermination()
    got = read_week_tops(spark, sink)
    closing = F.col("week_end").cast("timestamp") + F.expr("INTERVAL 2 DAYS")
    want = recap_backfill(h).where(closing <= F.lit(top))
    cols = ["user_id", "week_end", "rank", "artist_name", "count"]
    assert bag(got, cols) == bag(want, cols) and got.count() > 0


def test_week_closes_exactly_at_lateness(spark, scratch_dir):
    week_end = dt.date(2025, 12, 14)
    inside = (1, "S", ts("2025-12-13 10:00"), "Al", "A")
    for latest, closed in ((ts("2025-12-16 00:00"), True), (ts("2025-12-15 23:59:59.999"), False)):
        case = os.path.join(scratch_dir, "closed" if closed else "open")
        history_df(spark, [inside, (1, "S", latest, "Al", "B")]).coalesce(1).write.parquet(case + "/plays")
        got = run_week_counts(spark, case + "/plays", case + "/sink", case + "/cp")
        weeks = {r["week_end"] for r in got.collect()}
        assert (week_end in weeks) == closed, latest

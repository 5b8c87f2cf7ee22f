"""Idempotent appends, compaction, the recap store, JSON records and pruning."""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from encore.schemas import HISTORY_COLUMNS
from encore.sources import history_store, json_records, recap_store, tables
from tests.builders import history_df, ts
from tests.conftest import tables_dir


def bag(df, cols=HISTORY_COLUMNS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def sample_rows():
    t = ts("2025-12-20 10:00")
    return [
        (1, "S", t, "Al", "A"),
        (1, "S", t, "Al", "A"),               # exact repeat
        (1, "S", t + dt.timedelta(hours=1), "Al", "A"),
        (2, "S", t, "Al", "A"),
        (None, None, None, None, None),       # every column NULL
        (3, "N", None, "Al", "B"),            # undated play
        (4, "Old", ts("2024-03-01 08:00"), "Al", "C"),
    ]


def test_append_twice_adds_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    batch = history_df(spark, sample_rows())
    first = history_store.append_history(batch, path)
    assert first.count() == 6
    again = history_store.append_history(batch, path)
    assert again.count() == 0
    stored = history_store.read_history(spark, path)
    assert stored.count() == 6
    assert bag(stored) == bag(batch.distinct())
    undated = stored.where(F.col("played_at").isNull())
    assert undated.where(F.col("played_date").isNotNull()).count() == 0


def test_append_against_other_existing_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    rows = sample_rows()
    existing = history_store.with_played_date(history_df(spark, rows[:3]))
    appended = history_store.append_history(history_df(spark, rows), path, existing=[existing])
    assert bag(appended) == bag(history_df(spark, rows[3:]).distinct())


def test_empty_batch_writes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    empty = history_df(spark, [])
    assert history_store.append_history(empty, path).count() == 0
    assert not os.path.exists(path)


def test_compact_keeps_every_distinct_play(spark, scratch_dir):
    h = history_df(spark, sample_rows())
    out = history_store.compact_history(h, os.path.join(scratch_dir, "snap"))
    assert bag(out) == bag(h.distinct())
    dates = {r["played_date"] for r in out.collect()}
    assert dates == {dt.date(2025, 12, 20), dt.date(2024, 3, 1), None}


def test_scan_reads_only_partitions_of_the_range(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    history_store.write_history(tables.history(spark, tables_dir("sf0.001")), path)
    scan = history_store.scan_history(spark, path, "2025-12-01T00:00:00+00:00", "2025-12-08T00:00:00+00:00")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(played_date" in plan and "played_date" in plan
    h = tables.history(spark, tables_dir("sf0.001"))
    want = h.where((F.col("played_at") >= F.lit(ts("2025-12-01 00:00"))) & (F.col("played_at") < F.lit(ts("2025-12-08 00:00"))))
    assert bag(scan) == bag(want)


def test_recap_rerun_replaces_only_its_date(spark, scratch_dir):
    path = os.path.join(scratch_dir, "recaps")
    d1, d2 = dt.date(2025, 12, 14), dt.date(2025, 12, 21)
    schema = "user_id bigint, recap string, time_added date"
    recap_store.store_recaps(spark.createDataFrame([(1, "[]", d1), (2, "[]", d1)], schema), path)
    recap_store.store_recaps(spark.createDataFrame([(1, '[{"artist_name": "A", "count": 1}]', d2)], schema), path)
    recap_store.store_recaps(spark.createDataFrame([(1, '[{"artist_name": "B", "count": 2}]', d2)], schema), path)
    got = sorted((r["user_id"], r["time_added"], json.loads(r["recap"])) for r in recap_store.read_recaps(spark, path).collect())
    assert got == [(1, d1, []), (1, d2, [{"artist_name": "B", "count": 2}]), (2, d1, [])]


def test_json_records_round_trip(spark, scratch_dir):
    # made-up text with quotes, control characters and non-ASCII
    rows = sample_rows() + [(5, 'Say "hi"\n\t\x01', ts("2025-12-20 10:00:00.123456"), "Zoë", "<b>&")]
    h = history_df(spark, rows)
    path = os.path.join(scratch_dir, "json")
    json_records.write_json_records(h, path)
    back = json_records.read_json_records(spark, path)
    assert bag(back) == bag(h)


def test_json_records_round_trip_tables(spark, scratch_dir):
    h = tables.history(spark, tables_dir("odd"))
    path = os.path.join(scratch_dir, "json")
    json_records.write_json_records(h, path)
    assert bag(json_records.read_json_records(spark, path)) == bag(h)


def test_plain_append_keeps_repeats(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    t = ts("2025-12-20 10:00")
    rows = [(1, f"S{i}", t + dt.timedelta(minutes=i), "Al", "A") for i in range(47)]
    rows += [(1, f"T{i}", t + dt.timedelta(hours=2, minutes=i), "Al", "B") for i in range(2)]
    rows += [(1, "U", t + dt.timedelta(hours=3), "Al", "C")]
    batch = history_df(spark, rows)
    for _ in range(2):
        history_store.append_history(batch, path, skip_existing=False)
    stored = history_store.read_history(spark, path)
    assert stored.count() == 100
    counts = {r["artist_name"]: r["count"] for r in stored.groupBy("artist_name").count().collect()}
    assert counts == {"A": 94, "B": 4, "C": 2}
    assert history_store.append_history(batch, os.path.join(scratch_dir, "h2")).count() == 50

"""Stored recaps: reading older JSON, drift against history, rendering."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import backfill, recap, stored
from encore.plans import recaps
from encore.sources import tables
from tests.builders import history_df, ts
from tests.conftest import tables_dir

SUN = dt.date(2025, 12, 21)
MON = dt.date(2025, 12, 22)


def wrapped_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, wrapped string, time_added date")


def test_older_json_reads_and_broken_json_is_unreadable(spark):
    rows = [(1, '[{"artist_name": "Zo\\u00eb", "count": 2}]', SUN), (2, '[{"artist_name": "A", "cou', SUN),
            (3, None, SUN), (4, "[]", SUN)]
    got = {r["user_id"]: r["recap"] for r in stored.parse_stored(wrapped_df(spark, rows)).collect()}
    assert [tuple(e) for e in got[1]] == [("Zoë", 2)]
    assert got[2] is None and got[3] is None and got[4] == []


def test_drift_verdicts(spark):
    t = ts("2025-12-20 10:00")
    history = history_df(spark, [(1, "S", t, "Al", "A"), (1, "S", t, "Al", "A"), (2, "S", t, "Al", "B"),
                                 (5, "S", t, "Al", "C")])
    rows = [
        (1, '[{"artist_name": "A", "count": 2}]', SUN),   # same
        (2, '[{"artist_name": "X", "count": 9}]', SUN),   # different
        (3, "[]", SUN),                                   # idle week stored as []
        (4, '[{"artist_name"', SUN),                      # truncated
        (1, '[{"artist_name": "A", "count": 2}]', MON),   # weekday date
    ]
    recomputed = stored.recomputed_weeks(backfill.recap_backfill(history))
    drift = stored.recap_drift(stored.parse_stored(wrapped_df(spark, rows)), recomputed)
    got = sorted((r["user_id"], str(r["time_added"]), r["verdict"]) for r in drift.collect())
    assert got == [(1, "2025-12-21", "same"), (1, "2025-12-22", "not_sunday"), (2, "2025-12-21", "different"),
                   (3, "2025-12-21", "same"), (4, "2025-12-21", "unreadable"), (5, "2025-12-21", "missing")]


def test_agreed_and_conflicting_rows(spark):
    rows = [(1, '[{"artist_name": "A", "count": 2}]', SUN), (1, '[{"artist_name":"A","count":2}]', SUN),
            (2, '[{"artist_name": "A", "count": 2}]', SUN), (2, '[{"artist_name": "B", "count": 1}]', SUN),
            (3, '[{"artist', SUN)]
    parsed = stored.parse_stored(wrapped_df(spark, rows))
    assert [r["user_id"] for r in stored.agreed_recaps(parsed).collect()] == [1]
    assert [(r["user_id"], r["n_lists"]) for r in stored.conflicting(parsed).collect()] == [(2, 2)]


def test_drift_on_tables_covers_every_stored_row(spark):
    d = tables_dir("sf0.01")
    drift = recaps.recap_drift(spark, d)
    wrapped = tables.stored_recaps(spark, d)
    assert drift.where(F.col("verdict") != "missing").count() == wrapped.count()
    verdicts = {r["verdict"] for r in drift.select("verdict").distinct().collect()}
    assert verdicts <= {"same", "different", "missing", "unreadable", "not_sunday"}


def test_stored_outbox_renders_agreed_rows(spark):
    out = recaps.stored_recap_outbox(spark, tables_dir("sf0.01"))
    rows = out.collect()
    assert rows and all(r["time_added"] == SUN for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
    assert all("{%" not in r["html"] for r in rows)
    assert recap.TemplateLookupError


def test_undated_stored_row_is_not_missing(spark):
    recomputed = spark.createDataFrame([], "user_id bigint, week_end date, recomputed array<struct<artist_name:string,count:bigint>>")
    drift = stored.recap_drift(stored.parse_stored(wrapped_df(spark, [(1, "[]", None)])), recomputed)
    assert [r["verdict"] for r in drift.collect()] == ["undated"]

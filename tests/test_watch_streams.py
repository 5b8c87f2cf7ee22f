"""Sessions and silences from streams that stop, restart and receive rows out of order."""

import datetime as dt
import json
import os
import random

from encore.schemas import PLAY_PAGES
from encore.streaming.sessions import start_listening_sessions
from tests.builders import body, history_df, ts

START = ts("2025-12-01 00:00")
WAIT = dt.timedelta(hours=36)


def after(hours):
    return START + dt.timedelta(hours=hours)


def land(spark, requests, path):
    """requests: (user_id, hours after START, status); written as one file."""
    rows = [(i, user, 0, after(hours), after(hours), status, body([]) if status == 200 else None)
            for i, (user, hours, status) in enumerate(requests)]
    spark.createDataFrame(rows, PLAY_PAGES).coalesce(1).write.mode("append").parquet(path)


def plain_silences(requests):
    rows = sorted((user, after(hours), status == 200) for user, hours, status in requests if user is not None)
    latest = max(at for _, at, _ in rows)
    out = []
    for user in {user for user, _, _ in rows}:
        own = [(at, good) for u, at, good in rows if u == user]
        for point in {own[0][0]} | {at for at, good in own if good}:
            waited = [good for at, good in own if point < at <= point + WAIT]
            if point + WAIT <= latest and not any(waited):
                out.append((user, point, bool(waited)))
    return sorted(out)


def test_sessions_grow_over_batches_and_are_given_out_once(spark, scratch_dir):
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("plays", "sink", "cp"))

    def run(minutes):
        rows = [(1, "S", START + dt.timedelta(minutes=m), None, "A") for m in minutes]
        history_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
        start_listening_sessions(spark, source, sink, checkpoint).awaitTermination()
        return sorted(((r["session_start"].hour * 60 + r["session_start"].minute), r["plays"]) for r in spark.read.parquet(sink).collect())

    assert run([0, 30, 61, 120]) == []
    # the play at 90 joins two sessions; repeats count once
    assert run([90, 90, 0, 600]) == []
    two_days = 2 * 24 * 60
    assert run([150 - 1 + two_days]) == [(0, 2)]
    assert run([150 + two_days]) == [(0, 2), (61, 3)]
    assert run([5000]) == [(0, 2), (61, 3), (600, 1)]


def test_sessions_keep_no_state_of_plays_that_are_over(spark, scratch_dir):
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("plays", "sink", "cp"))
    history_df(spark, [(1, "S", after(hours), None, "A") for hours in range(1000)]).write.parquet(source)
    query = start_listening_sessions(spark, source, sink, checkpoint)
    query.awaitTermination()
    written = sum(state["numRowsUpdated"] for run in query.recentProgress for state in json.loads(run.json)["stateOperators"])
    assert written < 10
    assert spark.read.parquet(sink).count() == 951  # the last 49 may still go on

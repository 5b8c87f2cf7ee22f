"""The daily and week jobs end to end, run twice."""

import os

from encore.__main__ import main
from encore.plans.scheduled import run_daily, run_recaps
from encore.sources import history_store, tables
from tests.conftest import tables_dir


def test_daily_then_week_twice(spark, scratch_dir):
    d = tables_dir("sf0.001")
    history = os.path.join(scratch_dir, "history")
    history_store.write_history(tables.history(spark, d), history, mode="errorifexists")
    before = history_store.read_history(spark, history).count()
    listeners = tables.listeners(spark, d)
    first = run_daily(spark, tables.play_pages(spark, d), listeners, history, os.path.join(scratch_dir, "q1"))
    again = run_daily(spark, tables.play_pages(spark, d), listeners, history, os.path.join(scratch_dir, "q2"))
    assert first.rows_loaded > 0 and again.rows_loaded == 0
    assert history_store.read_history(spark, history).count() == before + first.rows_loaded

    templates = tables.templates(spark, d)
    recaps, outbox = os.path.join(scratch_dir, "recaps"), os.path.join(scratch_dir, "outbox")
    one = run_recaps(spark, history, listeners, templates, recaps, outbox, "2025-12-21")
    two = run_recaps(spark, history, listeners, templates, recaps, outbox, "2025-12-21")
    assert one == two and one.recaps == listeners.count() and 0 < one.messages <= one.recaps
    assert spark.read.parquet(outbox).count() == one.messages


def test_command_line_week(spark, scratch_dir):
    d = tables_dir("sf0.001")
    history = os.path.join(scratch_dir, "history")
    history_store.write_history(tables.history(spark, d), history, mode="errorifexists")
    args = ["week", "--history", history, "--listeners", os.path.join(d, "listeners.parquet"),
            "--templates", os.path.join(d, "templates.parquet"), "--recaps", os.path.join(scratch_dir, "r"),
            "--outbox", os.path.join(scratch_dir, "o"), "--as-of", "2025-12-14"]
    assert main(args) == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "o")).count() > 0

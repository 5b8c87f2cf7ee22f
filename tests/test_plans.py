"""Plan shape: pushdown, pruning, map-side limits, one parse per body, no Python."""

import pytest

from encore.operators import pages as page_ops
from encore.plans import charts, landing, recaps
from encore.sources.pages import read_play_pages
from encore.sources import history_store, tables
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    charts.top_artists_per_user, charts.top_songs_per_user, charts.recap_backfill, charts.song_recap_backfill,
    charts.plays_before_cursor, charts.dedup_plays, charts.check_user_fk, charts.week_end_of,
    landing.transform_plays, landing.batch_row_count, landing.reject_summary, landing.explode_items,
    landing.fetch_status_summary, recaps.collect_recap, recaps.recap_outbox,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = executed(job(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_week_filter_reaches_scan_and_ranking_limits_before_shuffle(spark):
    plan = executed(charts.top_artists_per_user(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(played_at), GreaterThan(played_at" in plan
    assert "LessThanOrEqual(played_at" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_week_scan_reads_only_needed_columns(spark):
    plan = executed(charts.top_artists_per_user(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,played_at:timestamp,artist_name:string>" in plan


def test_cursor_pages_limit_before_each_shuffle(spark):
    plan = executed(charts.plays_before_cursor(spark, tables_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 4
    assert plan.count("FileScan parquet") == 1
    assert "CartesianProduct" not in plan


# the parse with the page schema; others are only reached for bodies of another shape
PAGE_PARSE = "from_json(ArrayType(StructType(StructField(items"


def test_each_body_is_parsed_once(spark):
    for job in (landing.transform_plays, landing.filter_ok_pages, landing.batch_row_count, landing.fetch_status_summary, landing.reject_summary):
        df = job(spark, tables_dir("sf0.001"))
        assert optimized(df).count(PAGE_PARSE) == 1, job.__name__
    typed = read_play_pages(tables.play_pages(spark, tables_dir("sf0.001")))
    assert optimized(page_ops.corrupt_pages(typed)).count(PAGE_PARSE) == 1


def test_stored_scan_prunes_partitions(spark, scratch_dir):
    path = scratch_dir + "/store"
    history_store.write_history(tables.history(spark, tables_dir("sf0.001")), path)
    plan = executed(history_store.scan_history(spark, path, "2025-12-01", "2025-12-08"))
    assert "PartitionFilters: [isnotnull(played_date" in plan
    assert "(played_date" in plan and "2025-12-07" in plan


def test_stored_week_filter_prunes_partitions(spark, scratch_dir):
    from encore.operators import week_charts

    path = scratch_dir + "/store"
    history_store.write_history(tables.history(spark, tables_dir("sf0.001")), path)
    stored = history_store.read_history(spark, path)
    plan = executed(week_charts.top_artists_per_user(stored, "2025-12-21"))
    assert "PartitionFilters: [isnotnull(played_date" in plan


def test_listeners_join_is_not_forced_to_broadcast(spark):
    plan = optimized(recaps.recap_outbox(spark, tables_dir("sf0.001")))
    assert "broadcast" not in plan.lower()


def test_set_difference_collapses_copies_before_its_shuffle(spark):
    from encore.operators.plays import plays_not_in
    from tests.builders import history_df, ts

    copies = history_df(spark, [(1, "S", ts("2025-12-20 10:00"), "Al", "A")] * 2000)
    fresh = history_df(spark, [(1, "S", ts("2025-12-20 10:00"), "Al", "A"), (2, None, None, None, None)])
    result = plays_not_in(fresh, copies)
    assert [tuple(r) for r in result.collect()] == [(2, None, None, None, None)]
    plan = executed(result)
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in plan


def test_recap_fold_adds_no_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = executed(charts.top_artists_per_user(spark, tables_dir("sf0.001"))).count("Exchange hashpartitioning")
        folded = executed(recaps.collect_recap(spark, tables_dir("sf0.001"))).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert folded == ranked == 2

"""The daily load that corrects past recaps, against recaps computed anew."""

import json
import os

from pyspark.sql import functions as F

from encore.functions.recap_json import recap_to_json
from encore.operators.backfill import recap_backfill
from encore.operators.stored import recomputed_weeks
from encore.plans.refresh import refresh_recaps
from encore.sources import history_store, tables
from encore.sources.recap_store import read_recaps, store_recaps
from tests.conftest import tables_dir


def week_lists(history):
    return recomputed_weeks(recap_backfill(history).where(F.col("user_id").isNotNull()))


def as_dict(recaps):
    return {(r["user_id"], r["time_added"]): json.loads(r["recap"]) for r in recaps.collect()}


def entries(recap):
    return [e.asDict() for e in recap]


def test_refresh_equals_recaps_computed_anew(spark, scratch_dir):
    d = tables_dir("sf0.01")
    loaded = tables.history(spark, d)
    paths = [os.path.join(scratch_dir, name) for name in ("history", "recaps", "quarantine")]
    before = {(r["user_id"], r["week_end"]): entries(r["recomputed"]) for r in week_lists(loaded).collect()}
    store_recaps(week_lists(loaded).select("user_id", recap_to_json(F.col("recomputed")).alias("recap"),
                                           F.col("week_end").alias("time_added")), paths[1])
    pages, listeners = tables.play_pages(spark, d), tables.listeners(spark, d)
    existing = [history_store.with_played_date(loaded)]
    changes = refresh_recaps(pages, listeners, *paths, existing).collect()

    whole = loaded.unionByName(history_store.read_history(spark, paths[0]).drop("played_date"))
    after = {(r["user_id"], r["week_end"]): entries(r["recomputed"]) for r in week_lists(whole).collect()}
    want = {key: (before.get(key, []), after[key]) for key in after if after[key] != before.get(key)}
    assert {(r["user_id"], r["week_end"]): (entries(r["old_recap"]), entries(r["new_recap"])) for r in changes} == want
    assert want and as_dict(read_recaps(spark, paths[1])) == after

    assert refresh_recaps(pages, listeners, *paths, existing).count() == 0
    assert as_dict(read_recaps(spark, paths[1])) == after

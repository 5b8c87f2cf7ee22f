"""Recap lists, their JSON form, templates, rendering and the message table."""

import json

import pytest
from pyspark.sql import functions as F

from encore.functions.render import render_recap
from encore.operators import checks, recap, week_charts
from encore.plans.recaps import week_recaps
from encore.sources import tables
from tests.builders import history_df, ts
from tests.conftest import tables_dir

AS_OF = "2025-12-21"


def awkward_history(spark):
    # made-up names with apostrophes, accents, markup and a NULL artist
    names = ["O'Neil", "O'Neil", "O'Neil", "Zoë", "Zoë", "<b>&", None]
    rows = [(1, "S", ts("2025-12-20 10:00"), "Al", a) for a in names]
    rows += [(2, "S", ts("2025-12-20 10:00"), "Al", "Solo")]
    return history_df(spark, rows)


def test_collect_recap_orders_by_rank(spark):
    lists = recap.collect_recap(week_charts.top_artists_per_user(awkward_history(spark), AS_OF))
    got = {r["user_id"]: [tuple(e) for e in r["recap"]] for r in lists.collect()}
    assert got == {1: [("O'Neil", 3), ("Zoë", 2), ("<b>&", 1)], 2: [("Solo", 1)]}


def test_recap_json_round_trips_awkward_names(spark):
    h = history_df(spark, [(1, "S", ts("2025-12-20 10:00"), "Al", None), (1, "S", ts("2025-12-20 10:00"), "Al", "Zoë")])
    lists = recap.collect_recap(week_charts.top_artists_per_user(h, AS_OF))
    text = recap.recap_json(lists).first()["recap_json"]
    assert json.loads(text) == [{"artist_name": "Zoë", "count": 1}, {"artist_name": None, "count": 0}]
    stamped = recap.stamp_time_added(recap.recap_json(lists), AS_OF).first()
    assert str(stamped["time_added"]) == AS_OF


def test_idle_listeners_get_empty_recaps(spark):
    listeners = spark.createDataFrame([(1, "a@example.org"), (3, None)], "id bigint, email string")
    got = {r["user_id"]: json.loads(r["recap"]) for r in week_recaps(awkward_history(spark), listeners, AS_OF).collect()}
    assert got[3] == [] and [e["artist_name"] for e in got[1]] == ["O'Neil", "Zoë", "<b>&"]
    assert 2 not in got


def test_template_lookup(spark):
    t = tables.templates(spark, tables_dir("sf0.01"))
    chosen = recap.select_template(t, "wrapped_template").collect()
    assert len(chosen) == 1 and chosen[0]["name"] == "wrapped_template"
    with pytest.raises(recap.TemplateLookupError):
        recap.select_template(t, "holiday_wrapped")
    with pytest.raises(recap.TemplateLookupError):
        recap.select_template(t, "no_such_template")


def test_template_problems(spark):
    rows = [("ok", "<ul>{% for item in wrapped %}<li>{{item}}</li>{% endfor %}</ul>"),
            ("dup", "{% for item in wrapped %}{% endfor %}"), ("dup", "{% for item in wrapped %}{% endfor %}"),
            ("Dup", "{% for item in wrapped %}{% endfor %}"),
            ("none", "<p>nothing</p>"), ("two", "{% for item in wrapped %}{% endfor %}" * 2),
            ("backwards", "{% endfor %}{% for item in wrapped %}"),
            ("n" * 257, "{% for item in wrapped %}{% endfor %}"), (None, "{% for item in wrapped %}{% endfor %}")]
    t = spark.createDataFrame(rows, "name string, template string")
    got = sorted(((r["name"][:5] if r["name"] else None, r["problem"]) for r in checks.template_problems(t).collect()), key=str)
    assert got == sorted([("dup", "repeated_name"), ("dup", "repeated_name"), ("none", "loop_shape"), ("two", "loop_shape"),
                          ("backw", "loop_shape"), ("n" * 5, "name_too_long"), (None, "null_name")], key=str)


def test_render_repeats_loop_body_and_escapes(spark):
    df = spark.createDataFrame(
        [([("<b>&", 3), (None, 0)],), ([],)], "recap array<struct<artist_name:string,count:bigint>>"
    )
    template = "<ol>{% for item in wrapped %}<li>{{item}}</li>{% endfor %}</ol>"
    got = [r["html"] for r in df.select(render_recap(F.col("recap"), F.lit(template)).alias("html")).collect()]
    assert got == ["<ol><li>&lt;b&gt;&amp; (3)</li><li> (0)</li></ol>", "<ol></ol>"]


def test_outbox_skips_listeners_without_address(spark):
    listeners = spark.createDataFrame([(1, " a@example.org\t"), (2, None)], "id bigint, email string")
    recaps = week_recaps(awkward_history(spark), listeners, AS_OF)
    out = recap.build_outbox(recaps, listeners, "{% for item in wrapped %}{{item}};{% endfor %}", "me@example.org", "Hi")
    rows = out.collect()
    assert [(r["user_id"], r["to_email"]) for r in rows] == [(1, "a@example.org")]
    assert rows[0]["html"] == "O&#39;Neil (3);Zoë (2);&lt;b&gt;&amp; (1);"


def test_join_user_email_keeps_recaps_without_address(spark):
    listeners = spark.createDataFrame([(1, "  "), (2, "b@example.org")], "id bigint, email string")
    recaps = spark.createDataFrame([(1, "[]"), (2, "[]"), (999, "[]")], "user_id bigint, recap string")
    got = {r["user_id"]: r["to_email"] for r in recap.join_user_email(recaps, listeners).collect()}
    assert got == {1: None, 2: "b@example.org", 999: None}


def test_outbox_store_replaces_a_date(spark, scratch_dir):
    import datetime as dt

    from encore.sources.recap_store import store_outbox

    schema = "user_id bigint, time_added date, from_email string, to_email string, subject string, html string"
    day = dt.date(2025, 12, 21)
    path = scratch_dir + "/outbox"
    store_outbox(spark.createDataFrame([(1, day, "a", "b", "s", "x"), (2, day, "a", "c", "s", "y")], schema), path, str(day))
    store_outbox(spark.createDataFrame([(1, day, "a", "b", "s", "z")], schema), path, str(day))
    assert [r["html"] for r in spark.read.parquet(path).collect()] == ["z"]
    store_outbox(spark.createDataFrame([], schema), path, str(day))
    assert spark.read.schema(schema).parquet(path).count() == 0


def test_repeated_listener_row_sends_one_message(spark):
    listeners = spark.createDataFrame([(1, "a@example.org"), (1, "a@example.org ")], "id bigint, email string")
    recaps = spark.createDataFrame([(1, "[]", None)], "user_id bigint, recap string, time_added date")
    out = recap.build_outbox(recaps, listeners, "{% for item in wrapped %}{{item}}{% endfor %}", "me@example.org", "Hi")
    assert out.count() == 1


def test_template_text_refuses_a_template_without_one_loop(spark):
    t = spark.createDataFrame(
        [("a", "<p>none</p>"), ("b", "{% for item in wrapped %}x{% endfor %}" * 2), ("c", "{% for item in wrapped %}x{% endfor %}")],
        "name string, template string",
    )
    for name in ("a", "b"):
        with pytest.raises(recap.TemplateShapeError):
            recap.template_text(t, name)
    assert recap.template_text(t, "c").startswith("{% for")

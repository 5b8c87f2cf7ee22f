"""Odd response bodies, all made up for the test."""

import pytest

from encore.functions import parse_played_at
from encore.operators import pages as ops
from encore.sources.pages import read_play_pages

GOOD = '{"track":{"name":"a","album":{"name":"b"},"artists":[{"name":"c"}]},"played_at":"2025-12-20T10:00:00Z"}'
COLUMNS = "page_id bigint, user_id bigint, status int, body string"


@pytest.mark.parametrize(
    ("body", "ok", "n_items"),
    [
        ('{"items":[%s]}' % GOOD, True, 1),
        ('{"items":[%s]}{"items":[]}' % GOOD, False, 0),
        ('{"items":[%s]} 5}' % GOOD, False, 0),
        ('{"items":[]}]', False, 0),
        ('{"items":[]},{"items":[]}', False, 0),
        ('{"items":[]}}', False, 0),
        ("[1, 2]", True, 0),
        ("5", True, 0),
        ('{"items":5}', True, 0),
        ("", False, 0),
        (None, False, 0),
    ],
)
def test_body_is_one_complete_value(spark, body, ok, n_items):
    row = read_play_pages(spark.createDataFrame([(1, 1, 200, body)], COLUMNS)).first()
    assert (row["ok"], row["n_items"]) == (ok, n_items)


@pytest.mark.parametrize("odd", ['{"track":"x"}', '{"track":{"name":"t","album":{"name":"b"},"artists":["A"]}}', "7"])
def test_mistyped_item_leaves_the_rest_of_its_page(spark, odd):
    typed = read_play_pages(spark.createDataFrame([(1, 1, 200, '{"items":[%s,%s]}' % (GOOD, odd))], COLUMNS))
    assert ops.landed_plays(typed).count() == 1
    assert ops.reject_plays(typed).count() == 1
    assert ops.reject_summary(typed).first()["n"] == 1


def test_time_followed_by_a_newline_is_no_time(spark):
    times = spark.createDataFrame([("2025-12-20T10:00:00Z\n",)], "t string")
    assert times.select(parse_played_at("t")).first()[0] is None

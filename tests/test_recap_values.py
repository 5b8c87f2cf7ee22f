"""Recap lists and their JSON against SQL, compared as JSON values."""

import json

import pytest

from encore.plans import charts, recaps
from tests.conftest import tables_dir
from tests.oracle import sql_rows

LISTS_SQL = f"""
SELECT user_id, to_json(list({{'artist_name': artist_name, 'count': "count"}} ORDER BY "rank")) AS recap
FROM ({charts.TOP_ARTISTS_PER_USER_SQL}) t
GROUP BY user_id
"""


def expected_lists(folder):
    return {r[0]: json.loads(r[1]) for r in sql_rows(tables_dir(folder), LISTS_SQL)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recap_json_matches_sql(spark, folder):
    got = {r["user_id"]: json.loads(r["recap_json"]) for r in recaps.recap_to_json(spark, tables_dir(folder)).collect()}
    assert got == expected_lists(folder)


def test_collect_recap_matches_sql(spark):
    got = {r["user_id"]: [e.asDict() for e in r["recap"]] for r in recaps.collect_recap(spark, tables_dir("sf0.01")).collect()}
    assert got == expected_lists("sf0.01")


def test_stamped_recaps_carry_the_recap_date(spark):
    rows = recaps.stamp_time_added(spark, tables_dir("sf0.01")).collect()
    assert {str(r["time_added"]) for r in rows} == {"2025-12-21"}
    assert {r["user_id"]: json.loads(r["recap_json"]) for r in rows} == expected_lists("sf0.01")

"""Properties checked on generated inputs against plain-Python statements of the rules."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions.time import parse_played_at, utc_date, week_end_of
from encore.operators import week_charts
from encore.sources import tables
from tests.conftest import tables_dir

UTC = dt.timezone.utc
instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2035, 12, 31)).map(
    lambda t: t.replace(tzinfo=UTC)
)


def expected_week_end(t: dt.datetime) -> dt.date:
    day = (t - dt.timedelta(microseconds=1)).date()
    return day + dt.timedelta(days=7 - (day.isoweekday() % 7))


@settings(max_examples=5, deadline=None)
@given(st.lists(instants, min_size=50, max_size=50))
def test_week_end_and_date_match_python(spark, times):
    # include exact midnights, which sit on week and day edges
    times = times + [t.replace(hour=0, minute=0, second=0, microsecond=0) for t in times[:10]]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = df.select(week_end_of("t").alias("w"), utc_date("t").alias("d")).collect()
    assert [r["w"] for r in got] == [expected_week_end(t) for t in times]
    assert [r["d"] for r in got] == [t.date() for t in times]


offsets = st.sampled_from(["Z", "+00:00", "+05:30", "-01:00", "+14:00", "-12:00"])
fractions = st.one_of(st.just(""), st.integers(1, 6).flatmap(
    lambda n: st.integers(0, 10**n - 1).map(lambda v: "." + str(v).zfill(n))))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, fractions, offsets), min_size=40, max_size=40))
def test_iso_instants_parse_like_python(spark, parts):
    texts = [t.strftime("%Y-%m-%dT%H:%M:%S") + frac + off for t, frac, off in parts]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r["p"] for r in df.select(parse_played_at("s").alias("p")).collect()]
    want = []
    for x in texts:
        parsed = dt.datetime.fromisoformat(x.replace("Z", "+00:00"))
        want.append(parsed.astimezone(UTC).replace(tzinfo=None))
    assert got == want


def test_rankings_do_not_depend_on_input_order_or_partitioning(spark):
    h = tables.history(spark, tables_dir("sf0.01"))
    base = Counter(tuple(r) for r in week_charts.top_artists_per_user(h, "2025-12-21").collect())
    shuffled = h.repartition(13, F.rand(seed=7)).orderBy(F.rand(seed=3))
    again = Counter(tuple(r) for r in week_charts.top_artists_per_user(shuffled, "2025-12-21").collect())
    assert base == again

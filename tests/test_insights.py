"""Gaps, credits, years, suggestions, spellings and reach on small made-up rows."""

import datetime as dt
import os
import unicodedata

from encore.operators import aliases, coverage, credits, suggestions, year
from encore.plans import insights
from encore.schemas import PLAY_PAGES
from encore.sources import reach_store, tables
from encore.sources.pages import read_play_pages
from tests.builders import body, history_df, item, ts
from tests.conftest import tables_dir
from tests.oracle import sql_rows

PLAIN = "%Y-%m-%d %H:%M"


def requests_df(spark, rows):
    """rows: (user_id, cursor, status, body)."""
    full = [(i, user, int(ts(cursor).timestamp() * 1000), ts(cursor), ts(cursor), status, text)
            for i, (user, cursor, status, text) in enumerate(rows)]
    return spark.createDataFrame(full, PLAY_PAGES)


def page_back_to(oldest, n=50):
    return body([item(played_at=oldest)] + [item(played_at="2025-12-24T23:59:00Z")] * (n - 1))


def gaps(spark, rows):
    landed = requests_df(spark, rows)
    found = coverage.fetch_gaps(landed, read_play_pages(landed)).collect()
    return sorted((r["user_id"], r["gap_start"].strftime(PLAIN), r["gap_end"].strftime(PLAIN)) for r in found)


def test_gaps_of_cut_off_touching_and_failed_responses(spark):
    short = body([item()])
    rows = [
        # cut off at 20:00, so the day before is open; the next day touches and the last one nests
        (1, "2025-12-25 00:00", 200, page_back_to("2025-12-24T20:00:00Z")),
        (1, "2025-12-26 00:00", 200, short),
        (1, "2025-12-25 12:00", 200, page_back_to("2025-12-25T11:00:00Z")),
        (2, "2025-12-25 00:00", 500, None),
        (2, "2025-12-27 00:00", 401, "{}"),
        (3, "2025-12-25 00:00", 200, body([])),
        (3, "2025-12-27 00:00", 200, body([])),
        (3, "2025-12-27 00:00", 200, body([])),
        (4, "2025-12-25 00:00", 200, page_back_to("x", 60).replace("2025-12-24T23:59:00Z", "y")),
        (5, "2025-12-25 00:00", 200, short[:-1]),
        (None, "2025-12-25 00:00", 500, None),
    ]
    assert gaps(spark, rows) == [
        (1, "2025-12-24 00:00", "2025-12-24 20:00"),
        (2, "2025-12-24 00:00", "2025-12-27 00:00"),
        (3, "2025-12-25 00:00", "2025-12-26 00:00"),
        (4, "2025-12-24 00:00", "2025-12-25 00:00"),
        (5, "2025-12-24 00:00", "2025-12-25 00:00"),
    ]
    assert gaps(spark, []) == []


def test_a_string_of_two_lists_is_credited_whole(spark):
    at = ts("2025-12-20 10:00")
    plays = [(1, "S", at, "Al", name) for name in ("A B", "A B", "C D", "E", "E E", "", None, "F ")]
    pages = requests_df(spark, [(1, "2025-12-25 00:00", 200, body([
        item(artists=("A", "B")), item(artists=("A B",)), item(artists=("C", "D")), item(artists=("C", "D")),
        item(artists=("E", "E")), item(artists=("F", "")), item(artists=("E", None))]))])
    dictionary = credits.credit_dictionary(read_play_pages(pages))
    got = {r["artist_name"]: (r["count"], r["joint_count"]) for r in credits.credited_artists(history_df(spark, plays), dictionary).collect()}
    assert got == {"A B": (2, 0), "C": (1, 1), "D": (1, 1), "E": (2, 0), "F": (1, 0)}


def test_year_takes_the_earliest_of_equal_streaks_and_each_play_once(spark):
    days = ["2025-03-01", "2025-03-02", "2025-05-10", "2025-05-11", "2025-07-01", "2024-12-31", "2026-01-01"]
    rows = [(1, "S", ts(f"{day} 00:00"), "Al", "B") for day in days] + [(1, "T", ts("2025-03-01 10:00"), "Al", "A")] * 3
    rows += [(1, "T", ts(f"2025-03-02 {h}:00"), None, "A") for h in (10, 11, 12, 13)]
    rows += [(2, "S", ts("2025-12-31 23:59:59.999"), "Al", None), (None, "S", ts("2025-06-01 00:00"), "Al", "A")]
    got = {r["user_id"]: tuple(r)[1:] for r in year.year_recap(history_df(spark, rows), 2025).collect()}
    assert got == {
        1: (10, 5, 2, dt.date(2025, 3, 1), 2, "A", 5),
        2: (1, 1, 1, dt.date(2025, 12, 31), 0, None, 0),
    }


def test_suggestions_do_not_depend_on_how_listeners_are_split(spark, monkeypatch):
    tables = tables_dir("sf0.001")
    want = sorted(map(tuple, sql_rows(tables, insights.ARTIST_SUGGESTIONS_SQL)))
    monkeypatch.setattr(suggestions, "SPLIT", 7)
    monkeypatch.setattr(suggestions, "BLOCK", 5)
    got = sorted(map(tuple, insights.artist_suggestions(spark, tables).collect()))
    assert got == want and got


def test_each_favourite_gets_one_row_of_neighbours_however_many_pairs_there_are(spark):
    # odd numbers are favourites; 0, 2 and 4 were heard by three, two and one of the fans of 1
    heard = spark.createDataFrame([(1, [0, 1, 2, 3, 4]), (2, [0, 1, 2]), (3, [0, 1]), (4, [2])], "user_id long, heard array<int>")
    wanted = spark.createDataFrame([(1, 2), (1, 1), (3, 5)], "favourite int, breadth int")
    got = {r["favourite"]: (r["near"], r["scores"]) for r in suggestions.closest_artists(heard, wanted, 1).collect()}
    assert got == {1: ([0, 2, 3], [1.0, 0.5, 1 / 3]), 3: ([4, 0, 1, 2], [1.0, 1 / 3, 1 / 3, 1 / 3])}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:] and len(b) - len(a) < 2


def plain_aliases(counts):
    folded = {n: unicodedata.normalize("NFC", n).lower().strip(aliases.WHITE_SPACE) for n in counts}
    names = sorted(n for n in counts if folded[n])
    pairs = ((a, b, folded[a], folded[b]) for i, a in enumerate(names) for b in names[i + 1:])
    return sorted((a, b, int(x != y), counts[a], counts[b]) for a, b, x, y in pairs if x == y or one_edit(x, y))


def test_aliases_equal_all_pairs_compared(spark):
    made_up = ["Aab", "aab ", "ab", "aaab", "ba", "b", "c", "", " ", "　", "Café", "Café", "cafe", "x" * 700,
               "x" * 699 + "Y", "x" * 701, "\U0001f3b5a", "\U0001f3b6a", None]
    plays = [(1, "S", ts("2025-12-20 10:00"), "Al", name) for name in made_up for _ in range(2)]
    got = sorted(map(tuple, aliases.artist_aliases(history_df(spark, plays)).collect()))
    assert got == plain_aliases({name: 2 for name in made_up if name is not None})
    d = tables_dir("sf0.001")
    counts = dict(sql_rows(d, "SELECT artist_name, count(*) FROM history WHERE artist_name IS NOT NULL GROUP BY 1"))
    assert sorted(map(tuple, insights.artist_aliases(spark, d).collect())) == plain_aliases(counts)


def test_reach_is_close_to_exact_counts(spark):
    d = tables_dir("sf0.1")
    got = {(r[0], r[1]): r[2] for r in insights.listener_reach(spark, d).collect()}
    want = {(r[0], r[1]): r[2] for r in sql_rows(d, insights.LISTENER_REACH_EXACT_SQL)}
    assert got.keys() == want.keys()
    errors = {key: abs(got[key] - n) for key, n in want.items()}
    assert sum(errors[key] <= max(1, 0.05 * n) for key, n in want.items()) >= 0.99 * len(want)
    assert all(errors[key] <= max(2, 0.15 * n) for key, n in want.items())


def test_late_and_repeated_plays_join_the_stored_summaries(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reach")
    day = [(user, "S", ts("2025-12-20 10:00"), "Al", "A") for user in (1, 2, 3)]
    late = day[:1] + [(4, "S", ts("2025-12-20 11:00"), "Al", "A"), (1, "S", ts("2025-12-19 11:00"), "Al", "A")]
    for batch in (day, late, late):
        reach_store.add_daily_reach(history_df(spark, batch), path)
    got = {(r[0], r[1]): r[2] for r in reach_store.listener_reach(spark, path, "2025-12-20", [1, 2]).collect()}
    assert got == {(1, "A"): 4, (2, "A"): 4}
    assert [r[2] for r in reach_store.listener_reach(spark, path, "2025-12-19", [1]).collect()] == [1]


def test_insights_of_empty_tables(spark):
    none = history_df(spark, [])
    top = none.select("user_id", "artist_name")
    for result in (year.year_recap(none, 2025), suggestions.artist_suggestions(none, top), aliases.artist_aliases(none),
                   credits.credited_artists(none, credits.credit_dictionary(read_play_pages(requests_df(spark, []))))):
        assert result.count() == 0
    assert tables.history(spark, tables_dir("sf0.001")).count() > 0

"""Parsing, validating and flattening landed responses."""

import datetime as dt

from encore.operators import pages as ops
from encore.sources.pages import read_play_pages
from tests.builders import body, item, pages_df, ts


def typed(spark, rows):
    return read_play_pages(pages_df(spark, rows))


def test_bad_bodies_are_flagged_not_fatal(spark):
    good = body([item()])
    rows = [
        (1, 10, 200, good),
        (2, 10, 200, good[: len(good) // 2]),  # truncated in transit
        (3, 10, 200, None),
        (4, 10, 200, "<html><body>502</body></html>"),
        (5, 10, 200, body([])),
        (6, 10, 401, good),
        (7, 10, 429, '{"error": {"status": 429}}'),
    ]
    got = {r["page_id"]: (r["ok"], r["n_items"]) for r in typed(spark, rows).collect()}
    assert got == {1: (True, 1), 2: (False, 0), 3: (False, 0), 4: (False, 0), 5: (True, 0), 6: (True, 1), 7: (True, 0)}
    kept = [r["page_id"] for r in ops.filter_ok_pages(typed(spark, rows)).collect()]
    assert kept == [1]
    corrupt = {r["page_id"]: r["body_chars"] for r in ops.corrupt_pages(typed(spark, rows)).collect()}
    assert corrupt == {2: len(good) // 2, 3: None, 4: 29}


def test_reject_reasons_in_order(spark):
    items = [
        item(),                                    # 0 good
        item(null_track=True),                     # 1 no_track
        item(no_album=True),                       # 2 no_album
        item(null_album=True),                     # 3 no_album
        item(no_artists=True),                     # 4 no_artists
        item(artists=("A", None)),                 # 5 null_artist_name
        item(played_at="x"),                       # 6 bad_played_at
        item(played_at=""),                        # 7 bad_played_at
        item(played_at=None),                      # 8 good, no time
        item(name=None),                           # 9 good, no title
        item(played_at="2025-12-20T10:00:00"),     # 10 no offset: bad
        item(null_track=True, played_at="x"),      # 11 no_track comes first
    ]
    t = typed(spark, [(1, 10, 200, body(items))])
    reasons = {r["pos"]: r["reason"] for r in ops.reject_plays(t).collect()}
    assert reasons == {1: "no_track", 2: "no_album", 3: "no_album", 4: "no_artists", 5: "null_artist_name",
                       6: "bad_played_at", 7: "bad_played_at", 10: "bad_played_at", 11: "no_track"}
    plays = {r["pos"]: r for r in ops.attach_user_id(t).collect()}
    assert sorted(plays) == [0, 8, 9]
    assert plays[8]["played_at"] is None and plays[9]["name"] is None
    assert all(p["user_id"] == 10 for p in plays.values())
    summary = {r["reason"]: r["n"] for r in ops.reject_summary(t).collect()}
    assert summary == {"no_track": 2, "no_album": 2, "no_artists": 1, "null_artist_name": 1, "bad_played_at": 3}


def test_played_at_forms(spark):
    texts = [
        "2025-12-21T10:00:00+05:30",
        "2025-12-21T04:30:00Z",
        "2025-12-21T04:30:00.5Z",
        "2025-12-21T04:30:00.123456Z",
        "2025-12-21T04:30:00.000+00:00",
        "2025-12-21T04:30:00-01:00",
        "2025-12-21 04:30:00Z",
        "2025-02-30T00:00:00Z",
        "2025-12-21T04:30:00.1234567Z",
        "x",
        "",
    ]
    t = typed(spark, [(1, 10, 200, body([item(played_at=s) for s in texts]))])
    got = {r["pos"]: r["played_at"] for r in ops.item_played_at(t).collect()}
    base = dt.datetime(2025, 12, 21, 4, 30)
    assert got[0] == base and got[1] == base and got[4] == base
    assert got[2] == base + dt.timedelta(milliseconds=500)
    assert got[3] == base + dt.timedelta(microseconds=123456)
    assert got[5] == base + dt.timedelta(hours=1)
    assert [got[i] for i in range(6, 11)] == [None] * 5


def test_artist_names_joined_in_order(spark):
    items = [item(artists=("A", "B")), item(artists=("B", "A")), item(artists=("A",)), item(artists=()),
             item(artists=("A", None)), item(artists=("Zoë ", "O'Neil"))]
    t = typed(spark, [(1, 10, 200, body(items))])
    got = {r["pos"]: r["artist_name"] for r in ops.item_artist_names(t).collect()}
    assert got == {0: "A B", 1: "B A", 2: "A", 3: "", 4: None, 5: "Zoë  O'Neil"}


def test_explode_keeps_broken_items_and_text_as_given(spark):
    decomposed = "Zoé"
    items = [item(name=" Trail ", artists=(decomposed, None)), item(null_track=True)]
    t = typed(spark, [(1, 10, 200, body(items))])
    rows = {r["pos"]: r for r in ops.explode_items(t).collect()}
    assert rows[0]["track_name"] == " Trail " and rows[0]["artists"] == [decomposed, None]
    assert rows[1]["track_name"] is None and rows[1]["artists"] is None


def test_repeated_page_flattens_to_distinct_plays(spark):
    plays = [item(name=f"S{i}", artists=("A",), played_at=f"2025-12-20T10:{i:02d}:00Z") for i in range(47)]
    plays += [item(name=f"T{i}", artists=("B",), played_at=f"2025-12-20T11:{i:02d}:00Z") for i in range(2)]
    plays += [item(name="U", artists=("C",), played_at="2025-12-20T12:00:00Z")]
    rows = [(i, 10, 200, body(plays)) for i in range(12)]
    t = typed(spark, rows)
    assert ops.landed_plays(t).count() == 600
    distinct = ops.transform_plays(t)
    assert distinct.count() == 50
    counts = {r["artist_name"]: r["count"] for r in distinct.groupBy("artist_name").count().collect()}
    assert counts == {"A": 47, "B": 2, "C": 1}
    n = ops.batch_row_count(t).first().asDict()
    assert n == {"n_pages": 12, "n_items": 600, "n_rejects": 0, "n_plays": 50}


def test_same_track_two_times_or_two_listeners_stays_two(spark):
    same = item(name="S", played_at="2025-12-20T10:00:00Z")
    later = item(name="S", played_at="2025-12-20T11:00:00Z")
    t = typed(spark, [(1, 10, 200, body([same, later])), (2, 11, 200, body([same]))])
    assert ops.transform_plays(t).count() == 3


def test_batch_count_of_nothing(spark):
    t = typed(spark, [(1, 10, 500, None)])
    assert ops.batch_row_count(t).first().asDict() == {"n_pages": 0, "n_items": 0, "n_rejects": 0, "n_plays": 0}


def test_fetch_status_summary_counts_empty_pages_apart(spark):
    rows = [(1, 10, 200, body([item()])), (2, 10, 200, body([])), (3, None, 200, body([item()])), (4, 11, 429, None)]
    got = {(r["status"]): (r["pages"], r["with_items"], r["users"]) for r in ops.fetch_status_summary(typed(spark, rows)).collect()}
    assert got == {200: (3, 2, 1), 429: (1, 0, 1)}


def test_typed_pages_keep_only_read_fields(spark):
    t = typed(spark, [(1, 10, 200, body([item()]))])
    first = t.first()["items"][0]
    assert first.asDict(recursive=True) == {
        "played_at": "2025-12-20T10:00:00.000Z",
        "track": {"name": "Song", "album": {"name": "Album"}, "artists": [{"name": "A"}]},
    }
    assert ts("2025-12-20 10:00").tzinfo is not None


def test_one_listener_feed_tags_every_play(spark):
    t = typed(spark, [(1, None, 200, body([item(), item(name="B")]))])
    assert {r["user_id"] for r in ops.attach_user_id(t, user_id=1).collect()} == {1}
    assert {r["user_id"] for r in ops.attach_user_id(t).collect()} == {None}


def test_only_complete_valid_json_is_ok(spark):
    # made-up bodies that are almost, or differently shaped, JSON
    bodies = {
        1: ('{"items":[]}', True),
        2: ("{'items':[]}", False),
        3: ('{"items":[], "x": NaN}', False),
        4: ('{"items":[]} trailing', False),
        5: ('{"items":[],}', False),
        6: ("[1,2]", True),
        7: ('"text"', True),
        8: (' {"items":[]} \n', True),
        9: ('{"items": 5}', True),
    }
    t = typed(spark, [(pid, 10, 200, text) for pid, (text, _) in bodies.items()])
    got = {r["page_id"]: (r["ok"], r["items"]) for r in t.collect()}
    assert {pid: ok for pid, (ok, _) in got.items()} == {pid: ok for pid, (_, ok) in bodies.items()}
    assert got[1][1] == [] and got[6][1] is None and got[9][1] is None

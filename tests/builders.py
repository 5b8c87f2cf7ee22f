"""Small hand-made inputs. All names, ids and times here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from encore.schemas import HISTORY, PLAY_PAGES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def item(name="Song", album="Album", artists=("A",), played_at="2025-12-20T10:00:00.000Z", **drop):
    """One play item as the service sends it; pass drop_track=True etc. to break it."""
    track = {"name": name, "album": {"name": album, "id": "x"}, "artists": [{"name": a} for a in artists],
             "popularity": 50}
    if name is None:
        del track["name"]
    if drop.get("null_album"):
        track["album"] = None
    if drop.get("no_album"):
        del track["album"]
    if drop.get("no_artists"):
        del track["artists"]
    out = {"track": track, "played_at": played_at, "context": None}
    if played_at is None:
        del out["played_at"]
    if drop.get("null_track"):
        out["track"] = None
    return out


def body(items) -> str:
    return json.dumps({"items": list(items), "next": None, "cursors": None, "limit": 50, "href": None})


def pages_df(spark, rows):
    """rows: (page_id, user_id, status, body); times are filled in."""
    at = ts("2025-12-26 00:05")
    full = [(pid, uid, 1766707200000, at, at + dt.timedelta(seconds=5), status, b) for pid, uid, status, b in rows]
    return spark.createDataFrame(full, PLAY_PAGES)


def history_df(spark, rows):
    """rows: (user_id, name, played_at, album_name, artist_name)."""
    return spark.createDataFrame(rows, HISTORY)

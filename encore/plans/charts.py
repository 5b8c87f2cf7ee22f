"""Jobs over the play history: week charts, backfills, cursor pages, checks.

Each job takes (spark, tables_dir) plus keyword parameters with the scheduled
defaults. The ``*_SQL`` constants state the same results in plain SQL over the
tables as views (history, listeners); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import cursor_grid
from encore.operators import backfill, checks, cursors, plays, week_charts
from encore.plans import defaults as d
from encore.session import use_utc
from encore.sources import tables

WEEK = (
    "played_at > TIMESTAMPTZ '2025-12-14 00:00:00+00' "
    "AND played_at <= TIMESTAMPTZ '2025-12-21 00:00:00+00'"
)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.history(spark, tables_dir)


def filter_trailing_week(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE) -> DataFrame:
    """Every play of the seven days ending at the recap date, repeats kept."""
    return week_charts.filter_trailing_week(_history(spark, tables_dir), as_of)


FILTER_TRAILING_WEEK_SQL = f"""
SELECT user_id, name, played_at AT TIME ZONE 'UTC' AS played_at, album_name, artist_name
FROM history WHERE {WEEK}
"""


def count_by_artist(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE) -> DataFrame:
    """The week's plays per artist string over all listeners."""
    return week_charts.count_by_artist(week_charts.filter_trailing_week(_history(spark, tables_dir), as_of))


COUNT_BY_ARTIST_SQL = f"""
SELECT artist_name, count(artist_name) AS "count" FROM history WHERE {WEEK} GROUP BY artist_name
"""


def count_by_song(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE) -> DataFrame:
    """The week's plays per (title, artist string, album)."""
    return week_charts.count_by_song(week_charts.filter_trailing_week(_history(spark, tables_dir), as_of))


COUNT_BY_SONG_SQL = f"""
SELECT name, artist_name, album_name, count(name) AS "count"
FROM history WHERE {WEEK} GROUP BY name, artist_name, album_name
"""


def top_artists(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """The week's most played artists over the whole table."""
    return week_charts.top_artists(_history(spark, tables_dir), as_of, k)


TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, artist_name ASC NULLS LAST) AS BIGINT) AS "rank",
       artist_name, "count"
FROM ({COUNT_BY_ARTIST_SQL}) c
QUALIFY "rank" <= 3
"""


def top_songs(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """The week's most played songs over the whole table."""
    return week_charts.top_songs(_history(spark, tables_dir), as_of, k)


TOP_SONGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, name ASC NULLS LAST, artist_name ASC NULLS LAST,
                                     album_name ASC NULLS LAST) AS BIGINT) AS "rank",
       name, artist_name, album_name, "count"
FROM ({COUNT_BY_SONG_SQL}) c
QUALIFY "rank" <= 3
"""


def top_artists_per_user(
    spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K
) -> DataFrame:
    """Every listener's most played artists of the week, all listeners at once."""
    return week_charts.top_artists_per_user(_history(spark, tables_dir), as_of, k)


TOP_ARTISTS_PER_USER_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY "count" DESC, artist_name ASC NULLS LAST) AS BIGINT)
         AS "rank",
       artist_name, "count"
FROM (SELECT user_id, artist_name, count(artist_name) AS "count" FROM history WHERE {WEEK}
      GROUP BY user_id, artist_name) c
QUALIFY "rank" <= 3
"""


def top_songs_per_user(
    spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K
) -> DataFrame:
    """Every listener's most played songs of the week, all listeners at once."""
    return week_charts.top_songs_per_user(_history(spark, tables_dir), as_of, k)


TOP_SONGS_PER_USER_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY "count" DESC, name ASC NULLS LAST,
                                    artist_name ASC NULLS LAST, album_name ASC NULLS LAST) AS BIGINT) AS "rank",
       name, artist_name, album_name, "count"
FROM (SELECT user_id, name, artist_name, album_name, count(name) AS "count" FROM history WHERE {WEEK}
      GROUP BY user_id, name, artist_name, album_name) c
QUALIFY "rank" <= 3
"""


def approx_top_artists(
    spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K
) -> DataFrame:
    """The week's most played artists, estimated with a mergeable sketch."""
    return week_charts.approx_top_artists(_history(spark, tables_dir), as_of, k)


def approx_top_songs(
    spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K
) -> DataFrame:
    """The week's most played songs, estimated with a mergeable sketch."""
    return week_charts.approx_top_songs(_history(spark, tables_dir), as_of, k)


# UTC Sunday closing the recap week of a play time (SQL form of week_end_of)
WEEK_END_SQL = (
    "(CAST((played_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE)"
    " + CAST(7 - isodow(CAST((played_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE)) % 7 AS INTEGER))"
)


def week_end_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct play time with the Sunday that closes its recap week."""
    return backfill.week_ends(_history(spark, tables_dir))


WEEK_END_OF_SQL = f"""
SELECT DISTINCT played_at AT TIME ZONE 'UTC' AS played_at, {WEEK_END_SQL} AS week_end
FROM history WHERE played_at IS NOT NULL
"""


def recap_backfill(spark: SparkSession, tables_dir: str, k: int = d.TOP_K) -> DataFrame:
    """Every listener's top artists for every Sunday-ending week, in one pass."""
    return backfill.recap_backfill(_history(spark, tables_dir), k)


RECAP_BACKFILL_SQL = f"""
SELECT user_id, week_end,
       CAST(row_number() OVER (PARTITION BY user_id, week_end ORDER BY "count" DESC, artist_name ASC NULLS LAST)
            AS BIGINT) AS "rank",
       artist_name, "count"
FROM (SELECT user_id, {WEEK_END_SQL} AS week_end, artist_name, count(artist_name) AS "count"
      FROM history WHERE played_at IS NOT NULL GROUP BY ALL) c
QUALIFY "rank" <= 3
"""


def song_recap_backfill(spark: SparkSession, tables_dir: str, k: int = d.TOP_K) -> DataFrame:
    """Every listener's top songs for every Sunday-ending week, in one pass."""
    return backfill.song_recap_backfill(_history(spark, tables_dir), k)


SONG_RECAP_BACKFILL_SQL = f"""
SELECT user_id, week_end,
       CAST(row_number() OVER (PARTITION BY user_id, week_end ORDER BY "count" DESC, name ASC NULLS LAST,
                                    artist_name ASC NULLS LAST, album_name ASC NULLS LAST) AS BIGINT) AS "rank",
       name, artist_name, album_name, "count"
FROM (SELECT user_id, {WEEK_END_SQL} AS week_end, name, artist_name, album_name, count(name) AS "count"
      FROM history WHERE played_at IS NOT NULL GROUP BY ALL) c
QUALIFY "rank" <= 3
"""


def dedup_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history rows with how often each occurs."""
    return plays.dedup_plays(_history(spark, tables_dir))


DEDUP_PLAYS_SQL = """
SELECT user_id, name, played_at AT TIME ZONE 'UTC' AS played_at, album_name, artist_name, count(*) AS copies
FROM history GROUP BY user_id, name, played_at, album_name, artist_name
"""


def plays_before_cursor(
    spark: SparkSession,
    tables_dir: str,
    run_at: str = d.CURSOR_RUN_AT,
    slots: int = d.CURSOR_SLOTS,
    step_ms: int = d.CURSOR_STEP_MS,
    limit: int = d.PAGE_LIMIT,
) -> DataFrame:
    """For every listener and request cursor of a fetch run, the latest plays
    strictly before the cursor, newest first, as the service's pages show them."""
    history = _history(spark, tables_dir)
    grid = cursor_grid(spark, run_at, slots, step_ms)
    return cursors.plays_before_cursor(history, grid, limit)


PLAYS_BEFORE_CURSOR_SQL = """
WITH grid AS (
  SELECT CAST(s AS INTEGER) AS slot,
         epoch_ms(TIMESTAMPTZ '2025-12-28 00:00:00+00') - s * 7200 AS cursor_ms
  FROM range(12) t(s)
), ranked AS (
  SELECT h.user_id, g.slot, g.cursor_ms,
         CAST(row_number() OVER (PARTITION BY h.user_id, g.slot
              ORDER BY h.played_at DESC, h.name ASC NULLS LAST, h.album_name ASC NULLS LAST,
                       h.artist_name ASC NULLS LAST) AS INTEGER) AS pos,
         h.played_at AT TIME ZONE 'UTC' AS played_at, h.name, h.album_name, h.artist_name
  FROM history h JOIN grid g ON epoch_us(h.played_at) < g.cursor_ms * 1000
  WHERE h.user_id IS NOT NULL
)
SELECT * FROM ranked WHERE pos <= 50
"""


def check_user_fk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History user ids that are no listener id, with their row counts."""
    return checks.orphan_user_ids(_history(spark, tables_dir), tables.listeners(spark, tables_dir))


CHECK_USER_FK_SQL = """
SELECT user_id, count(*) AS n_rows FROM history h
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listeners l WHERE l.id = h.user_id)
GROUP BY user_id
"""


def check_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener rows breaking the key or address-length constraints."""
    use_utc(spark)
    return checks.check_users(tables.listeners(spark, tables_dir))


CHECK_USERS_SQL = """
SELECT * FROM (SELECT CAST(NULL AS BIGINT) AS id, 'null_id' AS violation FROM listeners WHERE id IS NULL LIMIT 1)
UNION ALL
SELECT id, 'duplicate_id' FROM listeners WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT id, 'email_too_long' FROM listeners WHERE length(email) > 256
"""

"""Jobs over landed service responses (play_pages): parse, validate, flatten,
report, and the daily load into history.

Each job takes (spark, tables_dir). The ``*_SQL`` constants state the same
results in plain SQL over the tables as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import pages as page_ops
from encore.operators import plays
from encore.plans.ingest import ingest_pages
from encore.session import use_utc, work_path
from encore.sources import tables
from encore.sources.history_store import with_played_date
from encore.sources.pages import read_play_pages as parse_pages


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_pages(tables.play_pages(spark, tables_dir))


# ISO-8601 instant with an optional fraction of up to six digits and Z or an offset
_ISO_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})'"

# number of items of a valid body with an items array, else 0
_ITEMS_SQL = """CASE WHEN body IS NOT NULL AND json_valid(body) THEN
  CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END
  ELSE 0 END"""

# every item of every kept page with its fields, reject reason and play columns
ITEMS_SQL = f"""
WITH kept AS (
  SELECT page_id, user_id, json_extract(body, '$.items[*]') AS arr
  FROM play_pages WHERE status = 200 AND {_ITEMS_SQL} > 0
), items AS (
  SELECT page_id, user_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS item FROM kept
), fields AS (
  SELECT page_id, user_id, pos,
    item->>'$.played_at' AS played_at_text,
    item->>'$.track.name' AS track_name,
    item->>'$.track.album.name' AS album_name,
    coalesce(json_type(item, '$.track'), 'NULL') <> 'NULL' AS has_track,
    coalesce(json_type(item, '$.track.album'), 'NULL') <> 'NULL' AS has_album,
    coalesce(json_type(item, '$.track.artists'), 'NULL') <> 'NULL' AS has_artists,
    list_transform(json_extract(item, '$.track.artists[*]'), lambda a: a->>'$.name') AS names
  FROM items
), judged AS (
  SELECT *,
    CASE WHEN has_track AND has_artists THEN names END AS artists,
    coalesce(list_bool_or(list_transform(names, lambda n: n IS NULL)), false) AS null_name,
    CASE WHEN regexp_full_match(played_at_text, {_ISO_SQL}) THEN TRY_CAST(played_at_text AS TIMESTAMPTZ) END
      AS played_at
  FROM fields
), classified AS (
  SELECT *,
    CASE WHEN NOT has_track THEN 'no_track'
         WHEN NOT has_album THEN 'no_album'
         WHEN NOT has_artists THEN 'no_artists'
         WHEN null_name THEN 'null_artist_name'
         WHEN played_at_text IS NOT NULL AND played_at IS NULL THEN 'bad_played_at'
    END AS reason
  FROM judged
), plays AS (
  SELECT page_id, pos, user_id, track_name AS name, played_at AT TIME ZONE 'UTC' AS played_at, album_name,
         array_to_string(artists, ' ') AS artist_name
  FROM classified WHERE reason IS NULL
)
"""


def read_play_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response with its body parsed; malformed bodies flagged, not fatal."""
    return _typed(spark, tables_dir).select(
        "page_id", "user_id", "status", "cursor_ms", "fetched_at", "ok", "n_items", "items"
    )


def filter_ok_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses carrying at least one play item."""
    return page_ops.filter_ok_pages(_typed(spark, tables_dir))


FILTER_OK_PAGES_SQL = f"""
SELECT page_id, user_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CAST({_ITEMS_SQL} AS INTEGER) AS n_items
FROM play_pages
WHERE status = 200 AND {_ITEMS_SQL} > 0
"""


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every kept page, broken items included."""
    return page_ops.explode_items(_typed(spark, tables_dir))


EXPLODE_ITEMS_SQL = ITEMS_SQL + """
SELECT page_id, pos, user_id, played_at_text, track_name, album_name, artists FROM classified
"""


def parse_played_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's played_at text and the UTC instant it names (NULL if none)."""
    return page_ops.item_played_at(_typed(spark, tables_dir))


PARSE_PLAYED_AT_SQL = ITEMS_SQL + """
SELECT page_id, pos, played_at_text, played_at AT TIME ZONE 'UTC' AS played_at FROM classified
"""


def join_artist_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's artist string: names in list order joined by one space."""
    return page_ops.item_artist_names(_typed(spark, tables_dir))


JOIN_ARTIST_NAMES_SQL = ITEMS_SQL + """
SELECT page_id, pos, CASE WHEN null_name THEN NULL ELSE array_to_string(artists, ' ') END AS artist_name
FROM classified WHERE has_track AND has_artists
"""


def project_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable item as flat play columns, before de-duplication."""
    return page_ops.project_plays(_typed(spark, tables_dir))


PROJECT_PLAYS_SQL = ITEMS_SQL + """
SELECT page_id, pos, name, played_at, album_name, artist_name FROM plays
"""


def attach_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable item as a play tagged with its page's listener."""
    return page_ops.attach_user_id(_typed(spark, tables_dir))


ATTACH_USER_ID_SQL = ITEMS_SQL + """
SELECT page_id, pos, user_id, name, played_at, album_name, artist_name FROM plays
"""


def reject_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item that cannot be loaded, with the first reason that applies."""
    return page_ops.reject_plays(_typed(spark, tables_dir))


REJECT_PLAYS_SQL = ITEMS_SQL + """
SELECT page_id, pos, user_id, reason FROM classified WHERE reason IS NOT NULL
"""


def corrupt_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose body is missing or not valid JSON, written to a
    quarantine folder and read back from it."""
    path = work_path(spark, "quarantine-corrupt-pages")
    page_ops.corrupt_pages(_typed(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CORRUPT_PAGES_SQL = """
SELECT page_id, user_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, CAST(length(body) AS INTEGER) AS body_chars
FROM play_pages
WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))
"""


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages and items an ingest run sets aside, by reason."""
    return page_ops.reject_summary(_typed(spark, tables_dir))


REJECT_SUMMARY_SQL = ITEMS_SQL + """
SELECT reason, n FROM (
  SELECT 'corrupt_body' AS reason, count(*) AS n FROM play_pages
  WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))
  UNION ALL
  SELECT reason, count(*) FROM classified WHERE reason IS NOT NULL GROUP BY reason
) WHERE n > 0
"""


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per UTC fetch day and status."""
    return page_ops.fetch_status_summary(_typed(spark, tables_dir))


FETCH_STATUS_SUMMARY_SQL = f"""
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, status, count(*) AS pages,
       count(*) FILTER (WHERE {_ITEMS_SQL} > 0) AS with_items,
       count(DISTINCT user_id) AS users
FROM play_pages GROUP BY ALL
"""


def batch_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of one ingest batch: kept pages, loadable and rejected items, distinct plays."""
    return page_ops.batch_row_count(_typed(spark, tables_dir))


BATCH_ROW_COUNT_SQL = ITEMS_SQL + """
SELECT (SELECT count(*) FROM kept) AS n_pages,
       (SELECT count(*) FROM classified WHERE reason IS NULL) AS n_items,
       (SELECT count(*) FROM classified WHERE reason IS NOT NULL) AS n_rejects,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, name, played_at, album_name, artist_name FROM plays)) AS n_plays
"""


def transform_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct loadable plays of all landed pages."""
    return page_ops.transform_plays(_typed(spark, tables_dir))


TRANSFORM_PLAYS_SQL = ITEMS_SQL + """
SELECT DISTINCT user_id, name, played_at, album_name, artist_name FROM plays
"""


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded history plus the loadable plays of all landed pages, repeats kept."""
    history = tables.history(spark, tables_dir)
    landed = page_ops.landed_plays(_typed(spark, tables_dir))
    return plays.union_batches(history=history, pages=landed)


UNION_BATCHES_SQL = ITEMS_SQL + """
SELECT user_id, name, played_at AT TIME ZONE 'UTC' AS played_at, album_name, artist_name, 'history' AS source
FROM history
UNION ALL
SELECT user_id, name, played_at, album_name, artist_name, 'pages' FROM plays
"""


def daily_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load of all landed pages; returns the rows appended to history.

    The loaded history table of ``tables_dir`` is read-only here, so new plays
    go to a fresh history folder under the checkpoint root while the loaded
    table still counts as already holding its plays.
    """
    use_utc(spark)
    run = ingest_pages(
        tables.play_pages(spark, tables_dir),
        tables.listeners(spark, tables_dir),
        history_path=work_path(spark, "history"),
        quarantine_path=work_path(spark, "quarantine"),
        existing=[with_played_date(tables.history(spark, tables_dir))],
    )
    return run.appended.select(
        "user_id", "name", "played_at", "album_name", "artist_name", F.col("played_date")
    )


DAILY_INGEST_SQL = ITEMS_SQL + """
SELECT *, CAST(played_at AS DATE) AS played_date FROM (
  SELECT DISTINCT user_id, name, played_at, album_name, artist_name FROM plays
  WHERE user_id IS NULL OR user_id IN (SELECT id FROM listeners)
  EXCEPT
  SELECT user_id, name, played_at AT TIME ZONE 'UTC', album_name, artist_name FROM history
)
"""

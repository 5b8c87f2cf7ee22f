"""Jobs that look deeper into the listening history and its fetches: missing times, single
artists of collaborations, years, suggestions, spellings and reach.

Each job takes (spark, tables_dir) plus keyword parameters with the scheduled defaults. The
``*_SQL`` constants state the same results in plain SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import aliases, coverage, credits, suggestions, week_charts, year as years
from encore.plans import defaults as d
from encore.plans.charts import TOP_ARTISTS_PER_USER_SQL, WEEK
from encore.session import use_utc, work_path
from encore.sources import reach_store, tables
from encore.sources.pages import read_play_pages


def fetch_gaps(spark: SparkSession, tables_dir: str, page_limit: int = d.PAGE_LIMIT) -> DataFrame:
    """The times for which no landed response shows a listener's plays."""
    use_utc(spark)
    landed = tables.play_pages(spark, tables_dir)
    return coverage.fetch_gaps(landed, read_play_pages(landed), page_limit)


FETCH_GAPS_SQL = """
WITH requests AS (
  SELECT user_id, make_timestamp(cursor_ms * 1000) AS until, status, body FROM play_pages WHERE user_id IS NOT NULL
), answered AS (
  SELECT user_id, until, json_extract(body, '$.items[*]') AS items FROM requests
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.items') = 'ARRAY' ELSE false END
), shown AS (
  SELECT user_id, until, CASE WHEN len(items) < 50 THEN until - INTERVAL 24 HOUR
    ELSE list_min(list_transform(items, lambda i: CASE WHEN regexp_full_match(i->>'$.played_at',
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN TRY_CAST(i->>'$.played_at' AS TIMESTAMPTZ) END)) AT TIME ZONE 'UTC' END AS since
  FROM answered
), edges AS (
  SELECT user_id, unnest([min(until) - INTERVAL 24 HOUR, max(until)]) AS instant FROM requests GROUP BY user_id
), stretches AS (
  SELECT user_id, since, until FROM shown WHERE since < until UNION ALL SELECT user_id, instant, instant FROM edges
), reached AS (
  SELECT user_id, since, max(until) OVER (PARTITION BY user_id ORDER BY since, until
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM stretches
)
SELECT user_id, seen AS gap_start, since AS gap_end FROM reached WHERE since > seen
"""


def credited_artists(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE) -> DataFrame:
    """The week's plays for every single artist, collaborations split."""
    use_utc(spark)
    week = week_charts.filter_trailing_week(tables.history(spark, tables_dir), as_of)
    return credits.credited_artists(week, credits.credit_dictionary(read_play_pages(tables.play_pages(spark, tables_dir))))


CREDITED_ARTISTS_SQL = f"""
WITH pages AS (
  SELECT json_extract(body, '$.items[*]') AS items FROM play_pages
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.items') = 'ARRAY' ELSE false END
), lists AS (
  SELECT list_transform(json_extract(item, '$.track.artists[*]'), lambda a: a->>'$.name') AS names
  FROM (SELECT unnest(items) AS item FROM pages) i WHERE json_type(item, '$.track.artists') = 'ARRAY'
), dictionary AS (
  SELECT array_to_string(names, ' ') AS artist_name, list_distinct(any_value(names)) AS names FROM lists
  WHERE len(list_filter(names, lambda n: n IS NULL)) = 0
  GROUP BY 1 HAVING count(DISTINCT names) = 1
), plays AS (
  SELECT list_filter(coalesce(d.names, [h.artist_name]), lambda n: n <> '') AS names
  FROM history h LEFT JOIN dictionary d USING (artist_name) WHERE {WEEK} AND h.artist_name <> ''
)
SELECT artist_name, count(*) AS "count", count(*) FILTER (WHERE joint) AS joint_count
FROM (SELECT unnest(names) AS artist_name, len(names) > 1 AS joint FROM plays) c GROUP BY artist_name
"""


def year_recap(spark: SparkSession, tables_dir: str, year: int = d.YEAR) -> DataFrame:
    """Every listener's year: plays, days with music, longest daily streak and top artist."""
    use_utc(spark)
    return years.year_recap(tables.history(spark, tables_dir), int(year))


YEAR_RECAP_SQL = """
WITH plays AS (
  SELECT DISTINCT user_id, name, played_at AT TIME ZONE 'UTC' AS instant, album_name, artist_name FROM history
  WHERE user_id IS NOT NULL AND year(played_at AT TIME ZONE 'UTC') = 2025
), streaks AS (
  SELECT user_id, count(*) AS days, min(played_on) AS first_day FROM (
    SELECT user_id, played_on, played_on - CAST(row_number() OVER (PARTITION BY user_id ORDER BY played_on) AS INTEGER) AS run
    FROM (SELECT DISTINCT user_id, CAST(instant AS DATE) AS played_on FROM plays) d) r
  GROUP BY user_id, run
), best AS (
  SELECT user_id, sum(days) OVER (PARTITION BY user_id) AS active_days, days, first_day FROM streaks
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, first_day) = 1
), totals AS (
  SELECT user_id, count(*) AS plays, count(DISTINCT artist_name) AS artists FROM plays GROUP BY user_id
), tops AS (
  SELECT user_id, artist_name, count(*) AS n FROM plays WHERE artist_name IS NOT NULL GROUP BY user_id, artist_name
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, artist_name) = 1
)
SELECT t.user_id, t.plays, CAST(b.active_days AS BIGINT) AS active_days, b.days AS longest_streak,
       b.first_day AS streak_start, t.artists, p.artist_name AS top_artist, coalesce(p.n, 0) AS top_plays
FROM totals t JOIN best b USING (user_id) LEFT JOIN tops p USING (user_id)
"""


def artist_suggestions(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """Up to three artists per listener that they never played, close to their week's favourites."""
    use_utc(spark)
    history = tables.history(spark, tables_dir)
    return suggestions.artist_suggestions(history, week_charts.top_artists_per_user(history, as_of, k), k)


ARTIST_SUGGESTIONS_SQL = f"""
WITH heard AS (
  SELECT DISTINCT user_id, artist_name FROM history WHERE user_id IS NOT NULL AND artist_name <> ''
), fans AS (
  SELECT artist_name, count(*) AS n FROM heard GROUP BY artist_name
), favourites AS (
  SELECT user_id, artist_name FROM ({TOP_ARTISTS_PER_USER_SQL}) t WHERE user_id IS NOT NULL AND artist_name <> ''
), common AS (
  SELECT a.artist_name AS favourite, b.artist_name, count(*) AS n FROM heard a JOIN heard b USING (user_id)
  WHERE a.artist_name <> b.artist_name AND a.artist_name IN (SELECT artist_name FROM favourites) GROUP BY ALL
), close AS (
  SELECT c.favourite, c.artist_name, c.n / (f.n + g.n - c.n) AS score
  FROM common c JOIN fans f ON f.artist_name = c.favourite JOIN fans g ON g.artist_name = c.artist_name
), best AS (
  SELECT v.user_id, c.artist_name, max(c.score) AS score FROM favourites v JOIN close c ON c.favourite = v.artist_name
  ANTI JOIN heard h ON h.user_id = v.user_id AND h.artist_name = c.artist_name GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_name) AS "rank", artist_name, score
FROM best QUALIFY "rank" <= 3
"""


def artist_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artist names that are probably one artist in two spellings."""
    use_utc(spark)
    return aliases.artist_aliases(tables.history(spark, tables_dir))


def listener_reach(
    spark: SparkSession, tables_dir: str, last_day: str = d.REACH_LAST_DAY, ranges: tuple[int, ...] = d.REACH_RANGES
) -> DataFrame:
    """About how many different listeners each artist reached in ranges of days, answered from
    daily summaries of the whole history, stored first."""
    use_utc(spark)
    path = work_path(spark, "daily-reach")
    reach_store.add_daily_reach(tables.history(spark, tables_dir), path)
    return reach_store.listener_reach(spark, path, last_day, list(ranges))


LISTENER_REACH_EXACT_SQL = """
SELECT CAST(days AS INTEGER) AS days, artist_name, count(DISTINCT user_id) AS listeners
FROM history, (SELECT unnest([7, 28, 84]) AS days) r
WHERE artist_name IS NOT NULL AND user_id IS NOT NULL
  AND CAST(played_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-12-21' - CAST(days AS INTEGER) AND DATE '2025-12-20'
GROUP BY ALL
"""

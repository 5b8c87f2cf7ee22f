"""The week recap: ranked charts -> ordered lists -> JSON -> dated, stored
recaps -> one rendered message per listener with an address.

Each ``(spark, tables_dir)`` function is one step of that chain for the
scheduled recap date; ``run_recaps_recap`` is the whole chain as a writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import backfill, checks, recap, stored, week_charts
from encore.plans import defaults as d
from encore.plans.charts import RECAP_BACKFILL_SQL, TOP_ARTISTS_PER_USER_SQL
from encore.session import use_utc
from encore.sources import tables
from encore.sources.recap_store import store_recaps


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.history(spark, tables_dir)


def collect_recap(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """Each listener's ranked top artists of the week as one ordered list."""
    return recap.collect_recap(week_charts.top_artists_per_user(_history(spark, tables_dir), as_of, k))


def recap_to_json(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """Each listener's recap list serialised as JSON text."""
    return recap.recap_json(collect_recap(spark, tables_dir, as_of, k))


def stamp_time_added(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """Each serialised recap dated with its recap date."""
    return recap.stamp_time_added(recap_to_json(spark, tables_dir, as_of, k), as_of)


def week_recaps(
    history: DataFrame, listeners: DataFrame, as_of: str, k: int = d.TOP_K
) -> DataFrame:
    """user_id, recap (JSON text), time_added for every listener of the recap date."""
    lists = recap.collect_recap(week_charts.top_artists_per_user(history, as_of, k))
    return recap.recaps_for_listeners(lists, listeners, as_of)


def run_recaps_recap(
    history: DataFrame, listeners: DataFrame, as_of: str, recaps_path: str, k: int = d.TOP_K
) -> None:
    """Compute and store the recaps of one date, replacing an earlier run of that date."""
    store_recaps(week_recaps(history, listeners, as_of, k), recaps_path)


def join_template(spark: SparkSession, tables_dir: str, name: str = d.TEMPLATE_NAME) -> DataFrame:
    """The one message template with the given name; fails when none or several match."""
    use_utc(spark)
    return recap.select_template(tables.templates(spark, tables_dir), name)


JOIN_TEMPLATE_SQL = """
SELECT name, template FROM templates WHERE name = 'wrapped_template'
"""


def template_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template rows the renderer cannot use or that break the column limits."""
    use_utc(spark)
    return checks.template_problems(tables.templates(spark, tables_dir))


TEMPLATE_CHECK_SQL = """
WITH t AS (
  SELECT name, template,
    count(*) OVER (PARTITION BY name) AS n_same,
    (length(template) - length(replace(template, '{% for item in wrapped %}', ''))) // 25 AS n_open,
    (length(template) - length(replace(template, '{% endfor %}', ''))) // 12 AS n_close,
    strpos(template, '{% for item in wrapped %}') < strpos(template, '{% endfor %}') AS ordered
  FROM templates
)
SELECT name, template, 'name_too_long' AS problem FROM t WHERE length(name) > 256
UNION ALL SELECT name, template, 'repeated_name' FROM t WHERE name IS NOT NULL AND n_same > 1
UNION ALL SELECT name, template, 'loop_shape' FROM t
  WHERE NOT coalesce(n_open = 1 AND n_close = 1 AND ordered, false)
UNION ALL SELECT name, template, 'null_name' FROM t WHERE name IS NULL
"""


def recap_outbox(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE, k: int = d.TOP_K) -> DataFrame:
    """One ready-to-send message per listener with an address for the recap date:
    user_id, time_added, from_email, to_email, subject, html."""
    history = _history(spark, tables_dir)
    listeners = tables.listeners(spark, tables_dir)
    template = recap.template_text(tables.templates(spark, tables_dir), d.TEMPLATE_NAME)
    recaps = week_recaps(history, listeners, as_of, k)
    return recap.build_outbox(recaps, listeners, template, d.SENDER, d.SUBJECT)


# HTML-escaped text of one recap entry, as the renderer writes {{item}}
_ENTRY_SQL = (
    "replace(replace(replace(replace(replace(coalesce(artist_name, '') || ' (' || \"count\" || ')', "
    "'&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#39;')"
)

RECAP_OUTBOX_SQL = f"""
WITH lists AS ({TOP_ARTISTS_PER_USER_SQL}),
shape AS (
  SELECT regexp_extract(template, '(?s)^(.*?)[{{]% for item in wrapped %[}}](.*?)[{{]% endfor %[}}](.*)$', 1) AS head,
         regexp_extract(template, '(?s)^(.*?)[{{]% for item in wrapped %[}}](.*?)[{{]% endfor %[}}](.*)$', 2) AS body,
         regexp_extract(template, '(?s)^(.*?)[{{]% for item in wrapped %[}}](.*?)[{{]% endfor %[}}](.*)$', 3) AS tail
  FROM templates WHERE name = 'wrapped_template'
),
addresses AS (
  SELECT DISTINCT id AS user_id, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS to_email
  FROM listeners WHERE id IS NOT NULL
),
pieces AS (
  SELECT l.user_id, l."rank", replace(s.body, '{{{{item}}}}', {_ENTRY_SQL}) AS piece FROM lists l, shape s
)
SELECT a.user_id, DATE '2025-12-21' AS time_added, 'recaps@example.org' AS from_email, a.to_email,
       'Your week in music' AS subject,
       s.head || coalesce(string_agg(p.piece, '' ORDER BY p."rank"), '') || s.tail AS html
FROM addresses a CROSS JOIN shape s LEFT JOIN pieces p ON p.user_id = a.user_id
WHERE a.to_email IS NOT NULL AND a.to_email <> ''
GROUP BY a.user_id, a.to_email, s.head, s.tail
"""


def recap_drift(spark: SparkSession, tables_dir: str, k: int = d.TOP_K) -> DataFrame:
    """Every stored week recap compared with the list recomputed from history
    for its week: user_id, time_added, stored, recomputed, verdict."""
    history = _history(spark, tables_dir)
    recomputed = stored.recomputed_weeks(backfill.recap_backfill(history, k))
    return stored.recap_drift(stored.parse_stored(tables.stored_recaps(spark, tables_dir)), recomputed)


_RECAP_LIST_TYPE = 'STRUCT(artist_name VARCHAR, "count" BIGINT)[]'

RECAP_DRIFT_SQL = f"""
WITH stored AS (
  SELECT user_id, time_added, wrapped, true AS is_stored,
         CASE WHEN wrapped IS NOT NULL AND json_valid(wrapped) AND json_type(wrapped) = 'ARRAY'
              THEN from_json(wrapped, '[{{"artist_name":"VARCHAR","count":"BIGINT"}}]') END AS recap
  FROM {tables.STORED_RECAPS_TABLE}
), recomputed AS (
  SELECT user_id, week_end, list({{'artist_name': artist_name, 'count': "count"}} ORDER BY "rank") AS recomputed
  FROM ({RECAP_BACKFILL_SQL}) b GROUP BY user_id, week_end
), weeks AS (
  SELECT DISTINCT time_added AS week_end FROM stored WHERE dayofweek(time_added) = 0
), relevant AS (
  SELECT r.* FROM recomputed r WHERE r.week_end IN (SELECT week_end FROM weeks)
)
SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.time_added, r.week_end) AS time_added,
       s.wrapped AS stored,
       to_json(coalesce(r.recomputed, []::{_RECAP_LIST_TYPE})) AS recomputed,
       CASE WHEN s.is_stored IS NULL THEN 'missing'
            WHEN s.time_added IS NULL THEN 'undated'
            WHEN s.recap IS NULL THEN 'unreadable'
            WHEN dayofweek(s.time_added) <> 0 THEN 'not_sunday'
            WHEN s.recap IS NOT DISTINCT FROM coalesce(r.recomputed, []::{_RECAP_LIST_TYPE}) THEN 'same'
            ELSE 'different' END AS verdict
FROM stored s FULL OUTER JOIN relevant r
  ON s.user_id IS NOT DISTINCT FROM r.user_id AND s.time_added = r.week_end
"""


def stored_recap_outbox(spark: SparkSession, tables_dir: str, as_of: str = d.RECAP_DATE) -> DataFrame:
    """Messages rendered from the recaps stored for one date, as the mail step
    does: one per listener with an address whose stored rows agree."""
    use_utc(spark)
    rows = stored.parse_stored(tables.stored_recaps(spark, tables_dir)).where(
        F.col("time_added") == F.lit(dt.date.fromisoformat(as_of))
    )
    template = recap.template_text(tables.templates(spark, tables_dir), d.TEMPLATE_NAME)
    listeners = tables.listeners(spark, tables_dir)
    return recap.build_outbox(stored.agreed_recaps(rows), listeners, template, d.SENDER, d.SUBJECT)


STORED_RECAP_OUTBOX_SQL = r"""
WITH stored AS (
  SELECT user_id, time_added,
         CASE WHEN wrapped IS NOT NULL AND json_valid(wrapped) AND json_type(wrapped) = 'ARRAY'
              THEN from_json(wrapped, '[{"artist_name":"VARCHAR","count":"BIGINT"}]') END AS recap
  FROM """ + tables.STORED_RECAPS_TABLE + r""" WHERE time_added = DATE '2025-12-21'
), agreed AS (
  SELECT user_id, time_added, min(recap) AS recap FROM stored WHERE recap IS NOT NULL
  GROUP BY user_id, time_added HAVING count(DISTINCT to_json(recap)) = 1
), shape AS (
  SELECT regexp_extract(template, '(?s)^(.*?)[{]% for item in wrapped %[}](.*?)[{]% endfor %[}](.*)$', 1) AS head, regexp_extract(template, '(?s)^(.*?)[{]% for item in wrapped %[}](.*?)[{]% endfor %[}](.*)$', 2) AS body,
         regexp_extract(template, '(?s)^(.*?)[{]% for item in wrapped %[}](.*?)[{]% endfor %[}](.*)$', 3) AS tail
  FROM templates WHERE name = 'wrapped_template'
), addresses AS (
  SELECT DISTINCT id AS user_id, regexp_replace(email, '^\s+|\s+$', '', 'g') AS to_email
  FROM listeners WHERE id IS NOT NULL
), pieces AS (
  SELECT a.user_id, e.i, replace(s.body, '{{item}}',
         replace(replace(replace(replace(replace(coalesce(e.v.artist_name, '') || ' (' || e.v."count" || ')',
         '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')) AS piece
  FROM agreed a, shape s, (SELECT user_id, unnest(recap) AS v, generate_subscripts(recap, 1) AS i FROM agreed) e
  WHERE e.user_id = a.user_id
)
SELECT a.user_id, a.time_added, 'recaps@example.org' AS from_email, ad.to_email, 'Your week in music' AS subject,
       s.head || coalesce(string_agg(p.piece, '' ORDER BY p.i), '') || s.tail AS html
FROM agreed a JOIN addresses ad ON ad.user_id = a.user_id CROSS JOIN shape s
LEFT JOIN pieces p ON p.user_id = a.user_id
WHERE ad.to_email IS NOT NULL AND ad.to_email <> ''
GROUP BY a.user_id, a.time_added, ad.to_email, s.head, s.tail
"""

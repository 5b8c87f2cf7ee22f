"""Jobs that rewrite or export the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import use_utc, work_path
from encore.sources import history_store, json_records, tables


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History without repeated rows, rewritten partitioned by played_date into a
    new snapshot folder under the checkpoint root, and read back from it."""
    use_utc(spark)
    return history_store.compact_history(tables.history(spark, tables_dir), work_path(spark, "history-snapshot"))


COMPACT_HISTORY_SQL = """
SELECT DISTINCT user_id, name, played_at AT TIME ZONE 'UTC' AS played_at, album_name, artist_name,
       CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS played_date
FROM history
"""


def history_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history rows written as JSON records and read back with the declared schema."""
    use_utc(spark)
    path = work_path(spark, "history-json")
    json_records.write_json_records(tables.history(spark, tables_dir), path)
    return json_records.read_json_records(spark, path)


HISTORY_JSON_EXPORT_SQL = """
SELECT user_id, name, played_at AT TIME ZONE 'UTC' AS played_at, album_name, artist_name FROM history
"""

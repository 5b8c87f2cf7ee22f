"""The daily ingest: landed responses in, new plays appended to history.

parse (declared schema) -> keep status-200 pages with items -> flatten items
-> set rejects aside with a reason -> de-duplicate -> drop orphan listeners
-> append only plays history does not hold, partitioned by played_date.

Bodies are parsed once: the typed pages, without the raw body text, are
stored and every later step (quarantine, counts, plays) reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import checks, pages as page_ops
from encore.schemas import PLAY_PAGES
from encore.session import store_once
from encore.sources import history_store
from encore.sources.pages import read_play_pages


@dataclass
class IngestRun:
    """What one ingest run did. ``appended`` is stored by itself, so it stays the
    rows this run added even after the table has grown."""

    appended: DataFrame
    rows_loaded: int
    orphans: DataFrame
    quarantine_path: str


def parse_once(landed: DataFrame) -> DataFrame:
    """Typed pages with the body replaced by its length, stored as Parquet, so that later
    steps read only the columns they use."""
    return store_once(read_play_pages(landed).withColumn("body_chars", F.char_length("body")).drop("body"), "typed-pages")


def quarantine(typed: DataFrame, path: str) -> None:
    """Write corrupt bodies and rejected items (with reasons) under ``path``.

    ``path`` belongs to one batch; writing it again replaces it, so a replayed
    batch leaves one copy.
    """
    page_ops.corrupt_pages(typed).write.mode("overwrite").parquet(f"{path}/corrupt_pages")
    page_ops.reject_plays(typed).write.mode("overwrite").parquet(f"{path}/rejected_items")


def loadable_plays(landed: DataFrame, listeners: DataFrame, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """The distinct plays of landed responses whose listener exists, and the ids without one.
    What cannot be loaded is written under ``quarantine_path``."""
    typed = parse_once(landed)
    quarantine(typed, quarantine_path)
    candidates = store_once(page_ops.transform_plays(typed), "landed-plays")
    valid, _ = checks.split_user_fk(candidates, listeners)
    orphans = checks.orphan_user_ids(candidates, listeners)
    orphans.write.mode("overwrite").parquet(f"{quarantine_path}/orphan_users")
    return valid, orphans


def ingest_pages(
    landed: DataFrame,
    listeners: DataFrame,
    history_path: str,
    quarantine_path: str,
    existing: list[DataFrame] | None = None,
) -> IngestRun:
    """Load one batch of landed responses into the history table at ``history_path``.

    ``existing`` lists other tables whose plays count as already loaded (for
    example an older flat copy of history). Running the same batch again adds
    nothing; an empty batch writes no history files.
    """
    valid, orphans = loadable_plays(landed, listeners, quarantine_path)
    held = history_store.held_by(landed.sparkSession, history_path, existing)
    appended = history_store.new_plays(valid, held, distinct=True)
    n_rows = appended.count()
    if n_rows:
        history_store.write_history(appended, history_path)
    return IngestRun(appended, n_rows, orphans, quarantine_path)


def landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses as stored (one Parquet row per response)."""
    return spark.read.schema(PLAY_PAGES).parquet(path)

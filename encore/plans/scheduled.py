"""The two scheduled jobs end to end, writing to their tables.

daily:  landed responses -> history (idempotent append) plus quarantine.
week: history -> recaps of one date (replacing that date) -> messages of
        that date rendered from the stored recaps (replacing that date).
Ingest must finish before the week job of the same Sunday starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import recap
from encore.plans import defaults as d
from encore.plans.ingest import IngestRun, ingest_pages
from encore.plans.recaps import week_recaps
from encore.session import use_utc
from encore.sources import history_store
from encore.sources.recap_store import read_recaps, store_outbox, store_recaps


@dataclass
class RecapRun:
    recaps: int
    messages: int


def run_daily(
    spark: SparkSession,
    landed: DataFrame,
    listeners: DataFrame,
    history_path: str,
    quarantine_path: str,
) -> IngestRun:
    """Load one batch of landed responses into the history table at ``history_path``."""
    use_utc(spark)
    return ingest_pages(landed, listeners, history_path, quarantine_path)


def run_recaps(
    spark: SparkSession,
    history_path: str,
    listeners: DataFrame,
    templates: DataFrame,
    recaps_path: str,
    outbox_path: str,
    as_of: str = d.RECAP_DATE,
    k: int = d.TOP_K,
    sender: str = d.SENDER,
    subject: str = d.SUBJECT,
) -> RecapRun:
    """Store the recaps of ``as_of`` for every listener, then the messages rendered
    from what was stored. Re-running a date replaces that date in both tables."""
    use_utc(spark)
    template = recap.template_text(templates, d.TEMPLATE_NAME)
    history = history_store.read_history(spark, history_path)
    if history is None:
        raise FileNotFoundError(f"no history table at {history_path}")
    store_recaps(week_recaps(history, listeners, as_of, k), recaps_path)
    stored = read_recaps(spark, recaps_path).where(F.col("time_added") == F.lit(as_of).cast("date"))
    outbox = recap.build_outbox(stored, listeners, template, sender, subject)
    store_outbox(outbox, outbox_path, as_of)
    sent = spark.read.parquet(outbox_path).where(F.col("time_added") == F.lit(as_of).cast("date"))
    return RecapRun(recaps=stored.count(), messages=sent.count())

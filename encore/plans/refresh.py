"""The daily load with its recaps: new plays in, recaps of past weeks corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.recap_json import recap_to_json
from encore.operators.refresh import recap_changes
from encore.plans import defaults as d
from encore.plans.ingest import loadable_plays
from encore.session import store_once
from encore.sources import history_store
from encore.sources.recap_store import correct_recaps


def refresh_recaps(
    landed: DataFrame,
    listeners: DataFrame,
    history_path: str,
    recaps_path: str,
    quarantine_path: str,
    existing: list[DataFrame] | None = None,
    k: int = d.TOP_K,
) -> DataFrame:
    """Load landed responses like ``ingest_pages`` and correct every stored recap they change;
    returns the changes (see ``recap_changes``).

    Recaps are corrected before the plays are appended. A run that fails in between finds the
    same new plays again and stores the same recaps; after a whole run there is nothing new."""
    valid, _ = loadable_plays(landed, listeners, quarantine_path)
    held = history_store.held_by(landed.sparkSession, history_path, existing)
    fresh = history_store.new_plays(valid, held, distinct=True)
    changes = store_once(recap_changes(fresh, held, k), "recap-changes")
    recaps = changes.select("user_id", recap_to_json(F.col("new_recap")).alias("recap"), F.col("week_end").alias("time_added"))
    correct_recaps(recaps, recaps_path)
    if not fresh.isEmpty():
        history_store.write_history(fresh, history_path)
    return changes

"""The history table as stored: Parquet partitioned by the UTC play date.

Writes are append-only and idempotent: a batch adds only plays the table does
not already hold (equal in all five columns, NULLs equal), so a re-run or a
replayed batch adds nothing. Only the partitions a batch touches are read for
that check, which keeps an append proportional to the batch, not the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from encore.functions.time import day_start, utc_date
from encore.operators.plays import plays_not_in
from encore.schemas import HISTORY_COLUMNS, STORED_HISTORY
from encore.session import checkpoint_root, store_once

# Rows per output file; a day's partition of a large table is split into files of this size.
MAX_RECORDS_PER_FILE = 5_000_000


def with_played_date(plays: DataFrame) -> DataFrame:
    """The five play columns plus ``played_date``, the UTC date of played_at."""
    return plays.select(*HISTORY_COLUMNS, utc_date("played_at").alias("played_date"))


def by_play_time(plays: DataFrame) -> DataFrame:
    """Plays with played_date, range-partitioned on (played_date, played_at, user_id).

    Each task then holds a contiguous slice of time, so a day is written by few
    tasks into few large files instead of every task writing a small file into
    every day, and a heavy day is split across tasks rather than landing in one.
    """
    dated = plays if "played_date" in plays.columns else with_played_date(plays)
    return dated.repartitionByRange("played_date", "played_at", "user_id")


def _write_ranged(ranged: DataFrame, path: str, mode: str) -> None:
    (
        ranged.write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("played_date")
        .parquet(path)
    )


def write_history(plays: DataFrame, path: str, mode: str = "append") -> None:
    """Write plays partitioned by played_date (see ``by_play_time``)."""
    _write_ranged(by_play_time(plays), path, mode)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(STORED_HISTORY).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def scan_history(spark: SparkSession, path: str, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Plays with start <= played_at < end, reading only the partitions of that range."""
    start_at = _instant(start)
    end_at = _instant(end)
    last_day = (end_at - dt.timedelta(microseconds=1)).date()
    stored = read_history(spark, path)
    if stored is None:
        return spark.createDataFrame([], STORED_HISTORY)
    return stored.where(
        (F.col("played_date") >= F.lit(start_at.date()))
        & (F.col("played_date") <= F.lit(last_day))
        & (F.col("played_at") >= F.lit(start_at))
        & (F.col("played_at") < F.lit(end_at))
    )


def _instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = day_start(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def plays_on(existing: DataFrame, dates: list, has_null: bool = False) -> DataFrame:
    """Rows of ``existing`` on the given play dates (and undated rows if asked).

    The date list prunes partitions of a stored table; the played_at range
    around it also reaches the scan of a flat table as a pushed filter.
    """
    dated = existing if "played_date" in existing.columns else with_played_date(existing)
    cond = F.lit(False)
    if dates:
        first = day_start(min(dates))
        after_last = day_start(max(dates)) + dt.timedelta(days=1)
        in_range = (F.col("played_at") >= F.lit(first)) & (F.col("played_at") < F.lit(after_last))
        cond = in_range & F.col("played_date").isin(dates)
    if has_null:
        cond = cond | F.col("played_at").isNull()  # unlike the derived date, this reaches the scan
    return dated.where(cond).select(*HISTORY_COLUMNS)


def new_plays(batch: DataFrame, existing: list[DataFrame], distinct: bool = False) -> DataFrame:
    """Distinct plays of ``batch`` that none of the ``existing`` tables holds,
    with played_date, stored once. Say ``distinct`` for a stored batch without repeated rows.

    ``existing`` are history tables (stored, or flat with the five columns).
    Only their partitions for the batch's dates are compared; the date list is
    one value per calendar day, so collecting it is bounded.
    """
    if not distinct:
        batch = store_once(batch.select(*HISTORY_COLUMNS).dropDuplicates(), "candidate-plays")
    candidates = with_played_date(batch)
    candidate_rows = candidates.select(*HISTORY_COLUMNS)
    dates = [r["played_date"] for r in candidates.select("played_date").distinct().collect()]
    known = [d for d in dates if d is not None]
    others = []
    for table in existing:
        others.append(plays_on(table, known, has_null=len(known) < len(dates)))
    if not others:
        return candidates
    held = others[0]
    for more in others[1:]:
        held = held.unionByName(more)
    return store_once(with_played_date(plays_not_in(candidate_rows, held)), "new-plays")


def held_by(spark: SparkSession, path: str, existing: list[DataFrame] | None = None) -> list[DataFrame]:
    """The tables whose plays count as loaded: the one at ``path``, once it exists, and others."""
    stored = read_history(spark, path)
    return [*(existing or []), *([] if stored is None else [stored])]


def append_history(
    batch: DataFrame, path: str, existing: list[DataFrame] | None = None, skip_existing: bool = True
) -> DataFrame:
    """Append the plays of ``batch`` that the table at ``path`` (and any other
    ``existing`` tables) does not already hold; return the rows appended.

    Existing files are never rewritten and an empty result writes nothing.
    With ``skip_existing=False`` the batch is appended as it is, repeats
    included, like a plain insert.
    """
    spark = batch.sparkSession
    if not skip_existing:
        checkpoint_root(spark)
        rows = with_played_date(batch.select(*HISTORY_COLUMNS)).checkpoint()
        if not rows.isEmpty():
            write_history(rows, path, mode="append")
        return rows
    fresh = new_plays(batch, held_by(spark, path, existing))
    if not fresh.isEmpty():
        write_history(fresh, path, mode="append")
    return fresh


def compact_history(history: DataFrame, snapshot_path: str) -> DataFrame:
    """Rewrite history without repeated rows into a new snapshot folder and
    return it read back.

    Every distinct play is kept, including plays far outside the usual span;
    a NULL played_at goes to the NULL played_date partition. The snapshot is
    written beside the current one and only read once its write has committed,
    so no reader ever sees a half-written table; readers switch to it when this
    returns.
    """
    # de-duplicate first: its partial aggregation collapses copies map-side
    distinct = history.select(*HISTORY_COLUMNS).dropDuplicates(HISTORY_COLUMNS)
    write_history(distinct, snapshot_path, mode="errorifexists")
    return history.sparkSession.read.schema(STORED_HISTORY).parquet(snapshot_path)

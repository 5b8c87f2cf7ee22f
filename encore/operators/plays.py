"""Bag and set operations over flat plays (the five history columns)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.schemas import HISTORY_COLUMNS


def dedup_plays(history: DataFrame) -> DataFrame:
    """One row per distinct play with ``copies``, how often it occurs.

    Grouping compares NULLs as equal and text exactly. Plays are spread by
    their values first: most occur once, so collapsing them before the shuffle
    would only hold a whole block of the table in one task's memory.
    """
    return history.repartition(*HISTORY_COLUMNS).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def union_batches(**sources: DataFrame) -> DataFrame:
    """Bag union of play batches, matched by column name, each row tagged with
    the keyword it came in under as ``source``. Nothing is removed."""
    tagged = [df.select(*HISTORY_COLUMNS).withColumn("source", F.lit(name)) for name, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def plays_not_in(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct candidates equal in all five columns to no existing play (NULLs equal).

    A set difference computed as one grouped aggregation over both inputs:
    grouping compares NULLs as equal, and the partial aggregation collapses
    repeated rows on each side before the single shuffle, so even a play
    copied millions of times in the table costs one row per map task.
    """
    tagged = candidates.select(*HISTORY_COLUMNS, F.lit(1).alias("_new")).unionByName(
        existing.select(*HISTORY_COLUMNS, F.lit(0).alias("_new"))
    )
    groups = tagged.groupBy(*HISTORY_COLUMNS).agg(F.min("_new").alias("_only_new"))
    return groups.where(F.col("_only_new") == 1).select(*HISTORY_COLUMNS)

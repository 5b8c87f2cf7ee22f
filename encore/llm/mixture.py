"""Mixing sources to target weights by hash thresholds, without sorting.

Every document has a fixed place in [0, 1) from a hash of its id. A source that must give
``target`` words takes each document ``floor(target / size)`` times, and once more those
whose place lies below a threshold. The threshold comes from a histogram of words by source
and hash bucket: the bucket in which the budget runs out is found from the sums, and only
that bucket is divided again, until a bucket is narrower than one document in any corpus.
A larger budget keeps all that a smaller one took, since thresholds are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.texts import word_count
from encore.session import store_once, table_path

BITS = 10  # a histogram has 2**BITS buckets a source
LEVELS = 4  # the hash has BITS * LEVELS bits


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: what each source is to give.

    Sources in code-point order (null last) carry ``weights`` in turn and share ``share``
    times all words. None gives more than ``most`` times its size; what is over goes to the
    others by weight. Sources fill up in the order of cap / weight, so the common level at
    which the rest stand follows from running sums. A source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    ranked = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", cap).withColumn("fill", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    ranked = ranked.withColumn("level", F.when(level <= F.col("fill"), level))
    final = F.max("level").over(everything)  # later sources hold lower levels that count uncapped ones as capped
    return ranked.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"))


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - BITS * LEVELS)


def _shares(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``_source, source_size, target, _whole, _threshold``: what decides the copies of a source's documents.

    Each level's budgets and the result, a row for each source, are stored: so the plan stays short, and
    the result is known to be small where it is joined to documents, however many a source has."""
    places = store_once(targets.select(F.col("source").alias("_source"), "source_size", "target", F.floor(F.try_divide("target", "source_size")).alias("_whole")), "mix-targets")
    rows = sizes.withColumn("_place", _place())
    budgets = places.select("_source", (F.col("target") - F.coalesce("_whole", F.lit(0)) * F.col("source_size")).alias("_left"), F.lit(0).cast("long").alias("_prefix"))
    budgets = budgets.where("_left >= 1")  # with less than a word to give, no document is taken once more
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("_place", shift)
        # only the documents in the bucket where the budget ran out are divided further
        inside = rows if level == 1 else rows.join(budgets, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_place", shift + BITS) == F.col("_prefix")), "left_semi")
        sums = inside.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_words"))
        running = Window.partitionBy("source").orderBy("_bucket")
        steps = sums.withColumn("_upto", F.sum("_words").over(running)).join(budgets, F.col("source").eqNullSafe(F.col("_source")))
        boundary = steps.where(F.col("_upto") > F.col("_left")).groupBy("source").agg(F.min_by(F.struct("_bucket", (F.col("_left") - F.col("_upto") + F.col("_words")).alias("left")), "_bucket").alias("_at"))
        budgets = store_once(boundary.select(F.col("source").alias("_source"), F.col("_at.left").alias("_left"), F.col("_at._bucket").alias("_prefix")), "mix-budgets")
    threshold = budgets.select(F.col("_source").alias("_s"), F.col("_prefix").alias("_threshold"))
    return store_once(places.join(threshold, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s"), "mix-shares")


def _copies() -> Column:
    """How often the mix takes a document that stands beside its source's share."""
    return F.coalesce("_whole", F.lit(0)) + (F.coalesce("_threshold", F.lit(0)) > _place()).cast("long")


def mix_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` (doc_id, source, size, and any other columns) with ``source_size, target, copies``.

    Columns of these names are replaced. ``copies`` says how often the mix takes a document; the words taken of each source miss
    its target by less than one document. Repeated rows with one id are taken or left
    together. A null id is an id of its own; a null source is a source.
    """
    sizes = sizes.drop("source_size", "target", "copies")
    mixed = sizes.join(_shares(sizes, targets), F.col("source").eqNullSafe(F.col("_source")), "left")
    return mixed.withColumn("copies", _copies()).drop("_source", "_whole", "_threshold")


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words, stored once so that the texts are read once."""
    return store_once(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: some not at all, some once, some twice."""
    sizes = document_sizes(documents)
    shares = _shares(sizes, source_targets(sizes)).select("_source", "_whole", "_threshold")
    beside = documents.join(shares, documents["source"].eqNullSafe(F.col("_source")))
    taken = beside.withColumn("_copies", _copies().cast("int")).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*documents.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    sizes = document_sizes(spark.read.parquet(table_path(tables_dir, "documents")))
    mixed = mix_sources(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

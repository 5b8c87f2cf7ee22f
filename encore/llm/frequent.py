"""The most frequent keys of a corpus, few enough to be sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows of ``counts`` (a key each, with ``count``) that are more frequent than all others, at
    most ``most`` of them.

    A histogram of the counts' lengths in bits, at most 64 rows, tells from which power of two on
    they are few enough; so nothing is sorted, and no task or driver ever holds more."""
    bits = F.length(F.bin("count"))
    sizes = dict(counts.groupBy(bits.alias("bits")).agg(F.count(F.lit(1))).collect())
    least, held = 65, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= most:
        least -= 1
        held += sizes.get(least, 0)
    return counts.where(bits >= least)

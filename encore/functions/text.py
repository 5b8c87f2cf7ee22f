"""Text functions over play items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_artist_names(names: Column) -> Column:
    """Artist names in list order joined by one space; "" for an empty list.

    A collaboration "A B" is its own artist. A NULL name makes the whole result
    NULL instead of being skipped silently, and a NULL list stays NULL.
    """
    return F.when(~F.exists(names, lambda n: n.isNull()), F.array_join(names, " "))

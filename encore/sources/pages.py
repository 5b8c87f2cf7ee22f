"""Parse landed service responses into typed pages.

Each landed response is a row with its raw body text. The body is parsed with
a declared, narrow schema: only the fields the jobs read are materialised and
the JSON reader skips the rest. A body that is not valid JSON is flagged, not
fatal, so one truncated response never stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from encore.schemas import PAGE_BODY, PLAY_ITEM

# Strict JSON: the reader's lenient defaults (single quotes, NaN) would pass
# bodies that are not valid JSON.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The body is read as the first of two array elements, the second being this mark. The mark
# is only found in its place if the body is exactly one complete JSON value.
_MARK = '{"end_of_body":true}'
_MARKED = PAGE_BODY.add("end_of_body", "boolean")


def read_play_pages(pages: DataFrame) -> DataFrame:
    """Typed pages: one row per landed response, none dropped.

    ``ok`` is true when the body is present and one complete, valid JSON value. ``items``
    is NULL when ``ok`` is false or the body has no items array, and
    ``n_items`` is its length, 0 when NULL. A field of an unexpected type is NULL in its
    item; the other items of the page are read as usual.

    The parsed body comes out of a one-element generator. Filters on the parse
    result (kept pages, corrupt bodies) then stay above it; otherwise the
    optimizer pushes them below the projection and inlines the JSON parse into
    every predicate that refers to it, parsing each body several times.
    """
    marked = F.concat(F.lit("["), F.col("body"), F.lit(f",{_MARK}]"))
    parsed = pages.select("*", F.explode(F.array(F.from_json(marked, ArrayType(_MARKED), _STRICT))).alias("_parsed"))
    page = (F.size("_parsed") == 2) & F.coalesce(F.get("_parsed", F.lit(1))["end_of_body"], F.lit(False))
    return (
        parsed.withColumn("ok", F.when(F.col("_parsed").isNotNull(), page).otherwise(_other_value(marked)))
        .withColumn("items", F.when(F.col("ok"), F.coalesce(F.get("_parsed", F.lit(0))["items"], _single_items(F.col("body")))))
        .withColumn("n_items", F.when(F.col("items").isNotNull(), F.size("items")).otherwise(F.lit(0)))
        .drop("_parsed")
    )


def _single_items(body: Column) -> Column:
    """Items read one by one, for the rare page that holds one which is no object at all."""
    texts = F.from_json(body, "items array<string>", _STRICT)["items"]
    return F.transform(texts, lambda text: F.from_json(text, PLAY_ITEM, _STRICT))


def _other_value(marked: Column) -> Column:
    """Whether a body that is no object is still one JSON value: an array or a scalar."""
    values = F.from_json(marked, ArrayType(StringType()), _STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == _MARK), F.lit(False))

"""Artist names that probably are one artist in two spellings.

Names are compared in a folded form, without regard to case, Unicode form and outer spaces. Two
forms are one edit apart if they agree after one character is taken out of either or both, so
each form is filed under every way to take one out; only forms that meet there are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.session import store_once

# the characters with the Unicode property White_Space
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, then lower case, then without outer white space."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower().strip(WHITE_SPACE), na_action="ignore")


def _without(form: Column, position: Column) -> Column:
    """A form without the character at a position, counted from 1."""
    return F.concat(F.substring(form, F.lit(1), position - 1), F.substring(form, position + 1, F.length(form)))


def one_edit_pairs(forms: DataFrame) -> DataFrame:
    """form_a, form_b for all different forms (column ``form``, distinct) one edit apart, once.

    Forms of one length meet where the same position is taken out, a longer one where what is
    left is the shorter. The hashes only bring forms together; the texts decide."""
    places = forms.where(F.length("form") > 0).select(
        "form", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("position")
    )
    filed = places.withColumn("_rest", F.xxhash64(_without(F.col("form"), F.col("position"))))
    a, b = filed.alias("a"), filed.alias("b")
    replaced = a.join(
        b,
        (F.col("a._rest") == F.col("b._rest")) & (F.col("a.position") == F.col("b.position"))
        & (F.col("a.form") < F.col("b.form"))
        & (_without(F.col("a.form"), F.col("a.position")) == _without(F.col("b.form"), F.col("b.position"))),
    ).select(F.col("a.form").alias("form_a"), F.col("b.form").alias("form_b"))
    short = forms.select(F.col("form").alias("form_a"), F.xxhash64("form").alias("_rest"))
    inserted = short.join(filed.withColumnRenamed("form", "form_b"), "_rest").where(
        F.col("form_a") == _without(F.col("form_b"), F.col("position"))
    ).select("form_a", "form_b")
    return replaced.unionByName(inserted).distinct()


def artist_aliases(history: DataFrame) -> DataFrame:
    """name_a, name_b, edits, plays_a, plays_b: each pair of names whose folded forms are equal
    (0 edits) or one edit apart (1), with the rows of history that hold each name.

    name_a is the first of the two by code point. NULL names and names of white space alone take
    no part."""
    names = history.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
    folded = store_once(names.withColumn("form", fold_name("artist_name")).where(F.col("form") != ""), "artist-names")
    forms = folded.select("form").distinct()
    same = forms.select(F.col("form").alias("form_a"), F.col("form").alias("form_b"), F.lit(0).alias("edits"))
    pairs = one_edit_pairs(forms).withColumn("edits", F.lit(1)).unionByName(same)
    spelling = F.struct(F.col("artist_name").alias("name"), "plays")
    first = folded.select(F.col("form").alias("form_a"), spelling.alias("one"))
    second = folded.select(F.col("form").alias("form_b"), spelling.alias("two"))
    met = pairs.join(first, "form_a").join(second, "form_b").where(
        (F.col("edits") == 1) | (F.col("one.name") < F.col("two.name"))
    )
    a, b = F.least("one", "two"), F.greatest("one", "two")
    return met.select(
        a["name"].alias("name_a"), b["name"].alias("name_b"), "edits", a["plays"].alias("plays_a"), b["plays"].alias("plays_b")
    )

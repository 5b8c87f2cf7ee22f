"""Constraint checks the storage layer cannot enforce, reported as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.render import LOOP_CLOSE, LOOP_OPEN

MAX_NAME_CHARS = 256
MAX_EMAIL_CHARS = 256


def orphan_ids(df: DataFrame, listeners: DataFrame) -> DataFrame:
    """Distinct non-NULL user_id values of ``df`` that are no listener id."""
    ids = df.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return ids.join(listeners.select(F.col("id").alias("user_id")), "user_id", "left_anti")


def split_user_fk(df: DataFrame, listeners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, orphans): rows whose user_id is a listener id or NULL, and the rest.

    A NULL foreign key passes, as in SQL. Validity is decided once per distinct
    id, so the rows themselves only meet the (usually tiny) set of orphan ids:
    a listener holding a large share of the rows is never funnelled through
    one join partition with the whole listener table, and the planner can
    broadcast the orphan ids at run time when they are few.
    """
    orphaned = orphan_ids(df, listeners)
    valid = df.join(orphaned, "user_id", "left_anti")
    orphans = df.join(orphaned, "user_id", "left_semi")
    return valid, orphans


def orphan_user_ids(df: DataFrame, listeners: DataFrame) -> DataFrame:
    """user_id, n_rows for every non-NULL user_id that is no listener id.

    Rows are counted per id first, so only one row per id reaches the join.
    """
    per_id = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return per_id.join(listeners.select(F.col("id").alias("user_id")), "user_id", "left_anti")


def check_users(listeners: DataFrame) -> DataFrame:
    """id, violation: null_id once, duplicate_id once per repeated id,
    email_too_long once per row with an address over 256 code points."""
    null_id = (
        listeners.where(F.col("id").isNull())
        .groupBy(F.lit(None).cast("bigint").alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("id", F.lit("null_id").alias("violation"))
    )
    duplicate = (
        listeners.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id", F.lit("duplicate_id").alias("violation"))
    )
    too_long = listeners.where(F.char_length("email") > MAX_EMAIL_CHARS).select(
        "id", F.lit("email_too_long").alias("violation")
    )
    return null_id.unionByName(duplicate).unionByName(too_long)


def _occurrences(text, needle: str):
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def template_problems(templates: DataFrame) -> DataFrame:
    """name, template, problem for every template row a renderer cannot use or
    that breaks the column limits: name_too_long, repeated_name, loop_shape,
    null_name. The table is small and fixed in size; the window runs per name."""
    same_name = Window.partitionBy("name")
    t = F.col("template")
    one_loop = (
        (F.coalesce(_occurrences(t, LOOP_OPEN), F.lit(0)) == 1)
        & (F.coalesce(_occurrences(t, LOOP_CLOSE), F.lit(0)) == 1)
        & (F.instr(t, LOOP_OPEN) < F.instr(t, LOOP_CLOSE))
    )
    flagged = templates.withColumn("n_same", F.count(F.lit(1)).over(same_name)).select(
        "name",
        "template",
        F.array(
            F.when(F.char_length("name") > MAX_NAME_CHARS, F.lit("name_too_long")),
            F.when(F.col("name").isNotNull() & (F.col("n_same") > 1), F.lit("repeated_name")),
            F.when(~F.coalesce(one_loop, F.lit(False)), F.lit("loop_shape")),
            F.when(F.col("name").isNull(), F.lit("null_name")),
        ).alias("problems"),
    )
    return flagged.select("name", "template", F.explode("problems").alias("problem")).where(
        F.col("problem").isNotNull()
    )

"""Turn ranked charts into stored recaps and ready-to-send messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.recap_json import recap_from_json, recap_to_json
from encore.functions.render import LOOP_CLOSE, LOOP_OPEN, render_recap


class TemplateLookupError(LookupError):
    """No template, or more than one, carries the requested name."""


class TemplateShapeError(ValueError):
    """The chosen template does not hold exactly one recap loop."""


def collect_recap(ranked: DataFrame) -> DataFrame:
    """user_id, recap: each listener's ranked (artist_name, count) rows folded into
    one list in rank order. Lists hold at most k entries, so the fold is bounded;
    it reuses the ranking's partitioning by user_id and adds no shuffle."""
    folded = ranked.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "artist_name", "count"))).alias("_ranked")
    )
    return folded.select(
        "user_id",
        F.transform(
            "_ranked", lambda e: F.struct(e["artist_name"].alias("artist_name"), e["count"].alias("count"))
        ).alias("recap"),
    )


def recap_json(recaps: DataFrame) -> DataFrame:
    """user_id, recap_json: each recap list serialised as JSON text."""
    return recaps.select("user_id", recap_to_json(F.col("recap")).alias("recap_json"))


def stamp_time_added(recaps: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Date each recap with its recap date; the wall-clock date only when none is given."""
    day = F.current_date() if as_of is None else F.lit(dt.date.fromisoformat(str(as_of)))
    return recaps.withColumn("time_added", day)


def recaps_for_listeners(recaps: DataFrame, listeners: DataFrame, as_of: dt.date | str) -> DataFrame:
    """user_id, recap (JSON text), time_added for every listener; a listener with
    no plays that week gets "[]". Listeners can be many, so no broadcast is forced."""
    ids = listeners.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    joined = ids.join(recap_json(recaps), "user_id", "left")
    return stamp_time_added(
        joined.select("user_id", F.coalesce("recap_json", F.lit("[]")).alias("recap")), as_of
    )


def select_template(templates: DataFrame, name: str) -> DataFrame:
    """The one template row named exactly ``name``; raises unless exactly one matches.

    Only two matching rows are ever fetched to decide.
    """
    chosen = templates.where(F.col("name") == F.lit(name)).select("name", "template")
    found = len(chosen.limit(2).collect())
    if found != 1:
        raise TemplateLookupError(
            f"template {name!r}: expected exactly one row, found {'none' if found == 0 else 'several'}"
        )
    return chosen


def join_user_email(recaps: DataFrame, listeners: DataFrame) -> DataFrame:
    """recaps plus ``to_email``, the listener's address with surrounding white
    space removed; NULL when the listener is unknown or has no usable address.
    A listener row stored twice yields one address.

    A left join on the listener id, left to the planner: the listener table
    grows with the data, so no broadcast is forced.
    """
    address = F.regexp_replace("email", r"^\s+|\s+$", "")
    emails = (
        listeners.where(F.col("id").isNotNull())
        .select(F.col("id").alias("user_id"), F.when(address != "", address).alias("to_email"))
        .distinct()
    )
    return recaps.join(emails, "user_id", "left")


def template_text(templates: DataFrame, name: str) -> str:
    """The text of the one template named ``name`` (see ``select_template``);
    raises unless it holds exactly one loop, which the renderer needs."""
    text = select_template(templates, name).first()["template"]
    opens, closes = (text or "").count(LOOP_OPEN), (text or "").count(LOOP_CLOSE)
    if opens != 1 or closes != 1 or text.index(LOOP_OPEN) > text.index(LOOP_CLOSE):
        raise TemplateShapeError(f"template {name!r} must hold exactly one {LOOP_OPEN} ... {LOOP_CLOSE} loop")
    return text


def build_outbox(
    recaps: DataFrame,
    listeners: DataFrame,
    template: str,
    sender: str,
    subject: str,
) -> DataFrame:
    """One ready-to-send message per stored recap whose listener has an address.

    recaps: user_id, recap (JSON text), time_added. ``template`` is the text of
    the single template row chosen by ``template_text``; it enters the plan as a
    literal, so rendering is a per-row expression with no join.
    """
    addressed = join_user_email(recaps, listeners).where(F.col("to_email").isNotNull())
    return addressed.select(
        "user_id",
        "time_added",
        F.lit(sender).alias("from_email"),
        "to_email",
        F.lit(subject).alias("subject"),
        render_recap(recap_from_json(F.col("recap")), F.lit(template)).alias("html"),
    )

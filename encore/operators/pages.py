"""Validate and flatten typed pages (see ``encore.sources.pages``) into plays.

A page is kept when its status is 200 and its body is valid JSON with a
non-empty items array; repeated landings of one response are separate pages.
The flattening steps are narrow (scan, parse, filter, explode, project) and
fuse into one stage; only de-duplication and the summaries shuffle, after a
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import join_artist_names
from encore.functions.time import bad_played_at, parse_played_at, utc_date
from encore.schemas import HISTORY_COLUMNS

# Reasons an item cannot be loaded, in the order they are tested.
REJECT_REASONS = ["no_track", "no_album", "no_artists", "null_artist_name", "bad_played_at"]
CORRUPT_BODY = "corrupt_body"


def _with_items(typed: DataFrame) -> Column:
    return F.col("ok") & (F.col("n_items") > 0)


def kept_pages(typed: DataFrame) -> DataFrame:
    """Pages with status 200 and at least one play item."""
    return typed.where((F.col("status") == 200) & _with_items(typed))


def filter_ok_pages(typed: DataFrame) -> DataFrame:
    """page_id, user_id, fetched_at, n_items of every kept page."""
    return kept_pages(typed).select("page_id", "user_id", "fetched_at", "n_items")


def page_items(typed: DataFrame) -> DataFrame:
    """One row per item of a kept page: page_id, user_id, pos (0-based), item."""
    return kept_pages(typed).select(
        "page_id", "user_id", F.posexplode("items").alias("pos", "item")
    )


def explode_items(typed: DataFrame) -> DataFrame:
    """Every item of every kept page, broken items included, fields as given."""
    return page_items(typed).select(
        "page_id",
        "pos",
        "user_id",
        F.col("item.played_at").alias("played_at_text"),
        F.col("item.track.name").alias("track_name"),
        F.col("item.track.album.name").alias("album_name"),
        F.col("item.track.artists.name").alias("artists"),
    )


def reject_reason(item: Column) -> Column:
    """The first reason that keeps an item from loading, or NULL for a good item."""
    track = item["track"]
    artists = track["artists"]
    return (
        F.when(track.isNull(), F.lit("no_track"))
        .when(track["album"].isNull(), F.lit("no_album"))
        .when(artists.isNull(), F.lit("no_artists"))
        .when(F.exists(artists, lambda a: a["name"].isNull()), F.lit("null_artist_name"))
        .when(bad_played_at(item["played_at"]), F.lit("bad_played_at"))
    )


def classified_items(typed: DataFrame) -> DataFrame:
    """Items of kept pages with their reject reason (NULL when loadable)."""
    return page_items(typed).withColumn("reason", reject_reason(F.col("item")))


def _play_columns(item: Column) -> list[Column]:
    return [
        item["track"]["name"].alias("name"),
        parse_played_at(item["played_at"]).alias("played_at"),
        item["track"]["album"]["name"].alias("album_name"),
        join_artist_names(item["track"]["artists"]["name"]).alias("artist_name"),
    ]


def attach_play_columns(items: DataFrame) -> DataFrame:
    """Add the four play columns of each item to classified items."""
    return items.select("*", *_play_columns(F.col("item")))


def attach_user_id(typed: DataFrame, user_id: int | None = None) -> DataFrame:
    """Every loadable item as a play, tagged with the page's listener, or with
    ``user_id`` for a feed whose pages all belong to one listener."""
    good = classified_items(typed).where(F.col("reason").isNull())
    owner = F.col("user_id") if user_id is None else F.lit(user_id).cast("bigint").alias("user_id")
    return good.select("page_id", "pos", owner, *_play_columns(F.col("item")))


def project_plays(typed: DataFrame) -> DataFrame:
    """Every loadable item projected onto the flat play columns, repeats kept."""
    return attach_user_id(typed).drop("user_id")


def landed_plays(typed: DataFrame) -> DataFrame:
    """The five history columns of every loadable item, repeats kept."""
    return attach_user_id(typed).select(*HISTORY_COLUMNS)


def reject_plays(typed: DataFrame) -> DataFrame:
    """page_id, pos, user_id, reason of every item that cannot be loaded."""
    return (
        classified_items(typed)
        .where(F.col("reason").isNotNull())
        .select("page_id", "pos", "user_id", "reason")
    )


def item_artist_names(typed: DataFrame) -> DataFrame:
    """page_id, pos, artist_name for items whose track and artist list are present."""
    artists = F.col("item.track.artists")
    return (
        page_items(typed)
        .where(F.col("item.track").isNotNull() & artists.isNotNull())
        .select("page_id", "pos", join_artist_names(artists["name"]).alias("artist_name"))
    )


def item_played_at(typed: DataFrame) -> DataFrame:
    """page_id, pos, the played_at text as given and the instant it names."""
    text = F.col("item.played_at")
    return page_items(typed).select(
        "page_id", "pos", text.alias("played_at_text"), parse_played_at(text).alias("played_at")
    )


def corrupt_pages(typed: DataFrame) -> DataFrame:
    """Status-200 responses whose body is missing or not valid JSON."""
    chars = F.col("body_chars") if "body_chars" in typed.columns else F.char_length("body")
    return typed.where((F.col("status") == 200) & ~F.col("ok")).select(
        "page_id", "user_id", "fetched_at", chars.cast("int").alias("body_chars")
    )


def transform_plays(typed: DataFrame) -> DataFrame:
    """The distinct plays one ingest run would load; rows equal in all five
    columns are one play, NULLs comparing equal."""
    return landed_plays(typed).dropDuplicates(HISTORY_COLUMNS)


def fetch_status_summary(typed: DataFrame) -> DataFrame:
    """Per UTC fetch day and status: pages, pages with items, distinct listeners."""
    return (
        typed.groupBy(utc_date("fetched_at").alias("fetch_date"), "status")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(_with_items(typed), F.lit(1))).alias("with_items"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def reject_summary(typed: DataFrame) -> DataFrame:
    """How many pages had a corrupt body and how many items each reason rejected."""
    corrupt = (F.col("status") == 200) & ~F.col("ok")
    kept = (F.col("status") == 200) & _with_items(typed)
    reasons = F.when(corrupt, F.array(F.lit(CORRUPT_BODY))).when(kept, F.transform("items", reject_reason))
    found = typed.select(F.explode(reasons).alias("reason")).where(F.col("reason").isNotNull())
    return found.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def batch_row_count(typed: DataFrame) -> DataFrame:
    """One row: kept pages, loadable items, rejected items, distinct plays.

    The bodies are parsed once: items are grouped by their play columns
    (rejected items share one group), which de-duplicates the plays with a
    partial aggregation, and a final global aggregation sums the groups.
    """
    items = classified_items(typed)
    good = F.col("reason").isNull()
    plays = attach_play_columns(items)
    grouped = plays.groupBy(good.alias("good"), *[F.when(good, F.col(c)).alias(c) for c in HISTORY_COLUMNS]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("first_items"),
    )
    return grouped.agg(
        F.coalesce(F.sum("first_items"), F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce(F.sum(F.when(~F.col("good"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_rejects"),
        F.count(F.when(F.col("good"), F.lit(1))).cast("bigint").alias("n_plays"),
    )

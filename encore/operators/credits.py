"""Plays per single artist, with collaborations split by what landed responses list.

History stores a track's artists as one joined string, which cannot be split by itself: "A B"
may be one artist or two. Landed items still hold the list, so they serve as the dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import join_artist_names
from encore.operators.pages import page_items


def credit_dictionary(typed: DataFrame) -> DataFrame:
    """artist_name, names: for each joined string that landed items explain in one way only, the
    distinct artists it stands for.

    The least and the greatest list of a string are compared, so no task gathers its lists."""
    artists = F.col("item.track.artists")
    complete = artists.isNotNull() & ~F.exists(artists, lambda artist: artist["name"].isNull())
    lists = page_items(typed).where(complete).select(artists["name"].alias("names"))
    joined = lists.groupBy(join_artist_names(F.col("names")).alias("artist_name")).agg(
        F.min("names").alias("names"), F.max("names").alias("_other")
    )
    return joined.where(F.col("names") == F.col("_other")).select(
        "artist_name", F.array_distinct("names").alias("names")
    )


def credited_artists(plays: DataFrame, dictionary: DataFrame) -> DataFrame:
    """artist_name, count, joint_count: the plays that credit each artist, and those among them
    that credit others too.

    A string that the dictionary lacks is credited whole. NULL and "" are never credited. Plays
    are counted by string before the join, so a very popular artist is a single row in it.
    """
    counts = plays.where(F.col("artist_name") != "").groupBy("artist_name").agg(F.count(F.lit(1)).alias("n"))
    names = F.coalesce("names", F.array("artist_name"))
    split = counts.join(dictionary, "artist_name", "left").select(
        "n", F.filter(names, lambda name: name != "").alias("names")
    )
    credits = split.select(F.explode("names").alias("artist_name"), "n", (F.size("names") > 1).alias("joint"))
    return credits.groupBy("artist_name").agg(
        F.sum("n").alias("count"), F.coalesce(F.sum(F.when(F.col("joint"), F.col("n"))), F.lit(0)).alias("joint_count")
    )

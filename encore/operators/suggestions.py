"""Artists that a listener has never played, close to their favourites of the week.

Two artists are as close as their audiences overlap: listeners of both, divided by listeners of
either. Common listeners are counted where the favourites are: each task has some of these and
reads, listener by listener, what their fans have heard, so no pair of artists is ever sent or
stored. For a listener who has heard ``h`` artists the ``h + k`` closest to each favourite are
enough: at most ``h`` of them drop out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import store_once

BLOCK = 512  # favourites whose common listeners one task counts, about
SPLIT = 5_000  # listeners whose artists it counts at a time
_PARTS = 64  # in which the table of all artists is sent to each task


def _number_artists(plays: DataFrame, favourites: DataFrame) -> DataFrame:
    """artist_name, artist: numbers without large gaps, in the order of the names. Those of
    favourites are odd, all others even."""
    ours = favourites.select("artist_name", F.lit(1).alias("_ours")).distinct()
    names = plays.select("artist_name").distinct().join(ours, "artist_name", "left").orderBy("artist_name")
    # ids count up from a new start in each partition; the sizes of those before close the gaps
    names = store_once(names.withColumn("_part", F.spark_partition_id()).withColumn(
        "_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ), "artist-names")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = names.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")
    )
    number = 2 * (F.col("_start") + F.col("_place")) + F.coalesce("_ours", F.lit(0))
    return store_once(names.join(F.broadcast(starts), "_part").select("artist_name", number.cast("int").alias("artist")), "artists")


def _count_common(common: dict, blocks: int, block: np.ndarray, sizes: np.ndarray, heard: np.ndarray) -> None:
    """Add listeners, given as the ``sizes`` of their stretches of ``heard``, to the counts of the
    favourites in their ``block``: for each, the artists that its fans have heard, and by how many."""
    lists = np.split(heard, np.cumsum(sizes)[:-1])
    ours = np.flatnonzero((heard % 2 == 1) & (heard // 2 % blocks == np.repeat(block, sizes)))
    ours = ours[np.argsort(heard[ours], kind="stable")]
    favourites, first = np.unique(heard[ours], return_index=True)
    fans = np.split(np.repeat(np.arange(sizes.size), sizes)[ours], first[1:])
    for favourite, listeners in zip(favourites.tolist(), fans):
        counts = np.bincount(np.concatenate([lists[i] for i in listeners]))
        if favourite in common:
            artists, known = common[favourite]
            counts = np.pad(counts, (0, max(0, int(artists[-1]) + 1 - counts.size)))
            counts[artists] += known
        artists = np.flatnonzero(counts)
        common[favourite] = artists.astype(np.int32), counts[artists].astype(np.int32)


def _rank_neighbours(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, table = {}, []
        for batch in batches:
            about_artists = batch["fans"].is_valid()
            if about_artists.true_count:
                rows = batch.filter(about_artists)
                table.append([rows[name].flatten().to_numpy() for name in ("heard", "fans", "depth")])
                batch = batch.filter(batch["fans"].is_null())
            for start in range(0, batch.num_rows, SPLIT):
                rows = batch.slice(start, SPLIT)
                sizes = rows["heard"].value_lengths().to_numpy()
                _count_common(common, blocks, rows["block"].to_numpy(), sizes, rows["heard"].flatten().to_numpy())
        if not common:
            return
        artists, of_artists, depths = (np.concatenate(column) for column in zip(*table))
        fans, depth = np.zeros((2, artists.max() + 1), np.int64)
        fans[artists], depth[artists] = of_artists, depths
        for favourite, (near, both) in common.items():
            near, both = near[near != favourite], both[near != favourite]
            score = both / (fans[near] + fans[favourite] - both)
            order = np.argsort(-score, kind="stable")[: depth[favourite]]  # equal ones stay in the order of names
            yield pa.RecordBatch.from_arrays(
                [pa.array([favourite], pa.int32()), pa.array([near[order]], pa.list_(pa.int32())),
                 pa.array([score[order]], pa.list_(pa.float64()))], ["favourite", "near", "scores"]
            )

    return run


def closest_artists(listeners: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """favourite, near, scores: the artists that share listeners with each favourite, from close to
    far, as far as any listener in ``wanted`` (favourite, breadth) needs them.

    ``listeners`` has the artists that each one has ``heard``, numbered by ``_number_artists``."""
    depth = wanted.groupBy(F.col("favourite").alias("artist")).agg((F.max("breadth") + k).cast("int").alias("depth"))
    blocks = 1 + depth.count() // BLOCK
    fans = listeners.select(F.explode("heard").alias("artist")).groupBy("artist").agg(F.count(F.lit(1)).cast("int").alias("fans"))
    artists = fans.join(depth, "artist", "left").fillna(0, "depth").groupBy(F.col("artist") % _PARTS).agg(
        F.collect_list(F.struct("artist", "fans", "depth")).alias("rows")
    )
    everywhere = artists.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.col("rows.artist").alias("heard"), F.col("rows.fans").alias("fans"), F.col("rows.depth").alias("depth"),
    )
    favourites = F.filter("heard", lambda artist: artist % 2 == 1)
    held = F.array_distinct(F.transform(favourites, lambda artist: F.floor(artist / 2).cast("int") % blocks))
    none = F.lit(None).cast("array<int>")
    sent = listeners.select(F.explode(held).alias("block"), "heard", none.alias("fans"), none.alias("depth"))
    return sent.unionAll(everywhere).repartitionById(blocks, "block").mapInArrow(
        _rank_neighbours(blocks), "favourite int, near array<int>, scores array<double>"
    )


def artist_suggestions(history: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """user_id, rank, artist_name, score: up to ``k`` artists per listener that they never
    played, by their closeness to the closest favourite, ties by name.

    ``top`` holds the favourites as user_id, artist_name rows; NULL and "" are no artists."""
    named = F.col("user_id").isNotNull() & (F.col("artist_name") != "")
    plays = history.where(named).select("user_id", "artist_name")
    top = store_once(top.where(named).select("user_id", "artist_name"), "favourites")
    artists = _number_artists(plays, top)
    heard = plays.join(artists, "artist_name").groupBy("user_id").agg(F.collect_set("artist").alias("heard"))
    listeners = store_once(heard, "heard")
    wanted = top.join(artists, "artist_name").join(listeners, "user_id").select(
        "user_id", F.col("artist").alias("favourite"), "heard", F.size("heard").alias("breadth")
    )
    closest = store_once(closest_artists(listeners, wanted, k), "closest-artists")
    fresh = F.slice(F.array_except(F.slice("near", F.lit(1), F.col("breadth") + k), "heard"), 1, k)
    scored = F.transform(fresh, lambda artist: F.struct(
        artist.alias("artist"), F.element_at("scores", F.array_position("near", artist).cast("int")).alias("score")
    ))
    near = wanted.join(closest, "favourite").select("user_id", F.inline(scored))
    best = near.groupBy("user_id", "artist").agg(F.max("score").alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "artist")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return ranked.join(artists, "artist").select("user_id", "rank", "artist_name", "score")

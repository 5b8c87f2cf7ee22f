"""Week per-listener artist counts from a stream of plays, each week emitted
once it has closed.

A week is (d - 7 days, d] for a Sunday d at UTC midnight. Spark's tumbling
windows are closed on the left, so the event time is the play time minus one
microsecond, and windows of 7 days start on Sundays (the epoch, a Thursday,
plus 3 days). With lateness L, a week is closed once the greatest play time
seen is at least d + L; its counts are then emitted in append mode and its
state dropped. Plays arriving after their week closed are dropped here and
counted by the batch backfill instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.time import utc_date
from encore.schemas import HISTORY


def week_counts(plays: DataFrame, lateness: str = "2 days") -> DataFrame:
    """user_id, week_end, artist_name, count for every closed week of a play stream.

    Event time is the play time less one microsecond and the watermark keeps
    millisecond precision, so the delay is shortened by one millisecond to
    close a week exactly when a play at d + lateness (or later) has been seen.
    """
    event = (F.col("played_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("event_at")
    delay = f"{lateness} -1 milliseconds"
    windowed = (
        plays.where(F.col("played_at").isNotNull())
        .select("user_id", "artist_name", event)
        .withWatermark("event_at", delay)
        .groupBy(F.window("event_at", "7 days", "7 days", "3 days"), "user_id", "artist_name")
        .agg(F.count(F.col("artist_name")).alias("count"))
    )
    return windowed.select("user_id", utc_date(F.col("window.end")).alias("week_end"), "artist_name", "count")


def start_week_counts(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Stream history files from ``source`` (a folder or pattern) into a Parquet table of closed-week counts.

    The file sink and the checkpoint together make every closed week appear in
    the sink exactly once, across stops and restarts.
    """
    counts = week_counts(spark.readStream.schema(HISTORY).parquet(source), lateness)
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_week_tops(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    k: int = 3,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Stream each closed week's per-listener top-k artists into ``sink_path``.

    Ranking is not allowed on a stream, so the closed weeks' counts are ranked
    inside ``foreachBatch``. A week closes in exactly one batch with all its
    counts, so each batch ranks whole weeks. Every batch writes its own folder
    (``batch_id=N``) in overwrite mode, so a replayed batch replaces itself.
    """
    from encore.operators.week_charts import ARTIST_KEYS, rank_within

    def rank_batch(batch, batch_id: int) -> None:
        ranked = rank_within(batch, ["user_id", "week_end"], ARTIST_KEYS, k).select(
            "user_id", "week_end", "rank", "artist_name", "count"
        )
        ranked.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    writer = (
        week_counts(spark.readStream.schema(HISTORY).parquet(source), lateness)
        .writeStream.outputMode("append")
        .foreachBatch(rank_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_week_tops(spark: SparkSession, sink_path: str) -> DataFrame:
    """The ranked weeks written by ``start_week_tops``."""
    schema = "user_id bigint, week_end date, rank bigint, artist_name string, count bigint"
    return spark.read.schema(schema).parquet(sink_path).select(
        "user_id", "week_end", "rank", "artist_name", "count"
    )

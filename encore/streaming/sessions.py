"""Listening sessions from a stream of plays, each given out once it is over.

A session is a run of one listener's plays in which each starts at most ``gap`` after the one
before. Its plays may come in any order and in any batch: plays wait in state until no play still
expected could extend their session, so the state holds the latest days, not the whole history.
Listeners share a state by the hash of their id, which keeps the work for each of them small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.schemas import HISTORY

GROUPS = 1024  # of listeners; a stream's checkpoint is bound to this number
_STATE = "user_id array<bigint>, at array<bigint>, song array<bigint>, over bigint"
_FIRST, _LAST = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (1700, 2262))  # that pandas can hold
_NEVER = np.iinfo(np.int64).min


def _microseconds(duration: str) -> int:
    return pd.Timedelta(duration).value // 1000


def _join_plays(gap: int, lateness: int) -> Callable[[tuple, Iterable[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Join the plays in state and the new ones into sessions, give out those over and keep the
    plays of the others. All times are in microseconds.

    A session is over once its last play and ``gap`` lie before the watermark, or ``lateness``
    before any play seen here. Plays from before that time come too late."""

    def run(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *held, over = state.get if state.exists else ([], [], [], _NEVER)
        columns = [[np.array(values, np.int64)] for values in held]
        for batch in [] if state.hasTimedOut else batches:
            fresh = batch["at"].to_numpy(np.int64) >= over
            for column, name in zip(columns, ("user_id", "at", "song")):
                column.append(batch[name].to_numpy(np.int64)[fresh])
        user, at, song = (np.concatenate(column) for column in columns)
        over = max(over, state.getCurrentWatermarkMs() * 1000, int(at.max()) - lateness + 1 if at.size else _NEVER)
        order = np.lexsort((song, at, user))
        user, at, song = user[order], at[order], song[order]
        again = (user[1:] == user[:-1]) & (at[1:] == at[:-1]) & (song[1:] == song[:-1])
        user, at, song = (column[np.append(True, ~again)[: column.size]] for column in (user, at, song))
        opens = np.append(True, (user[1:] != user[:-1]) | (at[1:] - at[:-1] > gap))[: at.size]
        first = np.flatnonzero(opens)
        last = np.append(first, at.size)[1:] - 1
        done = at[last] + gap < over
        yield pd.DataFrame({
            "user_id": user[first[done]], "session_start": at[first[done]], "session_end": at[last[done]],
            "plays": (last - first + 1)[done],
        })
        waits = ~np.repeat(done, last - first + 1)
        state.update((user[waits].tolist(), at[waits].tolist(), song[waits].tolist(), over))
        if waits.any():
            state.setTimeoutTimestamp(max(int((at[last[~done]].min() + gap) // 1000), 1))

    return run


def listening_sessions(plays: DataFrame, gap: str = "30 minutes", lateness: str = "2 days") -> DataFrame:
    """user_id, session_start, session_end (first and last play) and plays of every session over.

    Rows equal in all columns are one play: a song is known by a hash of its texts, which counts
    only among one listener's plays of the same microsecond. Plays without listener or time are
    left out. The watermark keeps milliseconds, hence the one it is ahead, and ends in 2262."""
    texts = [column for name in ("name", "album_name", "artist_name") for column in (F.col(name).isNull(), F.col(name))]
    timed = plays.where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull()).select(
        F.pmod(F.hash("user_id"), F.lit(GROUPS)).alias("listeners"), "user_id",
        F.greatest(F.least("played_at", F.lit(_LAST)), F.lit(_FIRST)).alias("played_at"),
        F.unix_micros("played_at").alias("at"), F.xxhash64(*texts).alias("song"),
    )
    sessions = timed.withWatermark("played_at", f"{lateness} -1 milliseconds").groupBy("listeners").applyInPandasWithState(
        _join_plays(_microseconds(gap), _microseconds(lateness)),
        "user_id bigint, session_start bigint, session_end bigint, plays bigint",
        _STATE, "append", GroupStateTimeout.EventTimeTimeout,
    )
    times = {name: F.timestamp_micros(name) for name in ("session_start", "session_end")}
    return sessions.withColumns(times)


def start_listening_sessions(
    spark: SparkSession,
    source: str,
    sink_path: str,
    checkpoint_path: str,
    gap: str = "30 minutes",
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Stream history files from ``source`` (a folder or pattern) into a Parquet table of sessions.

    The file sink and the checkpoint together store every session once, across stops and restarts."""
    sessions = listening_sessions(spark.readStream.schema(HISTORY).parquet(source), gap, lateness)
    writer = sessions.writeStream.outputMode("append").format("parquet")
    writer = writer.option("checkpointLocation", checkpoint_path).option("path", sink_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

"""Removing repeated byte passages, found as maximal repeats in suffix arrays.

A passage's landmark is the least hash among its short substrings. Spark finds the landmarks
that occur again, and brings together the stretches of text around each. Every passage with
that landmark lies whole in such a stretch, so a suffix array over the stretches of a few
landmarks at a time finds all its occurrences. Equal stretches are merged where they arise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import LANDMARKS, landmark_rows, listed, mark_shared
from encore.llm.suffixes import maximal_repeats
from encore.llm.texts import SpanHasher, blocks, covered, text_bytes
from encore.session import table_path

WINDOW, SHORT = 100, 24
LONGEST = 200  # windows in a stretch; text that repeats itself at once makes several
ARRAY_BYTES = 1 << 20  # text in one suffix array, or one landmark's stretches


class Windows(NamedTuple):
    data: np.ndarray  # all texts' bytes
    offsets: np.ndarray  # between the texts
    spans: SpanHasher
    short: np.ndarray  # hash of the short substring at each byte
    start: np.ndarray  # by window, as the next two
    document: np.ndarray
    landmark: np.ndarray


def _windows(block: pa.RecordBatch) -> Windows:
    data, offsets = text_bytes(block["text"])
    spans = SpanHasher(data)
    short = spans.every(SHORT)
    if len(data) < WINDOW:
        none = np.empty(0, np.int64)
        return Windows(data, offsets, spans, short, none, none, none.astype(np.uint64))
    least, done, width = short, 1, WINDOW - SHORT + 1
    while done < width:  # minima of twice as many neighbours each time
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    count = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    document = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(document)) + np.repeat(offsets[:-1] - (np.cumsum(count) - count), count)
    return Windows(data, offsets, spans, short, start, document, least[start])


def _stretches(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each stretch: successive windows with one landmark, ``LONGEST``
    at most."""
    start, document, landmark = windows[-3:]
    new = (landmark[1:] != landmark[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(np.append(True, new)[: len(start)])
    pieces = -(-np.diff(first, append=len(start)) // LONGEST)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + piece * LONGEST
    return first, np.append(first[1:], len(start))[: len(first)] - 1


def _recurs(windows: Windows, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a stretch has its landmark at several places, so that it may repeat within itself."""
    if not len(first):
        return np.empty(0, bool)
    inside = np.lib.stride_tricks.sliding_window_view(windows.short, WINDOW - SHORT + 1)
    landmark = windows.landmark[first][:, None]
    begin, end = windows.start[first], windows.start[last]
    earliest = begin + (inside[begin] == landmark).argmax(1)
    latest = end + WINDOW - SHORT - (inside[end] == landmark)[:, ::-1].argmax(1)
    return earliest != latest


def _landmarks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        windows = _windows(block)
        first, last = _stretches(windows)
        document, landmark = windows.document[first], windows.landmark[first]
        rows = landmark_rows(block["doc_id"], document, landmark)
        twice = landmark[_recurs(windows, first, last)]
        again = rows["again"].to_numpy(zero_copy_only=False) | np.isin(rows["landmark"].to_numpy().view(np.uint64), twice)
        yield rows.set_column(2, "again", pa.array(again))


STRETCH = "landmark long, doc_id long, start long, recurs boolean, bytes binary"


def _shared_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        block = block.filter(block["shared"].is_valid())
        if not block.num_rows:
            continue
        windows = _windows(block)
        first, last = _stretches(windows)
        wanted = listed(block["shared"], windows.document[first], windows.landmark[first])
        first, last = first[wanted], last[wanted]
        begin, end = windows.start[first], windows.start[last] + WINDOW
        document, landmark = windows.document[first], windows.landmark[first]
        recurs = _recurs(windows, first, last)
        ids, within = block["doc_id"].to_numpy()[document], begin - windows.offsets[document]
        order = np.lexsort((within, ids))  # of equal stretches the earliest stays
        order = order[np.sort(np.unique(windows.spans(begin, end)[order] ^ landmark[order], return_index=True)[1])]
        raw = windows.data.tobytes()
        texts = [raw[a:b] for a, b in zip(begin[order].tolist(), end[order].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(landmark[order].view(np.int64)), pa.array(ids[order]), pa.array(within[order]), pa.array(recurs[order]), pa.array(texts, pa.binary())], ["landmark", "doc_id", "start", "recurs", "bytes"])


def _earliest(rows: pa.Table) -> pa.RecordBatch:
    """Of all passages in the stretches of some landmarks: those that no earlier one equals, as
    runs of successive starts (``start`` to before ``stop``)."""
    ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    rows = rows.take(pa.array(np.lexsort((starts, ids))))
    texts = rows["bytes"].combine_chunks()
    data, offsets = text_bytes(texts)
    _, first = np.unique(SpanHasher(data)(offsets[:-1], offsets[1:]), return_index=True)
    rows = rows.take(pa.array(np.sort(first)))
    # a stretch that is alone with its landmark, at one place, has nothing left to equal
    _, number, count = np.unique(rows["landmark"].to_numpy(), return_inverse=True, return_counts=True)
    alone = (count[number] == 1) & ~rows["recurs"].to_numpy()
    single, rows = rows.filter(pa.array(alone)), rows.filter(pa.array(~alone))
    begin = single["start"].to_numpy()
    end = begin + pc.binary_length(single["bytes"]).to_numpy() - WINDOW + 1
    done = [single["doc_id"].to_numpy(), begin, end]
    if len(rows):
        done = [np.concatenate(x) for x in zip(done, _compare(rows), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in done], ["doc_id", "start", "stop"])


def _compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for stretches in the order of document and start, by their suffix array."""
    data, offsets = text_bytes(rows["bytes"].combine_chunks())
    sizes = np.diff(offsets)
    # a sign of its own after every stretch keeps repeats inside stretches
    places = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
    values = np.empty(len(data) + len(sizes), np.int64)
    values[places] = data
    bounds = offsets + np.arange(len(offsets))
    values[bounds[1:] - 1] = 256 + np.arange(len(sizes))
    later = np.zeros(len(values) + 1, np.int64)
    repeats = maximal_repeats(values, WINDOW, int(sizes.max()))
    while some := list(islice(repeats, 10_000)):
        count = np.array([len(found) for _, found in some])
        windows = np.array([length for length, _ in some]) - WINDOW + 1
        found = np.concatenate([found for _, found in some])
        earliest = np.minimum.reduceat(found, np.cumsum(count) - count)
        for at, stop, step in ((found, found + np.repeat(windows, count), 1), (earliest, earliest + windows, -1)):
            later += step * (np.bincount(at, minlength=len(later)) - np.bincount(stop, minlength=len(later)))
    fresh = np.cumsum(later[:-1]) == 0
    number = np.repeat(np.arange(len(sizes)), sizes + 1)
    fresh &= np.arange(len(values)) <= bounds[number + 1] - 1 - WINDOW
    edges = np.diff(np.append(np.append(False, fresh), False).astype(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    row = number[begin]
    shift = rows["start"].to_numpy()[row] - bounds[row]
    return rows["doc_id"].to_numpy()[row], begin + shift, end + shift


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in the order of their landmark; whole landmarks are solved together."""
    waiting: list[pa.RecordBatch] = []
    for block in blocks(batches, "bytes", ARRAY_BYTES):
        key = block["landmark"].to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if waiting and (cut or key[0] != waiting[-1]["landmark"][-1].as_py()):
            yield _earliest(pa.Table.from_batches([*waiting, block.slice(0, cut)]))
            waiting = []
        elif cut:
            yield _earliest(pa.Table.from_batches([block.slice(0, cut)]))
        waiting.append(block.slice(cut))
    if waiting:
        yield _earliest(pa.Table.from_batches(waiting))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without those in a
    string of ``WINDOW`` bytes that also starts earlier, in a document with a smaller id or
    further ahead in the same one.

    Strings never cross documents and are judged on the texts as they come in. ``n_spans``
    counts the stretches removed; what is left (``kept``, binary) may end inside a character.
    A null text is empty; a row without id is compared with none and keeps its bytes. Of rows
    with the same id and text all or none lose a string that only they hold."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = mark_shared(texts, texts.where("doc_id is not null").mapInArrow(_landmarks, LANDMARKS))
    stretches = marked.mapInArrow(_shared_stretches, STRETCH).repartition("landmark").sortWithinPartitions("landmark")
    first = stretches.mapInArrow(_solve, "doc_id long, start long, stop long")
    own = first.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            windows = _windows(block)
            data, offsets, start = windows.data, windows.offsets, windows.start
            first, last = _stretches(windows)
            shared = listed(block["shared"], windows.document[first], windows.landmark[first])
            fresh = np.zeros(len(data) + 1, np.int64)
            for column, step in (("starts", 1), ("stops", -1)):
                owner = np.repeat(np.arange(len(block)), pc.fill_null(pc.list_value_length(block[column]), 0).to_numpy(zero_copy_only=False))
                np.add.at(fresh, block[column].flatten().to_numpy() + offsets[owner], step)
            repeated = np.repeat(shared, last - first + 1) & (np.cumsum(fresh)[start] == 0)
            gone = covered(start[repeated], WINDOW, len(data))
            opens = gone & np.append(True, ~gone[:-1])[: len(gone)]
            opens[offsets[(offsets < len(data))]] |= gone[offsets[(offsets < len(data))]]
            counts = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, opens)]
            left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
            kept = pa.BinaryArray.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(np.diff(offsets)), *map(pa.array, counts), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.join(own, "doc_id", "left").mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

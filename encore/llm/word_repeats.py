"""Removing repeated word passages, found by recompression.

Rounds give successive words common names: first runs of one word, then pairs of neighbours,
where each name's own hash says whether it may stand left or right in a pair. A name is a
hash of what it stands for, so all tasks agree on it without a shared dictionary, and a
name whose making looked at no word outside a passage appears in every copy of the passage.
The highest such name, with the words its making looked at, is a passage's landmark.
Spark finds the landmarks that several documents share; only there are the passages
themselves compared, by hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import LANDMARKS, landmark_rows, listed, mark_shared
from encore.llm.texts import SpanHasher, blocks, covered, find_words, mix, text_bytes
from encore.session import table_path

WINDOW = 13
ROUNDS = 4


class _Names(NamedTuple):
    name: np.ndarray
    start: np.ndarray  # the words that the name's making looked at: from here
    end: np.ndarray  # to before here
    document: np.ndarray


def _runs(x: _Names) -> _Names:
    """Names each maximal run of one name; it looked at a word on either side."""
    first = np.flatnonzero(np.append(True, (x.name[1:] != x.name[:-1]) | (x.document[1:] != x.document[:-1])))
    size = np.diff(first, append=len(x.name))
    name = np.where(size > 1, mix(x.name[first] ^ mix(size.astype(np.uint64))), x.name[first])
    return _Names(name, x.start[first] - 1, x.end[first + size - 1] + 1, x.document[first])


def _pairs(x: _Names, edges: np.ndarray) -> _Names:
    """Names each pair of a left and a right name. A name left alone looked at the neighbour
    with which it might have paired, or past the document's edge."""
    left = (x.name >> np.uint64(63)).astype(bool)
    joined = left[:-1] & ~left[1:] & (x.document[1:] == x.document[:-1])
    start, end = x.start.copy(), x.end.copy()
    inner = x.document[1:] == x.document[:-1]
    after = np.append(np.where(inner, x.end[1:], edges[x.document[:-1] + 1] + 1), edges[x.document[-1] + 1] + 1)
    before = np.append(edges[x.document[0]] - 1, np.where(inner, x.start[:-1], edges[x.document[1:]] - 1))
    opens, closes = np.append(joined, False), np.append(False, joined)
    end = np.where(left & ~opens, after, end)
    start = np.where(~left & ~closes, before, start)
    end[opens] = x.end[closes]
    name = x.name.copy()
    name[opens] = x.name[opens] * np.uint64(3) + x.name[closes]
    return _Names(mix(name[~closes]), start[~closes], end[~closes], x.document[~closes])


def window_landmarks(words: np.ndarray, first: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, document, landmark`` of every window of successive words in one document.

    ``words`` are word hashes and ``first`` the documents' offsets in them."""
    sizes = np.diff(first)
    count = np.maximum(sizes - window + 1, 0)
    document = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(document)) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    landmark = np.zeros(len(start), np.uint64)
    if not len(start):
        return start, document, landmark
    place = np.arange(len(words))
    names = _Names(words, place, place + 1, np.repeat(np.arange(len(sizes)), sizes))
    levels = [names, names := _runs(names)]
    for _ in range(ROUNDS):
        levels.append(names := _pairs(names, first))
    spans = SpanHasher(words)
    open_ = np.arange(len(start))
    for number, level in reversed(list(enumerate(levels))):
        fits = (level.end - level.start <= window) & (level.start >= first[level.document]) & (level.end <= first[level.document + 1])
        begin, end = level.start[fits], level.end[fits]
        if len(begin):
            key = spans(begin, end) + np.uint64(number)
            at = np.minimum(np.searchsorted(begin, start[open_]), len(begin) - 1)
            found = (begin[at] >= start[open_]) & (end[at] <= start[open_] + window)
            landmark[open_[found]] = key[at[found]]
            open_ = open_[~found]
    return start, document, landmark


def _windows(block: pa.RecordBatch):
    data, offsets = text_bytes(block["text"])
    found = find_words(data, offsets)
    words = SpanHasher(data)(found.start, found.end)
    return data, found, words, *window_landmarks(words, found.first)


def _landmarks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        *_, document, landmark = _windows(block)
        changed = np.append(True, (landmark[1:] != landmark[:-1]) | (document[1:] != document[:-1]))[: len(landmark)]
        yield landmark_rows(block["doc_id"], document[changed], landmark[changed])


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows whose landmark is shared, with the least document of the block."""
    for block in blocks(batches):
        block = block.filter(block["shared"].is_valid())
        if block.num_rows:
            _, _, words, start, document, landmark = _windows(block)
            shared = listed(block["shared"], document, landmark)
            passage = SpanHasher(words)(start[shared], start[shared] + WINDOW)
            ids = block["doc_id"].to_numpy()[document[shared]]
            order = np.lexsort((ids, passage))
            passage, ids = passage[order], ids[order]
            least = np.append(True, passage[1:] != passage[:-1])[: len(passage)]
            yield pa.RecordBatch.from_arrays([pa.array(passage[least].view(np.int64)), pa.array(ids[least])], ["passage", "doc_id"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text's words without those in a window of
    ``WINDOW`` words that also stands in a document with a smaller id.

    Kept words are joined by one space. Windows are judged on the texts as they come in. A null
    text has no words; a row without id is compared with none and keeps its words, as do rows
    with the same id among each other."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = mark_shared(texts, texts.where("doc_id is not null").mapInArrow(_landmarks, LANDMARKS))
    firsts = marked.mapInArrow(_passages, "passage long, doc_id long").groupBy("passage").agg(F.min("doc_id").alias("doc_id"))
    own = firsts.groupBy("doc_id").agg(F.collect_list("passage").alias("own"))

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, found, words, start, document, landmark = _windows(block)
            shared = listed(block["shared"], document, landmark)
            start, document = start[shared], document[shared]
            gone = covered(start[~listed(block["own"], document, SpanHasher(words)(start, start + WINDOW))], WINDOW, len(words))
            upto = np.append(0, np.cumsum(gone))[found.first]
            raw = data.tobytes()
            kept = []
            for a, b in zip(found.first[:-1], found.first[1:], strict=True):
                stay = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[i:j] for i, j in zip(found.start[stay].tolist(), found.end[stay].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(np.diff(found.first)), pa.array(np.diff(upto)), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return marked.join(own, "doc_id", "left").mapInArrow(removed, "doc_id long, n_words long, n_removed long, text string")


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    cleaned = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))



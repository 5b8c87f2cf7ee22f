"""Token ids of a corpus in files that give out single documents.

A file holds one zstandard frame for each document and, at its end, a table with each frame's
document, size, number of ids and checksum. A reader takes the table first and decompresses only
the frames it wants. The table and the marks between frames are skippable frames, so a whole
file is a valid zstandard stream of all its ids, 32-bit little-endian, too.

Spark's text writer writes the files: it puts each row's bytes down unchanged and ends it with
``MARK``. So they reach any store that Spark can write to, and a task that is run again leaves
one copy. Its last mark closes the table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.bpe import Codec, Tokenizer
from encore.llm.texts import blocks
from encore.session import store_once, table_path, work_path

END_ID = 2
FILE_BYTES = 16 << 20  # a task that reads files through Spark holds some of them whole
ENCODED_TOGETHER = 2 << 20  # bytes of text
REMEMBERED = 1 << 18
MARK = b"\x50\x2a\x4d\x18\0\0\0\0"  # a skippable frame without content
TABLE_MAGIC = b"\x5e\x2a\x4d\x18"
NO_ID = -(1 << 63)  # in the table: a document without id
ENTRY = np.dtype([("doc_id", "<i8"), ("size", "<u8"), ("n_tokens", "<u8"), ("crc32", "<u4")])


class RememberingCodec(Codec):
    """Merges each word once and keeps its ids for later texts, up to ``REMEMBERED`` words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.words, self.sizes, self.ids = pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.int64)

    def _word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.words) > REMEMBERED:
            self._forget()
        fresh = words.filter(pc.invert(pc.is_in(words, self.words)))
        sizes, ids = self.tokenizer.merge_words(fresh)
        self.words = pa.concat_arrays([self.words, fresh])
        self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        place = pc.index_in(words, self.words).to_numpy()
        return (np.cumsum(self.sizes) - self.sizes)[place], self.sizes[place], self.ids


@lru_cache(1)
def _codec(definition: str) -> RememberingCodec:
    return RememberingCodec(Tokenizer(definition))


class IdFile:
    """Reads documents from one open file, whatever it is stored in."""

    def __init__(self, file: BinaryIO):
        self.file = file
        end = file.seek(-len(MARK) - 8, os.SEEK_END)
        count = int.from_bytes(file.read(8), "little")
        if file.read() != MARK:
            raise ValueError("the file does not end in a table")
        file.seek(end - count * ENTRY.itemsize)
        self.table = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)
        sizes = self.table["size"].astype(np.int64) + len(MARK)
        self.places = np.cumsum(sizes) - sizes
        self._frames = zstandard.ZstdDecompressor()

    def ids(self, number: int) -> np.ndarray:
        """The ids of the document at this place in the table, checked against its checksum."""
        entry = self.table[number]
        self.file.seek(self.places[number])
        data = self._frames.decompress(self.file.read(int(entry["size"])))
        if len(data) != 4 * entry["n_tokens"] or zlib.crc32(data) != entry["crc32"]:
            raise ValueError(f"document {entry['doc_id']} is damaged")
        return np.frombuffer(data, "<u4")


def encode_frames(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, n_tokens, crc32, frame``: the ids of every whole text and ``end_id``, compressed."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdCompressor(write_checksum=True)
        codec = _codec(definition.value)
        for block in blocks(batches, limit=ENCODED_TOGETHER):
            ids = codec.encode(block["text"])
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            texts = [np.append(values[a:b], np.uint32(end_id)).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [pa.array(np.diff(ends) + 1, pa.int64()), pa.array(map(zlib.crc32, texts), pa.int64()), pa.array(map(frames.compress, texts), pa.binary())]
            yield pa.RecordBatch.from_arrays([block["doc_id"], *columns], ["doc_id", "n_tokens", "crc32", "frame"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_tokens long, crc32 long, frame binary")


def _with_table(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A file's rows: its frames as they come, then the table."""
    tables = []
    for batch in batches:
        table = np.zeros(len(batch), ENTRY)
        table["doc_id"] = pc.fill_null(batch["doc_id"], NO_ID)
        table["size"] = pc.binary_length(batch["frame"])
        table["n_tokens"], table["crc32"] = batch["n_tokens"], batch["crc32"]
        tables.append(table)
        yield pa.RecordBatch.from_arrays([batch["frame"]], ["value"])
    if count := sum(map(len, tables)):
        content = b"".join([*(t.tobytes() for t in tables), count.to_bytes(8, "little")])
        size = len(content) + len(MARK)
        yield pa.RecordBatch.from_arrays([pa.array([TABLE_MAGIC + size.to_bytes(4, "little") + content], pa.binary())], ["value"])


def write_id_files(frames: DataFrame, path: str) -> None:
    """Write frames (see ``encode_frames``) in ascending order of doc_id, those without id first,
    into files of about ``FILE_BYTES``. Rows that share an id stand together."""
    frames = store_once(frames, "id-frames")
    size = frames.agg(F.coalesce(F.sum(F.length("frame")), F.lit(0))).first()[0]
    order = ["doc_id", "crc32", "n_tokens"]
    ranged = frames.repartitionByRange(1 + size // FILE_BYTES, *order).sortWithinPartitions(*order)
    rows = ranged.mapInArrow(_with_table, "value binary").select(F.col("value").cast("string"))
    rows.write.option("lineSep", MARK.decode()).text(path)


def _read(spark: SparkSession, path: str, schema: str, content) -> DataFrame:
    """What ``content`` makes of each file, a dict of columns, with ``part``, the file's number in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch["part"], batch["content"], strict=True):
                columns = content(IdFile(pa.BufferReader(data.as_buffer())))
                length = len(next(iter(columns.values())))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part.as_py()] * length, pa.int64()), **columns})

    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("part")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(number, "content")
    return files.mapInArrow(run, f"part long, {schema}")


def _doc_ids(table: np.ndarray) -> pa.Array:
    return pa.array(table["doc_id"], mask=table["doc_id"] == NO_ID)


def read_ids(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """``doc_id, ids`` of all documents, or of those asked for; no other frame is decompressed."""

    def content(file: IdFile) -> dict[str, pa.Array]:
        wanted = np.arange(len(file.table)) if doc_ids is None else np.flatnonzero(np.isin(file.table["doc_id"], list(doc_ids)))
        return {"doc_id": _doc_ids(file.table[wanted]), "ids": pa.array([file.ids(i).astype(np.int32) for i in wanted], pa.list_(pa.int32()))}

    return _read(spark, path, "doc_id long, ids array<int>", content).drop("part")


def id_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, as its ids are read back: where it
    begins among all ids of the corpus in file order, how many it has, and their checksum.

    The files' totals, one small row each, come from their tables alone."""

    def total(file: IdFile) -> dict[str, pa.Array]:
        return {"tokens": pa.array([int(file.table["n_tokens"].sum())], pa.int64())}

    def content(file: IdFile) -> dict[str, pa.Array]:
        read = np.array([(len(ids), zlib.crc32(ids)) for ids in map(file.ids, range(len(file.table)))], np.int64)
        sizes, checks = read[:, 0], pa.array(read[:, 1])
        return {"doc_id": _doc_ids(file.table), "start": pa.array(np.cumsum(sizes) - sizes), "n_tokens": pa.array(sizes), "ids_crc32": checks}

    totals = _read(spark, path, "tokens long", total)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_begin"))
    found = _read(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", content).join(begins, "part")
    return found.select("doc_id", (F.col("_begin") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def documents_in_id_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents encoded, written to files and read back from them. ``tokenizer_path`` defaults
    to the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    tokenizer = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(spark, "token-ids")
    write_id_files(encode_frames(documents, tokenizer), path)
    return id_positions(spark, path)

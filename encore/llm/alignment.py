"""How the tokens of two vocabularies line up in the same texts.

Both tokenizers cut a text's bytes into tokens. Where both cut, groups of tokens end; tokens of
either side in one group are linked. Token-byte incidence matrices give the overlaps, A · Bᵀ, from
which the groups follow; the product of the token-group incidence matrices gives the links.

Neither tokenizer has a token that runs on from a character into a following space. So texts are
aligned in chunks that start at such a space, and each different chunk of a block only once. How
many documents link a pair of ids is counted over the corpus. The most frequent pairs, a bounded
number, are looked up inside tasks, and the others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm.bpe import byte_letters
from encore.llm.csr import Csr, product, summed
from encore.llm.frequent import most_frequent
from encore.llm.texts import blocks, text_bytes
from encore.session import store_once, table_path

BLOCK = 4 << 20
LOOKED_UP = 1 << 19  # pairs of ids that every task holds
COUNTED = 1 << 22  # pairs that a task counts before it hands on their numbers

# how byte-level vocabularies split texts: contractions, words, numbers, other signs, white space
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# bytes that may end a white-space character; a chunk starts only at a space after any other byte
_OPEN = np.ones(256, bool)
_OPEN[[*range(0x00, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


class Aligned(NamedTuple):
    """Chunks with their tokens: ``found`` says whether both sides gave the chunk's own bytes."""

    found: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array  # as text
    links: Csr  # row: chunk, column: number of the pair of ids


class Aligner:
    """A byte-level vocabulary (``tokenizers`` JSON) and a ``sentencepiece`` model."""

    def __init__(self, byte_level: str, pieces: bytes):
        values = {letter: value for value, letter in enumerate(byte_letters())}
        definition = json.loads(byte_level)
        special = {token["content"] for token in definition["added_tokens"]}
        ranks = {bytes(values[c] for c in name): i for name, i in definition["model"]["vocab"].items() if name not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = dict(zip(ranks.values(), ranks, strict=True))
        self.bytes_a = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())
        self.bytes_b = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.binary())
        self.digits = pa.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))])

    def _piece(self, number: int) -> bytes:
        name = self.b.id_to_piece(number)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(number) else name.replace("▁", " ").encode()

    def tokens(self, chunks: pa.StringArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Both sides' ids of each chunk; the second tokenizer adds the space that a chunk starts with."""
        texts = chunks.to_pylist()
        sides = ([self.a.encode_ordinary(text) for text in texts], self.b.encode([text[1:] for text in texts], num_threads=1))
        return tuple(_lists(np.cumsum([0, *map(len, ids)]), np.fromiter(chain.from_iterable(ids), np.int64)) for ids in sides)

    def align(self, chunks: pa.StringArray) -> Aligned:
        sides = self.tokens(chunks)
        joined = [pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), b"") for ids, names in zip(sides, (self.bytes_a, self.bytes_b), strict=True)]
        found = np.logical_and(*(pc.equal(j, chunks.cast(pa.binary())).to_numpy(zero_copy_only=False) for j in joined))
        counts = [np.where(found, pc.list_value_length(ids).to_numpy(), 0) for ids in sides]
        a, b = (ids.filter(pa.array(found)).flatten().to_numpy() for ids in sides)
        # token-byte incidence: a token's row of A is its run of bytes, a byte's row of Bᵀ its token
        (starts_a, starts_b) = (np.append(0, np.cumsum(pc.binary_length(names.take(pa.array(ids))).to_numpy(), dtype=np.int64)) for names, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        n_bytes = starts_a[-1]
        ones = np.ones(n_bytes, np.int64)
        by_token = Csr(starts_a, np.arange(n_bytes), ones)
        by_byte = Csr(np.arange(n_bytes + 1), np.repeat(np.arange(len(b)), np.diff(starts_b)), ones)
        overlaps = product(by_token, by_byte, max(len(b), 1))
        # a group starts with a token of A that overlaps none of the tokens that the one before does
        first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
        group_a = np.cumsum(np.append(True, first[1:] != last[:-1])[: len(a)]) - 1
        group_b = np.zeros(len(b), np.int64)
        group_b[overlaps.columns] = group_a[overlaps.rows()]
        n_groups = group_a[-1] + 1 if len(a) else 0
        chunk_a = np.repeat(np.arange(len(chunks)), counts[0])
        # links: rows are a chunk's different ids of A, columns ids of B, by the groups both are in
        keys, row = np.unique(chunk_a * len(self.bytes_a) + a, return_inverse=True)
        in_groups = summed(row, group_a, np.ones(len(a), np.int64), (len(keys), max(n_groups, 1)))
        of_groups = summed(group_b, b, np.ones(len(b), np.int64), (max(n_groups, 1), len(self.bytes_b)))
        links = product(in_groups, of_groups, len(self.bytes_b))
        chunk, id_a = np.divmod(keys, len(self.bytes_a))
        pairs = id_a[links.rows()] * len(self.bytes_b) + links.columns
        by_chunk = Csr(links.starts[np.searchsorted(chunk, np.arange(len(chunks) + 1))], pairs, links.values)
        group_chunk = chunk_a[np.flatnonzero(np.diff(group_a, prepend=-1))]
        written = pc.binary_join_element_wise(*(self._written(ids, group, n_groups) for ids, group in ((a, group_a), (b, group_b))), "|")
        ends = np.searchsorted(group_chunk, np.arange(len(chunks) + 1))
        return Aligned(found, *counts, np.diff(ends), pc.binary_join(_lists(ends, written), ";"), by_chunk)

    def _written(self, ids: np.ndarray, group: np.ndarray, n_groups: int) -> pa.Array:
        """Each group's ids in decimal."""
        return pc.binary_join(_lists(np.searchsorted(group, np.arange(n_groups + 1)), self.digits.take(pa.array(ids))), ",")


def _lists(ends: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def chunks_of(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Each text after a space, cut into chunks, and the n + 1 offsets between texts. None ends in a
    chunk that is a space alone."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, offsets[:-1], 0x20)
    offsets = offsets + np.arange(len(offsets))
    opens = data == 0x20
    opens[1:] &= _OPEN[data[:-1]]
    opens[offsets[1:] - 1] = False
    opens[offsets[:-1]] = True
    starts = np.flatnonzero(opens)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data))
    return chunks, np.searchsorted(starts, offsets)


_aligners: dict[int, Aligner] = {}


class SharedAligner:
    """An aligner that each Python worker opens once, from broadcast vocabularies of fixed size."""

    def __init__(self, spark: SparkSession, byte_level_path: str, pieces_path: str):
        with open(byte_level_path, encoding="utf-8") as text, open(pieces_path, "rb") as model:
            self.files = spark.sparkContext.broadcast((text.read(), model.read()))
        self.key = hash((byte_level_path, pieces_path))

    def open(self) -> Aligner:
        if self.key not in _aligners:
            _aligners[self.key] = Aligner(*self.files.value)
        return _aligners[self.key]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align_documents(documents: DataFrame, aligner: SharedAligner) -> DataFrame:
    """``doc_id`` and ``ALIGNED`` of every row: ``pairs`` are the linked pairs of ids as numbers,
    ``times`` the links of each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=BLOCK):
            yield _aligned_block(block, aligner.open())

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, {ALIGNED}")


def _aligned_block(block: pa.RecordBatch, tools: Aligner) -> pa.RecordBatch:
    chunks, ends = chunks_of(block["text"])
    coded = chunks.dictionary_encode()
    which, aligned = coded.indices.to_numpy(), tools.align(coded.dictionary)
    text = np.repeat(np.arange(len(block)), np.diff(ends))
    whole = np.bincount(text[~aligned.found[which]], minlength=len(block)) == 0
    whole &= pc.fill_null(pc.binary_length(block["text"]), 0).to_numpy(zero_copy_only=False) > 0
    counts = [np.where(whole, np.bincount(text, n[which], len(block)), 0).astype(np.int64) for n in (aligned.n_a, aligned.n_b, aligned.n_groups)]
    kept = whole[text]
    held = summed(text[kept], which[kept], np.ones(kept.sum(), np.int64), (len(block), len(coded.dictionary)))
    links = product(held, aligned.links, len(tools.bytes_a) * len(tools.bytes_b))
    n_links = np.diff(np.append(0, np.cumsum(links.values))[links.starts])
    written = pc.binary_join(_lists(ends, aligned.groups.take(coded.indices)), ";")
    digests = [hashlib.sha256(w.as_py().encode()).hexdigest() if ok else "" for w, ok in zip(written, whole, strict=True)]
    columns = [*counts, n_links, digests]
    return pa.RecordBatch.from_arrays([block["doc_id"], *map(pa.array, columns), _lists(links.starts, links.columns), _lists(links.starts, links.values)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair, count, best``: how many documents link a pair of ids, and whether no pair of the same
    id of A has more. ``width`` is the number of ids of B."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch["pairs"].flatten().to_numpy())
                size += len(held[-1])
            if held and (batch is None or size >= COUNTED):
                pairs, counts = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                held, size = [], 0

    counts = store_once(aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    id_a = F.floor(F.col("pair") / width)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("count").alias("highest"))
    return counts.withColumn("id_a", id_a).join(highest, "id_a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def _look_up(aligned: DataFrame, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` over the known pairs, and the rest as ``open``."""
    shared = aligned.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            pair, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["pairs"]).to_numpy())
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            hit = pairs[at] == pair
            sums = []
            for values in (best, counts):
                total = np.zeros(len(batch), np.int64)
                np.add.at(total, row[hit], (times * values[at])[hit])
                sums.append(pa.array(total))
            ends = np.searchsorted(row[~hit], np.arange(len(batch) + 1))
            rest = pa.StructArray.from_arrays([pa.array(pair[~hit]), pa.array(times[~hit])], ["pair", "times"])
            digest = batch.drop_columns(["pairs", "times"])
            yield pa.RecordBatch.from_arrays([*digest.columns, *sums, _lists(ends, rest)], [*digest.schema.names, "n_best", "count_sum", "open"])

    columns = aligned.drop("pairs", "times").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    schema = columns.withColumn("open", F.lit(None).cast("array<struct<pair:long,times:long>>")).schema
    return aligned.mapInArrow(run, schema)


def token_alignment(documents: DataFrame, aligner: SharedAligner) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row.

    ``n_best`` are the links whose pair of ids is linked in most documents among those of its id of
    A, ``count_sum`` adds up these numbers of documents over all links. Null and empty texts, and
    texts that either tokenizer doesn't give back byte for byte, have no tokens. Rows that share an
    id are documents of their own; other columns are ignored."""
    aligned = store_once(align_documents(documents, aligner).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = store_once(pair_counts(aligned, len(aligner.open().bytes_b)), "linked-pairs")
    frequent = most_frequent(counts, LOOKED_UP).toPandas().sort_values("pair")
    known = [frequent[c].to_numpy(np.int64) for c in ("pair", "count", "best")]
    found = store_once(_look_up(aligned, tuple(k if len(k) else np.full(1, -1) for k in known)), "looked-up")
    rest = found.select("row", F.inline("open")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more")
    )
    total = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return found.join(rest, "row", "left").withColumns(total).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document under a byte-level and a piece vocabulary from ``tokenizer_dir``, which
    defaults to the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = SharedAligner(spark, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return token_alignment(spark.read.parquet(table_path(tables_dir, "documents")), aligner)

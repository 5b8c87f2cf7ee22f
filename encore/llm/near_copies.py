"""Near copies of documents by weighted min-hashing, verified by weighted Jaccard similarity.

A text is the bag of its shingles of five words, each weighing its count times its inverse
document frequency. Consistent weighted sampling draws one shingle from the bag for each of
``BANDS * ROWS`` hash functions so that two texts draw the same one with the probability of
their similarity. Texts that agree on a band of draws form a group of candidates, and all pairs
within a group are decided by their similarity itself. Links make classes.

Most groups are small and decided whole in one task. A larger one is dealt out in parts. What is
similar across parts mostly meets in another band's group; then only the texts outside a group's
largest class are compared with the rest of it, part by part. So a large group of near copies costs
about as much as its size, and no pair is left out.

Document frequencies are counted over all texts in a fixed number of cells, so that they can be
sent to every task whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.texts import SpanHasher, blocks, find_words, mix, text_bytes
from encore.session import store_once, table_path

SHINGLE, LEAST = 5, 0.8
BANDS, ROWS = 14, 3  # a pair at the threshold is missed with a probability of 4e-5
CELL_BITS = 20
SLICE = 1 << 12  # cells that are added up together
PART = 256  # texts of a group that are compared in one task
PART_SHINGLES = 1 << 21  # and about how many shingles they have
_DRAWS = np.random.default_rng(11)
_R = _DRAWS.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_DRAWS.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _DRAWS.random(1 << 16).astype(np.float32)
_TURNS = _DRAWS.integers(1 << 60, 1 << 63, BANDS * ROWS).astype(np.uint64) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles text by text with their counts, the n + 1 offsets between texts, and two
    hashes of each text's words. A text of fewer words is one shingle, one without words has none."""
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    words = SpanHasher(data)(found.start, found.end)
    spans = SpanHasher(words)
    sizes = np.diff(found.first)
    count = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    document = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(document)) + np.repeat(found.first[:-1] - (np.cumsum(count) - count), count)
    value = spans(start, np.minimum(start + SHINGLE, found.first[document + 1]))
    edges = np.append(0, np.cumsum(count))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        value[a:b].sort()
    first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (document[1:] != document[:-1]))[: len(value)])
    whole = [s(found.first[:-1], found.first[1:]) for s in (spans, SpanHasher(mix(words)))]
    return value[first], np.diff(first, append=len(value)), np.searchsorted(first, edges), *whole


def _cell(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequencies(documents: DataFrame) -> np.ndarray:
    """Weights of all cells: the log of all texts over those with a shingle in the cell, plus one."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(1 << CELL_BITS, np.int64), 0
        for block in blocks(batches):
            cells += np.bincount(_cell(_shingles(block["text"])[0]), minlength=len(cells))
            texts += len(block)
        if texts:
            slices = [part.tobytes() for part in cells.reshape(-1, SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices))), pa.array(slices), pa.array([texts] * len(slices))], ["slice", "counts", "texts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in table["counts"])
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()]), "texts": [sum(table["texts"].to_pylist())]})

    schema = "slice long, counts binary, texts long"
    found = documents.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    counts, texts = np.zeros(((1 << CELL_BITS) // SLICE, SLICE)), 0
    for number, held, texts in found:
        counts[number] = np.frombuffer(held, np.int64)
    return (np.log((texts + 1) / (np.minimum(counts.ravel(), texts) + 1)) + 1).astype(np.float32)


def draw_bands(shingles: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Band keys of bags given by their offsets (none empty), one row each."""
    log_weight, sizes = np.log(weights), np.diff(edges)
    keys = np.zeros((len(sizes), BANDS), np.uint64)
    for number, turn in enumerate(_TURNS):
        at = ((shingles * turn) >> np.uint64(48)).astype(np.int64)
        r, beta = _R[at], _BETA[at]
        step = np.floor(log_weight / r + beta)
        cost = _LOG_C[at] - r * (step - beta + 1)
        best = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, edges[:-1]), sizes))
        best = best[np.searchsorted(best, edges[:-1])]  # shingles are sorted: of equal costs the least
        band = number // ROWS
        keys[:, band] = mix(keys[:, band] + mix(shingles[best] + step[best].astype(np.int64).view(np.uint64)) + np.uint64(band))
    return keys


def _signatures(documents: DataFrame, weights: Broadcast) -> DataFrame:
    """``doc_id``, two hashes of all words, the number of different shingles and the band keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, counts, edges, *whole = _shingles(block["text"])
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            keys = draw_bands(shingles, counts * weights.value[_cell(shingles)], edges[np.append(full, len(edges) - 1)]) if len(full) else np.empty((0, BANDS), np.uint64)
            ends = np.append(0, np.cumsum(sizes > 0)) * BANDS
            bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([block["doc_id"], *(pa.array(w.view(np.int64)) for w in whole), pa.array(sizes), bands], ["doc_id", "one", "two", "size", "bands"])

    return documents.mapInArrow(run, "doc_id long, one long, two long, size long, bands array<long>")


def _bags(documents: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles, counts, edges, *_ = _shingles(block["text"])
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in (shingles.view(np.int64), counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([block["doc_id"], *lists], ["doc_id", "shingles", "counts"])

    return documents.mapInArrow(run, "doc_id long, shingles array<long>, counts array<int>")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``band, doc_id, parts, part``: the texts (doc_id, size, bands) of every group of candidates and
    how each is dealt out. Of groups with the same texts one is kept."""
    drawn = texts.select("doc_id", "size", F.explode("bands").alias("band"))
    groups = drawn.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("sizes"), F.bit_xor(F.xxhash64("doc_id")).alias("texts"))
    different = groups.where("n > 1").groupBy("n", "sizes", "texts").agg(F.min("band").alias("band"))
    parts = F.ceil(F.greatest(F.col("n") / PART, F.col("sizes") / PART_SHINGLES)).cast("int")
    dealt = drawn.join(different.select("band", parts.alias("parts")), "band")
    return dealt.select("band", "doc_id", "parts", F.pmod(F.xxhash64("doc_id", "band"), "parts").cast("int").alias("part"))


def _shared_weight(left: pa.Table, right: pa.Table, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every text of one table shares with every one of the other, and the weights of both sides' texts."""
    sides = []
    for table in (left, right):
        shingles, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("shingles", "counts"))
        row = np.repeat(np.arange(len(table)), table["shingles"].combine_chunks().value_lengths().to_numpy())
        each = weights[_cell(shingles.view(np.uint64))].astype(np.float64)
        sides.append((shingles, counts, row, np.bincount(row, counts * each, len(table))))
    common = np.intersect1d(sides[0][0], sides[1][0])
    shared = np.zeros((len(left), len(right)))
    places = [np.searchsorted(common, shingles) for shingles, *_ in sides]
    held = [np.flatnonzero(common[np.minimum(at, len(common) - 1)] == side[0]) if len(common) else at[:0] for at, side in zip(places, sides, strict=True)]
    orders = [found[np.argsort(at[found], kind="stable")] for found, at in zip(held, places, strict=True)]
    for start in range(0, len(common), SLICE):
        columns = common[start : start + SLICE]
        counted = []
        for order, at, (_, counts, row, _) in zip(orders, places, sides, strict=True):
            some = order[slice(*np.searchsorted(at[order], (start, start + len(columns))))]
            matrix = np.zeros((len(left) if row is sides[0][2] else len(right), len(columns)))
            matrix[row[some], at[some] - start] = counts[some]
            counted.append(matrix)
        each = weights[_cell(columns.view(np.uint64))].astype(np.float64)
        shared += (np.minimum(counted[0], 1) * each) @ np.minimum(counted[1], 1).T
        for column in np.flatnonzero((counted[0].max(0) > 1) & (counted[1].max(0) > 1)):
            both = np.minimum(counted[0][:, column, None], counted[1][None, :, column])
            shared += np.maximum(both - 1, 0) * each[column]
    return shared, sides[0][3], sides[1][3]


def _similar(left: pa.Table, right: pa.Table, weights: np.ndarray) -> np.ndarray:
    """Which pairs of texts have a weighted Jaccard similarity of ``LEAST`` or more."""
    shared, one, other = _shared_weight(left, right, weights)
    return shared >= LEAST * (one[:, None] + other[None, :] - shared) * (1 - 1e-6)


def _links_within(groups: DataFrame, bags: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (a, b) that join all similar texts of each part of a group."""

    def decide(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        near = _similar(table, table, weights.value)
        least = np.arange(len(table))
        while True:  # the least text that a text's neighbours lead to
            closer = np.where(near, least[None, :], len(table)).min(1)
            closer = np.minimum(least, closer[closer])
            if (closer == least).all():
                break
            least = closer
        joined = np.flatnonzero(least < np.arange(len(table)))
        return pa.table({"a": table["doc_id"].take(pa.array(least[joined])), "b": table["doc_id"].take(pa.array(joined))})

    held = groups.select("band", "part", "doc_id").join(bags, "doc_id")
    return held.groupBy("band", "part").applyInArrow(decide, "a long, b long")


def _links_across(groups: DataFrame, known: DataFrame, bags: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (a, b) between texts of different classes in groups that were dealt out.

    Those outside a group's largest class meet all its texts, each part of them each part."""

    def decide(table: pa.Table) -> pa.Table:
        mask = table["outside"].to_numpy(zero_copy_only=False)
        left, right = table.filter(pa.array(mask)), table.filter(pa.array(~mask))
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        classes = left["class"].to_numpy(), right["class"].to_numpy()
        a, b = np.nonzero(_similar(left, right, weights.value) & (classes[0][:, None] != classes[1][None, :]))
        return pa.table({"a": classes[0][a], "b": classes[1][b]}).group_by(["a", "b"]).aggregate([])

    member = groups.where("parts > 1").join(known, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    sizes = member.groupBy("band", "class").count().groupBy("band")
    largest = sizes.agg(F.max(F.struct("count", "class")).alias("most"), F.sum("count").alias("n")).where("most.count < n")
    rest = F.ceil((F.col("n") - F.col("most.count")) / PART).cast("int")
    open_ = member.join(largest.select("band", F.col("most.class").alias("most"), rest.alias("rows")), "band")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    row = F.pmod(F.xxhash64("band", "doc_id"), "rows").cast("int")
    outside = open_.where("class != most").select("band", row.alias("row"), every("parts").alias("part"), "doc_id", "class", F.lit(True).alias("outside"))
    others = open_.select("band", every("rows").alias("row"), "part", "doc_id", "class", F.lit(False).alias("outside"))
    return outside.unionAll(others).join(bags, "doc_id").groupBy("band", "row", "part").applyInArrow(decide, "a long, b long")


def classes(links: DataFrame) -> DataFrame:
    """``doc_id, class``: the least id that links (a, b) lead to, for every linked document."""
    edges = links.unionAll(links.select("b", "a")).toDF("doc_id", "other").distinct().checkpoint()
    known = edges.groupBy("doc_id").agg(F.min("other").alias("class")).select("doc_id", F.least("doc_id", "class").alias("class")).checkpoint()
    while True:
        near = edges.join(known.toDF("other", "near"), "other").groupBy("doc_id").agg(F.min("near").alias("near"))
        closer = known.join(near, "doc_id").select("doc_id", F.least("class", "near").alias("class"), F.col("class").alias("old"))
        jump = known.toDF("class", "further")  # a class's own document may have moved on
        moved = closer.join(jump, "class", "left").select("doc_id", F.least("class", "further").alias("class"), "old").checkpoint()
        known = moved.select("doc_id", "class")
        if moved.where("class < old").isEmpty():
            return known


def near_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, class`` of every document: the least id among its near copies.

    Texts with the same words are one text, and the least id stands for them. Null and empty texts
    are copies of each other. Rows without id are in no class and left out; rows that share an id
    are in one class."""
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = spark.sparkContext.broadcast(frequencies(texts))
    drawn = store_once(_signatures(texts, weights), "signatures")
    different = drawn.groupBy("one", "two").agg(F.min(F.struct("doc_id", "size", "bands")).alias("least"))
    groups = store_once(candidate_groups(different.select("least.*")), "candidates")
    # stored by themselves, the ids are known to be few, and the texts need no shuffle to meet them
    candidates = store_once(groups.select("doc_id").distinct(), "candidate-ids")
    bags = store_once(_bags(texts.join(candidates, "doc_id", "left_semi")), "shingles")
    links = store_once(_links_within(groups, bags, weights), "links")
    known = classes(links)
    across = store_once(_links_across(groups, known, bags, weights), "links-across")
    if not across.isEmpty():
        known = classes(links.unionAll(across))
    copies = drawn.join(different.select("one", "two", F.col("least.doc_id").alias("text")), ["one", "two"])
    found = copies.join(known.toDF("text", "class"), "text", "left").select("doc_id", F.coalesce("class", "text").alias("class"))
    return found.groupBy("doc_id").agg(F.min("class").alias("class"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near copies."""
    return near_copies(spark, spark.read.parquet(table_path(tables_dir, "documents")))


def drop_near_copies(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one of each class, that of the least id; those without id stay."""
    others = near_copies(spark, documents).where("doc_id != class").select("doc_id")
    return documents.join(others, "doc_id", "left_anti")

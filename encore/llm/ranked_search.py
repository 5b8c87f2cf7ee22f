"""The best documents for each of many queries, ranked by their common terms.

A term is a run of letters, digits and characters beyond ASCII, A-Z in lower case. Documents are
indexed in shards inside tasks, each for the terms of the queries only. Within a shard a query's
terms are of two kinds. The postings of rare terms are summed up first, term by term, into one
list of partial scores. That list then takes part like a single term's in a pass over the documents
in order, in which ranges of documents are skipped when the highest scores that the list and the
common terms have there cannot reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.texts import blocks, text_bytes
from encore.session import store_once, table_path

K = 10
QUERY_CHARS = 1 << 22  # of query texts that are searched for in one pass
RANGE = 512  # documents that are skipped or scored together
SHARD_POSTINGS = 1 << 22
RARE = 1 / 16  # share of a shard's documents up to which a term is rare

_FOLD = np.full(256, 0x20, np.uint8)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLD[first : last + 1] = np.arange(first, last + 1)
_FOLD[0x41:0x5B] += 0x20


def terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text in order; a null text has none. Between them may stand empty strings."""
    data, offsets = text_bytes(texts)
    folded = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_FOLD[data]))
    return pc.split_pattern(folded, " ")


class Queries(NamedTuple):
    items: list[int]
    terms: pa.Array  # all distinct terms
    needs: list[tuple[np.ndarray, np.ndarray]]  # by item: which terms, and how often each


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries (item_id, text) in blocks of bounded size. Several texts of one item are one
    query; an exact repeat counts once. Items without id are left out."""
    rows = queries.where("item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    block: dict[int, Counter] = {}
    size = 0
    for item, text in rows.toLocalIterator():
        if size >= QUERY_CHARS and item not in block:
            yield _numbered(block)
            block, size = {}, 0
        block.setdefault(item, Counter()).update(filter(None, terms(pa.array([text], pa.string())).values.to_pylist()))
        size += len(text or "")
    if block:
        yield _numbered(block)


def _numbered(block: dict[int, Counter]) -> Queries:
    known = sorted(set().union(*block.values()))
    number = {term: i for i, term in enumerate(known)}
    needs = [(np.array([number[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in block.values()]
    return Queries(list(block), pa.array(known, pa.string()), needs)


def postings(documents: DataFrame, known: pa.Array) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with terms: how many it has, and which of the
    ``known`` ones, by number, how often each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = terms(block["text"])
            words, edges = found.values, found.offsets.to_numpy()
            owner = np.repeat(np.arange(len(block)), np.diff(edges))
            n = np.bincount(owner[pc.not_equal(words, "").to_numpy(zero_copy_only=False)], minlength=len(block))
            term = pc.index_in(words, known).fill_null(-1).to_numpy().astype(np.int64)
            hit = term >= 0
            pairs, counts = np.unique(owner[hit] * len(known) + term[hit], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(len(block) + 1) * len(known)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pairs % max(len(known), 1), counts)]
            rows = pa.RecordBatch.from_arrays([block["doc_id"], pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])
            yield rows.filter(pa.array(n > 0))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Corpus(NamedTuple):
    documents: int
    length: int  # all their terms, with repeats
    weights: np.ndarray  # of each known term


def corpus_statistics(indexed: DataFrame, n_terms: int) -> Corpus:
    """Numbers of documents and terms, and the weight of each known term by how many documents hold it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(held)], ["term", "df"])

    documents, length = indexed.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(n_terms, np.int64)
    for term, held in indexed.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = held
    return Corpus(documents, length, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * d + 1))) for d in df.tolist()], np.int64))


class Shard:
    """Some documents' postings by term, with the score that each adds."""

    def __init__(self, batches: list[pa.RecordBatch], corpus: Corpus):
        self.doc_ids = np.concatenate([b["doc_id"].fill_null(-1).to_numpy() for b in batches])
        n = np.concatenate([b["n"].to_numpy() for b in batches])
        held = np.concatenate([pc.list_value_length(b["terms"]).to_numpy() for b in batches])
        term, count = (np.concatenate([b[c].flatten().to_numpy() for b in batches]).astype(np.int64) for c in ("terms", "counts"))
        order = np.argsort(self.doc_ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.doc_ids = self.doc_ids[order]
        m = 100 - 75 + (75 * n * corpus.documents) // corpus.length
        document = np.repeat(np.arange(len(n)), held)
        score = corpus.weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * m[document]))
        document = place[document]
        by_term = np.lexsort((document, term))
        self.documents, self.scores = document[by_term], score[by_term]
        self.edges = np.searchsorted(term[by_term], np.arange(len(corpus.weights) + 1))
        self.cuts = np.arange(0, len(n) + RANGE, RANGE)

    def posted(self, term: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.edges[term], self.edges[term + 1])
        return self.documents[part], self.scores[part] * times

    def best(self, needed: np.ndarray, times: np.ndarray, k: int, rarity: float = RARE) -> tuple[np.ndarray, np.ndarray]:
        """``doc_ids, scores`` of the ``k`` best documents above 0, equal ones by id."""
        lengths = self.edges[needed + 1] - self.edges[needed]
        rare = lengths <= rarity * len(self.doc_ids)
        lists = [self.posted(t, n) for t, n in zip(needed[~rare], times[~rare], strict=True)]
        short = [self.posted(t, n) for t, n in zip(needed[rare], times[rare], strict=True)]
        if short:
            documents, at = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, np.concatenate([s for _, s in short]))
            lists.append((documents, sums))
        return self._in_order(lists, k)

    def _in_order(self, lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """One pass over the documents, range by range, with a list's highest score in a range as its bound."""
        steps = [np.searchsorted(documents, self.cuts) for documents, _ in lists]
        bounds = np.zeros(len(self.cuts) - 1, np.int64)
        for (_, scores), step in zip(lists, steps, strict=True):
            filled = np.flatnonzero(np.diff(step))
            if len(filled):
                bounds[filled] += np.maximum.reduceat(scores, step[filled])
        documents, best, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        for number in np.flatnonzero(bounds):
            if bounds[number] < least:
                continue
            sums = np.zeros(RANGE, np.int64)
            for (found, scores), step in zip(lists, steps, strict=True):
                part = slice(step[number], step[number + 1])
                sums[found[part] - self.cuts[number]] += scores[part]
            rising = np.flatnonzero(sums >= least)
            documents, best = np.append(documents, rising + self.cuts[number]), np.append(best, sums[rising])
            order = np.lexsort((documents, -best))[:k]
            documents, best = documents[order], best[order]
            least = best[-1] if len(best) == k else 1
        return self.doc_ids[documents], best


def _search(indexed: DataFrame, queries: Queries, corpus: Corpus, k: int, rarity: float) -> DataFrame:
    """Each shard's ``k`` best documents for each query."""

    def answer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard = Shard(batches, corpus)
        found = [shard.best(*need, k, rarity) for need in queries.needs]
        items = np.repeat(np.array(queries.items, np.int64), [len(d) for d, _ in found])
        return pa.RecordBatch.from_arrays([pa.array(items), *(pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1))], ["item_id", "doc_id", "score"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten()) + len(batch)
            if size >= SHARD_POSTINGS:
                yield answer(held)
                held, size = [], 0
        if size:
            yield answer(held)

    return indexed.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = K, rarity: float = RARE) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (doc_id, text) for every query
    (item_id, text), equal scores by ascending id; fewer if fewer share a term.

    All counts are taken over all documents that have a term. Documents without id are counted, but
    never found; rows that share an id are documents of their own. Other columns are ignored.
    ``rarity`` decides how a term is read, never what is found."""
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in query_blocks(queries):
        indexed = store_once(postings(documents, block.terms), "postings")
        corpus = corpus_statistics(indexed, len(block.terms))
        found = found.unionAll(_search(indexed.where("doc_id is not null"), block, corpus, k, rarity))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))

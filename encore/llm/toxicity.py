"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams (hashed into a fixed
table) and of the whole word, so a misspelling that the training texts never held still
shares most of its vector with the word it hides. A passage is the mean of its words, and
a two-class softmax scores it. A document's score weighs its passages by how toxic they
are, so one insult in a long text counts. Vectors and softmax are trained together.
Words are runs of letters and digits, ASCII letters in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.texts import SpanHasher, blocks, find_words, text_bytes
from encore.session import table_path

BUCKETS, DIMENSIONS, GRAMS = 1 << 16, 8, (3, 4, 5)
PASSAGE_WORDS = 3  # short, so that one insult is a third of its passage
RARE = 10
SHARPNESS = 2.0  # how strongly the most toxic passages outweigh the rest
SAMPLE = {0: 1800, 1: 600}  # training texts by label
SAMPLE_CHARS = 20_000  # and none longer
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    """The softmax applied to every bucket's vector: a text's score is linear in these."""

    evidence: np.ndarray
    bias: float


class _Features(NamedTuple):
    grams: np.ndarray  # buckets of the distinct words' n-grams, word after word
    gram_starts: np.ndarray
    words: np.ndarray  # of each word in the texts: which distinct word it is
    passage_starts: np.ndarray
    documents: np.ndarray  # of each passage
    count: int  # of documents


def _features(texts: pa.Array) -> _Features:
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    found = find_words(data, offsets, _LETTERS)
    spans = SpanHasher(data)
    _, at, words = np.unique(spans(found.start, found.end), return_index=True, return_inverse=True)
    start, end = found.start[at], found.end[at]
    owners, buckets = [np.arange(len(at))], [spans(start, end)]
    for n in GRAMS:
        many = np.maximum(end - start - n + 1, 0)
        owner = np.repeat(np.arange(len(at)), many)
        first = start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
        owners.append(owner)
        buckets.append(spans(first, first + n))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    sizes = np.diff(found.first)
    passages = -(-sizes // PASSAGE_WORDS)
    documents = np.repeat(np.arange(len(sizes)), passages)
    number = np.arange(len(documents)) - np.repeat(np.cumsum(passages) - passages, passages)
    return _Features(
        (np.concatenate(buckets)[order] % np.uint64(BUCKETS)).astype(np.int64),
        np.searchsorted(owner[order], np.arange(len(at))),
        words,
        found.first[documents] + number * PASSAGE_WORDS,
        documents,
        len(sizes),
    )


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sizes = np.diff(starts, append=len(values))
    return np.add.reduceat(values, starts, axis=0) / (sizes if values.ndim == 1 else sizes[:, None])


def _pool(logits: np.ndarray, x: _Features) -> np.ndarray:
    """Each passage's share in its document's score."""
    top = np.full(x.count, -np.inf)
    np.maximum.at(top, x.documents, logits)
    share = np.exp(SHARPNESS * (logits - top[x.documents]))
    return share / np.bincount(x.documents, share, x.count)[x.documents]


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; a text without words gets the model's prior."""
    x = _features(texts)
    logits = np.full(x.count, model.bias)
    if len(x.words):
        passage = _means(_means(model.evidence[x.grams], x.gram_starts)[x.words], x.passage_starts)
        share = _pool(passage, x)
        logits += np.bincount(x.documents, share * passage, x.count)
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 60, rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Model:
    """Fits n-gram vectors and softmax together, by full-batch Adam steps with weight decay.

    Buckets seen in fewer than ``RARE`` texts stay at zero, so that no single text is learned
    by heart. One label only, or no text with a word: a model
    that gives every text the labels' smoothed share."""
    toxic = np.asarray(toxic, float)
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    bias = float(np.log(prior / (1 - prior)))
    x = _features(texts)
    if not len(x.words) or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, np.float32), bias)
    gram_counts = np.diff(x.gram_starts, append=len(x.grams))
    passage_sizes = np.diff(x.passage_starts, append=len(x.words))
    passage_of = np.repeat(np.arange(len(passage_sizes)), passage_sizes)
    seen = np.unique(x.documents[passage_of] * len(x.gram_starts) + x.words)
    known = np.bincount(x.grams, np.repeat(np.bincount(seen % len(x.gram_starts), minlength=len(x.gram_starts)), gram_counts), BUCKETS) >= RARE
    random = np.random.default_rng(seed)
    vectors, softmax = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)) * known[:, None], random.normal(0, 1, DIMENSIONS)
    parameters = [vectors, softmax, np.array([bias])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, steps + 1):
        embedded = _means(_means(vectors[x.grams], x.gram_starts)[x.words], x.passage_starts)
        logits = embedded @ softmax
        share = _pool(logits, x)
        total = np.bincount(x.documents, share * logits, x.count) + parameters[2]
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic
        pull = error[x.documents] * share / x.count
        by_word = np.bincount(x.words, (pull / passage_sizes)[passage_of], len(x.gram_starts))
        by_bucket = np.bincount(x.grams, np.repeat(by_word / gram_counts, gram_counts), BUCKETS) * known
        slopes = [by_bucket[:, None] * softmax + decay * vectors, pull @ embedded + decay * softmax, np.array([error.mean()])]
        for p, (mean, square), slope in zip(parameters, moments, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    bias = parameters[2][0]
    return Model((vectors @ softmax).astype(np.float32), float(bias))


def held_out(doc_id):
    """A third of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Trains on a bounded sample: by label the first ``SAMPLE`` documents in hash
    order, of those outside the held-out third and within ``SAMPLE_CHARS`` characters. One task
    holds the sample and learns from it; only the model comes to the driver."""

    def learn(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        model = train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
        return pa.table({"evidence": pa.array([model.evidence.tobytes()]), "bias": [model.bias]})

    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    fitting = documents.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id")
    known = known.join(fitting, "doc_id", "left_semi")
    picks = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    sample = documents.select("doc_id", "text").join(F.broadcast(picks[0].unionAll(picks[1])), "doc_id")
    learned = sample.groupBy().applyInArrow(learn, "evidence binary, bias double").first()
    return Model(np.frombuffer(learned["evidence"], np.float32), learned["bias"]) if learned else Model(np.zeros(BUCKETS, np.float32), 0.0)


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column ``toxicity`` (double, 0 to 1) of each whole text. A null or
    empty text gets the prior; a column of that name is replaced."""
    kept = documents.drop("toxicity")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(score(block["text"], model))], [*block.schema.names, "toxicity"])

    return kept.mapInArrow(scored, kept.select("*", F.lit(0.0).alias("toxicity")).schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out third's labels."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scores = score_documents(documents.select("doc_id", "text"), model)
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without those that score at or above the threshold."""
    everything = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(everything, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_documents(documents, model).where(F.col("toxicity") < THRESHOLD).drop("toxicity")

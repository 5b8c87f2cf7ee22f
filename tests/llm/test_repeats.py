"""Repeated passages against direct comparison of every window. All texts are made up."""

import random

import numpy as np
import pytest

from encore.llm import byte_repeats, word_repeats
from encore.llm.suffixes import maximal_repeats


def corpus():
    pick = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    line = lambda n: " ".join(pick.choices(words, k=n))
    shared = line(40)
    texts = [line(60) + f" {shared} " + line(pick.randrange(30)) for _ in range(12)]
    texts += [texts[3], texts[3], shared, "la " * 200, "la " * 90, "x" * 500, "x" * 130, "", None, " \n\t", line(12), "one"]
    return [(i * 3, text) for i, text in enumerate(texts)]


def covered(units, size, repeated):
    gone = [False] * len(units)
    for at in range(len(units) - size + 1):
        if repeated(at, tuple(units[at : at + size])):
            gone[at : at + size] = [True] * size
    return gone


def test_words(spark):
    rows = corpus()
    got = {r["doc_id"]: r for r in word_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), doc_id)
    for doc_id, text in rows:
        words = (text or "").split()
        gone = covered(words, 13, lambda _, window: first[window] < doc_id)
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(words), sum(gone))
        assert got[doc_id]["text"] == " ".join(w for w, g in zip(words, gone, strict=True) if not g)


def test_bytes(spark):
    rows = corpus()
    got = {r["doc_id"]: r for r in byte_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 99):
            first.setdefault(tuple(data[at : at + 100]), (doc_id, at))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = covered(data, 100, lambda at, window: first[window] < (doc_id, at))
        assert got[doc_id]["n_removed"] == sum(gone), doc_id
        assert bytes(got[doc_id]["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)


def test_long_text_that_repeats_itself(spark):
    rows = [(1, "ab" * 300_000), (2, "ba" * 50_000), (3, "ab" * 70)]
    got = byte_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    # two strings of 100 bytes exist; the first text keeps only the byte ahead of their repetition
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got] == [(600_000, 599_998, 1), (100_000, 100_000, 1), (140, 140, 1)]


@pytest.mark.parametrize("find", [word_repeats.remove_repeats, byte_repeats.remove_repeats])
def test_empty_table_and_extra_columns(spark, find):
    empty = spark.createDataFrame([], "doc_id long, text string, landmark string, shared int")
    assert find(empty).count() == 0


def test_maximal_repeats_of_small_alphabets():
    pick = np.random.default_rng(1)
    for round_ in range(60):
        values, least = pick.integers(0, 2 + round_ % 3, pick.integers(1, 30)), int(pick.integers(1, 4))
        found = sorted((size, tuple(sorted(at.tolist()))) for size, at in maximal_repeats(values, least, len(values)))
        places = {}
        for i in range(len(values)):
            for j in range(i + least, len(values) + 1):
                places.setdefault(tuple(values[i:j]), []).append(i)
        sides = lambda k, at: ({values[i - 1] if i else -1 for i in at}, {values[i + len(k)] if i + len(k) < len(values) else -1 for i in at})
        assert found == sorted((len(k), tuple(at)) for k, at in places.items() if len(at) > 1 and min(map(len, sides(k, at))) > 1)

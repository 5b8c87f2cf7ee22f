"""Token-id files, tokenizer alignment and ranked search against plain loops over made-up texts."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm import alignment, frequent, id_files, ranked_search

TEXTS = [
    "the the cat", None, "", " ", "  two  spaces\n\nand lines ", "Ünïcode café 漢字 かな", "it's 12345 <|endoftext|> <s> ok", "▁ mark",
    "the the cat", "x" * 5000, "a\tb　c d", "the " * 2000, "!!! ??? ...", "Cat THE é", "  line 🎵🎶",
]
SCHEMA = "doc_id long, text string, ids string, row long, n long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame([(i * 7, text, "x", 1, 2) for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)


def library_ids():
    theirs = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    return [encoded.ids + [2] for encoded in theirs.encode_batch([text or "" for text in TEXTS], add_special_tokens=False)]


def test_id_files_give_back_all_ids_in_order(documents, spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(id_files, "FILE_BYTES", 100)
    path = os.path.join(scratch_dir, "ids")
    id_files.write_id_files(id_files.encode_frames(documents, tokenizer("word_bpe_49k.json")), path)
    want, start = [], 0
    for i, ids in enumerate(library_ids()):
        want.append((i * 7, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, id_files.id_positions(spark, path).collect())) == want
    some = {r["doc_id"]: r["ids"] for r in id_files.read_ids(spark, path, [0, 14, 77, 999]).collect()}
    assert some == {n * 7: library_ids()[n] for n in (0, 2, 11)}


def test_one_file_is_a_stream_that_gives_out_single_documents(documents, spark, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    id_files.write_id_files(id_files.encode_frames(documents, tokenizer("word_bpe_49k.json")), path)
    (name,) = (n for n in os.listdir(path) if n.startswith("part-"))
    with open(os.path.join(path, name), "rb") as file:
        assert id_files.IdFile(file).ids(6).tolist() == library_ids()[6]
        file.seek(0)
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert np.frombuffer(whole, "<u4").tolist() == sum(library_ids(), [])
    with open(os.path.join(path, name), "rb") as file:
        data = bytearray(file.read())
    first = id_files.IdFile(id_files.pa.BufferReader(bytes(data)))
    data[int(first.table["size"][0]) - 1] ^= 1  # in the frame's own checksum
    with pytest.raises((ValueError, zstandard.ZstdError)):
        id_files.IdFile(id_files.pa.BufferReader(bytes(data))).ids(0)


def test_documents_without_id_come_first_and_no_documents_give_none(spark, scratch_dir):
    rows = spark.createDataFrame([(5, "b"), (None, "a a"), (5, "b"), (-3, None)], "doc_id long, text string")
    for name, df, want in (("some", rows, [(None, 0, 3), (-3, 3, 1), (5, 4, 2), (5, 6, 2)]), ("none", rows.limit(0), [])):
        path = os.path.join(scratch_dir, name)
        id_files.write_id_files(id_files.encode_frames(df, tokenizer("word_bpe_49k.json")), path)
        assert [tuple(r)[:3] for r in id_files.id_positions(spark, path).orderBy("start").collect()] == want


def plain_alignment():
    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    value = {letter: number for number, letter in enumerate(alignment.byte_letters())}
    found, counts = [], Counter()
    for text in TEXTS:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append(None)
            continue
        ends = [np.cumsum(list(map(len, side))) for side in (bytes_a, bytes_b)]
        cuts = np.intersect1d(*ends)
        groups = [([], []) for _ in cuts]
        for side, ids in enumerate((ids_a, ids_b)):
            for token, group in zip(ids, np.searchsorted(cuts, ends[side]), strict=True):
                groups[group][side].append(token)
        links = [(x, y) for some, others in groups for x in some for y in others]
        counts.update(set(links))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = []
    for i, row in enumerate(found):
        n_a, n_b, n_groups, links, digest = row or (0, 0, 0, [], "")
        best = sum(counts[link] == highest[link[0]] for link in links)
        rows.append((i * 7, n_a, n_b, n_groups, len(links), best, sum(counts[link] for link in links), digest))
    return rows


@pytest.mark.parametrize("looked_up", [0, 20, 1 << 19])
def test_alignment_equals_a_plain_loop(documents, spark, monkeypatch, looked_up):
    monkeypatch.setattr(alignment, "LOOKED_UP", looked_up)
    tools = alignment.SharedAligner(spark, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    assert sorted(map(tuple, alignment.token_alignment(documents, tools).collect())) == plain_alignment()
    assert alignment.token_alignment(documents.limit(0), tools).count() == 0


def test_most_frequent_keeps_to_its_bound(spark):
    counts = spark.createDataFrame([(i, i) for i in range(1, 101)], "key long, count long")
    assert frequent.most_frequent(counts, 40).agg({"count": "min"}).first()[0] == 64
    assert frequent.most_frequent(counts, 36).count() == 0
    assert frequent.most_frequent(counts, 1000).count() == 100


def plain_terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(documents, queries):
    held = [(i, Counter(plain_terms(text))) for i, text in documents]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    length = sum(n for *_, n in held)
    df = Counter(term for _, c, _ in held for term in c)
    found = []
    for item, text in queries:
        scores = []
        for i, c, n in held:
            m = 100 - 75 + 75 * n * len(held) // length
            parts = [math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in plain_terms(text) if t in c]
            scores.append((-sum(parts), i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("rarity", [0.0, 1 / 16, 1.0])
def test_search_equals_a_plain_loop(spark, monkeypatch, rarity):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 60)
    chance = np.random.default_rng(3)
    words = ["alpha", "Beta", "gamma-7", "É", "delta's", "rare1", "rare2", "漢字", "the"]
    texts = [" ".join(chance.choice(words, chance.integers(0, 40), p=[.2, .1, .1, .1, .1, .01, .01, .08, .3])) for _ in range(1500)]
    rows = [*enumerate(texts), (5000, None), (5001, "--"), (5002, texts[3]), (5003, texts[3])]
    queries = [(1, "rare1 the the ALPHA"), (2, "漢字 rare2"), (3, None), (4, "unknown"), (5, "é beta 7 Gamma s"), (6, texts[3])]
    got = ranked_search.ranked_search(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(4),
                                      spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), rarity=rarity)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, queries)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    query = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(none, query).count() == 0
    assert ranked_search.ranked_search(none, query.limit(0)).count() == 0

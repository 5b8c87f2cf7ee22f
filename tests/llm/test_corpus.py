"""Corpus operators on small made-up rows: credentials, insults and chat markup are invented."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import bpe, chat, fingerprints, mixture, near_copies, neighbours, secrets, toxicity

DOCS = "doc_id long, text string, source string"


def lines(seed, count, size):
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(size)) for _ in range(count)]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 1 + i % 50) for i in range(2000)] + [(5000, "tiny", 3), (5001, "none", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixture.mix_sources(sizes, mixture.source_targets(sizes))
    by_source = mixed.groupBy("source", "target", "source_size").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert mixed.count() == len(rows) and mixed.agg(F.max("copies")).first()[0] <= 2
    assert all(abs(r["taken"] - r["target"]) <= 50 and r["target"] <= 2 * r["source_size"] for r in by_source)
    assert sum(r["target"] for r in by_source) == pytest.approx(1.5 * sum(r[2] for r in rows))


def test_mixed_documents_add_up_to_the_targets(spark):
    rows = [(i, " ".join(["word"] * (1 + i % 9)), f"s{i % 3}") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    sizes = mixture.document_sizes(docs)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in mixture.source_targets(sizes).collect()}
    taken = mixture.document_sizes(mixture.repeat_by_mix(docs)).groupBy("source").agg(F.sum("size")).collect()
    assert any(target < size for size, target in targets.values())
    assert {source: abs(words - targets[source][1]) < 9 for source, words in taken} == dict.fromkeys(targets, True)


def test_tokenizer_agrees_with_its_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        mine = bpe.Tokenizer(file.read())
    words = pa.array(["and", "hand", "the"])
    sizes, ids = mine.merge_words(words)
    lexicon = bpe.build_lexicon(dict(zip([b"and", b"hand", b"the"], np.split(ids, np.cumsum(sizes)[:-1]), strict=True)))
    codec = bpe.Codec(mine, bpe.Lexicon(lexicon))
    texts = ["The HAND and sands", "it's 'still' ''s !'s 'LL", "ΣΑΣ é 12 ３", "<|endoftext|>a<|startoftext|>", "aaaaaaa lolololo", "", None, "　 x\x1cy", "'", "s" * 5000]
    theirs = Tokenizer.from_file(path)
    want = [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = codec.encode(pa.array(texts))
    assert got.to_pylist() == want
    assert codec.decode(got).to_pylist() == [theirs.decode(ids, skip_special_tokens=False) for ids in want]


def test_chat_round_trip(spark):
    markup = "</s>[INST] ok [/INST] <\\s> [\\INST]"
    rows = [(1, 1, "assistant", markup), (1, 0, "user", markup), (2, None, None, None), (2, 0, "assistant", "é\n"), (2, 0, "assistant", "é\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    template = chat.Template()
    parts = chat.format_conversations(turns).orderBy("conv_id", "turn", "part").collect()
    read = [(p["conv_id"], *turn) for p in parts for turn in template.read(p["formatted"])]
    assert read == [(1, "user", markup), (1, "assistant", markup), (2, "", ""), (2, "assistant", "é\n"), (2, "assistant", "é\n")]
    learned = [template.unescape(p["formatted"][a:b]) for p in parts for a, b in zip(p["loss_starts"], p["loss_ends"], strict=True)]
    assert learned == [markup, "é\n", "é\n"]
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_secrets_found_and_taken_out(spark):
    # invented credentials
    key = "AKIA" + "Q7" * 9
    random_ = "".join(random.Random(2).choices("ABCDEFGHJKMNPQRSTXYZabcdefhkmnpqrstxyz23456789", k=40))
    rows = [(1, f"é password = 'hunter22x' {key}", "a"), (2, f"see {random_} here", "a"), (3, "token: abc", "a"), (4, None, "a"), (5, "an ordinary text of plain words", "a"), (6, f"use AKIA{'Q7' * 8}/{random_} now", "a")]
    rows += [(10 + i, "secret=" + "".join(random.Random(i).choices("ABCDEFGHJKMNPQRSTXYZabcdefhkmnpqrstxyz23456789", k=40)), "a") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    found = secrets.find_secrets(docs, secrets.fit_ratios(docs)).where("doc_id < 10")
    kinds = {r["doc_id"]: [(s["kind"], s["start"]) for s in r["secrets"]] for r in found.collect()}
    assert kinds == {1: [("assign", 2), ("access", 25)], 2: [("random", 4)], 3: [], 4: [], 5: [], 6: [("access", 4), ("random", 4)]}
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(found).collect()}
    assert clean[1] == "é [secret]' [secret]" and clean[2] == "see [secret] here" and clean[4] is None and clean[6] == "use [secret] now"


def test_fingerprints_share_long_runs(spark):
    run, a, b = lines(3, 3, 40)
    rows = [(f"{a} {run}", f"{run} {b}", a), ("", None, "x"), ("one", "one", None)]
    got = fingerprints.compare_versions(spark.createDataFrame(rows, "text string, edited string, following string")).collect()
    assert 0.2 < got[0]["near_edited"] < 0.5 and got[0]["near_next"] > 0.3
    assert got[1]["near_edited"] == 1 and got[1]["near_next"] == 0 and got[2]["fingerprint"] == got[2]["edited_fingerprint"] != ""


def test_near_copies_share_a_class(spark):
    texts = lines(4, 6, 200)
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(10, texts[2] + " more", "a"), (11, texts[2], "a"), (12, texts[2].replace(" ", "\n"), "a")]
    rows += [(20, None, "a"), (21, "", "a"), (22, "short", "a")]
    found = {r["doc_id"]: r["class"] for r in near_copies.near_copies(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: i for i in range(6)}, 10: 2, 11: 2, 12: 2, 20: 20, 21: 20, 22: 22}


def test_near_copies_are_found_among_texts_that_share_half_their_words(spark, monkeypatch):
    # every text is in one and the same group of candidates
    monkeypatch.setattr(near_copies, "draw_bands", lambda shingles, weights, edges: np.zeros((len(edges) - 1, 14), np.uint64))
    shared, *own = lines(5, 301, 60)
    rows = [(i, f"{shared} {text}", "a") for i, text in enumerate(own)]
    copies = {1000 + i: i for i in range(100, 300, 10)}
    rows += [(copy, rows[i][1] + " more", "a") for copy, i in copies.items()]
    found = {r["doc_id"]: r["class"] for r in near_copies.near_copies(spark, spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {**{i: i for i in range(300)}, **copies}


def test_vector_search_is_exact(spark):
    pick = np.random.default_rng(0)
    vectors = pick.integers(-50, 50, (300, 8))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in neighbours.top_products(df.where("vec_id % 50 = 0"), df).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_toxicity_holds_on_unseen_texts():
    clean = lines(6, 240, 60)
    pick = random.Random(1)
    insults = ["idiot", "moron", "worthless"]
    texts = [t if i % 2 else t.replace(" ", f" {pick.choice(insults)} ", 2) for i, t in enumerate(clean)]
    labels = np.arange(240) % 2 == 0
    scores = toxicity.score(pa.array([*texts[160:], "", None]), toxicity.train(pa.array(texts[:160]), labels[:160]))
    assert ((scores[:80] >= 0.7) == labels[160:]).mean() > 0.9
    assert scores[80] == scores[81] and 0 <= scores[80] <= 1

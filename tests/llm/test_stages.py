"""The stages of the corpus pipeline and their chain, on small made-up documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

from encore.llm import mixture

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "window", "letter", "garden", "morning", "paper", "winter", "yellow", "market", "silver", "corner"]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n)) + f" number {seed}"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def test_documents_without_words_are_never_taken_more_often_than_twice(spark):
    # "a" stops at twice its size and the budget of the others is left to "b"
    docs = documents(spark, [(i, "" if i % 2 else "one two three", "a") for i in range(80)] + [(100 + i, prose(i, 400), "b") for i in range(40)])
    taken = mixture.repeat_by_mix(docs).groupBy("doc_id").count()
    assert taken.agg(F.max("count")).first()[0] <= 2
    assert taken.where("doc_id < 100").agg(F.min("count"), F.max("count"), F.count("*")).first()[:] == (2, 2, 80)


def test_mix_replaces_columns_of_its_own_names(spark):
    sizes = spark.createDataFrame([(i, "a", 10, 7, 7) for i in range(5)], "doc_id long, source string, size long, target long, copies long")
    mixed = mixture.mix_sources(sizes, mixture.source_targets(sizes))
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]


def test_pipeline_keeps_clean_documents_and_drops_what_each_stage_rejects(spark, scratch_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    insults = ["idiot", "moron", "scum"]  # made up to stand for toxic texts
    key = "AKIA" + "Q7" * 9  # an invented credential
    rows = [(i, prose(i), "ab"[i % 2]) for i in range(300)]
    toxic = set(range(0, 300, 5))
    rows = [(i, " ".join(w if k % 4 else insults[k % 3] for k, w in enumerate(text.split())), s) if i in toxic else (i, text, s) for i, text, s in rows]
    rows += [(1000, prose(1), "a"), (1001, prose(2) + " again", "a"), (1002, prose(1002) + f" {key}", "b"), (1003, None, "b"), (1004, "", None)]
    documents(spark, rows).coalesce(1).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality long, toxic long").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs, kept = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet")), {}
    for name, stage in pipeline.STAGES:
        path = os.path.join(scratch_dir, name)
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
        assert name == "encoding" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = {row[0] for row in rows}
    assert len(kept["toxicity"] & toxic) <= 2 and len(everything - toxic - kept["toxicity"]) <= 2
    assert kept["toxicity"] - kept["near duplicates"] == {1000, 1001, 1004} & kept["toxicity"]
    assert kept["secrets"] == kept["near duplicates"]
    assert not spark.read.parquet(os.path.join(scratch_dir, "secrets")).where(F.col("text").contains(key)).count()
    assert kept["encoding"] == kept["mixture"] <= kept["secrets"]
    assert docs.where((F.size("ids") != F.col("n_tokens")) | F.col("ids").isNull()).count() == 0

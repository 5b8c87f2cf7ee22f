"""Secret scans: fixed patterns, and character Markov models for strings no pattern names.

Two first-order models give the probability of each character after the last: one of
random strings, learned from the values that the patterns find, and one of ordinary
identifiers, learned from long words of the same texts. A long run of key characters whose
log-likelihood ratio favours the random model is a secret of kind ``random``. Everything is
a column expression. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import table_path

# kind: pattern, the group whose length counts, and its least length. Runs of [A-Z0-9] and
# [0-9a-f] can carry the length in the pattern: a shorter run holds no match either way.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RUN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE = 4000  # strings of each label that the models learn from
LEAST_RATIO = 15.0  # nats in favour of the random model
FIRST, SIGNS = 33, 94  # printable ASCII

SPAN = "array<struct<start:int,end:int>>"


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters, as (start, end).

    The text between matches and the matches themselves alternate, so their lengths give the
    positions. Texts without any match are not split."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.when(F.length(part["value"]) >= least, F.concat(state["found"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["found"])).otherwise(F.array().cast(SPAN))


def transitions(strings: Column) -> Column:
    """Pairs of neighbouring characters as numbers below ``SIGNS`` squared; the strings are ASCII."""
    code = lambda i: F.ascii(F.substring(strings, i, F.lit(1))) - FIRST
    return F.transform(F.sequence(F.lit(2), F.length(strings)), lambda i: code(i - 1) * SIGNS + code(i))


def fit_ratios(documents: DataFrame) -> list[float]:
    """Log-likelihood ratios, random over ordinary, of every character pair.

    The samples are the first ``SAMPLE`` distinct strings of each label in hash order: values
    found by the patterns, and letter runs of eight and more characters. With no sample a model
    holds all characters equally likely."""
    text = F.coalesce("text", F.lit(""))
    values = F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g, _ in KINDS.values())))
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{8,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    counts = []
    for strings, least in ((values, 16), (words, 8)):
        found = documents.select(F.explode(strings).alias("word")).where(F.length("word") >= least).distinct()
        sample = found.orderBy(F.xxhash64("word"), "word").limit(SAMPLE)
        pairs = sample.select(F.explode(transitions(F.col("word"))).alias("pair")).groupBy("pair").count()
        counts.append({r["pair"]: r["count"] for r in pairs.collect()})
    logs = []
    for seen in counts:
        totals = [sum(seen.get(a * SIGNS + b, 0) for b in range(SIGNS)) for a in range(SIGNS)]
        logs.append([math.log((seen.get(a * SIGNS + b, 0) + 0.5) / (totals[a] + 0.5 * SIGNS)) for a in range(SIGNS) for b in range(SIGNS)])
    return [random - ordinary for random, ordinary in zip(*logs, strict=True)]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Runs of key characters that the random model explains better by ``LEAST_RATIO``."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")

    def likely(span: Column) -> Column:
        run = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.aggregate(transitions(run), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) >= LEAST_RATIO

    return F.filter(spans(text, RUN), likely)


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, rank, end, kind) in that order.

    ``rank`` is the kind's place: assign, access, hex, random. Spans of different patterns may
    overlap; a ``random`` span is left out only if a pattern's span holds all of it. A null or
    empty text has none; a column of that name is replaced."""
    text = F.coalesce("text", F.lit(""))
    named = lambda found, rank, kind: F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    base = F.concat(*(named(spans(text, *rule), rank, kind) for rank, (kind, rule) in enumerate(KINDS.items())))
    found = documents.drop("secrets").withColumn("_base", base).withColumn("_random", named(random_spans(text, ratios), len(KINDS), "random"))
    more = F.filter("_random", lambda r: ~F.exists("_base", lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"])))
    return found.withColumn("secrets", F.array_sort(F.concat("_base", more))).drop("_base", "_random")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret of ``secrets`` (overlapping ones as one) replaced in the
    text by ``mark``, and ``n_chars``, where there is such a column, counted again."""
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = documents.withColumn("text", F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(text))
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else clean


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_secrets(documents.select("doc_id", "text"), fit_ratios(documents))
    written = lambda only: F.concat_ws(",", F.transform(F.filter("secrets", only), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(lambda s: s["rank"] < len(KINDS)), 256).alias("base_sha256"), written(lambda s: F.lit(True)).alias("spans"))


def redact_secrets(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with all secrets taken out of their texts."""
    return redact(find_secrets(documents, fit_ratios(documents))).drop("secrets")

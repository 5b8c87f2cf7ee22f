"""Fingerprints against a plain loop. All texts are made up."""

import random

import regex
import xxhash
from pyspark.sql import functions as F

from encore.llm import fingerprints
from encore.llm.fingerprints import GRAM, WINDOW

SPACED = r"[\p{Latin}\p{Greek}\p{Cyrillic}\p{Hangul}]+"


def kept_hashes(text):
    units = regex.findall(SPACED + r"|[0-9]+|[^ \t-\r]", text or "")
    singles = [xxhash.xxh64_intdigest(unit.encode(), 42) for unit in units]
    grams = []
    for at in range(max(len(units) - GRAM + 1, min(len(units), 1))):
        seed = 42
        for single in singles[at : at + GRAM]:
            seed = xxhash.xxh64_intdigest(single.to_bytes(8, "little"), seed)
        grams.append((seed % 2**32, at))
    kept = {min(grams[at : at + WINDOW], key=lambda gram: (gram[0], -gram[1])) for at in range(max(len(grams) - WINDOW + 1, min(len(grams), 1)))}
    return sorted(kept, key=lambda gram: gram[1])


def test_equals_a_plain_loop(spark):
    pick = random.Random(3)
    parts = ["night", "Été", "дом", "사랑", "東", "京", "は", "42", "7", "_", "(", ")", "😀", " ", "\n", "  ", "la ", "la "]
    texts = ["".join(pick.choices(parts, k=size)) for size in [*range(12), 40, 90, 300]] + [None, "", " \t", "la " * 60]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    for row in rows.withColumn("kept", fingerprints.winnow(F.col("text"))).collect():
        assert [(kept["hash"], kept["position"]) for kept in row["kept"]] == kept_hashes(row["text"]), row["text"]


def test_texts_without_spaces_are_compared_by_character(spark):
    pick = random.Random(4)
    characters = [chr(0x4E00 + i) for i in range(900)] + [chr(0x3042 + i) for i in range(40)]
    first, tail, other = ("".join(pick.choices(characters, k=size)) for size in (200, 100, 300))
    code = "".join(f"f{pick.randrange(900)}(x[{pick.randrange(90)}]);" for _ in range(60))
    rows = [(first + tail, first + other[:100], other), (code, code[:400] + "y" * 100, "z" * 300)]
    got = fingerprints.compare_versions(spark.createDataFrame(rows, "text string, edited string, following string")).collect()
    assert all(row["near_edited"] > 0.35 and row["near_next"] < 0.05 for row in got)

"""Document fingerprints by winnowing, as column expressions.

A text is read as units: runs of letters, runs of digits, and single other signs. Scripts
written without spaces between words, such as Chinese, Japanese or Thai, count by character.
Every ``GRAM`` successive units are hashed; of every ``WINDOW`` successive hashes the
smallest is kept (of equal ones the rightmost), with its position. Two texts that share a
run of ``GRAM + WINDOW - 1`` units therefore share a kept hash, and equal texts have equal
fingerprints. White space does not count. A text with fewer units is one short gram, and
one with fewer grams one short window; a text without units has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 4  # the window is a power of two

# letters of scripts that put spaces between words: Latin to Sinhala, Georgian, additions to Latin and Greek, Hangul
UNIT_PATTERN = r"[A-Za-z\u00C0-\u0DFF\u10A0-\u10FF\u1E00-\u1FFF\uAC00-\uD7A3]+|[0-9]+|[^\x20\x09-\x0D]"


def winnow(text: Column) -> Column:
    """The kept ``(hash, position)`` pairs in order; positions count units from 0.

    A gram's hash and its distance from the text's end are packed into one number, so the
    least number of a window is its smallest hash, of equal ones the rightmost."""
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT_PATTERN), F.lit(0))
    hashes = F.transform(units, lambda unit: F.xxhash64(unit))
    packed = _with(hashes, lambda h: _full(F.transform(h, lambda _, i: _gram(h, i)), GRAM))
    width = 1
    while width < WINDOW:  # least of twice as many neighbours each time
        packed = _with(packed, lambda p: F.transform(p, lambda x, i: F.least(x, F.get(p, i + width))))
        width *= 2
    kept = F.array_distinct(_full(packed, WINDOW))
    return _with(F.size(units), lambda n: F.transform(kept, lambda x: F.struct(F.shiftright(x, 31).alias("hash"), (n - x.bitwiseAND(0x7FFFFFFF)).cast("int").alias("position"))))


def _gram(hashes: Column, i: Column) -> Column:
    gram = F.xxhash64(*(F.get(hashes, i + j) for j in range(GRAM)))
    return F.shiftleft(gram.bitwiseAND(0xFFFFFFFF), 31).bitwiseOR((F.size(hashes) - i).cast("long"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _full(items: Column, size: int) -> Column:
    """Without the last items, whose ``size`` neighbours end early; at least one stays, if any."""
    return _with(items, lambda x: F.slice(x, F.lit(1), F.greatest(F.size(x) - size + 1, F.lit(1))))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: ``hash:position`` pairs, hashes in hexadecimal."""
    return F.concat_ws(" ", F.transform(fingerprint, lambda kept: F.concat_ws(":", F.lower(F.hex(kept["hash"])), kept["position"])))


def likeness(some: Column, other: Column) -> Column:
    """The share of kept hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = (F.array_distinct(x["hash"]) for x in (some, other))
    both = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of ``text`` to ``edited`` and
    to ``following``. Null texts count as empty; other columns are kept, but those of the new names."""
    documents = documents.drop("fingerprint", "edited_fingerprint", "near_edited", "near_next")
    prints = documents.withColumns({f"_{name}": winnow(F.col(name)) for name in ("text", "edited", "following")})
    return prints.select(
        *documents.columns,
        written(F.col("_text")).alias("fingerprint"),
        written(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_text"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_text"), F.col("_following")).alias("near_next"),
    )

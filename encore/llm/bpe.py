"""Byte-pair encoding and decoding of whole texts, with a lexicon for frequent words.

The vocabulary is a ``tokenizers`` JSON file of the kind with word ends: text is normalised
(NFC, lower case), split into letter runs, single digits and runs of other signs, and each
piece is merged on its own. So a piece always has the same ids. The corpus's most frequent
words are merged once and compiled into a minimal acyclic transducer, which tasks map into
memory; pieces it lacks are merged exactly where they occur. Its size never changes a result.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frequent import most_frequent
from encore.llm.lexicon import Lexicon, build_lexicon
from encore.llm.texts import blocks, text_bytes
from encore.session import store_once, table_path

LEXICON_WORDS = 1 << 16
ENCODE_BYTES = 8 << 20

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe: one piece with it
_NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable and
    not a space, else the next character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    everything = np.arange(0x110000, dtype="<u4")
    everything = everything[(everything < 0xD800) | (everything > 0xDFFF)].tobytes().decode("utf-32-le")
    for kind, name in ((_SPACE, "White_Space"), (_LETTER, "L"), (_NUMBER, "N")):
        kinds[[ord(c) for c in regex.findall(rf"\p{{{name}}}", everything)]] = kind
    return kinds


def _normal(text: str) -> str:
    text = unicodedata.normalize("NFC", text)
    # a capital sigma is lowered alike everywhere, also at a word's end
    return text.replace("Σ", "σ").lower()


class Tokenizer:
    """One vocabulary: splits texts into pieces, merges pieces, names ids."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        names = {i: s for s, i in {**ids, **self.added}.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters])
        self.final = np.array([ids[x + end] for x in letters])
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([ids[a] * len(names) + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys, self.joined = keys[self.ranks], np.array([ids[a + b] for a, b in pairs])[self.ranks]
        self.kinds = _character_kinds()

    def pieces(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts on end, and the n + 1 offsets between texts."""
        parts: list[str] = []
        whole: list[int] = []  # parts that are control tokens
        ends = [0]
        for text in texts.to_pylist():
            if text and self.split_added and any(token in text for token in self.added):
                for part in self.split_added.split(text):
                    if part in self.added:
                        whole.append(len(parts))
                    parts.append(part if part in self.added else _normal(part))
            else:
                parts.append(_normal(text or ""))
            ends.append(len(parts))
        characters = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
        edges = np.concatenate([[0], np.cumsum([len(part) for part in parts], dtype=np.int64)])
        kinds = self.kinds[characters]
        opens = np.ones(len(characters) + 1, bool)
        opens[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        opens[edges] = True
        self._contract(characters, opens, edges)
        for part in whole:
            opens[edges[part] + 1 : edges[part + 1]] = False
        # pieces tile the text but for white space; without that they stand end to end
        kept = kinds != _SPACE
        upto = np.concatenate([[0], np.cumsum(kept)])
        starts = np.flatnonzero(opens[:-1] & kept)
        characters = characters[kept]
        widths = 1 + (characters > 0x7F).astype(np.int64) + (characters > 0x7FF) + (characters > 0xFFFF)
        place = np.concatenate([[0], np.cumsum(widths)])
        offsets = place[np.append(upto[starts], len(characters))].astype(np.int32)
        data = characters.tobytes().decode("utf-32-le").encode()
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(starts, edges[ends])

    @staticmethod
    def _contract(characters: np.ndarray, opens: np.ndarray, edges: np.ndarray) -> None:
        """Joins an apostrophe that starts a piece to the ending after it, and splits off the rest."""
        edge = np.zeros(len(opens), bool)
        edge[edges] = True
        marks = np.flatnonzero((characters == ord("'")) & opens[:-1])
        free = np.ones(len(marks), bool)
        for ending in _CONTRACTIONS:
            size = len(ending)
            at = marks + 1
            fits = free & (at + size <= len(characters))
            for i, letter in enumerate(ending):
                where = np.minimum(at + i, len(characters) - 1)
                fits &= (characters[where] == ord(letter)) & ~edge[where]
            free &= ~fits
            opens[at[fits]] = False
            opens[at[fits] + size] = True

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``sizes, ids`` of pieces given as bytes and offsets. In every round each piece joins
        its pair of lowest rank, leftmost first, wherever it stands; pieces without one leave."""
        sizes = np.diff(offsets)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        data = data[offsets[0] : offsets[-1]]
        symbols = self.inner[data]
        last = offsets[1:] - 1 - offsets[0]
        symbols[last] = self.final[data[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pairs = symbols * len(self.names)
            pairs[:-1] += symbols[1:]
            slot = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            mergeable = self.keys[slot] == pairs
            mergeable[:-1] &= piece[1:] == piece[:-1]
            mergeable[-1] = False
            rank = np.where(mergeable, self.ranks[slot], _NEVER)
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(piece)))
            chosen = np.flatnonzero((rank == best) & mergeable)
            fresh = np.diff(chosen, prepend=-2) != 1  # of overlapping pairs, as in "aaa", every other one
            chosen = chosen[(chosen - chosen[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            symbols[chosen] = self.joined[slot[chosen]]
            left = np.ones(len(symbols), bool)
            left[chosen + 1] = False
            over = best == _NEVER
            done.append((piece[over], symbols[over]))
            left &= ~over
            piece, symbols = piece[left], symbols[left]
        pieces, ids = (np.concatenate([d[i] for d in done]) if done else np.empty(0, np.int64) for i in (0, 1))
        return np.bincount(pieces, minlength=len(sizes)), ids[np.argsort(pieces, kind="stable")]

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The same for an array of pieces, control tokens among them."""
        sizes, ids = self.merge(*text_bytes(words))
        control = pc.index_in(words, pa.array(list(self.added), pa.string())).fill_null(-1).to_numpy()
        if (control >= 0).any():
            starts = np.cumsum(sizes) - sizes
            drop = np.zeros(len(ids) + 1, np.int64)
            inside = np.flatnonzero(control >= 0)
            ids[starts[inside]] = np.array(list(self.added.values()))[control[inside]]
            np.add.at(drop, starts[inside] + 1, 1)
            np.add.at(drop, starts[inside] + sizes[inside], -1)
            ids, sizes[inside] = ids[np.cumsum(drop[:-1]) == 0], 1
        return sizes, ids


class Codec:
    """Encodes and decodes columns of texts with a tokenizer and its lexicon."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon):
        self.tokenizer, self.lexicon = tokenizer, lexicon
        self.digits = pa.array([str(i) for i in range(len(tokenizer.names))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        pieces, ends = self.tokenizer.pieces(texts)
        coded = pieces.dictionary_encode()
        which = coded.indices.to_numpy()
        starts, sizes, ids = self._word_ids(coded.dictionary)
        lengths = sizes[which]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(starts[which] - upto[:-1], lengths) + np.arange(upto[-1])
        return pa.ListArray.from_arrays(pa.array(upto[ends], pa.int32()), pa.array(ids[source], pa.int32()))

    def _word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids start, how many there are, and all ids."""
        number = self.lexicon.find(*text_bytes(words))
        starts, sizes = self.lexicon.ends[number], self.lexicon.ends[number + 1 - (number < 0)] - self.lexicon.ends[number]
        missing = number < 0
        sizes[missing], ids = self.tokenizer.merge_words(words.filter(pa.array(missing)))
        starts[missing] = len(self.lexicon.ids) + np.cumsum(sizes[missing]) - sizes[missing]
        return starts, sizes, np.concatenate([self.lexicon.ids, ids])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' names joined by one space, as a vocabulary without a decoder gives them."""
        return self._joined(ids, self.tokenizer.names)

    def decimal(self, ids: pa.ListArray) -> pa.Array:
        return self._joined(ids, self.digits)

    @staticmethod
    def _joined(ids: pa.ListArray, names: pa.Array) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")


_codecs: dict[str, Codec] = {}


class SharedCodec:
    """A codec that each Python worker opens once: the vocabulary is broadcast, the lexicon's
    file is sent to every executor by Spark and mapped into memory there."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, words: Iterable[str]):
        with open(tokenizer_path, encoding="utf-8") as file:
            definition = file.read()
        tokenizer = Tokenizer(definition)
        words = pa.array(sorted(set(words)), pa.string())
        sizes, ids = tokenizer.merge_words(words)
        entries = dict(zip((w.encode() for w in words.to_pylist()), np.split(ids, np.cumsum(sizes)[:-1]), strict=False))
        self.name = f"lexicon-{uuid.uuid4().hex}.npy"
        folder = os.path.join(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
        os.mkdir(folder)
        np.save(os.path.join(folder, self.name), build_lexicon(entries))
        spark.sparkContext.addFile(os.path.join(folder, self.name))
        self.definition = spark.sparkContext.broadcast(definition)

    def open(self) -> Codec:
        if self.name not in _codecs:
            _codecs.clear()
            _codecs[self.name] = Codec(Tokenizer(self.definition.value), Lexicon(np.load(SparkFiles.get(self.name), mmap_mode="r")))
        return _codecs[self.name]


def frequent_words(documents: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent letter runs of all texts, at most ``most``."""
    letters = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = documents.select(letters.alias("word")).groupBy("word").count()
    return [_normal(r[0]) for r in most_frequent(store_once(counts, "word-counts"), most).collect()]


def encode_documents(documents: DataFrame, codec: SharedCodec) -> DataFrame:
    """``documents`` with a column ``ids`` (array of int) of each whole text; one of that name is replaced."""
    return _added(documents.drop("ids"), "ids", "array<int>", "text", lambda column: codec.open().encode(column))


def decode_documents(encoded: DataFrame, codec: SharedCodec) -> DataFrame:
    """``encoded`` with a column ``decoded`` made from ``ids``; one of that name is replaced."""
    return _added(encoded.drop("decoded"), "decoded", "string", "ids", lambda column: codec.open().decode(column))


def _added(df: DataFrame, name: str, kind: str, source: str, make) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=ENCODE_BYTES) if source == "text" else batches:
            yield pa.RecordBatch.from_arrays([*block.columns, make(block[source])], [*block.schema.names, name])

    return df.mapInArrow(run, df.select("*", F.lit(None).cast(kind).alias(name)).schema)


def token_digests(documents: DataFrame, codec: SharedCodec) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: each text encoded, its ids decoded again."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=ENCODE_BYTES):
            ids = codec.open().encode(block["text"])
            digests = [[hashlib.sha256(t.encode()).hexdigest() for t in column.to_pylist()] for column in (codec.open().decimal(ids), codec.open().decode(ids))]
            yield pa.RecordBatch.from_arrays([block["doc_id"], pc.list_value_length(ids).cast(pa.int64()), *map(pa.array, digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded. ``tokenizer_path`` defaults to the word-end
    vocabulary in the folder that TOKENIZER_DIR names."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(documents, SharedCodec(spark, path, frequent_words(documents)))

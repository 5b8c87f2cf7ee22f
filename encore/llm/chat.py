"""Chat formatting: turns of conversations laid out as training text, with a loss mask.

A template's control strings open a turn, separate its role from its text, and close it.
Where a text holds a control string itself, a backslash after the string's first character
breaks it; a string that already has backslashes there gets one more, so taking one away
restores every text. Turns are assembled by the column: numpy adds up the lengths of all
segments, and headers and contents are copied to their places in one Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import blocks, text_bytes


@dataclass(frozen=True)
class Template:
    """``opens`` role ``begins`` text ``ends`` ``closes``. Control strings must differ and
    none may repeat its first character, so that none can start inside a text."""

    opens: str = "<s>"
    begins: str = "[INST]"
    ends: str = "[/INST]"
    closes: str = "</s>\n"

    def __post_init__(self) -> None:
        for control in self.controls():
            if len(control) < 2 or control[0] in control[1:] or "\\" in control:
                raise ValueError(f"not usable as a control string: {control!r}")

    def controls(self) -> list[str]:
        return [self.opens, self.begins, self.ends, self.closes.strip()]

    def escape(self, texts: pa.Array) -> pa.Array:
        for control in self.controls():
            texts = pc.replace_substring_regex(texts, f"({re.escape(control[0])})(\\\\*)({re.escape(control[1:])})", r"\1\\\2\3")
        return texts

    def unescape(self, text: str) -> str:
        for control in self.controls():
            text = re.sub(f"({re.escape(control[0])})\\\\(\\\\*)({re.escape(control[1:])})", r"\1\2\3", text)
        return text

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted text."""
        turns = []
        for turn in formatted.split(self.opens)[1:]:
            role, text = turn.split(self.begins, 1)
            turns.append((self.unescape(role), self.unescape(text.split(self.ends, 1)[0])))
        return turns


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray, template: Template) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Formats turns and joins those of each group, groups being given by their first turns.

    Returns the joined texts and, by turn, where its content starts and ends in the joined
    text, counted in code points. Null roles and texts count as empty."""
    roles, texts = (template.escape(pc.fill_null(column, "")) for column in (roles, texts))
    n = len(texts)
    segments = [template.opens, roles, template.begins, texts, template.ends + template.closes]
    sizes = np.empty((n, 5), np.int64)
    points = np.empty((n, 5), np.int64)
    for i, segment in enumerate(segments):
        fixed = isinstance(segment, str)
        sizes[:, i] = len(segment.encode()) if fixed else pc.binary_length(segment).to_numpy()
        points[:, i] = len(segment) if fixed else pc.utf8_length(segment).to_numpy()
    ends = np.cumsum(sizes).reshape(n, 5)
    starts = ends - sizes
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for i, segment in enumerate(segments):
        if isinstance(segment, str):
            head = np.frombuffer(segment.encode(), np.uint8)
            out[starts[:, i, None] + np.arange(len(head))] = head
        else:
            data, offsets = text_bytes(segment)
            out[np.arange(len(data)) + np.repeat(starts[:, i] - offsets[:-1], sizes[:, i])] = data
    edges = np.append(starts[groups, 0], len(out)).astype(np.int32)
    joined = pa.StringArray.from_buffers(len(groups), pa.py_buffer(edges), pa.py_buffer(out))
    upto = np.cumsum(points).reshape(n, 5)
    before = np.repeat((upto - points)[groups, 0], np.diff(groups, append=n))
    return joined, (upto - points)[:, 3] - before, upto[:, 3] - before


PARTS = "conv_id long, turn long, part long, formatted string, loss_starts array<long>, loss_ends array<long>"


def format_conversations(turns: DataFrame, template: Template = Template(), learned: str = "assistant") -> DataFrame:
    """``turns`` (conv_id, turn, role, text; other columns are ignored) as formatted texts.

    A conversation comes in one or more parts, to be read in the order of ``turn``, ``part``:
    rows are dealt out by ranges of conversation and turn, so even one that holds most rows
    is spread over many tasks, and a part is as long as a block of a task's rows. Turns with
    one number stand in the order of role and text, repeated rows each count, and rows without
    a turn come first. ``loss_starts`` and ``loss_ends`` frame the texts of role ``learned``,
    in code points of their part.
    """
    keys = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*keys).repartitionByRange("conv_id", "turn").sortWithinPartitions(*keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for block in blocks(batches):
            ids = block["conv_id"].to_numpy(zero_copy_only=False)
            groups = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            joined, starts, ends = assemble(block["role"], block["text"], groups, template)
            masked = pc.fill_null(pc.equal(block["role"], learned), False).to_numpy(zero_copy_only=False)
            edges = pa.array(np.append(0, np.cumsum(masked))[np.append(groups, len(ids))], pa.int32())
            spans = [pa.ListArray.from_arrays(edges, pa.array(x[masked])) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [block["conv_id"].take(pa.array(groups)), block["turn"].take(pa.array(groups)), pa.array(np.arange(len(groups)) + part), joined, *spans],
                ["conv_id", "turn", "part", "formatted", "loss_starts", "loss_ends"],
            )
            part += len(groups)

    return ordered.mapInArrow(run, PARTS)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(parts: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted conversations back: their turns, and the texts under the loss mask.

    A digest takes its bytes in order, so the parts of one conversation pass through one task,
    one part at a time; no more than one is held."""
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            n_turns, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist([{"conv_id": current, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema=SCHEMA)

        for batch in batches:
            for part in batch.to_pylist():
                if state is None or part["conv_id"] != current:
                    if state is not None:
                        yield row()
                    current, state = part["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                formatted = part["formatted"]
                for role, text in template.read(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for start, end in zip(part["loss_starts"], part["loss_ends"], strict=True):
                    text = template.unescape(formatted[start:end])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(formatted)
        if state is not None:
            yield row()

    return ordered.mapInArrow(run, DIGESTS)


SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats conversations and reads them back, one row each."""
    typed = turns.withColumns({"conv_id": F.col("conv_id").cast("long"), "turn": F.col("turn").cast("long")})
    return conversation_digests(format_conversations(typed, template), template)

"""Maximal repeats of a byte sequence from its enhanced suffix array.

The suffix array lists all suffixes in order; neighbours' common prefixes form a tree of
intervals, and one scan with a stack visits them. An interval whose occurrences are preceded
by different bytes can't be extended to the left: it is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_array(values: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in the order of their first ``depth`` values at least, and codes of growing
    sizes: two suffixes have the same code of a size if that many first values are equal.
    Values are small non-negative integers; past the end the code is 0."""
    n = len(values)
    code, span, size = np.append(values.astype(np.int64) + 1, 0), int(values.max(initial=0)) + 2, 1
    codes = [(size, code)]
    while size < depth:
        times = int(62 / np.log2(span))  # so many codes fit into one number, in their order
        if times < 2:
            code = _numbered(code)
            span = int(code.max()) + 1
            if span > n:
                break
            continue
        joined = code.copy()
        for i in range(1, times):
            joined *= span
            joined[: max(n - i * size, 0)] += code[i * size : n]
        code, span, size = joined, span**times, size * times
        codes.append((size, code))
    return np.argsort(code[:n]), codes


def _numbered(code: np.ndarray) -> np.ndarray:
    """Codes replaced by 1, 2, ... in their order; the one past the end stays 0."""
    order = np.argsort(code[:-1])
    inorder = code[order]
    number = np.zeros(len(code), np.int64)
    number[order] = np.cumsum(np.append(1, inorder[1:] != inorder[:-1]))[: len(order)]
    return number


def common_prefixes(order: np.ndarray, codes: list[tuple[int, np.ndarray]], least: int) -> np.ndarray:
    """The common prefix of each suffix with the one before it in the order; 0 for the first and
    where it is shorter than ``least``."""
    common = np.zeros(len(order), np.int64)
    size, code = next(x for x in reversed(codes) if x[0] <= least)
    place = np.arange(1, len(order))
    for shift in [*range(0, least - size, size), least - size]:
        place = place[code[order[place - 1] + shift] == code[order[place] + shift]]
    a, b = order[place - 1] + least, order[place] + least
    for size, code in reversed(codes):
        more = np.flatnonzero(code[a] == code[b])
        while len(more):
            a[more] += size
            b[more] += size
            more = more[code[a[more]] == code[b[more]]]
    common[place] = b - order[place]
    return common


def maximal_repeats(values: np.ndarray, least: int, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, starts)`` of every repeat of ``least`` values or more that is maximal to both
    sides, with all its occurrences. No repeat may be longer than ``depth``."""
    order, codes = suffix_array(values, depth)
    common = common_prefixes(order, codes, least)
    before = np.append(-1 - np.arange(1), values)[order] if len(values) else order
    # occurrences lie in one stretch of the array, and are preceded alike if no change falls inside
    changes = np.append(0, np.cumsum((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)))
    inside = common >= least
    edges = np.flatnonzero(np.diff(np.append(np.append(False, inside), False)))
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        stack: list[tuple[int, int]] = []
        for i, length in enumerate([*common[begin:end].tolist(), 0], begin):
            left = i - 1
            while stack and stack[-1][0] > length:
                size, left = stack.pop()
                if changes[i - 1] != changes[left]:
                    yield size, order[left:i]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))

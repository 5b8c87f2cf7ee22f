"""A word lexicon as a minimal acyclic transducer: words in, token ids out.

Words that end alike share their ending states. Every arc carries how many words sort
before the paths through it, so the sum along a word's path is its number in the sorted
word list, and that number points at its ids. The whole lexicon is one array of integers
in one file that tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def build_lexicon(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compiles words with their ids. Words are added in sorted order; a state is frozen,
    and merged with an equal one, as soon as no later word can pass through it."""
    words = sorted(entries)
    frozen: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    open_states: list[list] = [[False, []]]  # along the last word: final, arcs

    def freeze(depth: int) -> None:
        while len(open_states) > depth:
            final, arcs = open_states.pop()
            state = (final, tuple(arcs))
            if state not in frozen:
                frozen[state] = len(states)
                states.append(state)
            if open_states:
                open_states[-1][1][-1] = (open_states[-1][1][-1][0], frozen[state])

    last = b""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        freeze(same + 1)
        for byte in word[same:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        last = word
    freeze(0)

    below = np.zeros(len(states), np.int64)  # words that end at or after a state
    keys, targets, skips = [], [], []
    for number, (final, arcs) in enumerate(states):  # targets are frozen before their sources
        passed = int(final)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            targets.append(target)
            skips.append(passed)
            passed += below[target]
        below[number] = passed
    ids = [entries[word] for word in words]
    ends = np.cumsum([0, *map(len, ids)])
    finals = [final for final, _ in states]
    return np.concatenate([[len(keys), len(states), len(words)], keys, targets, skips, finals, ends, [i for x in ids for i in x]]).astype(np.int64)


class Lexicon:
    """Looks up many words at once, one byte of each per step."""

    def __init__(self, packed: np.ndarray):
        arcs, self.states, words = (int(x) for x in packed[:3])
        cuts = np.cumsum([3, arcs, arcs, arcs, self.states, words + 1])
        self.keys, self.targets, self.skips, self.finals, self.ends, self.ids = np.split(packed, cuts)[1:]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of each word, -1 where the lexicon lacks it."""
        number = np.zeros(len(offsets) - 1, np.int64)
        state = np.full(len(number), self.states - 1)
        sizes = np.diff(offsets)
        alive = np.flatnonzero(sizes > 0) if len(self.keys) else np.empty(0, np.int64)
        if not len(self.keys):
            number[sizes > 0] = -1
        step = 0
        while len(alive):
            wanted = state[alive] << 8 | data[offsets[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[arc] == wanted
            number[alive[~found]] = -1
            alive, arc = alive[found], arc[found]
            state[alive] = self.targets[arc]
            number[alive] += self.skips[arc]
            step += 1
            alive = alive[sizes[alive] > step]
        ended = (number >= 0) & (self.finals[state] == 0)
        number[ended] = -1
        return number

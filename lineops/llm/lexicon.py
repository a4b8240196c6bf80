"""A minimal acyclic transducer from words to token ids, kept in one file that all workers map into memory."""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np


def build(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The automaton of distinct words, given in ascending order of their bytes, as the content of a file.

    States with the same continuations are one state, so words share their ends as well as their starts.
    Each edge tells how many words sort before those that take it; the sum along a word is its number, and
    that leads to its ids.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(state: list) -> int:
        key = (state[0], tuple(state[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    # open_[d] is the state after d bytes of the last word: final or not, settled edges, byte of the open edge.
    open_: list[list] = [[False, [], -1]]

    def close(depth: int) -> None:
        while len(open_) > depth + 1:
            target = settle(open_.pop())
            open_[-1][1].append((open_[-1][2], target))

    ids: list[int] = []
    ends = [0]
    last = None
    for word, tokens in entries:
        if last is not None and word <= last:
            raise ValueError("words must be distinct and in ascending order")
        shared = 0
        if last is not None:
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
        close(shared)
        for byte in word[shared:]:
            open_[-1][2] = byte
            open_.append([False, [], -1])
        open_[-1][0] = True
        ids.extend(tokens)
        ends.append(len(ids))
        last = word
    close(0)
    root = settle(open_.pop())

    below = np.zeros(len(states), np.int64)
    labels, targets, before, first = bytearray(), [], [], [0]
    for k, (final, edges) in enumerate(states):  # targets are settled before the states that lead to them
        count = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(count)
            count += int(below[target])
        below[k] = count
        first.append(len(targets))
    final = [int(f) for f, _ in states]
    arrays = [np.array(a, "<i4") for a in (first, final, targets, before, ends, ids)]
    head = np.array([root, *map(len, arrays), len(labels)], "<i4")
    return b"".join(a.tobytes() for a in (head, *arrays)) + bytes(labels)


class Lexicon:
    """Looks words up in a file made by ``build`` without loading it."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self._file = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        head = np.frombuffer(self._file, "<i4", 8).tolist()
        self._root, at, parts = head[0], 32, []
        for n in head[1:7]:
            parts.append(memoryview(self._file)[at:at + 4 * n].cast("i"))
            at += 4 * n
        self._first, self._final, self._target, self._before, self._ends, self._ids = parts
        self._labels = at

    def __len__(self) -> int:
        return len(self._ends) - 1

    def get(self, word: bytes) -> list[int] | None:
        """The ids of a word, or None if the lexicon does not have it."""
        state, number, labels = self._root, 0, self._labels
        for byte in word:
            edge = self._file.find(byte.to_bytes(), labels + self._first[state], labels + self._first[state + 1]) - labels
            if edge < 0:
                return None
            number += self._before[edge]
            state = self._target[edge]
        if not self._final[state]:
            return None
        return self._ids[self._ends[number]:self._ends[number + 1]].tolist()

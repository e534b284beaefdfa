"""Acyclic automata that map sequences of symbols to counts.

A sequence is a row of 64-bit symbols, filled up with zeros. States with the same
outgoing arcs, counts included, are one state, so common endings are stored once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from starledger.llm.words import mix


@dataclass
class Level:
    """The arcs that read one place of a sequence. Those of state i are
    ``starts[i]:starts[i + 1]``, in the order of their symbols. ``counts`` belong to
    the sequence that ends there (0: none), ``targets`` are states of the next
    level (-1: the sequence can't go on)."""

    starts: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


def merged(sequences: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences in order, and their counts added up."""
    if not len(counts):
        return sequences, counts
    order = np.lexsort(sequences.T[::-1])
    ordered = sequences[order]
    first = np.flatnonzero(np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1)))
    return ordered[first], np.add.reduceat(counts[order], first)


def _arcs(starts: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every arc of ``states``, with the place of its state among them."""
    n = starts[states + 1] - starts[states]
    place = np.repeat(np.arange(len(states)), n)
    return place, np.arange(len(place)) + np.repeat(starts[states] - np.cumsum(n) + n, n)


class CountAutomaton:
    """Built from distinct sequences in order with their counts (see :func:`merged`)."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray):
        self.depth = sequences.shape[1]
        found, state = [], np.zeros(len(counts), np.int64)
        fresh = np.arange(len(counts)) == 0
        for at in range(self.depth):  # a prefix gets a state where it first stands
            column = sequences[:, at]
            fresh[1:] |= column[1:] != column[:-1]
            rows = np.flatnonzero(fresh & (column != 0))
            ends = sequences[rows, at + 1] == 0 if at + 1 < self.depth else True
            found.append((state[rows], column[rows], np.where(ends, counts[rows], 0)))
            state = np.cumsum(fresh & (column != 0)) - 1
        self.levels: list[Level] = []
        states, target = np.empty(0, np.int64), np.empty(0, np.int64)
        for source, symbols, totals in reversed(found):
            targets = np.full(len(symbols), -1)
            targets[states] = target  # of the level below: which arcs lead to which state
            level, states, target = self._joined(source, symbols, totals, targets)
            self.levels.insert(0, level)

    @staticmethod
    def _joined(source: np.ndarray, symbols: np.ndarray, counts: np.ndarray, targets: np.ndarray
                ) -> tuple[Level, np.ndarray, np.ndarray]:
        """One level with equal states joined; the old states that have arcs and
        the new number of each."""
        begins = np.flatnonzero(np.diff(source, prepend=-1))
        if not len(begins):
            return Level(np.zeros(2, np.int64), symbols, counts, targets), begins, begins
        arc = mix(symbols ^ mix(counts.astype(np.uint64) ^ mix(targets.astype(np.uint64))))
        prints = [np.add.reduceat(arc, begins), np.add.reduceat(mix(~arc), begins)]
        order = np.lexsort(prints)
        first = np.append(True, (prints[0][order][1:] != prints[0][order][:-1])
                          | (prints[1][order][1:] != prints[1][order][:-1]))
        number = np.empty(len(begins), np.int64)
        number[order] = np.cumsum(first) - 1
        bounds = np.append(begins, len(source))
        place, arcs = _arcs(bounds, order[first])
        starts = np.searchsorted(place, np.arange(first.sum() + 1))
        return (Level(starts, symbols[arcs], counts[arcs], targets[arcs]), source[begins], number)

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """All sequences with a count, and their counts."""
        paths, counts = [], []
        states, prefix = np.zeros(1, np.int64), np.zeros((1, self.depth), np.uint64)
        for at, level in enumerate(self.levels):
            place, arcs = _arcs(level.starts, states)
            prefix = prefix[place]
            prefix[:, at] = level.symbols[arcs]
            ends = level.counts[arcs] > 0
            paths.append(prefix[ends])
            counts.append(level.counts[arcs][ends])
            on = level.targets[arcs] >= 0
            states, prefix = level.targets[arcs][on], prefix[on]
        return np.concatenate(paths), np.concatenate(counts).astype(np.int64)

    def find(self, sequences: np.ndarray) -> np.ndarray:
        """The count of each sequence; 0 for those that it doesn't hold."""
        found = np.zeros(len(sequences), np.int64)
        asked, states = np.arange(len(sequences)), np.zeros(len(sequences), np.int64)
        for at, level in enumerate(self.levels):
            wanted = sequences[asked, at]
            low, end = level.starts[states], level.starts[states + 1]
            high = end.copy()
            while (low < high).any():  # each query bisects the arcs of its own state
                middle = (low + high) // 2
                below = (low < high) & (level.symbols[np.minimum(middle, len(level.symbols) - 1)] < wanted)
                high = np.where(below | (low >= high), high, middle)
                low = np.where(below, middle + 1, low)
            there = low < end
            there[there] = level.symbols[low[there]] == wanted[there]
            asked, arcs = asked[there], low[there]
            last = (sequences[asked, at + 1] == 0 if at + 1 < self.depth
                    else np.ones(len(asked), bool))
            found[asked[last]] = level.counts[arcs[last]]
            on = ~last & (level.targets[arcs] >= 0)
            asked, states = asked[on], level.targets[arcs[on]]
            if not len(asked):
                break
        return found

    def pack(self) -> bytes:
        """The automaton in few bytes."""
        def small(values: np.ndarray) -> np.ndarray:
            return values.astype(np.min_scalar_type(int(values.max(initial=0))))

        return pickle.dumps([(small(np.diff(level.starts)), level.symbols, small(level.counts),
                              small(level.targets + 1)) for level in self.levels], protocol=5)

    @classmethod
    def unpack(cls, data: bytes) -> CountAutomaton:
        """The automaton that :meth:`pack` wrote."""
        automaton = cls.__new__(cls)
        automaton.levels = [
            Level(np.append(0, np.cumsum(sizes, dtype=np.int64)), symbols, counts.astype(np.int64),
                  targets.astype(np.int64) - 1)
            for sizes, symbols, counts, targets in pickle.loads(data)]
        automaton.depth = len(automaton.levels)
        return automaton


def union(automata: Iterable[CountAutomaton]) -> CountAutomaton:
    """One automaton with every sequence of the given ones; counts add up."""
    every = [automaton.sequences() for automaton in automata]
    return CountAutomaton(*merged(np.concatenate([paths for paths, _ in every]),
                                  np.concatenate([counts for _, counts in every])))

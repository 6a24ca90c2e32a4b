"""Weighted acyclic automata that count word sequences.

A state stands for the sequence of labels on the way to it, and its weight is the
number of counted sequences that begin so. Built from sorted sequences, equal
beginnings are neighbours, so each level of states follows from the one above in
one pass. Automata of different parts of a corpus are united by following equal
labels together and adding the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class CountAutomaton:
    """States in order of depth, and of their labels within a parent; those of depth 0 have parent -1."""

    labels: list[bytes]  # sorted
    sizes: np.ndarray  # number of states of each depth
    parents: np.ndarray
    arcs: np.ndarray  # index of the label that leads to the state
    weights: np.ndarray

    @staticmethod
    def from_sorted(labels: list[bytes], paths: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """An automaton of sorted rows of label indices, filled up with -1 behind their end."""
        used = np.unique(paths)
        used = used[used >= 0]
        narrow = np.full(len(labels) + 1, -1, np.int64)
        narrow[used] = np.arange(len(used))
        levels, above, first = [], np.full(len(paths), -1, np.int64), 0
        for column in narrow[paths].T:
            live = np.flatnonzero(column >= 0)
            if not len(live):
                break
            parent, label = above[live], column[live]
            opens = np.ones(len(live), bool)
            opens[1:] = (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])
            at = np.flatnonzero(opens)
            levels.append((parent[at], label[at], np.add.reduceat(counts[live], at)))
            above[live] = first + np.cumsum(opens) - 1
            first += len(at)
        return CountAutomaton([labels[i] for i in used], *_joined(levels))

    @staticmethod
    def union(automata: list[CountAutomaton]) -> CountAutomaton:
        """The automaton of all their sequences, with the weights of equal states added."""
        labels = sorted(set().union(*(a.labels for a in automata)))
        index = {label: i for i, label in enumerate(labels)}
        arcs = [np.array([index[label] for label in a.labels], np.int64)[a.arcs] for a in automata]
        merged = [np.full(len(a.arcs) + 1, -1, np.int64) for a in automata]  # the last entry stands for parent -1
        levels, first, seen = [], 0, [0] * len(automata)
        for depth in range(max(len(a.sizes) for a in automata)):
            spans = [slice(s, s + (a.sizes[depth] if depth < len(a.sizes) else 0)) for s, a in zip(seen, automata)]
            keys = np.concatenate([
                (m[a.parents[span]] + 1) * len(labels) + arc[span]
                for m, a, arc, span in zip(merged, automata, arcs, spans)
            ])
            found, state = np.unique(keys, return_inverse=True)
            weights = np.zeros(len(found), np.int64)
            np.add.at(weights, state, np.concatenate([a.weights[span] for a, span in zip(automata, spans)]))
            levels.append((found // len(labels) - 1, found % len(labels), weights))
            taken = 0
            for i, span in enumerate(spans):
                size = span.stop - span.start
                merged[i][span] = first + state[taken:taken + size]
                taken, seen[i] = taken + size, span.stop
            first += len(found)
        return CountAutomaton(labels, *_joined(levels))

    def sequences(self, least: int, partial_depth: int) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """Label sequences and weights of states with at least that weight, and of all up to ``partial_depth``."""
        above: dict[int, tuple[bytes, ...]] = {-1: ()}
        first = 0
        for depth, size in enumerate(self.sizes.tolist()):
            span = slice(first, first + size)
            keep = np.arange(first, first + size)
            if depth > partial_depth:
                keep = keep[self.weights[span] >= least]
            here = {}
            for state, parent, arc, weight in zip(
                keep.tolist(), self.parents[keep].tolist(), self.arcs[keep].tolist(), self.weights[keep].tolist()
            ):
                here[state] = sequence = (*above[parent], self.labels[arc])
                yield sequence, weight
            above, first = here, first + size


def _joined(levels: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    parts = [np.concatenate(part) if levels else np.zeros(0, np.int64) for part in (zip(*levels) if levels else [()] * 3)]
    return np.array([len(level[0]) for level in levels], np.int64), *parts

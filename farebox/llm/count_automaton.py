"""Weighted acyclic automata that hold how often phrases occur.

An automaton reads a phrase word by word.  Its states stand in layers, one per word read, and each
arc carries the count of the phrase that ends with it.  Phrases are put in in their order, so those
that begin alike share their first arcs, and the arcs of a layer are sorted arrays, which are
built, added up, cut and searched as a whole.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bits of an arc that name its word; those above name the state it leaves.
WORD_BITS = 32


@dataclass
class CountAutomaton:
    """``words`` in order; per layer the sorted ``arcs`` and the count of each, zero for none.

    An arc leads to the state of its own position in the next layer.
    """

    words: list[bytes]
    arcs: list[np.ndarray]
    counts: list[np.ndarray]

    def places(self, bound: tuple[bytes, ...]) -> list[int]:
        """How many phrases of each layer stand before ``bound``."""
        found, state, before, on_path = [], 0, 0, True
        for depth, arcs in enumerate(self.arcs):
            if on_path and depth < len(bound):
                word = bisect_left(self.words, bound[depth])
                arc = state << WORD_BITS | word
                state = before = int(np.searchsorted(arcs, arc))
                on_path = self.words[word : word + 1] == [bound[depth]] and state < len(arcs) and arcs[state] == arc
                # A phrase that the bound goes on from stands before it.
                before += on_path and depth + 1 < len(bound)
            else:
                before, on_path = int(np.searchsorted(arcs, before << WORD_BITS)), False
            found.append(before)
        return found

    def cut(self, bounds: Sequence[tuple[bytes, ...]]) -> Iterator[tuple[int, CountAutomaton]]:
        """The phrases between each two neighbouring ``bounds``, as automata of their own."""
        places = [[0] * len(self.arcs), *map(self.places, bounds), [len(arcs) for arcs in self.arcs]]
        for number, (begin, end) in enumerate(zip(places, places[1:])):
            if begin != end:
                yield number, self._part(begin, end)

    def _part(self, begin: list[int], end: list[int]) -> CountAutomaton:
        arcs, counts, first = [], [], None
        for layer in reversed(range(len(self.arcs))):
            # Paths to deeper phrases need arcs before the first own one; those count nothing here.
            start = begin[layer] if first is None else min(first, begin[layer])
            part = self.arcs[layer][start : end[layer]]
            counts.append(np.where(np.arange(start, end[layer]) < begin[layer], 0, self.counts[layer][start : end[layer]]))
            if arcs:
                arcs[-1] = arcs[-1] - (start << WORD_BITS)
            arcs.append(part)
            first = int(part[0] >> WORD_BITS) if len(part) else None
        return self._renamed(arcs[::-1], counts[::-1])

    def _renamed(self, arcs: list[np.ndarray], counts: list[np.ndarray]) -> CountAutomaton:
        """An automaton of these arcs with no more words than they use."""
        low = (1 << WORD_BITS) - 1
        used = np.unique(np.concatenate([part & low for part in arcs]))
        renamed = [part >> WORD_BITS << WORD_BITS | np.searchsorted(used, part & low) for part in arcs]
        return CountAutomaton([self.words[i] for i in used], renamed, counts)

    def frequent(self, least: int) -> CountAutomaton:
        """Only the phrases that occur ``least`` times or more."""
        arcs, counts, needed = [], [], np.array([], np.int64)
        for layer in reversed(range(len(self.arcs))):
            keep = self.counts[layer] >= least
            keep[needed] = True
            if arcs:
                new = np.cumsum(keep) - 1
                arcs[-1] = new[arcs[-1] >> WORD_BITS] << WORD_BITS | arcs[-1] & (1 << WORD_BITS) - 1
            arcs.append(self.arcs[layer][keep])
            counts.append(np.where(self.counts[layer][keep] >= least, self.counts[layer][keep], 0))
            needed = np.unique(arcs[-1] >> WORD_BITS)
        return self._renamed(arcs[::-1], counts[::-1])

    def phrases(self) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """Every phrase with its count, shorter ones first; those that count nothing are left out."""
        before: list[tuple[bytes, ...]] = [()]
        for arcs, counts in zip(self.arcs, self.counts):
            states, words = (arcs >> WORD_BITS).tolist(), (arcs & (1 << WORD_BITS) - 1).tolist()
            before = [(*before[state], self.words[word]) for state, word in zip(states, words)]
            yield from ((phrase, count) for phrase, count in zip(before, counts.tolist()) if count)

    def composed(self, phrases: Sequence[tuple[bytes, ...]]) -> np.ndarray:
        """Counts of ``phrases``, all of which are read at once, a word at a time; zero for unknown ones."""
        number = {word: i for i, word in enumerate(self.words)}
        result, states, reading = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64), np.arange(len(phrases))
        for depth, (arcs, counts) in enumerate(zip(self.arcs, self.counts)):
            words = np.array([number.get(phrases[i][depth], -1) if depth < len(phrases[i]) else -1 for i in reading.tolist()], np.int64)
            reading, words = reading[words >= 0], words[words >= 0]
            wanted = states[reading] << WORD_BITS | words
            found = np.searchsorted(arcs, wanted)
            there = found < len(arcs)
            there[there] = arcs[found[there]] == wanted[there]
            reading, found = reading[there], found[there]
            states[reading] = found
            ends = np.array([len(phrases[i]) == depth + 1 for i in reading.tolist()], bool)
            result[reading[ends]] = counts[found[ends]]
        return result

    def to_bytes(self) -> bytes:
        """A compact form: arcs per state instead of the states, and the smallest number types."""
        def small(values: np.ndarray) -> np.ndarray:
            return values.astype(np.min_scalar_type(int(values.max(initial=0))))

        states = [1, *map(len, self.arcs)]
        layers = [(small(np.bincount(arcs >> WORD_BITS, minlength=n)), small(arcs & (1 << WORD_BITS) - 1), small(counts))
                  for n, arcs, counts in zip(states, self.arcs, self.counts)]
        return pickle.dumps((self.words, layers))

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        words, layers = pickle.loads(data)
        arcs = [np.repeat(np.arange(len(degrees)), degrees) << WORD_BITS | names.astype(np.int64) for degrees, names, _ in layers]
        return cls(words, arcs, [counts.astype(np.int64) for *_, counts in layers])


def added_up(words: list[bytes], layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> CountAutomaton:
    """The automaton of many paths, whose counts add up where they spell the same phrase.

    A layer is given as (the step of the layer before that it goes on from, word, count) of each step.
    """
    state, arcs, counts = np.zeros(1, np.int64), [], []
    for previous, word, count in layers:
        found, state = np.unique(state[previous] << WORD_BITS | word, return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, state, count)
        arcs.append(found)
        counts.append(totals)
    return CountAutomaton(words, arcs, counts)


def united(automata: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton with the phrases of all; counts of equal phrases add up."""
    words = sorted(set().union(*(a.words for a in automata)))
    number = {word: i for i, word in enumerate(words)}
    names = [np.array([number[word] for word in a.words], np.int64) for a in automata]
    layers, first = [], [0] * len(automata)
    for layer in range(max(len(a.arcs) for a in automata)):
        steps = [(start + (a.arcs[layer] >> WORD_BITS), name[a.arcs[layer] & (1 << WORD_BITS) - 1], a.counts[layer])
                 for start, name, a in zip(first, names, automata)]
        layers.append(tuple(map(np.concatenate, zip(*steps))))
        first = np.cumsum([0, *(len(a.arcs[layer]) for a in automata)])[:-1].tolist()
    return added_up(words, layers)

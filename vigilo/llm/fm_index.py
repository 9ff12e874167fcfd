"""An FM-index over short sequences of word numbers, searched for many sequences at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of any symbol before any place, from one packed bit vector for each binary digit."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for digit in range(max(size - 1, 1).bit_length() - 1, -1, -1):
            high = (symbols >> digit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(symbols) + 7) // 8] = np.packbits(high, bitorder="little")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((digit, packed, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~high], symbols[high]))
        self.begin = self.descend(np.arange(size), np.zeros(size, np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, packed, before, zeros in self.levels:
            block = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            places = np.where(symbols >> digit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self.descend(symbols, places) - self.begin[symbols]


class FMIndex:
    """Index of the sequences ``words[cuts[k]:cuts[k + 1]]``; none may be empty.

    ``depth`` is the length of match that counts. Suffixes that share so many words form a block.
    """

    def __init__(self, words: np.ndarray, cuts: np.ndarray, depth: int):
        count, self.depth = len(cuts) - 1, depth
        known, numbers = np.unique(words, return_inverse=True)
        # Each sequence is followed by an end mark; end marks sort before words and differ from each other.
        self.owner = np.repeat(np.arange(count), np.diff(cuts) + 1)
        self.first = cuts[:-1] + np.arange(count)
        self.end = cuts[1:] + np.arange(count)
        self.text = np.zeros(len(words) + count, np.int64)
        inside = np.ones(len(self.text), bool)
        inside[self.end] = False
        self.text[inside] = numbers + 1
        order, rank = self.sort_suffixes(np.where(inside, self.text + count - 1, self.owner), int(np.diff(cuts).max()) + 1)
        self.order = order
        alike = (rank[order[1:]] == rank[order[:-1]]) & (self.end[self.owner[order[1:]]] - order[1:] >= depth)
        self.starts = np.flatnonzero(np.concatenate(([True], ~alike)))
        self.ends = np.append(self.starts[1:], len(order))
        self.block = np.cumsum(np.concatenate(([False], ~alike)))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=len(known) + 1))))
        self.tree = WaveletTree(self.text[order - 1], len(known) + 1)

    def sort_suffixes(self, rank: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and numbers that are equal where the first ``depth`` words are."""
        width, heads = 1, None
        while width < longest or heads is None:
            if heads is None and 2 * width > self.depth:
                heads = self.pair(rank, self.depth - width) if self.depth > width else rank
            if width >= longest:
                break
            rank = self.pair(rank, width)
            width *= 2
        return np.argsort(rank), heads

    @staticmethod
    def pair(rank: np.ndarray, shift: int) -> np.ndarray:
        later = np.zeros_like(rank)
        later[: len(rank) - shift] = rank[shift:]
        return np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1]

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """The block of each run of ``depth`` words, by backward search of all indexed sequences side by side.

        Returns places in ``text`` and their blocks. Each step puts one more word before the match and
        keeps the match at ``depth`` words by widening it to its block.
        """
        place = self.end - 1
        low, high = self.before[self.text[place]], self.before[self.text[place] + 1]
        places, blocks = [], []
        length = 1
        while True:
            if length >= self.depth:
                block = self.block[low]
                places.append(place)
                blocks.append(block)
                low, high = self.starts[block], self.ends[block]
            more = place > self.first[self.owner[place]]
            place, low, high = place[more] - 1, low[more], high[more]
            if not len(place):
                break
            word = self.text[place]
            low, high = (self.before[word] + self.tree.rank(word, edge) for edge in (low, high))
            length += 1
        return (np.concatenate(places), np.concatenate(blocks)) if places else (np.zeros(0, np.int64),) * 2

    def least(self, values: np.ndarray) -> np.ndarray:
        """For each block, the least value of the sequences that its suffixes belong to."""
        return np.minimum.reduceat(values[self.owner[self.order]], self.starts)

"""A compressed full-text index over numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


#: The bits below each place of a word.
BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitRank:
    """Bits with the number of ones before any place, in 1.5 bits for each bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & BELOW[place & 63])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling.  Each 0 ends a text of its own and sorts by its place."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    step = 1
    while True:
        later = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        keys = rank * (int(rank.max()) + 2) + later
        order = np.argsort(keys)
        changes = np.diff(keys[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all():
            return order
        step *= 2


class FMIndex:
    """Index of ``text``, numbers of which each 0 closes one document.

    The Burrows-Wheeler transform is kept as a wavelet matrix: one ``BitRank``
    for each bit of the numbers.
    """

    def __init__(self, text: np.ndarray):
        self.places = suffix_array(text).astype(np.int32)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        row, self.levels = text[self.places - 1], []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            self.levels.append((bit, BitRank(ones)))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        numbers = np.arange(len(self.smaller) - 1)
        self.starts = self._descend(numbers, np.zeros(len(numbers), np.int64))

    def _descend(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, level in self.levels:
            ones = level.ones(place)
            place = np.where((number >> bit) & 1, level.zeros + ones, place - ones)
        return place

    def step(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One step of backward search: where suffixes that ``number`` precedes begin or end."""
        return self.smaller[number] + self._descend(number, place) - self.starts[number]

    def repeats(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the patterns ``text[start:start + length]`` occur more than once, and the first place of each."""
        own = np.arange(len(starts))
        ends = starts + lengths - 1
        # Where the suffixes that start with a pattern's last numbers begin and end.
        found = self.smaller[text[ends] + np.array([[0], [1]])]
        done = []
        for step in range(1, int(lengths.max(initial=0)) + 1):
            more = found[1] - found[0] > 1
            if not more.all():
                own, found = own[more], found[:, more]
            ready = lengths[own] == step
            if ready.any():
                done.append((own[ready], *found[:, ready]))
                own, found = own[~ready], found[:, ~ready]
            if not len(own):
                break
            found = self.step(text[ends[own] - step], found)
        if not done:
            return own[:0], own[:0]
        own, low, high = (np.concatenate(part) for part in zip(*done))
        ranges, place = np.unique(low * (len(text) + 1) + high, return_inverse=True)
        bounds = np.stack(np.divmod(ranges, len(text) + 1), 1).ravel()
        return own, np.minimum.reduceat(np.append(self.places, len(text)), bounds)[::2][place]

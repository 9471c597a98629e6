"""A run-length compressed index of repetitive texts, for matches of a fixed length.

All places of the texts are sorted by the ``length`` bytes that follow them. The
bytes before the sorted places form a Burrows-Wheeler transform, of which only
the runs of equal bytes are kept: copies of a passage add places but hardly any
runs. For each run of places that agree in ``length`` bytes the first place is
sampled, which is the earliest one, as ties are sorted by place.

Texts are streamed through the index from their ends to their starts, many at a
time. One backward step per byte turns the places that match the bytes after it
into those that match with it, so every position learns which ``length`` bytes
start there and where they start first.
"""

from __future__ import annotations

import numpy as np


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks; equal pairs have equal ranks."""
    return np.unique(high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64), return_inverse=True)[1]


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved to the front, with zeros behind."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


class RunLengthIndex:
    """The index of ``data``, which may hold several texts; ``length`` is from 30 to 56 bytes.

    Values are up to 510, so that texts can be parted by values that no byte has.
    """

    def __init__(self, data: np.ndarray, length: int):
        self.length, size = length, len(data)
        # Seven bytes fit into one number; then runs of equal length are joined.
        seven, values = np.zeros(size, np.int64), data.astype(np.int64) + 1
        for by in range(7):
            seven = seven << 9 | _ahead(values, by)
        ranks = np.unique(seven, return_inverse=True)[1] + 1
        for by in (7, 14):
            ranks = _ranks(ranks, _ahead(ranks, by)) + 1
        # Two overlapping runs of 28 bytes cover the whole length, or all but its last byte.
        whole = _ranks(ranks, _ahead(ranks, length - 28))
        order = np.argsort(whole, kind="stable")
        short = np.stack([ranks, _ahead(ranks, length - 29)])[:, order]
        fresh = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
        self.group = np.cumsum(fresh) - 1
        self.first_place = order[fresh]
        # Rows that agree in all but the last byte: what remains of a match when it moves on.
        border = np.flatnonzero(np.concatenate([[True], (short[:, 1:] != short[:, :-1]).any(0), [True]]))
        number = np.searchsorted(border, np.arange(size), "right") - 1
        self.start, self.end = border[number], border[number + 1]

        transform = data[order - 1].astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], transform[1:] != transform[:-1]]))
        lengths = np.diff(np.append(heads, size))
        by_byte = np.lexsort((heads, transform[heads]))
        self.rows = size + 1
        self.run_byte = transform[heads][by_byte]
        self.run_at = self.run_byte * self.rows + heads[by_byte]
        self.run_length = lengths[by_byte]
        # Places sorted before a run's bytes: those of smaller bytes, and of the same byte in earlier runs.
        self.run_before = np.cumsum(self.run_length) - self.run_length

    def _step(self, byte: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before ``row`` end among the rows that start with ``byte``."""
        target = byte * self.rows + row
        run = np.searchsorted(self.run_at, target, "right") - 1
        inside = np.maximum(run, 0)
        same = (run >= 0)
        passed = np.minimum(target - self.run_at[inside], self.run_length[inside])
        return np.where(same, self.run_before[inside] + passed, 0)

    def first_places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For texts ``data[start:end]`` that the index holds: where the bytes at each position start first.

        Returns an array as long as ``data``; positions with fewer than ``length``
        bytes up to their text's end, or outside of all texts, have -1.
        """
        found = np.full(len(data), -1)
        at, low, high = ends.copy(), np.zeros(len(ends), np.int64), np.full(len(ends), len(self.group))
        lanes = np.flatnonzero(at > starts)
        matched = 0
        while len(lanes):
            at[lanes] -= 1
            byte = data[at[lanes]].astype(np.int64)
            if matched == self.length:
                low[lanes], high[lanes] = self.start[low[lanes]], self.end[low[lanes]]
            else:
                matched += 1
            low[lanes], high[lanes] = self._step(byte, low[lanes]), self._step(byte, high[lanes])
            if matched == self.length:
                found[at[lanes]] = self.first_place[self.group[low[lanes]]]
            lanes = lanes[at[lanes] > starts[lanes]]
        return found

"""Approximate search using the q-gram lemma (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).

A match of an m-character passage with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams, and its alignment stays within k + 1 adjacent diagonals. Shared q-grams are therefore
counted in overlapping bands of diagonals, and only bands that meet this threshold are aligned.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

SEPARATOR = "\0"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Chunk sizes that bound memory usage. Every chunk is searched, so nothing is truncated.
_WINDOW_SIZE = 1 << 18
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 12


@cache
def _normalisation_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    table = np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters), "u4"
    )
    table[ord(SEPARATOR)] = ord(SEPARATOR)
    return table


def normalise_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points with one space between words, and their offsets in ``text``."""
    codes = _normalisation_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    positions = np.flatnonzero(keep_mask)
    return codes[positions], positions


class QGramIndex:
    """A q-gram index of normalised passages, each with its own maximum edit distance.

    Q-grams are compared by hash. Collisions can only add candidate bands to the alignment step.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], max_edits: Sequence[int], q: int
    ) -> None:
        self._q, self._budgets = q, np.array(max_edits)
        self._lengths = np.array([len(passage) for passage in passages])
        self._needed = self._lengths + 1 - q * (self._budgets + 1)
        if self._needed.min() < 1:
            raise ValueError(f"{q}-grams are too long for the edit budget")
        self._step = max(int(self._budgets.max()), 1)
        self.reach = int(self._lengths.max()) + 2 * self._step

        self._passages = np.zeros((len(passages), self._lengths.max()), np.uint32)
        for row, passage in zip(self._passages, passages):
            row[: len(passage)] = passage
        self._bits = min(self._passages.size.bit_length() + 5, 24)
        slots = self._slots(self._passages)
        passage_ids, offsets = np.nonzero(
            np.arange(slots.shape[1]) + q <= self._lengths[:, None]
        )
        slots = slots[passage_ids, offsets]
        order = np.argsort(slots)
        self._owners = passage_ids[order].astype("i4")
        self._offsets = offsets[order].astype("i4")
        used, self._firsts, self._counts = np.unique(
            slots[order], True, return_counts=True
        )
        self._entries = np.full(1 << self._bits, -1, np.int32)
        self._entries[used] = np.arange(len(used))
        self._occupied = self._entries >= 0

    def search(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of ``(passage, start, end, edits)``, one best match per matching band."""
        windows = [(0, len(codes))] if len(codes) >= self._q else []
        while windows:
            start, stop = windows.pop()
            within_limit = stop - start <= _WINDOW_SIZE + self.reach * 4
            hits = self._hits(codes[start:stop]) if within_limit else None
            if hits is None:
                middle = (start + stop) // 2
                windows += [(middle, stop), (start, middle + self.reach)]
                continue
            passage_ids, diagonals = self._bands(*hits)
            for batch_start in range(0, len(passage_ids), _BAND_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
                yield self._align(codes, passage_ids[batch], diagonals[batch] + start)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        num_qgrams = codes.shape[-1] - self._q + 1
        hashes = codes[..., :num_qgrams] * _HASH_MULTIPLIER
        for shift in range(1, self._q):
            hashes += codes[..., shift : shift + num_qgrams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)

    def _hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Return each q-gram hit's passage id and diagonal, or None if the window must be split."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._occupied.take(slots))
        entries = self._entries.take(slots[positions])
        counts = self._counts[entries]
        total_hits = int(counts.sum())
        if total_hits > _HITS_AT_ONCE and len(codes) > self.reach * 4:
            return None
        postings = np.repeat(self._firsts[entries] - counts.cumsum() + counts, counts)
        postings += np.arange(total_hits)
        return (
            self._owners[postings],
            np.repeat(positions, counts) - self._offsets[postings],
        )

    def _bands(
        self, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage id and first diagonal of each two-strip band with enough hits."""
        keys = (passage_ids.astype(np.int64) << 32) + (
            diagonals + self.reach
        ) // self._step
        strips, counts = np.unique(keys, return_counts=True)
        min_hits = self._needed[strips >> 32]
        band_counts = counts.copy()
        band_counts[:-1] += np.where(np.diff(strips) == 1, counts[1:], 0)
        bands = np.union1d(
            strips[band_counts >= min_hits], strips[counts >= min_hits] - 1
        )
        return bands >> 32, (bands & 0xFFFFFFFF) * self._step - self.reach

    def _align(
        self, codes: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute banded edit distance. Each cell stores ``edits * width + starting diagonal``."""
        width = 2 * self._step
        lengths = self._lengths[passage_ids]
        indices = diagonals + np.arange(self.reach)[:, None]
        text = np.where(
            (indices >= 0) & (indices < len(codes)), codes.take(indices, mode="clip"), 0
        )
        cells = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(passage_ids), axis=1
        )
        edit_cost, best = np.int32(width), cells.copy()
        for row, passage_chars in enumerate(self._passages[passage_ids].T):
            next_cells = cells + (text[row : row + width] != passage_chars) * edit_cost
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for diag in range(1, width):
                np.minimum(
                    next_cells[diag],
                    next_cells[diag - 1] + edit_cost,
                    out=next_cells[diag],
                )
            cells = next_cells
            np.copyto(best, cells, where=lengths == row + 1)
        edits, start_offsets = np.divmod(best.min(axis=0), width)
        alignments = [
            passage_ids,
            diagonals + start_offsets,
            diagonals + best.argmin(axis=0) + lengths,
            edits,
        ]
        return np.column_stack(alignments)[edits <= self._budgets[passage_ids]]

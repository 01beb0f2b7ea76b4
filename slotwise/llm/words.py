"""Words and word shingles of Arrow text columns as NumPy arrays.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Texts are cut into slices of a few MB, so a batch never needs more than a
bounded multiple of that (or of its longest text) in memory. Words are told
apart by 64-bit polynomial hashes, computed for a whole slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), np.uint64(base))
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Texts:
    """A slice of texts: UTF-8 bytes and the byte offsets of each text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes."""
        if fold_case not in self._sums:
            values = (_FOLDED if fold_case else _EXACT)[self.data]
            sums = self._sums[fold_case] = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
        sums = self._sums[fold_case]
        return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(sums))[start])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of each maximal run of bytes that are not breaks; runs end with their text."""
        inside = ~breaks
        begins = inside.copy()
        begins[1:] &= breaks[:-1]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        ends = inside.copy()
        ends[:-1] &= breaks[1:]
        ends[edges[1:] - 1] = inside[edges[1:] - 1]
        start = np.flatnonzero(begins)
        return np.searchsorted(self.offsets, start, side="right") - 1, start, np.flatnonzero(ends) + 1


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The column's texts in slices of about ``SLICE_BYTES``; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(texts: Texts, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word; ``fold_case`` lower-cases A-Z."""
    doc, start, end = texts.runs(WHITE[texts.data])
    return doc, texts.span_hashes(start, end, fold_case)


def shingles(doc: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``size`` words; a text with fewer words gives them all as one."""
    n = len(word)
    total = np.zeros(n, np.uint64)
    padded_doc = np.concatenate([doc, np.full(size, -1)])
    padded_word = np.concatenate([word, np.zeros(size, np.uint64)])
    for k in range(size):
        same = padded_doc[k : k + n] == doc
        total += np.where(same, (padded_word[k : k + n] | np.uint64(1)) * _STEPS[k % 8] + padded_word[k : k + n], np.uint64(0))
    full = padded_doc[size - 1 : size - 1 + n] == doc
    first_of_text = np.ones(n, bool)
    first_of_text[1:] = doc[1:] != doc[:-1]
    keep = full | first_of_text
    return doc[keep], mix(total[keep])


def distinct_per_text(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, by text and then value."""
    order = np.argsort(value)
    number = doc[order]
    if len(number) and number.max() < 1 << 16:
        number = number.astype(np.uint16)
    order = order[np.argsort(number, kind="stable")]
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]

"""Words, shingles and their 64-bit hashes for whole batches of texts at once.

A word is a run of bytes other than space and the controls 9 to 13 (tab to
carriage return).  Texts are cut into slices of about a megabyte so that memory
stays bounded whatever the batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _BACK)):
            steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class TextSlice:
    """Neighbouring texts of a batch: their bytes and where each text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums from which the hash of any span follows."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * powers(len(self.data))[0], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal bytes have equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(len(self.data) + 1)[1][starts])

    def runs(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes of one non-zero kind, none across two texts."""
        new = np.zeros(len(kinds) + 1, bool)
        new[self.offsets] = True
        new[1:-1] |= kinds[1:] != kinds[:-1]
        edges = np.flatnonzero(new)
        inside = kinds[edges[:-1]] != 0
        return edges[:-1][inside], edges[1:][inside]

    def texts_of(self, starts: np.ndarray) -> np.ndarray:
        """The index, within the slice, of the text that holds each position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1

    def sum_by_text(self, per_byte: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """The words of a slice in page order, with the text each belongs to."""

    source: TextSlice
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.source.hashes(self.starts, self.ends)

    @cached_property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=len(self.source))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words and the index of their first word."""
        n = max(0, len(self.text) - size + 1)
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total += self.hashes[j : j + n] * np.uint64(2 * j + 3) ^ np.uint64(j)
        whole = np.flatnonzero(self.text[:n] == self.text[size - 1 : size - 1 + n])
        return mix(total[whole]), whole

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles and their texts, in page order.

        A text with fewer words than ``size`` has its whole sequence as its only shingle.
        """
        found, first = self.windows(size)
        text = self.text[first]
        begin = np.concatenate([[0], np.cumsum(self.counts)])
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if short.size:
            total = np.zeros(short.size, np.uint64)
            for j in range(size - 1):
                has = self.counts[short] > j
                total[has] += self.hashes[begin[short[has]] + j] * np.uint64(2 * j + 3) ^ np.uint64(j)
            found = np.concatenate([found, mix(total ^ np.uint64(size))])
            text = np.concatenate([text, short])
            order = np.argsort(text, kind="stable")
            found, text = found[order], text[order]
        return found, text


def text_slices(texts: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts into slices of about ``size`` bytes; null texts count as empty.

    ``lower`` turns A to Z into a to z and leaves every other character alone.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        part = data[at[first] : at[last]]
        yield TextSlice(first, LOWER[part] if lower else part, at[first : last + 1] - at[first])
        first = last


def words_of(part: TextSlice) -> Words:
    starts, ends = part.runs(~SPACE[part.data])
    return Words(part, starts, ends, part.texts_of(starts))


def distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs, ordered by both."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return text[new], values[new]


def lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """One list for each of ``n`` texts from values ordered by text."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64), pa.int64()))

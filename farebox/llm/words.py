"""Words, n-grams and their hashes for whole Arrow batches of texts.

A word is a run of bytes other than blanks (0x20, 0x09-0x0D), which in UTF-8 is
the same as a run of characters other than those. All texts of a slice are
hashed together: a running polynomial sum over the bytes gives the hash of any
byte range from its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so that the arrays
#: derived from them stay small next to a Spark worker's memory.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256)
LOWER[ord("A") : ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED_VALUES = _BYTE_VALUES[LOWER]
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``SLICE_BYTES``; one text is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


class Words:
    """The words of an Arrow array of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``hashes`` 64-bit
    hashes; the words of text ``i`` are ``first[i]:first[i + 1]`` and its bytes
    ``text_at[i]:text_at[i + 1]``. A null text has no words. With ``lower``, A-Z hash
    like a-z. ``gaps`` says which bytes stand between words."""

    def __init__(self, texts: pa.Array, lower: bool = True, gaps: np.ndarray = SPACE):
        texts = pc.fill_null(texts, "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[at[0] : at[-1]]
        self.text_at = at = at - at[0]
        n = len(self.data)
        space = gaps[self.data]
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        before = np.concatenate([[True], space])
        self.starts = np.flatnonzero(~space & (before[:-1] | edge[:-1]))
        self.ends = np.flatnonzero(~space & (np.concatenate([space[1:], [True]])[:n] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, at)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWERED_VALUES if lower else _BYTE_VALUES)[self.data] * powers(_BASE, n)[:n], out=self._sums[1:])
        self._inverse = powers(_UNBASE, n)
        self.hashes = self.range_hashes(self.starts, self.ends)

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes ``starts[i]:ends[i]`` for each i."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def ngrams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` words from each word on, as if all texts were one.

        The last ``n - 1`` words of the array have no n-gram; those of each
        text reach into the next one and are for the caller to leave out."""
        h = self.hashes
        if len(h) < n:
            return np.zeros(0, np.uint64)
        total = np.zeros(len(h) - n + 1, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + h[k : len(h) - n + 1 + k]
        return mix(total)


def ngram_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer words has one shingle, all its words; one without words none."""
    grams, out = words.ngrams(n), []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= n:
            found = np.sort(grams[lo : hi - n + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif hi > lo:
            whole = np.uint64(hi - lo)
            for h in words.hashes[lo:hi]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out

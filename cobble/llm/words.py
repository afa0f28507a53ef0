"""Vectorised word and shingle hashes of UTF-8 texts, for use inside tasks.

Texts arrive as Arrow string columns.  Words are maximal runs of word bytes;
a word's hash is a 64-bit polynomial over its bytes, taken for all words of a
slice at once from one running sum.  ASCII letters are lower-cased, all other
characters are kept.  Nothing here depends on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays to about 40 times as much.
BLOCK = 1 << 20
#: Bytes of text per slice of documents (a longer document is a slice of its own).
SLICE = 1 << 22


def utf8_slices(column: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``limit`` bytes: first row, end row, bytes, row offsets.

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class WordHasher:
    """Hashes the words of texts, given which ASCII bytes are part of words (others from 128 up always are)."""

    MULTIPLIER = 0x9E3779B97F4A7C15

    def __init__(self, is_word_byte: np.ndarray):
        self.is_word = is_word_byte.astype(bool)
        lower = np.arange(256)
        lower[65:91] += 32
        self.value = np.where(self.is_word, mixed(lower.astype(np.uint64) + np.uint64(1)), np.uint64(0))
        self._grow(BLOCK)

    def _grow(self, size: int) -> None:
        inverse = pow(self.MULTIPLIER, -1, 1 << 64)
        self.power, self.inverse = (np.cumprod(np.array([1] + [m] * size, np.uint64)) for m in (self.MULTIPLIER, inverse))

    @classmethod
    def between_spaces(cls) -> WordHasher:
        """Words are what stands between ASCII white space (space, tab to carriage return)."""
        table = np.ones(256, bool)
        table[[32, 9, 10, 11, 12, 13]] = False
        return cls(table)

    @classmethod
    def letters_and_digits(cls) -> WordHasher:
        """Words are runs of ASCII letters and digits and of all non-ASCII characters."""
        table = np.zeros(256, bool)
        table[48:58] = table[65:91] = table[97:123] = table[128:] = True
        return cls(table)

    def words(self, data: np.ndarray, offsets: np.ndarray, upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's range in them (one more than texts).

        With ``upto`` a word counts as its first so many bytes.
        """
        inside = self.is_word[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[offsets] = False  # a word never spans two texts
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        if upto:
            ends = np.minimum(ends, starts + upto)
        hashes = np.empty(len(starts), np.uint64)
        done = 0
        while done < len(starts):
            first = starts[done]
            end = max(done + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
            last = ends[end - 1]
            if last - first >= len(self.power):
                self._grow(int(last - first))
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(self.value[data[first:last]] * self.power[:last - first], out=sums[1:])
            s, e = starts[done:end] - first, ends[done:end] - first
            hashes[done:end] = (sums[e] - sums[s]) * self.inverse[s]
            done = end
        return mixed(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, ranges: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and each text's range in them.

    A text of fewer words, but not none, gives one hash of its whole sequence if ``short``.
    """
    factor = mixed(np.arange(1, size + 2, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) | np.uint64(1)
    lengths = np.diff(ranges)
    counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0) & short)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(bounds[-1], np.uint64)
    if len(words) >= size:
        full = np.zeros(len(words) - size + 1, np.uint64)
        for j in range(size):
            full += words[j:len(words) - size + 1 + j] * factor[j]
        where = np.repeat(ranges[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        whole = np.repeat(lengths >= size, counts)
        out[whole] = full[where[whole]]
    for length in range(1, size if short else 1):
        texts = np.flatnonzero(lengths == length)
        total = np.full(len(texts), length, np.uint64) * factor[size]
        for j in range(length):
            total += words[ranges[texts] + j] * factor[j]
        out[bounds[texts]] = total
    return mixed(out), bounds

"""Vectorised word splitting and hashing of Arrow text columns.

A text is read as UTF-8 bytes. A word is a longest run of bytes that are not
separators, so any rule of the form "characters outside these ASCII ranges"
works, whatever the language: every byte of a non-ASCII character is a word
byte. Hashes are 64 bits wide and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Texts are worked on in slices of about this many bytes, to stay in cache.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash multiplier and of its inverse, grown on demand.

    Pickled empty: each worker grows its own.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return _PowerTable, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z made a-z; other bytes, and so other letters, stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of consecutive texts: rows [first, first + n_texts) of a column.

    ``starts`` and ``ends`` are byte positions in ``data``; ``bounds[i]`` to
    ``bounds[i + 1]`` are the words of text i; ``offsets`` are the texts' own
    byte bounds in ``data``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any stretches of ``data``, equal to a word's where the bytes are."""
        return mix((self.sums[ends] - self.sums[starts]) * _TABLE.upto(len(self.sums))[1][starts])

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes (a shorter word: all of it)."""
        return self.hashes_between(self.starts, np.minimum(self.starts + size, self.ends))

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:n].copy()
        for k in range(1, size):
            total = mix(total) + self.hashes[k : k + n]
        text = self.text_of
        first = np.flatnonzero(text[:n] == text[size - 1 :])
        return mix(total[first]), first

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and text number of every line; an empty text is one empty line.

        The end of a text's last line is the text's, that of others their line break.
        """
        breaks = np.flatnonzero(self.data == ord("\n"))
        of_break = np.searchsorted(self.offsets, breaks, side="right") - 1
        begins = np.concatenate([self.offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(self.n_texts), of_break])
        order = np.lexsort((begins, text))
        ends = np.concatenate([self.offsets[1:], breaks])
        return begins[order], np.sort(ends, kind="stable"), text[order]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte quantity over each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def split_words(column: pa.Array, separators: bytes, lower: bool = False) -> Iterator[Words]:
    """Split a text column into words, some texts at a time, in row order.

    Null and empty texts have no words. A text longer than a slice is worked
    on whole, alone.
    """
    data, offsets = text_buffers(column)
    is_word = np.ones(256, dtype=bool)
    is_word[np.frombuffer(separators, dtype=np.uint8)] = False
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        part = data[offsets[first] : offsets[last]]
        own = offsets[first : last + 1] - offsets[first]
        part = lower_ascii(part) if lower else part
        yield _words(first, part, own, is_word)
        first = last


def _words(first: int, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    n = len(data)
    inside = is_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]  # a text's end also ends a word
    begins[cuts] = inside[cuts]
    finishes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    up, down = _TABLE.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes, sums)

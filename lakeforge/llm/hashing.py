"""Vectorised hashing of bytes, words and sliding windows inside Arrow batches.

All texts of a slice lie end to end in one byte array, so a few numpy passes
serve hundreds of documents. A span's hash is a polynomial in an odd base
modulo 2**64, taken from prefix sums, and mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: Bytes of text handled in one numpy pass; a longer document is a pass of its own.
SLICE_BYTES = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the finaliser of MurmurHash3)."""
    values = values ^ (values >> U64(33))
    values = values * U64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> U64(33))
    values = values * U64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> U64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, U64), np.ones(1, U64)]

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < count:
            for k, base in enumerate(self.bases):
                steps = np.full(1 << max(10, (count - 1).bit_length()), base, U64)
                steps[0] = 1
                self.tables[k] = np.multiply.accumulate(steps)
        return self.tables[0], self.tables[1]


class SpanHasher:
    """Hashes of any spans of a symbol sequence (64-bit symbols)."""

    def __init__(self, base: int = BASES[0]):
        self.powers = Powers(base)

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        """Prefix sums from which :meth:`between` hashes spans."""
        up, _ = self.powers.upto(len(symbols) + 1)
        sums = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = self.powers.upto(len(sums))
        return mix((sums[ends] - sums[starts]) * down[starts])

    def spans(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.between(self.sums(symbols), starts, ends)

    def windows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """One hash per window of ``width`` symbols (none if there are fewer)."""
        starts = np.arange(max(0, len(symbols) - width + 1))
        return self.spans(symbols, starts, starts + width)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``first row, end row, bytes, offsets``; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        end = min(len(column), max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words (runs of bytes marked in ``in_word``) and each text's first word.

    Words never cross the border between two texts.
    """
    inside = in_word[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (border[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def byte_mask(excluded: bytes) -> np.ndarray:
    """A table of 256 flags, false for the given bytes."""
    mask = np.ones(256, bool)
    mask[list(excluded)] = False
    return mask


#: Bytes of words that only white space separates.
NOT_BLANK = byte_mask(b" \t\n\x0b\x0c\r")
#: Letters, digits and all bytes of characters beyond ASCII; punctuation separates.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Each byte, A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def lower_letters(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    lowered = LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    lowered[accented] += 0x20
    return lowered

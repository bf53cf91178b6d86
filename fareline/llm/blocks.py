"""Text columns as flat byte blocks with constant-time substring hashes.

The operators work on whole texts but never on one text at a time in Python: the texts of a
block lie end to end in one byte array, and numpy handles all of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled together. A longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b",.;:!?)")] = True
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection, so no two values meet)."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        _powers = np.full(size, _MULTIPLIER, np.uint64)
        _inverses = np.full(size, inverse, np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


class SubstringHash:
    """64-bit hashes of any substrings of a byte array, equal exactly where the bytes are
    equal but for a chance of about 2**-64 per compared pair."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of the windows of `length` bytes at every position that has one."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverses[:n])


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first row, the texts' UTF-8 bytes end to end, and where
    each text starts and ends in them. A null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and how many words lie before each bound.

    `between` tells for each byte whether it separates words; ASCII white space does if it
    is not given.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = inside[first]
    ends = inside[:-1] & ~inside[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of a block cut before each run of white space and before
    marks such as a comma after a letter, and how many pieces lie before each bound.

    A tokenizer that never joins text across these places gives the same ids piece by piece
    as on the whole text. No cut follows a character that may itself be Unicode white space,
    so a run of white space always stays in one piece.
    """
    space = _SPACE[data]
    cut = np.flatnonzero(space[1:] & ~space[:-1] | _MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    before = data[cut - 1]
    unclear = (before >= 0x80) & (
        (data[np.maximum(cut - 2, 0)] == 0xC2) | (data[np.maximum(cut - 3, 0)] - np.uint8(0xE1) <= 2)
    )
    unclear |= (before >= 0x1C) & (before <= 0x1F)
    first = np.zeros(len(data), bool)
    first[cut[~unclear]] = True
    first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)

"""Elias-Fano code for a rising sequence of whole numbers.

n numbers up to u take about 2 + log2(u / n) bits each. The low bits of every number lie side by
side; the high bits are written as a bitmap in which the i-th set bit stands at high(i) + i, so
looking up entry i is finding the i-th set bit.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

_HEADER = struct.Struct("<QB")
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode(values: np.ndarray) -> bytes:
    """Encode rising, non-negative numbers (equal neighbours are allowed)."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    low = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    lows = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
    return _HEADER.pack(n, low) + pack(lows.ravel()) + pack(high)


class Boundaries:
    """Read access to an encoded sequence: its length, single entries, or all of them."""

    def __init__(self, code: bytes):
        self.n, self.low = _HEADER.unpack_from(code)
        cut = _HEADER.size + (self.n * self.low + 7) // 8
        self._lows = np.frombuffer(code[_HEADER.size : cut], np.uint8)
        self._high = np.frombuffer(code[cut:], np.uint8)

    def __len__(self) -> int:
        return self.n

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """How many set bits lie before each byte of the bitmap: the structure for select."""
        return np.concatenate(([0], np.cumsum(_ONES[self._high], dtype=np.int64)))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte = int(np.searchsorted(self._ones_before, i, side="right")) - 1
        bits = np.flatnonzero(np.unpackbits(self._high[byte : byte + 1], bitorder="little"))
        high = byte * 8 + int(bits[i - self._ones_before[byte]]) - i
        first, last = i * self.low, (i + 1) * self.low
        window = int.from_bytes(self._lows[first // 8 : (last + 7) // 8].tobytes(), "little")
        return high << self.low | window >> first % 8 & (1 << self.low) - 1

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        bits = np.unpackbits(self._lows, bitorder="little")[: self.n * self.low]
        low = bits.reshape(self.n, self.low).astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))
        return (ones - np.arange(self.n) << self.low) + low

"""Word hashes and word-shingle sets, computed with numpy on Arrow's text buffers.

A word is a run of bytes other than ASCII white space; A-Z count as a-z unless asked otherwise. Each word gets a 64-bit
hash: a polynomial over one random-looking number per byte. Nothing here needs Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
_PIECE = 1 << 18


_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_SHIFTS = np.array([30, 27, 31], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _SHIFTS[0])
    x *= _FACTORS[0]
    x ^= x >> _SHIFTS[1]
    x *= _FACTORS[1]
    x ^= x >> _SHIFTS[2]
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(SPACES)] = 0
    return codes


_CODES = {fold_case: _byte_codes(fold_case) for fold_case in (False, True)}
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < length:
        size = 1 << (length - 1).bit_length()
        with np.errstate(over="ignore"):
            both = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            for table in both:
                table[0] = 1
            _powers, _inverses = (np.cumprod(table, dtype=np.uint64) for table in both)
    return _powers, _inverses


def hash_words(
    data: np.ndarray, breaks: np.ndarray, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and length in bytes of every word of a byte array.

    breaks: positions at which a word ends even without white space (starts of texts).
    """
    solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[breaks] = solid[breaks]
    starts = np.flatnonzero(first)
    hashes, lengths = np.empty(len(starts), np.uint64), np.empty(len(starts), np.int64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(int(np.searchsorted(starts, begin + _PIECE)), at + 1)
        end = starts[to] if to < len(starts) else len(data)
        powers, inverses = _power_tables(int(end - begin))
        inside = starts[at:to] - begin
        terms = _CODES[fold_case][data[begin:end]]
        terms *= powers[: end - begin]
        hashes[at:to] = np.add.reduceat(terms, inside) * inverses[inside]
        lengths[at:to] = np.add.reduceat(solid[begin:end], inside, dtype=np.int64)
        at = to
    return mix(hashes + lengths.astype(np.uint64)), starts, lengths


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    large = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
    data = large.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return (raw[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(large) else (raw[:0], np.zeros(1, np.int64))


def words_of_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes and byte lengths of the words of all texts, a few whole texts at a time.

    The third array has one more entry than there are texts in the portion: text i has the words
    from entry i up to entry i + 1.
    """
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[at] + _PIECE, side="right")) - 1, at + 1)
        begin, end = offsets[at], offsets[to]
        breaks = offsets[at:to] - begin
        hashes, starts, lengths = hash_words(data[begin:end], breaks[breaks < end - begin])
        yield hashes, lengths, np.searchsorted(starts, offsets[at : to + 1] - begin)
        at = to


def _shingles(hashes: np.ndarray, lengths: np.ndarray, words: int) -> np.ndarray:
    """One number for each run of so many words.

    The six leading bits fall with the run's length in bytes, so that sorting puts long shingles
    before short ones: short words are the frequent ones, and runs of them repeat by chance.
    """
    n = len(hashes) - words + 1
    value = np.full(n, words, np.uint64)
    for k in range(words):
        value += hashes[k : k + n]
        value = mix(value)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    size = np.minimum((ends[words:] - ends[:n]) * 3 // words, 63).astype(np.uint64)
    return (np.uint64(63) - size) << np.uint64(58) | value >> np.uint64(6)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct word shingles as sorted 64-bit numbers.

    A text with fewer words is one shingle; without words its set is empty.
    """
    for hashes, lengths, cuts in words_of_texts(texts):
        every = _shingles(hashes, lengths, words) if len(hashes) >= words else hashes[:0]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= words:
                own = np.sort(every[a : b - words + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            else:
                yield _shingles(hashes[a:b], lengths[a:b], b - a) if b > a else hashes[:0]

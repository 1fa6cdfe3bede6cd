"""Importance resampling: draw the documents that look most like a target collection.

A text's features are its runs of one to three words, hashed into buckets by their CRC-32. A bucket
weighs as much as it is more frequent in the target than in the documents, a document weighs what its
features do together, and noise that is fixed by its id turns the ranking by weight into a random draw.

The CRC of every run comes from one scan of the text. CRC(a + b) is CRC(a), moved past the
length of b, exclusive-or CRC(b). So the CRC of any run follows from the running CRCs before and after it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shingles import text_bytes
from gridlake.operators.ranking import add_row_number

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

_SPACE = 32
_LANE = 16**2
_BYTES_AT_ONCE = 1 << 20
_ONES = np.uint32(0xFFFFFFFF)


def _word_codes() -> np.ndarray:
    """A-Z become a-z; ASCII characters other than letters and digits become spaces."""
    codes = np.arange(256, dtype=np.uint8)
    codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    letters = [*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
    codes[np.setdiff1d(np.arange(128), letters)] = _SPACE
    return codes


_CODES = _word_codes()
_CRC_OF_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _move(table: np.ndarray, crcs: np.ndarray, digits: np.ndarray | int = 0) -> np.ndarray:
    """Look up the four bytes of each CRC in the tables of its digit."""
    at = np.left_shift(digits, 10)
    moved = table.take(at + (crcs & 255), mode="clip")
    for byte in (1, 2, 3):
        moved ^= table.take(at + 256 * byte + (crcs >> (8 * byte) & 255), mode="clip")
    return moved


def _move_tables() -> list[np.ndarray]:
    """Table k moves a CRC past d * 16**k bytes, for each digit d."""
    still = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    step = _CRC_OF_BYTE[still & 255] ^ (still >> 8)
    tables = []
    for _ in range(8):
        digits = [still]
        for _ in range(15):
            digits.append(_move(step, digits[-1]))
        tables.append(np.concatenate(digits))
        step = _move(step, digits[-1])
    return tables


_MOVES = _move_tables()
_PAST_LANE = _MOVES[2][1024:2048].reshape(4, 256).tolist()


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that a text with each CRC has in the CRC of a text which goes on for so many bytes."""
    crcs = crcs.copy()
    for k, table in enumerate(_MOVES):
        digits = lengths >> (4 * k) & 15
        further = np.flatnonzero(digits)
        crcs[further] = _move(table, crcs[further], digits[further])
        if not (lengths >> (4 * k + 4)).any():
            return crcs
    return crcs


def _next_crc(crcs: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    """The CRC after one more byte."""
    state = crcs ^ _ONES
    return _CRC_OF_BYTE.take((state ^ byte) & 255, mode="clip") ^ (state >> 8) ^ _ONES


def running_crcs(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """CRC-32 of all bytes before each position.

    The bytes are cut into lanes of equal length, which are scanned side by side and then joined.
    """
    lanes = len(data) // _LANE + 1
    columns = np.zeros(lanes * _LANE, np.uint8)
    columns[: len(data)] = data
    columns = np.ascontiguousarray(columns.reshape(lanes, _LANE).T)
    within = np.zeros((_LANE + 1, lanes), np.uint32)
    for position, column in enumerate(columns):
        within[position + 1] = _next_crc(within[position], column)
    before = [0]
    for own in within[-1, :-1].tolist():
        crc = before[-1]
        past = _PAST_LANE[0][crc & 255] ^ _PAST_LANE[1][crc >> 8 & 255]
        before.append(own ^ past ^ _PAST_LANE[2][crc >> 16 & 255] ^ _PAST_LANE[3][crc >> 24])
    lane, inside = np.divmod(positions, _LANE)
    return within[inside, lane] ^ moved(np.array(before, np.uint32)[lane], inside)


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number and bucket of every feature, and the word count per text, a few whole texts at a time."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE, side="right")) - 1, at + 1)
        lengths = np.diff(offsets[at : to + 1])
        # Each text is followed by a space, so that no word goes on in the next one.
        ends = np.cumsum(lengths + 1) - 1
        codes = np.full(int(lengths.sum()) + len(lengths), _SPACE, np.uint8)
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        codes[inside] = _CODES[data[offsets[at] : offsets[to]]]
        solid = codes != _SPACE
        last = np.flatnonzero(solid[:-1] & ~solid[1:])
        text = np.searchsorted(ends, last)
        keep = solid.copy()
        keep[last + 1] = True
        codes = codes[keep]
        stops = np.flatnonzero(codes == _SPACE)
        starts = np.concatenate(([0], stops[:-1] + 1)) if len(stops) else stops
        after = running_crcs(codes, stops)
        before = np.zeros_like(after)
        before[1:] = _next_crc(after[:-1], _SPACE)
        rows, found = [], []
        for words in range(1, LONGEST_RUN + 1):
            n = max(len(stops) - words + 1, 0)
            first = np.flatnonzero(text[:n] == text[words - 1 :][:n])
            final = first + words - 1
            crcs = after[final] ^ moved(before[first], stops[final] - starts[first])
            found.append(crcs % np.uint32(buckets))
            rows.append(text[first])
        yield np.concatenate(rows) + at, np.concatenate(found), np.bincount(text, minlength=to - at)
        at = to


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column `text` fall into each bucket.

    Each task sends one row per bucket, whatever the length of its texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, _ in feature_buckets(batch.column(0), buckets):
                counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": filled, "n": counts[filled]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    s, t = documents.astype(float) + 1, target.astype(float) + 1
    ratio = t * float(documents.sum() + len(documents)) / (s * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the features' gains, of every document."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.zeros((3, len(batch)), np.int64)
            at = 0
            for text, found, words in feature_buckets(batch.column("text"), len(gains)):
                columns[0, at : at + len(words)] = words
                columns[1] += np.bincount(text, minlength=len(batch))
                # Sums of whole numbers below 2**53 are exact in doubles.
                columns[2] += np.bincount(text, gains[found], minlength=len(batch)).astype(np.int64)
                at += len(words)
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_features long, weight long"
    return documents.select("doc_id", "text").mapInArrow(add_up, schema)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the id: the highest sums are a draw without replacement."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw a share of the documents, those like the target texts with a higher chance.

    Both tables need a column text, and documents a doc_id; other columns don't matter. Words are runs of
    letters, digits and characters beyond ASCII; a text that is null or has none has no features and
    weight 0. Returns one row per document: doc_id, n_features, weight, score and rank, which counts the
    drawn documents from 1 and is null for the others. Documents with fewer than min_words words
    are never drawn. Ties go to the smaller doc_id. Empty tables give empty or even weights.
    """
    weighed = weigh(documents, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    scored = weighed.withColumn("score", F.col("weight") + F.coalesce(noise(F.col("doc_id"), seed), F.lit(0)))
    candidate = F.col("n_words") >= min_words
    ordered = add_row_number(
        scored, [candidate.desc(), F.col("score").desc(), F.col("doc_id"), "n_features", "weight"], "place"
    )
    drawn = F.floor(ordered.agg(F.count_if(candidate)).scalar() * percent / 100)
    rank = F.when(candidate & (F.col("place") <= drawn), F.col("place"))
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

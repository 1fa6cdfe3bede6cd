"""Short codes for vectors: each part of a vector is replaced by the number of the codebook entry nearest to it.

The codebooks start from a few vectors and are refined in rounds: assign all parts, then move each
entry to the mean of its parts. Distances are found by a trie over the distinct parts in sorted order:
parts that begin with the same components share the distances summed over them. Components are whole
numbers, so all sums are exact and results don't depend on how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import write_once

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

_LEAVES_AT_ONCE = 4096


def _usable(vector: Column, length: int) -> Column:
    """Vectors of a length whose components are finite, and small enough for 64-bit distances."""
    limit = int((2**62 / length) ** 0.5 / 2 / SCALE)
    return vector.isNotNull() & (F.size(vector) == length) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False))
    )


def _whole_parts(vectors: pa.Array, length: int, parts: int) -> np.ndarray:
    """floor(SCALE * x) of all components as an array of (vector, part, position)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), length)
    width = -(-length // parts)
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[:, :length] = np.floor(SCALE * flat)
    return padded.reshape(len(vectors), parts, width)


def nearest_entries(distinct: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each part; ties go to the smaller number.

    distinct: parts without repeats in lexicographic order, which are the leaves of a trie. The trie is
    visited depth first in blocks of neighbouring leaves, so few distances are in memory at once.
    """
    chosen, distance = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
    for at in range(0, len(distinct), _LEAVES_AT_ONCE):
        leaves = distinct[at : at + _LEAVES_AT_ONCE]
        begins = np.zeros(len(leaves), bool)
        begins[0] = True
        node = np.zeros(len(leaves), np.int64)
        summed = np.zeros((1, len(codebook)), np.int64)
        for position in range(leaves.shape[1]):
            begins[1:] |= leaves[1:, position] != leaves[:-1, position]
            first = np.flatnonzero(begins)
            step = leaves[first, position, None] - codebook[None, :, position]
            summed = summed[node[first]] + step * step
            node = np.cumsum(begins) - 1
        chosen[at : at + len(leaves)] = summed.argmin(axis=1)
        distance[at : at + len(leaves)] = summed.min(axis=1)
    return chosen, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and which of them each row is."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def first_codebooks(vectors: DataFrame, length: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array of (part, entry, position)."""
    first = vectors.orderBy("vec_id", "embedding").limit(entries).toArrow().column("embedding").combine_chunks()
    return _whole_parts(first, length, parts).transpose(1, 0, 2).copy()


def refine(vectors: DataFrame, length: int, codebooks: np.ndarray) -> np.ndarray:
    """Move each entry to the mean of the parts nearest to it, rounded down; unused entries stay.

    Each task sends one sum per entry and component, whatever the number of its vectors.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            whole = _whole_parts(batch.column(0), length, parts)
            for part in range(parts):
                distinct, place = _distinct(whole[:, part])
                chosen, _ = nearest_entries(distinct, codebooks[part])
                copies = np.bincount(place, minlength=len(distinct))[:, None]
                np.add.at(sums[part], chosen, np.hstack((distinct * copies, copies)))
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"slot": filled, "total": sums.ravel()[filled]})

    rows = vectors.select("embedding").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, total in rows.collect():
        sums[slot] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def assign(vectors: DataFrame, length: int, codebooks: np.ndarray) -> DataFrame:
    """code and error of every vector; the other columns stay."""
    parts = len(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole_parts(batch.column("embedding"), length, parts)
            codes, error = np.empty((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for part in range(parts):
                distinct, place = _distinct(whole[:, part])
                chosen, distance = nearest_entries(distinct, codebooks[part])
                codes[:, part] = chosen[place]
                error += distance[place]
            text = pa.array([row.tobytes().hex() for row in codes], pa.string())
            kept = [batch.column(c) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*kept, text, pa.array(error)], ["vec_id", "label", "code", "error"])

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, schema)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by the nearest entries of codebooks that are learned from all vectors.

    The table needs columns vec_id, embedding and label; others don't matter. All vectors have the length
    of the one with the smallest id. Vectors that are null or of another length, or hold null, NaN, infinite
    or huge components, take no part and are left out. Lengths that the parts don't divide are filled up with
    zeros. With fewer vectors than entries, the codebooks are smaller. Returns vec_id, code (two hex
    digits per part), error (squared distance to the coded vector), label_error (the error summed over all
    vectors with the same label, nulls together) and codebooks_sha256. An empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    candidates = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = candidates.orderBy("vec_id", "embedding").select(F.size("embedding")).limit(1).collect()
    length = first[0][0] if first else parts
    usable = vectors.where(_usable(F.col("embedding"), length))
    codebooks = first_codebooks(usable, length, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine(usable, length, codebooks)
    coded = write_once(assign(usable, length, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )

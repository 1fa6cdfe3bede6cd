"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds=2):
    kept = sorted((i, [math.floor(256 * float(np.float32(x))) for x in vector], label) for i, vector, label in rows)
    width = len(kept[0][1]) // parts
    cut = lambda vector, part: vector[part * width : (part + 1) * width]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), n) for n, e in enumerate(book))
    books = [[cut(vector, part) for _, vector, _ in kept[:entries]] for part in range(parts)]
    for _ in range(rounds):
        for part, book in enumerate(books):
            members = defaultdict(list)
            for _, vector, _ in kept:
                members[nearest(cut(vector, part), book)[1]].append(cut(vector, part))
            for n, own in members.items():
                book[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found, by_label = [], Counter()
    for vec_id, vector, label in kept:
        best = [nearest(cut(vector, part), books[part]) for part in range(parts)]
        error = sum(distance for distance, _ in best)
        by_label[label] += error
        found.append((vec_id, "".join(f"{n:02x}" for _, n in best), error, label))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in found)


def made_up_vectors(n, length):
    """Vectors on a coarse grid, so that many parts and distances are equal."""
    rng = np.random.default_rng(3)
    values = rng.integers(-6, 7, (n, length)) / 64
    return [(i, row.tolist(), [None, 1, 2][i % 3]) for i, row in enumerate(values)]


def with_code(rows):
    return [(*row, "own column") for row in rows]


@pytest.mark.parametrize("block", [7, 4096])
def test_codes_match_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "_LEAVES_AT_ONCE", block)
    rows = made_up_vectors(300, 12)
    rows += [(i + 1000, vector, label) for i, vector, label in rows[:50]]
    odd = [(7000 + i, vector, 1) for i, vector in enumerate([None, [], [0.5], [None] * 12, [float("nan")] * 12])]
    odd.append((-1, [float("inf")] * 12, 1))
    table = spark.createDataFrame(with_code(rows + odd), SCHEMA).repartition(5)
    found = vector_codes.compress(table, parts=4, entries=16)
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, 4, 16)


def test_fewer_vectors_than_entries_and_none_at_all(spark):
    rows = made_up_vectors(3, 8)
    found = vector_codes.compress(spark.createDataFrame(with_code(rows), SCHEMA), parts=4).collect()
    assert sorted(map(tuple, found)) == plain_codes(rows, 4, 64)
    assert [row.error for row in found] == [0, 0, 0]
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []


def test_lengths_that_parts_do_not_divide(spark):
    rows = made_up_vectors(40, 6)
    filled = [(i, vector + [0.0, 0.0], label) for i, vector, label in rows]
    found = vector_codes.compress(spark.createDataFrame(with_code(rows), SCHEMA), parts=4, entries=8)
    assert sorted(map(tuple, found.collect())) == plain_codes(filled, 4, 8)


def test_a_block_shares_no_state_with_the_next():
    rng = np.random.default_rng(0)
    distinct = np.unique(rng.integers(-9, 9, (9000, 3)), axis=0)
    codebook = rng.integers(-9, 9, (20, 3))
    chosen, distance = vector_codes.nearest_entries(distinct, codebook)
    every = ((distinct[:, None] - codebook[None]) ** 2).sum(axis=2)
    assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()

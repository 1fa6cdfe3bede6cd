import math
import random

from pyspark.sql import functions as F

from gridlake.llm.vector_search import top_k


def test_equals_brute_force(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1 + i % 3) for _ in range(6)], "x") for i in range(900)]
    rows += [(900 + i, rows[7][1], None) for i in range(40)]
    odd = [(1000, None, "x"), (1010, [None] * 6, "x"), (1020, [math.nan] * 6, "x"), (1030, [math.inf] * 6, "x"), (1040, [], "x"), (1050, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = top_k(table, F.col("vec_id") % 10 == 0, shard_rows=300, block_rows=40).collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.limit(940).collect()}
    expected = []
    for q in range(0, 940, 10):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_huge_values_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1e14, 1.0]), (1, [1.0, 1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = top_k(table, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 256**2 * (10**14 + 2)), (1, 256**2 * (10**14 + 1))]
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0

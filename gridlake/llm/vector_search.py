"""Exact search for the vectors with the highest inner products, with ball trees.

The vectors are dealt into shards. In each shard a tree of balls is searched for a block of queries
at once: a ball's inner products are at most q.c + |q| r, so balls that can't reach a query's current
k-th best score are skipped. That score starts from one that the queries reach among themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import write_once

LEAF = 256
_EXACT = 2.0**53
_LONG = 2**63 - 1


class BestScores:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, reached: np.ndarray):
        self.k, self.query_ids, self.reached = k, query_ids, reached
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def limit(self) -> np.ndarray:
        """What a score must reach to matter, for each query."""
        return np.maximum(self.scores[:, -1], self.reached)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(self.query_ids[rows, None] == ids[None, :], -np.inf, scores)
        better = (scores >= self.limit()[rows, None]).any(axis=1)
        rows, scores = rows[better], scores[better]
        every = np.concatenate((self.scores[rows], scores), axis=1)
        names = np.concatenate((self.ids[rows], np.broadcast_to(ids, scores.shape)), axis=1)
        order = np.lexsort((names, -every), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(every, order, axis=1)
        self.ids[rows] = np.take_along_axis(names, order, axis=1)


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, best: BestScores) -> None:
    """Search one shard by branch and bound: halve it into balls, the most promising half first."""
    lengths = np.linalg.norm(queries, axis=1)

    def visit(members: np.ndarray, active: np.ndarray) -> None:
        points = vectors[members]
        if len(members) <= LEAF:
            best.add(active, queries[active] @ points.T, ids[members])
            return
        far = points[np.square(points - points[0]).sum(axis=1).argmax()]
        side = points @ (far - points[np.square(points - far).sum(axis=1).argmax()])
        order = side.argsort(kind="stable")
        halves = []
        for half in (order[: len(order) // 2], order[len(order) // 2 :]):
            center = points[half].mean(axis=0)
            radius = np.sqrt(np.square(points[half] - center).sum(axis=1).max())
            halves.append((members[half], queries[active] @ center + lengths[active] * radius * (1 + 1e-9) + 1e-6))
        for half, bound in sorted(halves, key=lambda h: -h[1].mean()):
            open_ones = active[bound >= best.limit()[active]]
            if len(open_ones):
                visit(half, open_ones)

    if len(vectors) and len(queries):
        visit(np.arange(len(vectors)), np.arange(len(queries)))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1)


def _search_cell(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(shard) or not len(block):
            return kinds.empty_table()
        vectors, queries = _matrix(shard), _matrix(block)
        ids, query_ids = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        best = BestScores(query_ids, k, block["reached"].to_numpy())
        if np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] < _EXACT:
            search(vectors, ids, queries, best)
            rows, places = np.nonzero(best.scores > -np.inf)
            found = [query_ids[rows], best.ids[rows, places], best.scores[rows, places].astype(np.int64)]
        else:  # doubles can't hold such products: use whole numbers of any size
            whole = [[int(x) for x in v] for v in vectors.tolist()]
            rows = []
            for query_id, query in zip(query_ids.tolist(), queries.tolist(), strict=True):
                query = [int(x) for x in query]
                scored = ((sum(map(int.__mul__, query, v)), i) for v, i in zip(whole, ids.tolist(), strict=True) if i != query_id)
                rows += [(query_id, i, max(-_LONG - 1, min(_LONG, s))) for s, i in sorted(scored, key=lambda x: (-x[0], x[1]))[:k]]
            found = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in found], schema=kinds)

    return run


def top_k(
    embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256, shard_rows: int = 32768, block_rows: int = 4096
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k best partners of every query.

    embeddings: vec_id and embedding; components count as floor(scale * x). Scores are whole inner
    products (held within the range of a long), ties go to the smaller vec_id, and a query has fewer
    rows if there are fewer candidates. Rows with its own vec_id are no partners of a query. Vectors that are null,
    empty, or hold a null, NaN or infinity take no part; only vectors of equal length are compared.
    """
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    floored = F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size(value) > 0) & ~bad)
    usable = usable.select("vec_id", F.size(value).alias("width"), floored.alias("vector"), is_query.alias("asks"))
    n, n_queries = usable.select(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-n_queries // block_rows) or 1
    deal = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = usable.where("asks").dropDuplicates(["vec_id", "vector"]).withColumn("block", deal(blocks, 1))
    queries = write_once(queries.withColumn("reached", F.lit(float("-inf"))), "search-queries")
    cell = ["width", "shard", "block"]
    run = _search_cell(k)

    def scores(candidates: DataFrame, asking: DataFrame) -> DataFrame:
        # New names keep the two sides apart where both come from one table.
        candidates = candidates.select([F.col(c).alias(c) for c in (*cell, "vec_id", "vector")])
        return candidates.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(run, "query_id long, vec_id long, score long")

    among = scores(queries.withColumn("shard", F.lit(0)), queries.withColumn("shard", F.lit(0)))
    reached = among.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
    started = queries.drop("reached").join(reached, F.col("vec_id") == F.col("query_id"), "left")
    started = started.withColumn("reached", F.coalesce(F.col("low").cast("double"), F.lit(float("-inf")))).drop("low", "n", "query_id")
    found = scores(
        usable.withColumn("shard", deal(shards, 2)).withColumn("block", each(blocks)), started.withColumn("shard", each(shards))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

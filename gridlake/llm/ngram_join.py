"""Link documents whose sets of word n-grams have a high Jaccard similarity.

N-grams have one global order in which common ones come last, so two similar sets share one of
their first n-grams. Sets that share such an n-gram are compared by walking a prefix tree: sets in
lexicographic order are that tree depth first, neighbours share the overlap counted for their
common beginning, and a subtree is left once what remains is too short for the similarity asked.
Pairs that the places of a shared n-gram or short signatures of their sets rule out are never compared.

A large group of similar documents isn't compared pair by pair. Its members are first compared with
a few leaders; after that only members of different components still need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import components
from gridlake.llm.shingles import mix, shingle_sets
from gridlake.session import small_batches, stored_for_now, write_once

SLOTS = 1 << 20
LEADER_ROUNDS = 4
_ROWS = 256


def _slot(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) >> np.uint64(44)).astype(np.int64)


def gram_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common n-grams are: a level from 0 (usual) to 15 for each of SLOTS hash values.

    All texts are counted. The table's size is fixed, so it can go to every task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), words):
                counts += np.bincount(_slot(grams), minlength=SLOTS) if len(grams) > SLOTS else 0
                if len(grams) <= SLOTS:
                    np.add.at(counts, _slot(grams), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 4
    return np.clip(np.ceil(np.log2(np.maximum(counts, 1) / usual)), 0, 15).astype(np.uint8)


def _ordered(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The n-grams as numbers whose order is the global one."""
    return np.sort(levels[_slot(grams)].astype(np.uint64) << np.uint64(60) | grams >> np.uint64(4))


def _set_key(ordered: np.ndarray) -> int:
    """A number that stands for the whole set."""
    with np.errstate(over="ignore"):
        places = mix(np.arange(1, len(ordered) + 1, dtype=np.uint64))
        return int(mix(np.array([(mix(ordered ^ places)).sum(dtype=np.uint64)]))[0].astype(np.int64))


def _signature(ordered: np.ndarray) -> bytes:
    """One bit for each of some hash values, two to four per n-gram; the bits of values that occur are set."""
    bits = np.zeros(max(2 << max(len(ordered) - 1, 0).bit_length(), 64), bool)
    bits[(ordered & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(one: bytes, n: int, other: bytes, m: int, percent: int) -> bool:
    """Whether the signatures of two sets of n and m n-grams leave room for the similarity asked.

    Each bit that only one of them has stands for an n-gram that the other set lacks. The signature of
    a larger set is folded to the length of the other.
    """
    a, b = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(a) > len(b):
        a = a[: len(a) // 2] | a[len(a) // 2 :]
    while len(b) > len(a):
        b = b[: len(b) // 2] | b[len(b) // 2 :]
    both = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
    return 100 * both >= percent * (n + m - both)


def _first_grams(documents: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """doc_id, set_key, n, signature and the first n-grams: similar sets have one of these in common."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                sets = [_ordered(g, levels) for g in shingle_sets(rows.column(1), words)]
                first = [s[: len(s) - -(-percent * len(s) // 100) + 1].astype(np.int64) for s in sets]
                ends = np.concatenate(([0], np.cumsum([len(f) for f in first]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(_signature, sets), pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first))),
                    ],
                    names=["doc_id", "set_key", "n", "signature", "first"],
                )

    schema = "doc_id long, set_key long, n long, signature binary, first array<long>"
    return documents.select("doc_id", "text").mapInArrow(read, schema)


def _sets(documents: DataFrame, levels: np.ndarray, words: int) -> DataFrame:
    """set_key and the whole ordered set as big-endian bytes, whose order is that of the numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                sets = [_ordered(g, levels) for g in shingle_sets(batch.slice(at, _ROWS).column(0), words)]
                keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
                grams = pa.array([s.astype(">u8").tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([keys, grams], names=["set_key", "grams"])

    return documents.select("text").mapInArrow(read, "set_key long, grams binary")


class TreeWalk:
    """Compare one set with others that come in lexicographic order: a depth-first tree walk."""

    def __init__(self, query: np.ndarray, percent: int):
        self._query, self._percent = query, percent
        self._longest = len(query) * 100 // percent
        self._path = query[:0]
        self._overlap = np.zeros(1, np.int64)
        self._dead_from: int | None = None

    def similar(self, other: np.ndarray) -> bool:
        """Whether 100 * intersection >= percent * union."""
        query, percent = self._query, self._percent
        n = min(len(self._path), len(other))
        differs = np.flatnonzero(self._path[:n] != other[:n])
        shared = int(differs[0]) if len(differs) else n
        if self._dead_from is not None and shared >= self._dead_from:
            return False
        rest = other[shared:]
        place = np.searchsorted(query, rest)
        hit = query[np.minimum(place, len(query) - 1)] == rest
        self._overlap = np.concatenate((self._overlap[: shared + 1], self._overlap[shared] + np.cumsum(hit)))
        self._path = other
        # At each depth: the overlap so far and all that the longest set allowed could still add.
        left = np.concatenate(([len(query)], len(query) - np.searchsorted(query, other, side="right")))
        reach = self._overlap + np.minimum(left, np.maximum(self._longest - np.arange(len(other) + 1), 0))
        dead = np.flatnonzero(reach * 100 < percent * len(query))
        self._dead_from = int(dead[0]) if len(dead) else None
        both = int(self._overlap[-1])
        return 100 * both >= percent * (len(query) + len(other) - both)


def _possible_pairs(pairs: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose signatures allow the similarity asked."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*row, percent) for row in rows], pa.bool_()))

    side = lambda key: distinct.select(F.col("set_key").alias(key), F.col("signature").alias(f"{key}_bits"), F.col("n").alias(f"{key}_n"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "a_bits", "a_n", "b_bits", "b_n").mapInArrow(check, "a long, b long")


def _similar_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys whose sets are similar."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tree = None, None
        for batch in batches:
            keep = []
            for a, query, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != now:
                    now, tree = a, TreeWalk(np.frombuffer(query.as_buffer(), ">u8").astype(np.uint64), percent)
                keep.append(tree.similar(np.frombuffer(other.as_buffer(), ">u8").astype(np.uint64)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("set_key").alias("b"), F.col("grams").alias("other")), "b")
        .join(sets.select(F.col("set_key").alias("a"), F.col("grams").alias("query")), "a")
        .select("a", "b", "query", "other")
        .sortWithinPartitions("a", "other")
        .mapInArrow(walk, "a long, b long")
    )


def link_similar(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) per document.

    documents: doc_id (long) and text. Two documents link when their sets of word n-grams have a
    Jaccard similarity of percent / 100 or more. A text with fewer words is one n-gram; a text that
    is null or has no words links with nothing. Rows that repeat a doc_id are rows of one document.
    """
    with small_batches(documents.sparkSession):
        return _link_similar(documents, words, percent)


def _link_similar(documents: DataFrame, words: int, percent: int) -> DataFrame:
    levels = gram_levels(documents, words)
    read = write_once(_first_grams(documents, levels, words, percent), "first-ngrams")
    one_each = read.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.first("signature").alias("signature")
    )
    distinct = write_once(one_each, "distinct-sets")
    entries = read.select(F.posexplode("first").alias("place", "gram"), "set_key")
    shared = entries.groupBy("gram").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    entries = entries.join(shared.select("gram"), "gram").distinct().join(distinct.select("set_key", "n"), "set_key")
    entries = write_once(entries, "shared-ngrams")

    links: DataFrame | None = None
    for turn in range(LEADER_ROUNDS + 1):
        placed = _with_component(entries, links)
        last = turn == LEADER_ROUNDS
        found = _open_pairs(placed, percent) if last else _leader_pairs(placed, percent, turn)
        pairs = write_once(_possible_pairs(found, distinct, percent), "ngram-pairs")
        if pairs.isEmpty() and not (last and links is None):
            continue
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        texts = documents.join(distinct.join(wanted, "set_key").select("doc_id").distinct(), "doc_id", "left_semi")
        # A doc_id on several rows brings sets that nobody asked for, and maybe one set twice.
        sets = _sets(texts, levels, words).join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])
        with stored_for_now(sets, "ngram-sets") as stored:
            similar = write_once(_similar_pairs(stored, pairs, percent), "ngram-links")
        links = similar if links is None else links.unionByName(similar)
    classes = write_once(components(links), "ngram-components")
    named = read.select("doc_id", "n", "set_key").join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("class", F.coalesce("component", "set_key")).drop("component", "set_key")
    smallest = named.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _with_component(entries: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return entries.withColumn("component", F.col("set_key"))
    found = components(links).withColumnRenamed("node", "set_key")
    joined = entries.join(found, "set_key", "left")
    return write_once(joined.withColumn("component", F.coalesce("component", "set_key")), "placed-ngrams")


def _sizes_fit(n: Column, m: Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _overlap_fits(n: Column, place: Column, m: Column, other_place: Column, percent: int) -> Column:
    """Whether two ordered sets can be similar if the n-gram at these places is the first that they share.

    All that they share then lies from these places on. Similar sets pass at the first n-gram they share.
    """
    return F.least(n - place, m - other_place) * (100 + percent) >= (n + m) * percent


def _pairs(df: DataFrame) -> DataFrame:
    return df.select(F.least("set_key", "other").alias("a"), F.greatest("set_key", "other").alias("b")).distinct()


def _leader_pairs(placed: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pair the sets of each n-gram with one of them, another one in each turn."""
    leader = F.min_by(F.struct("set_key", "n", "component"), F.xxhash64("set_key", F.lit(turn))).alias("leader")
    led = placed.join(placed.groupBy("gram").agg(leader), "gram")
    led = led.where((F.col("component") != F.col("leader.component")) & _sizes_fit(F.col("n"), F.col("leader.n"), percent))
    return _pairs(led.select("set_key", F.col("leader.set_key").alias("other")))


def _open_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs that share an n-gram, can be similar by its places and are not in one component yet.

    One of the two is outside the n-gram's largest component, so only such sets look for partners.
    """
    sizes = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    outside = placed.join(largest, "gram").where("component != largest").select(
        "gram",
        F.col("set_key").alias("other"),
        F.col("n").alias("m"),
        F.col("place").alias("other_place"),
        F.col("component").alias("other_component"),
    )
    fit = _overlap_fits(F.col("n"), F.col("place"), F.col("m"), F.col("other_place"), percent)
    return _pairs(outside.join(placed, "gram").where(fit & (F.col("component") != F.col("other_component"))))


def drop_similar(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The documents without those linked to one with a smaller doc_id, with all their columns.

    doc_id must be unique among the documents.
    """
    dropped = link_similar(documents, words, percent).where("component_id != doc_id").select("doc_id")
    return documents.join(write_once(dropped, "similar-documents"), "doc_id", "left_anti").select(documents.columns)

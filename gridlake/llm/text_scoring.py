"""Score texts with a hashed maximum-entropy language model.

Words are dealt into classes by their hashes, in a tree: each class has two smaller ones, down to
about one word each. At every step a softmax chooses between the two, given the word before, the two
words before, and the word before the last. Each of these contexts, together with the step, is hashed
to a slot that holds a weight. With all weights at 0 the model gives the word counts.

Tokens are dealt into shards by the word before them, so all tokens that share a context meet in one
shard. Each shard has its own slots and learns them by gradient steps in its own task. The number of
shards follows the number of tokens, so the model grows with what it learns from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shingles import mix, words_of_texts
from gridlake.session import write_once

LOOKUP_WORDS = 200_000
SHARD_TOKENS = 3_000_000
STEP_TOKENS = 500_000
CLASS_BITS = 18
CONTEXT_BITS = 15
TOKEN_BYTES = 6
END = np.uint64(0x6A09E667F3BCC908)
_LARGEST = np.float32(80)
_CONTEXT = np.uint64((1 << CONTEXT_BITS) - 1)
_SPREAD, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of a few whole texts, an end after each, and where each text begins."""
    for hashes, _, cuts in words_of_texts(texts):
        yield np.insert(hashes, cuts[1:], END), cuts + np.arange(len(cuts))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, _ in _tokens(batch.column(0)):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], names=["word", "n"])


def _before(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the one before and the one before that. Before a text's first token stands its end."""
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    first = starts[:-1]
    one[first] = END
    two[first] = END
    two[first[np.diff(starts) > 1] + 1] = END
    return one, two


@dataclass(frozen=True)
class Shards:
    """How tokens are dealt: parts holds the number of shards for each hash of the word before.

    Very common words need several. Their tokens are then told apart by the word before the last, and
    those of one pair of words still spread over a quarter of the shards, by document.
    """

    parts: np.ndarray

    def of(self, one: np.ndarray, two: np.ndarray, doc: np.ndarray) -> np.ndarray:
        first = np.cumsum(self.parts) - self.parts
        at = one % np.uint64(len(self.parts))
        parts = self.parts[at].astype(np.uint64)
        part = (mix(two) % parts + doc.view(np.uint64) % ((parts + np.uint64(3)) // np.uint64(4))) % parts
        return first[at] + part.astype(np.int64)


def _pack(tokens: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """A token's class and hashes of the two before it, in one number of TOKEN_BYTES bytes."""
    cut = np.uint64(64 - CONTEXT_BITS)
    words = tokens >> np.uint64(64 - CLASS_BITS) << np.uint64(2 * CONTEXT_BITS)
    return words | one >> cut << np.uint64(CONTEXT_BITS) | two >> cut


def _to_bytes(packed: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of packed tokens."""
    data = np.ascontiguousarray(packed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES])
    offsets = (cuts * TOKEN_BYTES).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _from_bytes(values: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(v.as_buffer() for v in values), np.uint8).reshape(-1, TOKEN_BYTES)
    packed = np.zeros((len(data), 8), np.uint8)
    packed[:, :TOKEN_BYTES] = data
    return packed.view("<u8").ravel()


def _deal(batches: Iterator[pa.RecordBatch], shards: Shards) -> Iterator[pa.RecordBatch]:
    """One row per shard and few texts: their tokens there, and how many belong to which document.

    The number is negative for documents that the model must not learn from. The first document
    names the few texts, so that their results can be put together again.
    """
    for batch in batches:
        docs, learn = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        at = 0
        for tokens, starts in _tokens(batch.column(0)):
            one, two = _before(tokens, starts)
            row = np.repeat(np.arange(at, at + len(starts) - 1), np.diff(starts))
            texts = docs[at]
            at += len(starts) - 1
            shard = shards.of(one, two, docs[row])
            order = np.argsort(shard, kind="stable")
            shard, row = shard[order], row[order]
            new_shard = np.diff(shard, prepend=-1) != 0
            runs = np.flatnonzero(new_shard | (np.diff(row, prepend=-1) != 0))
            sizes = np.diff(runs, append=len(row)) * np.where(learn[row[runs]], 1, -1)
            rows = np.flatnonzero(new_shard)
            run_cuts = pa.array(np.append(np.searchsorted(runs, rows), len(runs)), pa.int32())
            packed = _to_bytes(_pack(tokens, one, two)[order], np.append(rows, len(row)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard[rows]),
                    pa.array(np.full(len(rows), texts)),
                    packed,
                    pa.ListArray.from_arrays(run_cuts, docs[row[runs]]),
                    pa.ListArray.from_arrays(run_cuts, pa.array(sizes, pa.int32())),
                ],
                names=["shard", "texts", "tokens", "docs", "sizes"],
            )


def log_ratios(tokens: np.ndarray, times: np.ndarray, masses: np.ndarray, sweeps: int = 1, decay: float = 0.5) -> np.ndarray:
    """Learn from distinct packed tokens and their numbers of occurrences; score all of them.

    Returns the natural logarithm of each token's probability over its probability by word counts.
    masses: the counts of each of the smallest classes. Each gradient step is divided by the
    curvature and pulls the weights towards 0 by `decay`.
    """
    classes = (tokens >> np.uint64(2 * CONTEXT_BITS)).astype(np.int64) >> (CLASS_BITS - (len(masses).bit_length() - 1))
    both = tokens & np.uint64((1 << 2 * CONTEXT_BITS) - 1)
    contexts = [mix(c) for c in (both >> np.uint64(CONTEXT_BITS), (both & _CONTEXT) + _SPREAD, ~both)]
    bits = max(len(tokens).bit_length(), 8)
    times, found = times.astype(np.float32), np.zeros(len(tokens))
    for level in range(len(masses).bit_length() - 2, -1, -1):
        child = classes >> level
        right = (child & 1).astype(np.float32)
        mass = np.log(masses.reshape(-1, 1 << level).sum(axis=1))
        logit = (mass[1::2] - mass[::2]).astype(np.float32)[child >> 1]
        step = ((child >> 1) + (1 << 32 + level)).view(np.uint64) * _STEP
        slots = [((c ^ step) * _SPREAD >> np.uint64(64 - bits)).astype(np.int64) for c in contexts]
        weights = [np.zeros(1 << bits, np.float32) for _ in slots]
        for _ in range(sweeps):
            for slot, weight in zip(slots, weights, strict=True):
                chance = 1 / (1 + np.exp(np.minimum(-logit, _LARGEST)))
                gradient = np.bincount(slot, times * (right - chance), len(weight)) - decay * weight
                curvature = np.bincount(slot, times * chance * (1 - chance), len(weight)) + decay
                change = (gradient / curvature).astype(np.float32)
                weight += change
                logit += change[slot]
        found -= np.log(1 + np.exp(np.minimum((1 - 2 * right) * logit, _LARGEST)))
    return found - np.log(masses / masses.sum())[classes]


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in lists.chunks])


def _learn_and_score(shard: pa.Table, masses: np.ndarray) -> pa.Table:
    """Put in place of each row's tokens the sum of their log10 ratios for each of its documents."""
    shard = shard.combine_chunks()
    sizes = _flat(shard["sizes"])
    distinct, which = np.unique(_from_bytes(shard["tokens"]), return_inverse=True)
    times = np.bincount(which, np.repeat(sizes > 0, np.abs(sizes)), len(distinct))
    # Tokens after different words are learned apart, as many at a time as the processor's cache holds well.
    step = mix(distinct >> np.uint64(CONTEXT_BITS) & _CONTEXT) % np.uint64(len(which) // STEP_TOKENS + 1)
    ratios = np.empty(len(distinct))
    for number in range(len(which) // STEP_TOKENS + 1):
        now = np.flatnonzero(step == number)
        ratios[now] = log_ratios(distinct[now], times[now], masses) / np.log(10)
    ratios = ratios[which]
    begins = np.cumsum(np.abs(sizes)) - np.abs(sizes)
    ends = np.cumsum([0, *pc.list_value_length(shard["docs"]).to_pylist()])
    sums = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.add.reduceat(ratios, begins))
    return pa.table({"texts": shard["texts"], "docs": shard["docs"], "sizes": shard["sizes"], "ratios": sums})


def _join_shards(texts: pa.Table) -> pa.Table:
    """Number of tokens and sum of log10 ratios of each document, over all shards."""
    docs, which = np.unique(_flat(texts["docs"]), return_inverse=True)
    n = np.bincount(which, np.abs(_flat(texts["sizes"])), len(docs))
    return pa.table({"doc": docs, "n": n.astype(np.int64), "ratio": np.bincount(which, _flat(texts["ratios"]), len(docs))})


def _class_masses(counts: DataFrame, vocabulary: int) -> np.ndarray:
    """The counts of each smallest class, one added for each word, and one spread over all for unknown words.

    There are about as many classes as words, but at most 2**CLASS_BITS.
    """
    bits = min(CLASS_BITS, max(vocabulary.bit_length(), 1))
    found = counts.groupBy(F.shiftrightunsigned("word", 64 - bits).alias("class")).agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    masses = np.full(1 << bits, 2.0**-bits)
    masses[found["class"].to_numpy()] += found["n"].to_numpy()
    return masses


def _context_ratios(documents: DataFrame, learn_from: Column, counts: DataFrame, total: int, vocabulary: int) -> DataFrame:
    """doc, n and ratio: the mean log10 ratio of n tokens to their probability by word counts."""
    buckets = total // SHARD_TOKENS + 1
    # The word's hash modulo the number of buckets, both taken as unsigned.
    low = F.pmod(F.col("word").bitwiseAND(F.lit((1 << 63) - 1)), F.lit(buckets))
    high = F.when(F.col("word") < 0, F.lit((1 << 63) % buckets)).otherwise(F.lit(0))
    sizes = counts.groupBy(((low + high) % buckets).alias("bucket")).agg(F.sum("n").alias("n")).toArrow()
    parts = np.ones(buckets, np.int64)
    parts[sizes["bucket"].to_numpy()] += sizes["n"].to_numpy() // SHARD_TOKENS
    shards, masses = Shards(parts), _class_masses(counts, vocabulary)
    texts = documents.select("text", F.xxhash64("doc_id", "text").alias("doc"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    dealt = texts.mapInArrow(lambda batches: _deal(batches, shards), "shard long, texts long, tokens binary, docs array<long>, sizes array<int>")
    scored = dealt.repartition(int(parts.sum()), "shard").groupBy("shard").applyInArrow(
        lambda shard: _learn_and_score(shard, masses), "texts long, docs array<long>, sizes array<int>, ratios array<double>"
    )
    scored = scored.groupBy("texts").applyInArrow(_join_shards, "doc long, n long, ratio double")
    return scored.groupBy("doc").agg((F.sum("ratio") / F.sum("n")).alias("ratio"))


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to doc_id, one row per document.

    documents: doc_id and text; the model learns from the rows where learn_from holds. A token is a
    word (A-Z count as a-z) or the end of a text; a null or empty text has only its end. base_score
    is the log10 probability under word counts with one added to each, score that under the model.
    Texts that the model has learned from score higher than others like them. Without rows to learn
    from all counts are 0 and both scores are equal. The driver and each task hold the LOOKUP_WORDS
    most frequent words, the counts of at most 2**CLASS_BITS classes and one number per SHARD_TOKENS
    tokens; counts of rarer words are joined.
    """
    training = documents.where(learn_from).select("text")
    counted = training.mapInArrow(_count_tokens, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = write_once(counted, "word-counts")
    total, vocabulary = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "word").limit(LOOKUP_WORDS).toArrow()
    words, times = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    words, times = words[order], times[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for tokens, starts in _tokens(batch.column(2)):
                place = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
                known = words[place] == tokens if len(words) else np.zeros(len(tokens), bool)
                counts_log = np.where(known, np.log10(times[place] + 1.0), 0.0) if len(words) else np.zeros(len(tokens))
                sums = [np.add.reduceat(x, starts[:-1]) for x in (known.astype(np.int64), counts_log)]
                rest = [tokens[a:b][~known[a:b]].view(np.int64) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                doc_id, doc = (batch.column(i).slice(at, len(rest)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, doc, pa.array(np.diff(starts)), *map(pa.array, sums), pa.array(rest, pa.list_(pa.int64()))],
                    names=["doc_id", "doc", "n_tokens", "n_known", "counts_log", "rare"],
                )
                at += len(rest)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, doc long, n_tokens long, n_known long, counts_log double, rare array<long>"
    scored = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text").mapInArrow(score, schema)
    scored = write_once(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    added = (
        rare.join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"))
    )
    ratios = _context_ratios(documents, learn_from, counts, total, vocabulary)
    counts_log = F.col("counts_log") + F.coalesce("more_log", F.lit(0.0))
    base = counts_log - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))
    return scored.drop("rare").join(added, "row", "left").join(ratios, "doc").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("n_tokens") * F.col("ratio")).alias("score"),
    )

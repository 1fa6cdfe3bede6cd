"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document first gets the whole copies that its
expected number of copies holds; what remains is its inclusion probability. Documents are then
ranked by random odds divided by inclusion odds, and a source takes them in that order until its
target is met.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import write_once

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
BROADCAST_SOURCES = 10_000


def share_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, most_copies: float
) -> list[float]:
    """Share a total by weight; what exceeds most_copies times a size goes to the others."""
    targets = [0.0] * len(sizes)
    open_ones = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if weights[i] * unit > most_copies * sizes[i]]
        for i in full or open_ones:
            targets[i] = float(most_copies * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in set(full)]
    return targets


def _odds_rank(key: Column, probability: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 without a change of order."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = uniform / (1 - uniform) * (1 - probability) / probability
    return ratio / (1 + ratio)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: int = 2,
    preference: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """How often each document enters a mixture of its sources.

    documents: doc_id, text, source and, if preference names it, a column of non-negative numbers:
    a document's expected copies are proportional to it. Sources in code-point order, null last,
    weigh `weights` in turn; together they get total_share times all words, none more than
    most_copies times its own. Returns doc_id, source, size (words), source_size, target, copies
    and taken (copies times size), one row per document.

    A null text has no words; documents without words are never taken. A null preference counts as
    0. The same documents and seed give the same mixture. A source's taken words differ from its
    target by less than one document. The driver holds one row per source.
    """
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(0.0)) if preference else F.lit(1.0)
    sized = write_once(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            liking.alias("liking"),
        ),
        "mixing-sizes",
    )
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("liking")).alias("liked")
    )
    sources = sorted(found.collect(), key=lambda r: (r.source is None, r.source or ""))
    turn = [weights[i % len(weights)] for i in range(len(sources))]
    total = total_share * sum(r["size"] for r in sources)
    targets = share_targets([r["size"] for r in sources], turn, total, most_copies)
    plan = spark.createDataFrame(
        [(r.source, r["size"], t, t / r.liked if r.liked else 0.0) for r, t in zip(sources, targets, strict=True)],
        "source_key string, source_size long, target double, rate double",
    )
    small = F.broadcast if len(sources) <= BROADCAST_SOURCES else lambda df: df

    expected = F.least(F.col("rate") * F.col("liking"), F.lit(float(most_copies)))
    ranked = (
        sized.join(small(plan), F.col("source").eqNullSafe(F.col("source_key")))
        .withColumn("whole", F.floor(expected + 1e-12))
        .withColumn("chance", F.greatest(expected - F.col("whole"), F.lit(0.0)))
        .withColumn(
            "rank",
            F.when(
                (F.col("chance") > 0) & (F.col("size") > 0),
                _odds_rank(F.col("doc_id"), F.col("chance"), seed),
            ),
        )
        .withColumn("bin", F.floor(F.col("rank") * BINS))
        .withColumn("fine", F.floor((F.col("rank") * BINS - F.col("bin")) * BINS))
        .drop("source_key", "rate", "liking", "chance")
    )
    cut = small(_cut_points(ranked, small))
    chosen = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    before = F.struct("rank", "doc_id") <= F.struct("last_rank", "last_id")
    copies = F.col("whole") + F.when(F.col("rank").isNotNull() & before, 1).otherwise(0)
    return chosen.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
        F.when(F.col("size") > 0, copies * F.col("size")).otherwise(0).cast("long").alias("taken"),
    )


def _cut_points(ranked: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The last document that each source takes beyond the whole copies.

    Words are summed per source and bin of the rank, then per finer bin inside the bin where the
    target is met; only the rows of that finer bin are put in order one by one.
    """
    def crossing(words: DataFrame, level: str, start: DataFrame) -> DataFrame:
        order = Window.partitionBy("source").orderBy(level)
        return (
            words.join(start, F.col("source").eqNullSafe(F.col("start_source")))
            .withColumn("until", F.sum("words").over(order))
            .where((F.col("until") >= F.col("open")) & (F.col("until") - F.col("words") < F.col("open")))
            .select(F.col("source").alias("start_source"), level, (F.col("open") - F.col("until") + F.col("words")).alias("open"))
        )

    open_words = ranked.groupBy(F.col("source").alias("start_source")).agg(
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("wanted"),
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("there"),
    ).select("start_source", F.least("wanted", "there").cast("double").alias("open")).where("open > 0")
    ordered = ranked.where(F.col("rank").isNotNull())
    by_bin = ordered.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    first = crossing(by_bin, "bin", open_words).withColumnRenamed("bin", "at_bin")
    inside = ordered.join(small(first), F.col("source").eqNullSafe(F.col("start_source")) & (F.col("bin") == F.col("at_bin")))
    by_fine = inside.groupBy("source", "fine").agg(F.sum("size").alias("words"))
    second = crossing(by_fine, "fine", first.drop("at_bin")).withColumnRenamed("fine", "at_fine")
    last = inside.drop("start_source", "open").join(
        small(second), F.col("source").eqNullSafe(F.col("start_source")) & (F.col("fine") == F.col("at_fine"))
    )
    order = Window.partitionBy("source").orderBy("rank", "doc_id")
    nearest = F.abs(F.col("until") - F.col("open"))
    return (
        last.withColumn("until", F.sum("size").over(order))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.min_by(F.struct("rank", "doc_id"), F.struct(nearest, F.col("rank"), F.col("doc_id"))).alias("last"))
        .select("cut_source", F.col("last.rank").alias("last_rank"), F.col("last.doc_id").alias("last_id"))
    )


def mixture(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as mix_sources says, with all its columns.

    doc_id must be unique among the documents. Documents without words are left out.
    """
    copies = mix_sources(documents, **settings).where("copies > 0")
    counted = write_once(copies.select("doc_id", F.col("copies").alias("mixture_copies")), "mixing-copies")
    return (
        documents.join(counted, "doc_id")
        .withColumn("mixture_copies", F.explode(F.sequence(F.lit(1), F.col("mixture_copies"))))
        .select(documents.columns)
    )

"""Delete runs of lines that repeat an earlier run, in the same text or another one.

Lines are hashed, and every few neighbouring lines form a run. Fewer lines do if they hold many
words, since a long passage may stand on one line. Runs are compared by a hash of all their lines,
so that each meets the first equal run, however common its single lines are. Only runs whose hash
occurs again are then compared line by line. Everything runs as SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import write_once


def _upto(first: int | Column, last: Column) -> Column:
    """The whole numbers from first to last, none if last is smaller."""
    first = F.lit(first) if isinstance(first, int) else first
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _runs(size: int, words: int = 0) -> Column:
    """Each run of so many lines with enough words: the hashes of its lines, and the place of the first.

    A run needs a letter or digit somewhere. Closing brackets and gaps between paragraphs are alike in
    unrelated texts, so on their own they are no repeated passage.
    """
    places = F.filter(_upto(1, F.size("hashes") - size + 1), lambda at: F.exists(F.slice("says", at, size), lambda x: x))
    if words:
        count = lambda at: sum((F.get("words", at + i) for i in range(size - 1)), F.get("words", at - 1))
        places = F.filter(places, lambda at: count(at) >= words)
    return F.transform(places, lambda at: F.struct(F.slice("hashes", at, size).alias("run"), at.alias("at")))


def repeated_lines(documents: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """doc_id, text_hash and lines: the places (from 1) of the lines to delete, sorted.

    A run has `run` lines, or fewer lines with at least `words` words. Only texts with lines to
    delete are listed. The first of several runs is the one with the smallest doc_id, then the
    smallest text_hash, then the earliest place. Each deleted line has an equal one before it, so no
    line disappears everywhere.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    hashes = F.transform(lines, lambda line: F.xxhash64(F.trim(line)))
    counts = F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+")))
    name = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    says = F.transform(lines, lambda line: line.rlike(r"[\p{L}\p{N}]"))
    columns = [hashes.alias("hashes"), counts.alias("words"), says.alias("says")]
    hashed = write_once(documents.select(name, *columns), "line-hashes")
    every = F.concat(_runs(run), *[_runs(size, words) for size in range(1, run)])
    runs = hashed.select("doc", F.explode(every).alias("found")).select("doc", "found.*").withColumn("hash", F.xxhash64("run"))
    again = write_once(runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    runs = write_once(runs.join(again, "hash").drop("hash"), "repeated-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"))
    later = runs.join(first, "run").where(F.struct("doc", "at") > F.col("first"))
    places = later.select("doc", F.explode(F.sequence("at", F.col("at") + F.size("run") - 1)).alias("line"))
    return places.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("lines")).select("doc.*", "lines")


def drop_repeated_lines(documents: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """The documents with repeated runs of lines deleted from text, and n_deleted added.

    A run has at least `run` lines or at least `words` words, and a letter or digit in one of them.
    Lines are equal if they differ only in spaces at their ends. A null text stays null; a text that
    is all repeated becomes empty. Rows that repeat both doc_id and text are treated as one, so
    each of them keeps the same lines. A column n_deleted of the documents is replaced.
    """
    deleted = write_once(repeated_lines(documents, run, words), "repeated-lines")
    deleted = deleted.select(F.col("doc_id").alias("deleted_id"), F.col("text_hash").alias("deleted_hash"), "lines")
    same = F.col("doc_id").eqNullSafe(F.col("deleted_id")) & (F.xxhash64("text") == F.col("deleted_hash"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(_upto(1, F.size(lines)), F.col("deleted_lines"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i - 1)), "\n")
    # The lists are small as files but not in memory, so they are not broadcast.
    joined = documents.drop("n_deleted").join(deleted.withColumnRenamed("lines", "deleted_lines").hint("merge"), same, "left")
    return joined.select(
        *[F.when(F.col("deleted_lines").isNull(), F.col(c)).otherwise(shorter).alias(c) if c == "text" else c for c in documents.drop("n_deleted").columns],
        F.coalesce(F.size("deleted_lines"), F.lit(0)).alias("n_deleted"),
    )

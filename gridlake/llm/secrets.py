"""Find secrets in texts: by their known forms, and by how random a string looks.

Two Markov models of characters, one of random strings and one of ordinary identifiers, are learned
from labelled samples. A string is taken for a secret if its log-likelihood ratio per character is
high. Everything runs as SQL functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: an array of structs of start, end and value, in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("value"), F.length(gap).alias("gap")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(done: Column, step: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + step["gap"]
        value = step["value"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))))

    placed = F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), empty, place)
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def _spans(matches: Column, kind: int) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["end"])).cast(_SPAN)


def _pairs(value: Column) -> Column:
    """The places of neighbouring characters in the table of all pairs of the alphabet."""
    places = F.transform(F.split(value, ""), lambda c: F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)) - 1)
    pairs = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))), lambda a, b: a * len(ALPHABET) + b)
    return F.filter(pairs, lambda p: p.isNotNull())


def learn_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all pairs of characters, from samples (value string, random boolean).

    Each ratio is that of a character after another one, under random strings and under ordinary
    identifiers. Pairs with a character outside ALPHABET tell nothing about a string.
    """
    counted = samples.where("value != '' and random is not null").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    found = {(r.random, r.pair): r["count"] for r in counted.groupBy("random", "pair").count().collect()}
    after_random, after_ordinary = (_transitions(lambda pair: found.get((kind, pair), 0)) for kind in (True, False))
    return [math.log(a / b) for a, b in zip(after_random, after_ordinary, strict=True)]


def _transitions(count: Callable[[int], int], weight: float = 10.0) -> list[float]:
    """Probabilities of all pairs; after a rare character they lean on how common the next one is."""
    n = len(ALPHABET)
    rows = [[count(i * n + j) for j in range(n)] for i in range(n)]
    columns = [sum(column) + 0.5 for column in zip(*rows, strict=True)]
    common = [c / sum(columns) for c in columns]
    return [(c + weight * common[j]) / (sum(row) + weight) for row in rows for j, c in enumerate(row)]


def labelled_strings(documents: DataFrame, sample_documents: int = 2000) -> DataFrame:
    """Samples to learn from: words of about sample_documents documents, and as many digests.

    Words of six or more letters are the ordinary identifiers; SHA-256 digests of the document ids,
    written in base 64 and in base 16, are the random strings.
    """
    share = min(1.0, sample_documents / max(documents.count(), 1))
    drawn = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = drawn.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][A-Za-z_-]{5,}\b"), F.lit(0))).alias("value"))
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    random = drawn.select(F.explode(F.array(F.base64(F.unhex(digest)), digest)).alias("value"))
    return words.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def find_secrets(documents: DataFrame, ratios: list[float], min_ratio: float = 1.0) -> DataFrame:
    """doc_id and spans of every text: an array of (start, kind, end) in order, one row per document.

    kind is a place in KINDS, positions count characters, end is exclusive. Known forms: a password,
    token or key assigned a value of 8 or more characters, an access key id of 16 or more, 32 or more
    hexadecimal digits. Strings with letters and digits that touch none of these are added if their
    mean ratio (see learn_randomness) is at least min_ratio. A null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 8
    found = documents.select(
        "doc_id",
        F.concat(
            _spans(F.filter(_matches(text, ASSIGN), long_enough), 0), _spans(_matches(text, ACCESS), 1), _spans(_matches(text, HEX), 2)
        ).alias("base"),
        F.filter(_matches(text, RANDOM), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")).alias("strings"),
    )
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def looks_random(m: Column) -> Column:
        pairs = _pairs(m["value"])
        return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.get(table, p)) >= min_ratio * F.size(pairs)

    apart = lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    added = _spans(F.filter("strings", lambda m: apart(m) & looks_random(m)), 3)
    return found.select("doc_id", F.array_sort(F.concat("base", added)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (two and three bytes of its lower-case UTF-8 form),
weighted by TF-IDF and scaled to length 1. Each language has a few centroids, found by clustering
labelled texts. A text gets the language of the centroid with the highest cosine, and is rejected
when even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shingles import text_bytes

DIMENSIONS = 4096
UNKNOWN = "und"
_BYTES_AT_ONCE = 1 << 19
_TEXTS_AT_ONCE = 128


def _letter_codes() -> np.ndarray:
    """A-Z become a-z; all other ASCII characters that are not letters become spaces."""
    codes = np.arange(256, dtype=np.uint32)
    codes[:128] = 32
    for first in (ord("a"), ord("A")):
        codes[first : first + 26] = np.arange(ord("a"), ord("a") + 26)
    return codes


_LETTERS = _letter_codes()


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed letter n-grams: one row per text, a few whole texts at a time."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE, side="right")) - 1
        to = min(max(to, at + 1), at + _TEXTS_AT_ONCE, len(texts))
        codes = _LETTERS[data[offsets[at] : offsets[to]]]
        row = np.repeat(np.arange(to - at), np.diff(offsets[at : to + 1]))
        counts = np.zeros((to - at) * DIMENSIONS)
        for width in (2, 3):
            n = len(codes) - width + 1
            if n > 0:
                gram = np.zeros(n, np.uint32)
                for k in range(width):
                    gram = gram * np.uint32(257) + codes[k : k + n]
                slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
                inside = (row[:n] == row[width - 1 :]) & ((codes[:n] != 32) | (codes[1 : n + 1] != 32))
                counts += np.bincount(row[:n][inside] * DIMENSIONS + slot[inside], minlength=len(counts))
        yield counts.reshape(-1, DIMENSIONS)
        at = to


@dataclass(frozen=True)
class Model:
    """Centroids (one per row, length 1), the language of each, and the n-grams' IDF weights."""

    centroids: np.ndarray
    languages: list[str]
    idf: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the nearest centroid and its cosine, for each row of counts."""
        cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from vectors that lie far from each other."""
    chosen = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(k, len(rows)):
        chosen.append(rows[(rows @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(steps):
        own = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for counts in gram_counts(batch.column(1)):
            rows = [r.astype("<f4").tobytes() for r in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(rows)), pa.array(rows, pa.binary())], names=["lang", "counts"]
            )
            at += len(rows)


def train(labelled: DataFrame, texts_per_language: int = 400, clusters: int = 4) -> Model:
    """Learn from labelled texts (columns doc_id, text and lang).

    A language is learned from about texts_per_language of its texts (all, if it has fewer), drawn
    by a hash of doc_id and text; the driver holds their vectors, 16 KB each. Rows without text or
    label are left out. Raises ValueError if nothing remains.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text rlike '\\\\p{L}' and lang is not null")
    sizes = {r.lang: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValueError("no labelled texts to learn languages from")
    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = usable.where(draw <= share[F.col("lang")]).select("lang", "text")
    found = drawn.mapInArrow(_sample_vectors, "lang string, counts binary").toArrow()
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), "<f4").reshape(-1, DIMENSIONS)
    labels = np.array(found["lang"].to_pylist(), object)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    rows = _unit(np.log1p(counts) * idf)
    parts = [(lang, _cluster(rows[labels == lang], clusters)) for lang in sorted(set(labels))]
    languages = [lang for lang, centroids in parts for _ in centroids]
    return Model(np.concatenate([c for _, c in parts]), languages, idf)


def identify(documents: DataFrame, model: Model, min_cosine: float = 0.25, text: str = "text") -> DataFrame:
    """Add lang_pred, score (0 to 1, the cosine) and rejected to the documents.

    A text that is null or has no letter is UNKNOWN with score 0 and rejected. Others keep the
    nearest language and are rejected if their cosine is below min_cosine; texts of few letters
    share few n-grams with any centroid, so their limit is lower. Columns of these three names are
    replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    kept = documents.drop(*added)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    at_text = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            places, scores, limits = [np.empty(0, int)], [np.empty(0)], [np.empty(0)]
            for counts in gram_counts(batch.column(at_text)):
                place, score = model.nearest(counts)
                n = counts.sum(axis=1)
                places.append(place), scores.append(score), limits.append(min_cosine * np.sqrt(n / (n + 500)))
            place, score, limit = (np.concatenate(x) for x in (places, scores, limits))
            languages = [model.languages[p] if k else UNKNOWN for p, k in zip(place.tolist(), known.tolist(), strict=True)]
            columns = [
                pa.array(languages, pa.string()),
                pa.array(np.where(known, score, 0.0)),
                pa.array(~known.astype(bool) | (score < limit)),
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + columns, names=batch.schema.names[:-1] + added
            )

    schema = kept.schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return kept.withColumn("has_letter_", has_letter).mapInArrow(predict, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its doc_id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))

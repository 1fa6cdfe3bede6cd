"""Importance resampling against a plain version that hashes every run of words by itself."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from gridlake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


def plain_resample(documents, target, percent=5, min_words=20):
    features = {doc_id: plain_features(text) for doc_id, text in documents}
    own = Counter(bucket for _, found in features.values() for bucket in found)
    other = Counter(bucket for text in target for bucket in plain_features(text)[1])
    s, t = own.total() + resampling.BUCKETS, other.total() + resampling.BUCKETS
    rows = {}
    for doc_id, (_, found) in features.items():
        weight = sum(math.floor(1000 * math.log((other[b] + 1) * s / ((own[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    candidates = sorted((i for i in rows if features[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    ranks = {doc_id: n for n, doc_id in enumerate(candidates[: percent * len(candidates) // 100], 1)}
    return sorted((doc_id, *row, ranks.get(doc_id)) for doc_id, row in rows.items())


def table(spark, rows):
    """Documents with an extra column that is named like one of the operator's own."""
    return spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, weight long")


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["Wind", "água", "R$", "7", "turbine", "x" * 300, "日本", "sol,lua", "\t", "O'Neil", "\x7f"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(0, 90, 120)]
    return [*enumerate(texts), (500, None), (501, ""), (502, " .,- "), (503, texts[3]), (504, "ab " * 60_000)]


def test_drawn_documents_match_a_plain_version(spark):
    documents = made_up_texts()
    target = ["wind turbine 7 água", None, "sol lua sol lua"]
    found = resampling.resample(table(spark, documents), table(spark, list(enumerate(target))), percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_resample(documents, target, percent=20)


def test_empty_tables(spark):
    some, none = table(spark, [(1, "a b"), (2, None)]), table(spark, [])
    assert resampling.resample(none, some).collect() == []
    assert sorted(map(tuple, resampling.resample(some, none).collect())) == plain_resample([(1, "a b"), (2, None)], [])


def test_running_crcs_equal_those_of_prefixes():
    rng = np.random.default_rng(1)
    for length in (0, 1, 255, 256, 257, 3000):
        data = rng.integers(0, 256, length).astype(np.uint8)
        found = resampling.running_crcs(data, np.arange(length + 1))
        assert found.tolist() == [zlib.crc32(data[:end].tobytes()) for end in range(length + 1)]


def test_long_texts_are_read_in_portions(monkeypatch):
    monkeypatch.setattr(resampling, "_BYTES_AT_ONCE", 50)
    texts = [text for _, text in made_up_texts()[:40]]
    rows, buckets = [], []
    for text, found, _ in resampling.feature_buckets(pa.array(texts)):
        rows.extend(text.tolist())
        buckets.extend(found.tolist())
    expected = [(i, bucket) for i, text in enumerate(texts) for bucket in plain_features(text)[1]]
    assert sorted(zip(rows, buckets, strict=True)) == sorted(expected)

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridlake.llm import text_scoring


def _rows():
    draw, follows = random.Random(2), {}
    names = [f"W{i}" for i in range(120)]
    for name in names:
        follows[name] = draw.sample(names, 3)
    rows = [(0, None), (1, ""), (2, "unseen Words only"), (4, "w1")]
    for i in range(5, 400):
        word, words = draw.choice(names), []
        for _ in range(60):
            words.append(word)
            word = draw.choice(follows[word])
        rows.append((i, "  ".join(words)))
    return rows


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(text_scoring, "LOOKUP_WORDS", 60)
    rows = _rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    found = {r.doc_id: r for r in text_scoring.score_texts(table, F.col("doc_id") % 4 != 2).collect()}
    tokens = {d: [*(t or "").lower().split(), None] for d, t in rows}
    counts = Counter(t for d, ts in tokens.items() if d % 4 != 2 for t in ts)
    n, v = sum(counts.values()), len(counts)
    for d, ts in tokens.items():
        assert (found[d].n_tokens, found[d].n_known, found[d].train_tokens) == (len(ts), sum(t in counts for t in ts), n)
        assert math.isclose(found[d].base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts), rel_tol=1e-9)
        assert found[d].score < 0
    held_out = [r for d, r in found.items() if d % 4 == 2 and d > 4]
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.n_known for r in text_scoring.score_texts(table, F.lit(False)).collect()} == {0}
    assert text_scoring.score_texts(table.limit(0), F.lit(True)).count() == 0


def test_every_context_counts(spark):
    """Each of 40,000 words always has the same word after it, which the model knows for all of them."""
    texts = [" ".join(f"a{i} b{i}" for i in range(at, at + 100)) for at in range(0, 40_000, 100)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    found = text_scoring.score_texts(table, F.col("doc_id") < 800).where("doc_id >= 800").collect()
    assert len(found) == 400
    assert all(r.score > 0.5 * r.base_score for r in found)


def test_probabilities_sum_to_one():
    """After any two words, the classes share all probability."""
    draw = np.random.default_rng(3)
    masses = draw.integers(1, 50, 16).astype(float)
    seen = draw.integers(0, 2**48, 300, np.uint64)
    contexts = seen[:20] & np.uint64(2**30 - 1)
    every = (np.arange(16, dtype=np.uint64) << np.uint64(44))[:, None] | contexts
    tokens = np.concatenate([seen, every.ravel()])
    times = np.concatenate([draw.integers(1, 4, 300), np.zeros(every.size)])
    ratios = text_scoring.log_ratios(tokens, times, masses)[300:].reshape(every.shape)
    assert np.allclose((np.exp(ratios) * (masses / masses.sum())[:, None]).sum(axis=0), 1, atol=1e-4)
    assert np.ptp(ratios) > 0.1


def test_one_gradient_step():
    """With two classes and one context, a step has a plain formula."""
    tokens = np.array([0, 1 << 47], np.uint64)
    found = text_scoring.log_ratios(tokens, np.array([1, 5]), np.array([4.0, 4.0]), sweeps=1, decay=0.5)
    logit = 0.0
    for _ in range(3):
        chance = 1 / (1 + math.exp(-logit))
        logit += (5 * (1 - chance) - chance) / (6 * chance * (1 - chance) + 0.5)
    assert np.allclose(found, [math.log(2 / (1 + math.exp(logit))), math.log(2 / (1 + math.exp(-logit)))], atol=1e-5)


def test_shards_keep_contexts_and_every_token(spark, monkeypatch):
    """Many small shards, some for one common word, still score every token once."""
    rows = spark.createDataFrame(_rows() + [(1000, "the end " * 3000), (1000, "the end " * 3000)], "doc_id long, text string")
    whole = {r.doc_id: r for r in text_scoring.score_texts(rows, F.col("doc_id") % 4 != 2).collect()}
    monkeypatch.setattr(text_scoring, "SHARD_TOKENS", 2000)
    parts = text_scoring.score_texts(rows, F.col("doc_id") % 4 != 2).collect()
    assert len(parts) == rows.count()
    for r in parts:
        assert math.isclose(r.base_score, whole[r.doc_id].base_score)
        # The model of a small shard differs most on texts of a few words, which may lose more.
        assert r.score > (1.3 if r.n_tokens > 50 else 2) * whole[r.doc_id].score

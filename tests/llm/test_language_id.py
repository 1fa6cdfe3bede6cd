import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gridlake.llm import language_id

WORDS = {"aa": "ala bala nala kala".split(), "bb": "ziro qiro wiro xiro".split(), "cc": "émué péuté suéré dué".split()}


def _texts(lang, n):
    words = WORDS[lang]
    return [" ".join(words[(i * k + k) % 4] for k in range(1, 12)) for i in range(n)]


def test_predicts_unseen_texts_and_rejects_strange_ones(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(lang, 30))]
    model = language_id.train(spark.createDataFrame(rows + [(99, None, "aa"), (98, "ala", None)], "doc_id long, text string, lang string"))
    new = [(1, "bala ala KALA", "aa"), (2, "xiro! ziro", "bb"), (3, "dué émué", "cc"), (4, None, "und"), (5, "12 + 3", "und"), (6, "", "und")]
    new.append((7, "hmpf " * 200, None))
    found = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, score string"), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in range(1, 7)] == [n[2] for n in new[:6]]
    assert [by_id[i].rejected for i in range(1, 8)] == [False] * 3 + [True] * 4
    assert all(0 <= r.score <= 1 for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    with pytest.raises(ValueError):
        language_id.train(empty)


def test_many_texts_take_little_memory():
    texts = pa.array(["ala bala nala kala " * 100] * 1000)
    size = language_id.DIMENSIONS
    model = language_id.Model(np.eye(4, size), list("abcd"), np.ones(size))
    tracemalloc.start()
    n = sum(len(model.nearest(counts)[0]) for counts in language_id.gram_counts(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 1000
    assert peak < 40_000_000

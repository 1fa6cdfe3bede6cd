"""Repetition and counts of texts against a plain version that lists all runs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from gridlake.llm import text_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, length):
    runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    count, marked = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            marked.update(range(i, i + length))
    return len(marked)


def longest(words):
    length = 0
    while len(words) > length and max(Counter(zip(*(words[k:] for k in range(length + 1)))).values(), default=0) > 1:
        length += 1
    return length


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(character in "#*$%&|<>" for character in text)
    counts = [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines))]
    return [*counts, covered(words, 3), covered(words, 10), longest(words)]


def made_up_texts():
    """Random words over small vocabularies, so that repeats of all lengths occur and overlap."""
    rng = np.random.default_rng(2)
    texts = [None, "", " \n\t ", "a", "a " * 500, "A a A a A a", "x y #1\n\nfim\n fim\nfim", "日本 & <b> 日本\r\n" * 9]
    for size in (2, 5, 40, 1000):
        words = [*"ab\n", "é|", *(f"w{i}" for i in range(size))]
        texts += [" ".join(rng.choice(words, n)) for n in rng.integers(1, 200, 25)]
    return texts + [texts[-1]]


def test_measures_match_a_plain_version(monkeypatch):
    texts = made_up_texts()
    expected = [plain_measures(text) for text in texts]
    for portion in (1 << 20, 300):
        monkeypatch.setattr(text_rules, "_BYTES_AT_ONCE", portion)
        assert np.concatenate(list(text_rules.measure_texts(pa.array(texts)))).tolist() == expected


def test_verdicts(spark):
    fresh = lambda n, start=0: " ".join(f"w{i}" for i in range(start, start + n))
    texts = {
        "clean": fresh(200),
        "short": fresh(49),
        "half repeated": fresh(60) + " " + fresh(60),
        "long repeat": fresh(300) + " " + fresh(100, 40),
        "some repeats": " ".join(fresh(12, 12 * (i % 20)) + f" x{i}" for i in range(26)) + " " + fresh(300, 1000),
        "many repeats": " ".join(fresh(12, 12 * (i % 10)) + f" x{i}" for i in range(20)) + " " + fresh(300, 1000),
        "turns of phrase": " ".join(f"on the other hand w{i} w{i + 1} w{i + 2} w{i + 3} w{i + 4} w{i + 5}" for i in range(0, 600, 6)),
        "missing": None,
    }
    rows = [(name, text, True) for name, text in texts.items()]
    judged = text_rules.judge(spark.createDataFrame(rows, "doc_id string, text string, kept boolean"))
    found = {row.doc_id: (row.base_failed, row.kept) for row in judged.collect()}
    assert found == {
        "clean": (False, True),
        "short": (True, False),
        "half repeated": (True, False),
        "long repeat": (False, False),
        "some repeats": (False, True),
        "many repeats": (False, False),
        "turns of phrase": (False, True),
        "missing": (True, False),
    }
    assert text_rules.judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_text_of_one_repeated_word_is_sorted_quickly():
    reach = text_rules.longest_repeats(np.zeros(200_000, np.int64), np.zeros(200_000, np.int64), np.arange(200_000, 0, -1))
    assert reach.max() == 199_999 and text_rules.covered_words(reach, 3).all()

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from gridlake.llm.ngram_join import SLOTS, _open_pairs, _signature, gram_levels, link_similar, may_be_similar
from gridlake.llm.shingles import shingle_sets
from gridlake.session import small_batches


def _brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in sets}


def test_components_equal_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 4)))
    passage = [word() for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "one two three"), (6, "É É É É É"), (7, "é é é é é")]
    for group in range(12):
        base = [word() for _ in range(draw.choice((8, 40, 150)))] + (passage if group % 3 == 0 else [])
        for _ in range(14):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 35))):
                text[draw.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(table).collect()}
    assert found == _brute_force(rows)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_repeat_a_doc_id_keep_their_links(spark):
    """Document 5 has two texts, and the second is what document 9 is alike to."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(5, text("a")), (5, text("b")), (9, text("b") + " more"), (7, text("a") + " more"), (8, text("c"))]
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id")
    assert {tuple(r) for r in found.collect()} == {(5, 5), (9, 5), (7, 5), (8, 8)}


def test_one_ngram_in_very_many_short_texts(spark):
    """The texts share five words and nothing else, but for some near copies among them."""
    rows = [(i, f"read more on this page x{i} y{i} z{i}") for i in range(4000)]
    rows += [(10_000 + i, f"{rows[i][1]} w") for i in range(0, 4000, 40)]
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    linked = {r.doc_id: r.component_id for r in found.where("component_id != doc_id").collect()}
    assert linked == {10_000 + i: i for i in range(0, 4000, 40)}


def test_signatures_never_rule_out_similar_sets():
    rng = np.random.default_rng(0)
    for n in (1, 2, 7, 60, 65, 900):
        for changed in range(0, n, max(n // 12, 1)):
            whole = rng.integers(0, 2**60, n + changed, dtype=np.uint64)
            one, other = np.sort(whole[:n]), np.sort(whole[changed:])
            both, either = n - changed, n + changed
            possible = may_be_similar(_signature(one), n, _signature(other), n, 75)
            assert possible or 100 * both < 75 * either
            assert not possible or n < 60 or 100 * both >= 40 * either


def test_places_of_a_shared_ngram_rule_out_pairs(spark):
    """Sets of 100 n-grams must share 86. From place 15 on only 85 are left."""
    rows = [(1, 10, 100, 14, 10), (1, 11, 100, 14, 11), (1, 12, 100, 15, 12), (2, 20, 100, 20, 20), (2, 21, 100, 0, 21)]
    placed = spark.createDataFrame(rows, "gram long, set_key long, n long, place int, component long")
    assert [tuple(r) for r in _open_pairs(placed, 75).collect()] == [(10, 11)]


def test_python_workers_get_few_rows_at_a_time(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    with small_batches(spark):
        sizes = [r.n for r in spark.range(0, 5000, 1, 1).mapInArrow(count, "n long").collect()]
    assert sum(sizes) == 5000
    assert max(sizes) <= 1000


def test_level_table_takes_one_byte_per_slot(spark):
    assert gram_levels(spark.createDataFrame([("a b c d e f",)], "text string"), 5).nbytes == SLOTS


def test_many_texts_are_hashed_in_little_memory():
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(3000)) for i in range(100)])
    tracemalloc.start()
    for _ in shingle_sets(texts, 5):
        pass
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 16 << 20

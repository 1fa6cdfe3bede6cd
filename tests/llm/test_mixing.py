from gridlake.llm.mixing import mix_sources, mixture, share_targets


def _documents(spark):
    rows = [(i, "word " * (i % 7 + 1), ("a", "b", None)[0 if i % 3 else i // 3 % 2 + 1]) for i in range(3000)]
    return spark.createDataFrame(rows + [(3000, None, "a"), (3001, " ", "empty")], "doc_id long, text string, source string")


def test_targets_share_what_full_sources_leave():
    assert share_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200.0, 500 / 3, 250 / 3]
    assert share_targets([0, 10], [5, 2], 15, 2) == [0.0, 15.0]


def test_sources_meet_their_targets(spark):
    df = _documents(spark)
    rows = mix_sources(df).collect()
    assert len(rows) == 3002
    taken, target = {}, {}
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    again = mix_sources(df.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_mixture_repeats_documents(spark):
    df = _documents(spark).where("doc_id < 300")
    copies = {r.doc_id: r.copies for r in mix_sources(df).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixture(df).groupBy("doc_id").count().collect()} == copies
    assert mixture(df.limit(0)).count() == 0

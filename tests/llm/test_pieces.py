import itertools
import tracemalloc

import numpy as np
import pyarrow as pa

from gridlake.llm import pieces
from gridlake.llm.token_files import tokenizer_file

TEXTS = [None, "", " ", "plain words", "  two  spaces ", "line\n\tbreak", "▁ is a character", "emoji 🎉 梦", "x" * 5000, "a\x00b"]


def test_round_trip(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = [(i, text, "extra") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "extra")]
    encoded = pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model)
    back = pieces.decode_ids(encoded, model).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, text or "") for i, text, _ in rows)


def test_best_path_against_all_segmentations():
    codec = pieces.codec(tokenizer_file("piece_bpe_32k.model"))
    scores = {codec._surface[i].decode(): s for _, (i, _, s) in codec._automaton.items()}
    for text in (" banana", " theses", "   in"):
        best = max(
            sum(scores.get(text[a:b], -1e9) for a, b in itertools.pairwise((0, *cut, len(text))))
            for n in range(len(text))
            for cut in itertools.combinations(range(1, len(text)), n)
        )
        found = [codec._surface[i].decode() for i in codec._best_path(text)]
        assert "".join(found) == text
        assert abs(sum(scores[p] for p in found) - best) < 1e-9


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_texts(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_digest_of_a_large_batch_takes_little_memory():
    model = tokenizer_file("piece_bpe_32k.model")
    ids = pieces.codec(model).encode("some words " * 250)
    lists = pa.array([np.array(ids, np.int32)] * 2000 + [None], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(2001)), lists], names=["doc_id", "ids"])
    tracemalloc.start()
    found = [row for part in pieces._digest([batch], model) for row in part.column(1).to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [len(ids)] * 2000 + [0]
    assert peak < 5_000_000

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridlake.llm import elias_fano
from gridlake.llm.token_files import WORDS_AT_ONCE, WordEncoder, read_token_index, tokenizer_file, write_token_files

ROWS = [
    (7, "Hello  world,\n\tthis is\x0b text.\r\n"),
    (3, None),
    (5, ""),
    (-4, "  \u00e9t\u00e9 \u4f60\u597d\u4e16\u754c \U0001f600\u00a0end\u2003x "),
    (9, "long " * 30_000 + "w" * 5000),
    (9, "repeated id"),
    (1 << 40, "far away"),
]


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    df = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    write_token_files(df, str(tmp_path / "ids"), path, end_id=2)
    got = sorted(tuple(r) for r in read_token_index(spark, str(tmp_path / "ids")).collect())
    encoded = {}
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        encoded.setdefault(doc_id, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [r[0] for r in got] == sorted(d for d, _ in ROWS)
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1].tolist()]
    for doc_id, expected in encoded.items():
        assert sorted(r[2:] for r in got if r[0] == doc_id) == sorted(expected)


def test_new_words_are_encoded_together_yet_counted_apart():
    """Combining marks, special tokens and characters that lower-casing lengthens shift the places within a text."""
    odd = ["e\u0301te\u0301", "\u0130X", "\u0301a", "a<|endoftext|>b", "\u00a0", "\u2003z", "it's", "\U0001f600"]
    words = [f"{odd[i % len(odd)]}{i}" for i in range(2 * WORDS_AT_ONCE + 9)] + odd
    texts = [" ".join(words[i : i + 3]) for i in range(len(words))]
    path = tokenizer_file("word_bpe_49k.json")
    encoder, calls = WordEncoder(path), []
    tokenizer = encoder._tokenizer

    class Counted:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(tokenizer, name)

    encoder._tokenizer = Counted()
    ids, counts = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.tolist() == [i for one in expected for i in one]
    assert counts.tolist() == [len(one) for one in expected]
    assert calls == ["encode"] * 3


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 3, 3, 1000], list(range(0, 90_000, 9)), [1 << 40]])
def test_boundaries_round_trip(values):
    read = elias_fano.Boundaries(elias_fano.encode(np.array(values, np.int64)))
    assert read.all().tolist() == values
    assert [read[i] for i in range(len(read))] == values

import hashlib
import re

import pytest

from gridlake.llm.exact_dedup import drop_equal_texts, find_equal_texts

ROWS = [
    (1, "one two three four five"),
    (2, "one  two three\tfour five"),
    (3, "onetwothreefourfive"),
    (4, "one two three four fivE"),
    (5, None),
    (6, ""),
    (7, " \n"),
    (8, "é" * 41),
    (9, "é" * 41),
    (10, "é" * 42),
    (11, "one\u00a0two"),
    (12, "onetwo"),
]


def _brute_force(rows):
    bare = {d: re.sub(r"[\x20\x09-\x0D]", "", t or "") for d, t in rows}
    size = {d: len(t or "") for d, t in rows}
    groups = {}
    for d, text in bare.items():
        groups.setdefault(text, []).append(d)
    found = {}
    for text, members in groups.items():
        keep = min(members, key=lambda d: (-size[d], d))
        digest = hashlib.sha256(text.encode()).hexdigest()
        found |= {d: (keep, len(members), d == keep, digest) for d in members}
    return found


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_equal_brute_force(spark, hash_bits):
    """Blocks of four characters take several turns of naming; one-bit hashes clash all the time."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = find_equal_texts(df, block_chars=4, hash_bits=hash_bits).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == _brute_force(ROWS)
    assert len(got) == len(ROWS)


def test_kept_documents_keep_their_columns(spark):
    df = spark.createDataFrame([(d, t, d * 2) for d, t in ROWS], "doc_id long, text string, name long")
    kept = drop_equal_texts(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, found in _brute_force(ROWS).items() if found[2]}
    assert drop_equal_texts(df.limit(0)).count() == 0

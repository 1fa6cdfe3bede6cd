"""Rules that tell texts worth keeping from short, repetitive ones.

Repetition is measured with a suffix array over the words of each text. Suffixes that begin alike are
neighbours in it, so the longest repeat that begins at a word is the longest prefix that its suffix
shares with a neighbour. The spans of these repeats together are what is repeated in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shingles import SPACES, hash_words, text_bytes

MIN_WORDS = 50
BASE_REPEAT = 3
MAX_BASE_PERCENT = 50

# A repeat of so many words is no turn of phrase any more.
LONG_REPEAT = 10
MAX_COVERED = 0.3
MAX_LONGEST = 0.2

SYMBOLS = b"#*$%&|<>"

_BYTES_AT_ONCE = 1 << 20
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def longest_repeats(words: np.ndarray, text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it on that occurs elsewhere in its text.

    words: a number per word; text: the text of each word, ascending; left: words up to the text's end.
    Suffixes are sorted by their first 1, 2, 4, ... words until all differ; runs may overlap.
    """
    n = len(words)
    reach = np.zeros(n, np.int64)
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    # A suffix's rank is the first place of all suffixes that begin like it.
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks = [rank]
    while True:
        tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(tied):
            break
        ahead = 1 << (len(ranks) - 1)
        longer = left[tied] > ahead
        then = np.zeros(len(tied), np.int64)
        then[longer] = rank[tied[longer] + ahead] + 1
        order = np.lexsort((then, rank[tied]))
        tied, then = tied[order], then[order]
        group = np.ones(len(tied), bool)
        group[1:] = rank[tied[1:]] != rank[tied[:-1]]
        finer = group.copy()
        finer[1:] |= then[1:] != then[:-1]
        place = np.arange(len(tied))
        moved = np.maximum.accumulate(np.where(finer, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[tied] += moved.astype(np.int32)
        ranks.append(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    alike = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    a, b = suffixes[alike], suffixes[alike + 1]
    shared = np.zeros(len(alike), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero((shared < left[a]) & (shared < left[b]))
        at = shared[inside]
        equal = ranks[level][a[inside] + at] == ranks[level][b[inside] + at]
        shared[inside[equal]] += 1 << level
    np.maximum.at(reach, a, shared)
    np.maximum.at(reach, b, shared)
    return reach


def covered_words(reach: np.ndarray, shortest: int) -> np.ndarray:
    """Which words lie in a repeat of at least so many words."""
    first = np.flatnonzero(reach >= shortest)
    steps = np.bincount(first, minlength=len(reach) + 1) - np.bincount(first + reach[first], minlength=len(reach) + 1)
    return np.cumsum(steps)[:-1] > 0


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def measure_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """One row of measures per text, in the order of _MEASURES, a few whole texts at a time."""
    data, offsets = text_bytes(texts)
    is_space, is_symbol = (np.isin(np.arange(256), list(chars)) for chars in (SPACES, SYMBOLS))
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE, side="right")) - 1, at + 1)
        part = data[offsets[at] : offsets[to]]
        cuts = offsets[at : to + 1] - offsets[at]
        within = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])
        words, starts, _ = hash_words(part, cuts[:-1][cuts[:-1] < len(part)], fold_case=False)
        ends = np.searchsorted(starts, cuts)
        text = np.repeat(np.arange(to - at), np.diff(ends))
        reach = longest_repeats(words, text, ends[text + 1] - np.arange(len(words)))
        longest = np.zeros(to - at, np.int64)
        np.maximum.at(longest, text, reach)
        per_text = lambda flags: np.bincount(text[flags], minlength=to - at)
        yield np.stack(
            [
                np.diff(ends),
                within(~is_space[part] & (part & 0xC0 != 0x80)),
                within(is_symbol[part]),
                [_repeated_lines(t) for t in texts.slice(at, to - at).to_pylist()],
                per_text(covered_words(reach, BASE_REPEAT)),
                per_text(covered_words(reach, LONG_REPEAT)),
                longest,
            ],
            axis=1,
        )
        at = to


def judge(documents: DataFrame, max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST) -> DataFrame:
    """Measure every whole text and decide whether it is kept.

    The table needs columns doc_id and text; others don't matter. A word is a run of characters other than
    ASCII white space; a null text has none. Returns one row per document:

    * n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>) and n_dup_lines (lines with a
      word that are equal to an earlier line)
    * n_repeat_words: words in runs of three that occur twice or more in the text
    * base_failed: fewer than 50 words, or more than half of them in such runs
    * kept: false if base_failed, or if repeats of ten words or more cover over max_covered of the words, or
      one of them alone is longer than max_longest of the text
    * n_long_repeat_words and longest_repeat: what the last two limits are compared with
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.concatenate([np.zeros((0, len(_MEASURES)), np.int64), *measure_texts(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], ["doc_id", *_MEASURES])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in _MEASURES)
    words, longest = F.col("n_words"), F.col("longest_repeat")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_BASE_PERCENT * words)
    repetitive = (F.col("n_long_repeat_words") > max_covered * words) | (
        (longest >= LONG_REPEAT) & (longest > max_longest * words)
    )
    return (
        documents.select("doc_id", "text")
        .mapInArrow(measure, schema)
        .select(
            "doc_id",
            *_MEASURES[:5],
            failed.alias("base_failed"),
            (~failed & ~repetitive).alias("kept"),
            *_MEASURES[5:],
        )
    )

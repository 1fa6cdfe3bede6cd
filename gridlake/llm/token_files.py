"""Token-id files: the ids of many documents in a row, with compact document boundaries.

A dataset is a folder of Parquet files whose rows are blocks of documents in ascending order of
doc_id. A block holds the documents' ids as one array of little-endian 16- or 32-bit integers and,
as Elias-Fano codes, the doc_ids and where each document ends in that array.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import elias_fano
from gridlake.llm.shingles import hash_words, text_bytes

BLOCK_SCHEMA = (
    "part int, ids_before long, first_doc long, n_docs int, n_ids long, width int, "
    "doc_ids binary, ends binary, ids binary"
)
BLOCK_TEXTS = 1000
KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 256


class WordEncoder:
    """Encode texts with a tokenizer that never joins pieces across white space.

    Each distinct word is encoded once and remembered, so a text costs a lookup per word.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        known, used = len(self._place), int(self._ends[len(self._place)])
        while len(self._ends) <= known + len(keys):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        groups = [words[at : at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        for group in groups:
            # One text of many words costs less than a text for each; the offsets tell them apart.
            found = self._tokenizer.encode(" ".join(group), add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            begins = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(ids))
            word_ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)) + 1)
            counts = np.bincount(np.searchsorted(word_ends, begins, side="right"), minlength=len(group))
            while len(self._ids) < used + len(ids):
                self._ids = np.concatenate((self._ids, np.empty_like(self._ids)))
            self._ids[used : used + len(ids)] = ids
            self._ends[known + 1 : known + 1 + len(group)] = used + np.cumsum(counts)
            known, used = known + len(group), used + len(ids)
        self._place.update(zip(keys, range(len(self._place), known), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        data, offsets = text_bytes(texts)
        inner = offsets[:-1]
        hashes, starts, lengths = hash_words(data, inner[inner < len(data)], fold_case=False)
        if not len(hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._place) + len(keys) > KNOWN_WORDS:
            self._forget()
        listed = keys.tolist()
        place = np.fromiter(map(self._place.get, listed, repeat(-1)), np.int64, len(listed))
        new = np.flatnonzero(place < 0)
        if len(new):
            raw, known = data.tobytes(), len(self._place)
            spans = zip(starts[first[new]].tolist(), (starts + lengths)[first[new]].tolist(), strict=True)
            self._learn(keys[new].tolist(), [raw[a:b].decode() for a, b in spans])
            place[new] = np.arange(known, known + len(new))
        place = place[which]
        begin, counts = self._ends[place], self._ends[place + 1] - self._ends[place]
        until = np.cumsum(counts)
        ids = self._ids[np.arange(until[-1]) + np.repeat(begin - until + counts, counts)]
        total = np.concatenate(([0], until))
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _blocks(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_TEXTS):
                rows = batch.slice(at, BLOCK_TEXTS)
                ids, counts = _with_end(*encoder.encode(rows.column(1)), end_id)
                docs = rows.column(0).to_numpy(zero_copy_only=False)
                columns = {
                    "part": [part],
                    "ids_before": [written],
                    "first_doc": [int(docs[0])],
                    "n_docs": [len(docs)],
                    "n_ids": [len(ids)],
                    "width": [encoder.width],
                    "doc_ids": [elias_fano.encode(docs - docs[0])],
                    "ends": [elias_fano.encode(np.cumsum(counts))],
                    "ids": [ids.astype(f"<u{encoder.width}").tobytes()],
                }
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for v, kind in zip(columns.values(), kinds + [pa.binary()] * 3, strict=True)],
                    names=list(columns),
                )
                written += len(ids)

    return write


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending order of doc_id.

    tokenizer: a file of the tokenizers library whose pieces never span white space, present on
    every machine. end_id is appended to each document; a null or empty text has only that one.
    Rows with equal doc_ids stay side by side, each as a document of its own. Rows without a doc_id
    are an error, since they have no place in the order.
    """
    (
        documents.select(F.coalesce("doc_id", F.raise_error(F.lit("doc_id is null"))).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_blocks(tokenizer, end_id), BLOCK_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            docs = elias_fano.Boundaries(row["doc_ids"]).all() + row["first_doc"]
            ends = elias_fano.Boundaries(row["ends"]).all()
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            starts = np.concatenate(([0], ends[:-1]))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (docs, starts + row["start"], ends - starts, sums)],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a dataset: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it; ids_crc32 is taken over its ids as unsigned
    little-endian 32-bit integers. The driver holds one number per file.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    before = np.concatenate(([0], np.cumsum([n for _, n in totals], dtype=np.int64)))[:-1].tolist()
    starts = spark.createDataFrame(
        [(p, b) for (p, _), b in zip(totals, before, strict=True)], "part int, before long"
    )
    start = F.col("before") + F.col("ids_before")
    columns = ["first_doc", "width", "doc_ids", "ends", "ids"]
    return (
        blocks.join(F.broadcast(starts), "part")
        .select(start.alias("start"), *columns)
        .mapInArrow(_documents_of, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

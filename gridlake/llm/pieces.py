"""Encode texts as SentencePiece ids and decode them again.

An Aho-Corasick automaton reports every piece that ends at a character; one pass over the text
keeps the best score up to each position (Viterbi). Characters that no piece covers become their
UTF-8 bytes. Decoding gives back exactly the text that was encoded.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
KNOWN_WORDS = 150_000
LONGEST_KNOWN = 64
_ROWS = 256
_BYTE_PENALTY = 10.0


class PieceCodec:
    """Encoder and decoder for a SentencePiece model file that has byte pieces.

    Scores of a unigram model are log probabilities and used as they are. A model made by merges
    only ranks its pieces; their log probability is then taken to fall with the rank by Zipf's law.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(float(model.get_score(i)).is_integer() for i in plain)
        self._automaton = ahocorasick.Automaton()
        self._surface: list[bytes | None] = [None] * model.get_piece_size()
        worst = 0.0
        for i in plain:
            piece = model.id_to_piece(i).replace(SPACE, " ")
            score = -math.log(2 - model.get_score(i)) if ranked else model.get_score(i)
            worst = min(worst, score)
            self._automaton.add_word(piece, (i, len(piece), score))
            self._surface[i] = piece.encode()
        self._automaton.make_automaton()
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not model.is_byte(i) for i in self._bytes):
            raise ValueError(f"{path} has no byte pieces")
        for b, i in enumerate(self._bytes):
            self._surface[i] = bytes([b])
        self._surfaces = pa.array(self._surface, pa.large_binary())
        self._byte_score = worst - _BYTE_PENALTY
        # Spelling one of these characters as bytes always scores less than its own piece.
        self._single = {piece for piece in self._automaton if len(piece) == 1}
        # Where no piece goes on after a space that follows another character, words are independent.
        joins = any(" " in piece.lstrip(" ") for piece in self._automaton)
        self._parts = re.compile(r"(?s).+" if joins else r" +[^ ]*|[^ ]+")
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def _best_path(self, text: str) -> list[int]:
        # best[end] is the score up to the character at end; best[-1], the last entry, that of nothing.
        n = len(text)
        best, last_piece = [-math.inf] * n + [0.0], [None] * n
        done = n if self._single.issuperset(text) else 0

        def settle(until: int) -> None:
            """Let positions that no piece reaches better be reached through single characters."""
            for end in range(done, until):
                score = best[end - 1] + self._byte_score * len(text[end].encode())
                if score > best[end]:
                    best[end], last_piece[end] = score, None

        for end, piece in self._automaton.iter(text):
            if end > done:
                settle(end)
                done = end
            total = best[end - piece[1]] + piece[2]
            if total > best[end]:
                best[end], last_piece[end] = total, piece
        settle(n)
        ids, end = [], n - 1
        while end >= 0:
            piece = last_piece[end]
            if piece:
                ids.append(piece[0])
                end -= piece[1]
            else:
                ids.extend(self._bytes[b] for b in reversed(text[end].encode()))
                end -= 1
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids with the best total score. An empty text has none."""
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def encode_packed(self, text: str) -> bytes:
        """The ids as 32-bit integers in a row.

        Words seen before are looked up. They are kept packed and their number is bounded, since every
        Python worker of a machine keeps its own. Once there are too many, those not used lately go.
        """
        known, ids = self._known, []
        for part in self._parts.findall(" " + text if text else ""):
            found = known.get(part)
            if found is None:
                found = self._known_before.get(part) or array("i", self._best_path(part)).tobytes()
                if len(part) <= LONGEST_KNOWN:
                    if len(known) >= KNOWN_WORDS:
                        self._known_before, self._known = known, {}
                        known = self._known
                    known[part] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encode puts in front."""
        return self.decode_lists(pa.array([ids], pa.list_(pa.int32())))[0].decode()

    def decode_lists(self, ids: pa.ListArray) -> list[bytes]:
        """The text of every list of ids in UTF-8; a null list gives an empty text."""
        pieces = self._surfaces.take(ids.flatten())
        if pieces.null_count:
            raise ValueError("ids that stand for no text")
        starts = np.frombuffer(pieces.buffers()[1], np.int64)[list_ends(ids)].tolist() if len(pieces) else [0] * (len(ids) + 1)
        data = memoryview(pieces.buffers()[2] or b"")
        return [bytes(data[a + 1 : b]) for a, b in itertools.pairwise(starts)]


def list_ends(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among all values in a row, and the end of the last one."""
    return np.concatenate(([0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()))).astype(np.int64)


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python process."""
    return PieceCodec(path)


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """doc_id and ids (an array of int) of every text; a null or empty text has no ids.

    model: a SentencePiece model file present on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                packed = [codec(model).encode_packed(t or "") for t in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(packed), np.int32))
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of every row of ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                texts = pa.array(codec(model).decode_lists(rows.column(1)), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), texts], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def _digest(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    # The ids stay in Arrow's buffers: as Python numbers they would take many times the space.
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            rows = batch.slice(at, _ROWS)
            lists = rows.column(1)
            ids, ends = lists.flatten().to_numpy().astype("<u4"), list_ends(lists)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in itertools.pairwise(ends)], pa.int64()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in codec(model).decode_lists(lists)], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_crc32", "decoded_sha256"],
            )


def digest(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids_crc32 and the SHA-256 of the decoded text, to compare encodings."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _digest(batches, model),
        f"doc_id {kind}, n_tokens long, ids_crc32 long, decoded_sha256 string",
    )

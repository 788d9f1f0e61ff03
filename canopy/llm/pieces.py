"""SentencePiece encoding and decoding of whole document tables.

If no piece of a model continues past a white-space marker, every marked word
is segmented on its own, once per task; otherwise whole texts are segmented.
Both ways give exactly the ids of the SentencePiece library.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from canopy.functions.shipping import ship_by_value
from canopy.llm.chunk_table import ChunkTable, split_at
from canopy.llm.common import file_bytes, map_arrow, read_table, text_slices, tokenizer_file

ship_by_value(__name__)

MARK = "▁"
WORDS_AT_ONCE = 50
SLICE = 4_000_000
WORDS = re.compile(" +[^ ]+| +$")


class PieceCodec:
    """Ids and decoded text of whole texts, with begin and end ids."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.mark = self.model.piece_to_id(MARK)
        self.marked = np.array([self.model.id_to_piece(i).startswith(MARK) for i in range(self.model.vocab_size())])
        self.table = ChunkTable(self._encode)
        self.by_word = self._separable()

    def _separable(self) -> bool:
        """Whether words can be segmented apart: no piece has a marker after
        another character, and the model keeps white space as it is."""
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        return (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) and self.mark != self.model.unk_id()
                and self.model.normalize("  a  b ") == f"{MARK * 3}a{MARK * 2}b{MARK}")

    def _encode(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, list[str]]:
        """Ids and decoded text of words given without their first marker, which
        the model puts back and takes off again.

        Plain words are segmented many at a time; each starts at the one id whose
        piece begins with the marker.
        """
        plain = [w for w in words if w and " " not in w]
        own = self.model.encode([" ".join(plain[i:i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)], num_threads=1)
        notes = " ".join(self.model.decode(own, num_threads=1)).split(" ") if plain else []
        ids = np.fromiter(chain.from_iterable(own), np.uint32)
        sizes = split_at(ids, self.marked[ids])
        if len(plain) == len(words):
            return plain, ids, sizes, notes
        others = [w for w in words if not w or " " in w]
        own = [self.model.encode(w) if w else [self.mark] for w in others]
        return ([*plain, *others], np.concatenate([ids, *own]), np.concatenate([sizes, [len(i) for i in own]]),
                notes + [self.model.decode(i) for i in own])

    @staticmethod
    def words(text: str) -> list[str]:
        """The marked words of a text, each without its first marker."""
        return [w[1:] for w in WORDS.findall(" " + text)] if text else []

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """All ids in a row, the number of ids of each text, and the decoded texts."""
        if not self.by_word:
            own = self.model.encode(texts, add_bos=True, add_eos=True, num_threads=1)
            return (np.array([i for ids in own for i in ids], np.uint32), np.array([len(ids) for ids in own]), pa.array(self.model.decode(own)))
        texts = [t.replace(MARK, " ") for t in texts]
        even = [bool(t) and "  " not in t and t[0] != " " and t[-1] != " " for t in texts]
        order = np.argsort(np.logical_not(even), kind="stable")
        kind = pa.list_(pa.string())
        words = pa.concat_arrays([pc.split_pattern(pa.array([t for t, e in zip(texts, even) if e], pa.string()), " "),
                                  pa.array([self.words(t) for t, e in zip(texts, even) if not e], kind)]).take(pa.array(np.argsort(order)))
        rows = self.table.rows(words.flatten())
        ids, sizes = self.table.joined(rows)
        decoded = pc.binary_join(pa.ListArray.from_arrays(words.offsets, self.table.notes.take(pa.array(rows))), " ")
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy()]
        ids = np.insert(ids, np.repeat(ends[1:-1], 2), [self.model.eos_id(), self.model.bos_id()] * (len(texts) - 1))
        return np.concatenate([[self.model.bos_id()], ids, [self.model.eos_id()]]).astype(np.uint32), np.diff(ends) + 2, decoded


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, token ``ids`` and ``decoded`` text of every row; null texts count as empty."""
    content = file_bytes(model)

    def work(codec: PieceCodec, batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text, SLICE):
            ids, sizes, decoded = codec(texts)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.ListArray.from_arrays(offsets, ids.astype(np.int32)), decoded], [key, "ids", "decoded"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"`{key}` {kind}, ids array<int>, decoded string", lambda: PieceCodec(content))


def piece_digests(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of ids of every row, with SHA-256 digests of its ids and decoded text.

    The ids are digested as little-endian unsigned 32-bit integers.  Encoding
    and digests share a pass, so neither ids nor texts leave their task.
    """
    content = file_bytes(model)

    def work(codec: PieceCodec, batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text, SLICE):
            ids, sizes, decoded = codec(texts)
            own = np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(sizes, pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in own]),
                 pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded])], [key, "n_tokens", "ids_sha256", "decoded_sha256"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                     lambda: PieceCodec(content))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of their decoded text."""
    return piece_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))

"""Pack token sequences of documents into training windows with little padding.

Documents longer than a window are cut into full windows and a rest.  How rests
share windows depends only on how many there are of each length: combinations
of two or three lengths that fill a window get repeat counts by non-negative
least squares against the histogram of lengths, and what rounding leaves over
is packed greedily.  Spark then numbers the pieces of each length and looks up
each piece's window and offset in that plan.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.functions.shipping import ship_by_value
from canopy.llm.chunk_table import ChunkTable
from canopy.llm.common import file_bytes, map_arrow, read_table, text_slices, tokenizer_file
from canopy.session import materialize

ship_by_value(__name__)

WINDOW = 2048
END_ID = 1
PARTS_AT_ONCE = 100
SLICE = 4_000_000
WORD_END = "</w>"
CLOSING = ".,;:!?*#$%&|)"


class WordCodec:
    """Ids of texts under a tokenizer that drops white space between words.

    Every distinct word is encoded once, and so is the part of it before any
    closing punctuation.  Parts made of letters are encoded many at a time: each
    ends at the one id that stands for a word's end.
    """

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(content.decode())
        names = self.model.get_vocab()
        self.final = np.zeros(max(names.values()) + 1, bool)
        self.final[[i for name, i in names.items() if name.endswith(WORD_END)]] = True
        self.parts, self.words = ChunkTable(self._encode_parts), ChunkTable(self._encode_words)
        self.by_word = self._separable()

    def _ids(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def _separable(self) -> bool:
        """Whether white space and closing punctuation only separate parts and add no ids."""
        return self._ids(" word \t\n\r two., ") == [*self._ids("word"), *self._ids("two"), *self._ids(".,")] and self._ids(" \n") == []

    def _encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, list[str]]:
        letters, others, own = [], [p for p in parts if not p.isalpha()], []
        whole = [p for p in parts if p.isalpha()]
        for i in range(0, len(whole), PARTS_AT_ONCE):
            some = whole[i:i + PARTS_AT_ONCE]
            ids = np.array(self._ids(" ".join(some)), np.uint32)
            # Rarely, lower-casing a letter adds a mark that ends a word: then each part is encoded alone.
            if np.count_nonzero(self.final[ids]) == len(some):
                letters += some
                own.append(ids)
            else:
                others += some
        ids = np.concatenate([*own, []]).astype(np.uint32)
        rest = [self._ids(p) for p in others]
        sizes = np.diff(np.flatnonzero(self.final[ids]), prepend=-1)
        return [*letters, *others], np.concatenate([ids, *(np.array(i, np.uint32) for i in rest)]), np.concatenate([sizes, np.array([len(i) for i in rest], np.int64)]), [""] * len(parts)

    def _encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, list[str]]:
        split = []
        for word in words:
            part = word.rstrip(CLOSING)
            split += (part, word[len(part):]) if part[-1:].lower().isalpha() else (word, "")
        ids, sizes = self.parts.joined(self.parts.rows(pa.array(split, pa.string())))
        return words, ids, sizes[::2] + sizes[1::2], [""] * len(words)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the number of ids of each text."""
        if not self.by_word:
            own = [self._ids(t) for t in texts]
            return np.fromiter(chain.from_iterable(own), np.uint32), np.array([len(i) for i in own])
        words = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
        ids, sizes = self.words.joined(self.words.rows(words.flatten()))
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy()])


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                 end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into full windows and a rest.

    Returns ``key, start, length, ids_crc32, doc_tokens`` per piece.  Null texts
    count as empty and give one piece with the end id alone.
    """
    content = file_bytes(tokenizer)

    def work(codec: WordCodec, batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text, SLICE):
            ids, sizes = codec(texts)
            ends = np.cumsum(sizes)
            raw = np.insert(ids, ends, end_id).astype("<u4").tobytes()
            totals = sizes + 1
            pieces = -(-totals // window)
            row = np.repeat(np.arange(len(texts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(totals[row] - start, window)
            at = (np.cumsum(totals) - totals)[row] + start
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), *(pa.array(c, pa.int64()) for c in (start, length, crc, totals[row]))],
                                             [key, "start", "length", "ids_crc32", "doc_tokens"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint",
                     lambda: WordCodec(content))


@dataclass
class Plan:
    """Runs of equal windows.  For each length, its pieces in numbered order
    fill slots: from number ``first`` on they go to windows ``sequence``,
    ``sequence + 1`` ... at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and offset of the pieces with these lengths and numbers."""
        span = np.int64(1) << 48
        at = np.searchsorted(self.length * span + self.first, length * span + number, "right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def window_combinations(lengths: np.ndarray, window: int, step: int = 64) -> np.ndarray:
    """Sorted triples of lengths that fill a window exactly; 0 stands for none.

    All pairs are listed, and triples whose smallest length is a multiple of ``step``.
    """
    there = np.zeros(window + 1, bool)
    there[lengths] = there[0] = True
    a = np.arange(0, window // 3 + 1, step)[:, None]
    b = np.arange(window + 1)[None, :]
    c = window - a - b
    fits = (b > 0) & (a <= b) & (b <= c) & there[a] & there[b] & there[np.maximum(c, 0)]
    return np.stack([np.broadcast_to(v, fits.shape)[fits] for v in (a, b, c)], axis=1)


def repeat_counts(combos: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that the
    lengths used come closest to ``counts`` (accelerated projected gradient)."""
    use = np.zeros(len(combos))
    ahead, speed = use, 1.0
    degree = np.bincount(combos.ravel(), minlength=len(counts)).max(initial=1, where=np.arange(max(len(counts), 1)) > 0)
    for _ in range(steps):
        rest = np.bincount(combos.ravel(), np.repeat(ahead, 3), minlength=len(counts)) - counts
        rest[0] = 0
        new = np.maximum(ahead - rest[combos].sum(axis=1) / (3 * degree), 0)
        speed, before = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2, speed
        ahead, use = new + (before - 1) / speed * (new - use), new
    return use


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> Plan:
    """Assign all pieces, given how many there are of each length, to windows.

    Work and size depend on the window, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    runs: list[tuple[list[int], int]] = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    combos = window_combinations(np.flatnonzero(left), window)
    use = repeat_counts(combos, left)
    for i in np.argsort(-use, kind="stable"):
        wanted = int(np.rint(use[i]))
        if not wanted:
            break
        lengths, each = np.unique(combos[i][combos[i] > 0], return_counts=True)
        wanted = min(wanted, int((left[lengths] // each).min()))
        if wanted:
            left[lengths] -= wanted * each
            runs.append((combos[i][combos[i] > 0].tolist(), wanted))
    # Greedy rest: the longest piece, then whatever fits best, as often as the counts allow.
    while left.any():
        room, chosen = window, []
        while room and (fit := np.flatnonzero(left[:room + 1] - np.bincount(chosen, minlength=room + 1)[:room + 1] > 0)).size:
            chosen.append(int(fit[-1]))
            room -= chosen[-1]
        lengths, each = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // each).min())
        left[lengths] -= times * each
        runs.append((chosen, times))
    used = np.zeros(window + 1, np.int64)
    rows, sequence = [], 0
    for lengths, times in runs:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 4)
    return Plan(*table[np.lexsort((table[:, 1], table[:, 0]))].T)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``window``.

    Pieces of a length are numbered within their partition and continue the
    partitions before it, so that no task holds all pieces of a frequent length.
    """
    fixed = materialize(pieces).withColumn("part", F.spark_partition_id())
    sizes = materialize(fixed.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = plan_windows(counts, window)
    columns = pieces.columns
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def number(batches):
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            yield batch.append_column("number", pa.array(rank + seen[length]))
            seen += np.bincount(length, minlength=window + 1)

    def place(batch: pa.RecordBatch):
        sequence, offset = plan.place(batch.column("length").to_numpy(), batch.column("number").to_numpy())
        yield batch.select(columns).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = fixed.mapInArrow(number, f"{kinds}, part int, number bigint").join(starts, ["part", "length"])
    return map_arrow(numbered.select(*columns, (F.col("number") + F.col("before")).alias("number")), place,
                     f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their window (``sequence_id``) and ``offset`` in it."""
    return pack_pieces(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), key, text, window), window)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows over all documents."""
    return pack_documents(read_table(spark, folder, "documents"))

"""Long contexts of a language model: which word follows several others.

Contexts grow with the corpus, so they stay in a table that Spark partitions.  To
count them, tasks pack what a few megabytes of text hold into one row per slot of
context hashes; all that follows a context meets in its slot.  A context is kept if
a word follows it repeatedly and its distribution diverges enough from that of words in general.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import map_arrow, text_slices
from canopy.llm.pairing import whole_groups
from canopy.llm.repeated_windows import window_hashes
from canopy.session import materialize

ship_by_value(__name__)

SIZE = 3
LEAST_COUNT = 2
LEAST_GAIN = 5.0
FREQUENT_SHARE = 1e-5
SLOT_BYTES = 8 << 20
LEAST_SLOTS = 128
MOST_MARK_BITS = 28
_BASE = 0x9E3779B97F4A7C15
_CONTEXT_BYTES, _WORD_BYTES = 5, 6
WORD_MASK = (1 << 8 * _WORD_BYTES) - 1


def word_hashes(words: pa.Array) -> np.ndarray:
    """XXH64 of each word, as Spark's ``xxhash64`` gives it."""
    coded = words.dictionary_encode()
    distinct = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    return distinct[coded.indices.to_numpy()]


def followed(words: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of every word with ``size`` words before it in its text, the hash of these and its own."""
    values = word_hashes(words.flatten())
    row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    if len(values) <= size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.flatnonzero(row[size:] == row[:-size])
    return at + size, window_hashes(values, size, _BASE)[at], values[at + size] & np.uint64(WORD_MASK)


def slot_of(contexts: np.ndarray, slots: int) -> np.ndarray:
    """The slot of each context hash; slots follow the order of hashes."""
    return (contexts >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)


def keys_of(slot: np.ndarray, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Even keys of contexts, and odd ones of contexts with the word that follows."""
    own = (slot << np.uint64(8 * _CONTEXT_BYTES)) | (contexts & np.uint64((1 << 8 * _CONTEXT_BYTES) - 1))
    own = own * np.uint64(_BASE)  # spreads neighbours and keeps different contexts apart
    both = (own ^ (words * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
    return own << np.uint64(1), (both ^ (both >> np.uint64(31))) | np.uint64(1)


def _low_bytes(values: np.ndarray, size: int) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _from_low_bytes(rows: pa.ChunkedArray, size: int) -> np.ndarray:
    content = np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(-1, size)
    values = np.zeros((len(content), 8), np.uint8)
    values[:, :size] = content
    return values.view(np.uint64).ravel()


def _added_up(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sum of their counts."""
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    new = np.ones(len(order), bool)
    new[1:] = (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])
    first = np.flatnonzero(new)
    sums = np.diff(np.append(first, len(order))) if counts is None else np.add.reduceat(counts[order], first) if len(first) else counts
    return contexts[first], words[first], sums


def repeated_followers(docs: DataFrame, text: str, split: Callable[[list[str]], pa.ListArray], size: int, slots: int,
                       share_of: Callable[[np.ndarray], np.ndarray], least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN) -> DataFrame:
    """``slot, key, word, factor`` of the kept contexts and of the words that follow them at least ``least_count`` times.

    A context leaves a share to shorter ones that grows with the number of different words after it
    and with those seen more rarely.  ``share_of`` gives the overall share of words by their hash.
    """
    def count(batch: pa.RecordBatch):
        for _, texts in text_slices(batch, text, 4_000_000):
            _, contexts, words = followed(split(texts), size)
            contexts, words, counts = _added_up(contexts, words)
            slot = slot_of(contexts, slots)
            cuts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])[:len(slot)]).tolist()
            spans = list(zip(cuts, [*cuts[1:], len(slot)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot[cuts].astype(np.int32)), pa.array([_low_bytes(contexts[a:b], _CONTEXT_BYTES) for a, b in spans], pa.binary()),
                 pa.array([_low_bytes(words[a:b], _WORD_BYTES) for a, b in spans], pa.binary()),
                 pa.array([_low_bytes(counts[a:b], 4) for a, b in spans], pa.binary())], ["slot", "contexts", "words", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["slot"]):
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                group = table.slice(a, b - a)
                contexts, words, n = _added_up(_from_low_bytes(group.column("contexts"), _CONTEXT_BYTES), _from_low_bytes(group.column("words"), _WORD_BYTES),
                                               _from_low_bytes(group.column("counts"), 4).astype(np.int64))
                first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
                kinds = np.diff(np.append(first, len(n)))
                every = np.add.reduceat(n, first) + kinds
                left = np.add.reduceat(np.where(n < least_count, n, 0), first) + kinds
                repeated = n >= least_count
                gain = np.where(repeated, n * np.log(n / np.repeat(every, kinds) / share_of(words)), 0)
                kept = (np.add.reduceat(gain, first) >= least_gain) & np.logical_or.reduceat(repeated, first)
                pair = np.flatnonzero(repeated & np.repeat(kept, kinds))
                slot = group.column("slot")[0].as_py()
                own, _ = keys_of(np.full(kept.sum(), slot, np.uint64), contexts[first[kept]], words[first[kept]])
                _, both = keys_of(np.full(len(pair), slot, np.uint64), contexts[pair], words[pair])
                # Contexts have no word; different negative numbers spread them over the join that follows.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own) + len(both), slot, np.int32)), pa.array(np.concatenate([own, both]).view(np.int64)), pa.array(np.concatenate([own | np.uint64(1 << 63), words[pair]]).view(np.int64)),
                     pa.array(np.concatenate([np.log10(left[kept] / every[kept]), n[pair] / np.repeat(left, kinds)[pair]]))], ["slot", "key", "word", "factor"])
    sent = map_arrow(docs.select(text), count, "slot int, contexts binary, words binary, counts binary")
    return (sent.repartition("slot").sortWithinPartitions("slot")
            .mapInArrow(add_up, "slot int, key bigint, word bigint, factor double"))


@dataclass
class ContextMarks:
    """A bit for every known context, so that tasks ask little that the table of contexts lacks."""

    bits: np.ndarray
    size: int
    slots: int

    def lookups(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Positions of words after known contexts, the slots of these, and the hashes to look up there."""
        at, contexts, after = followed(words, self.size)
        slot = slot_of(contexts, self.slots)
        known = self._marked(keys_of(slot, contexts, after)[0])
        return at[known], slot[known].astype(np.int64), contexts[known] & np.uint64((1 << 8 * _CONTEXT_BYTES) - 1), after[known]

    def _marked(self, keys: np.ndarray) -> np.ndarray:
        mark = keys >> np.uint64(64 - int(len(self.bits) * 64).bit_length() + 1)
        return np.flatnonzero((self.bits[mark >> np.uint64(6)] >> (mark & np.uint64(63))) & np.uint64(1))


@dataclass
class WordContexts:
    """Kept contexts: ``slot, key, c, factor`` per context and per word that follows it.

    A context's ``factor`` is the log10 share that it leaves to shorter ones.  A pair's
    is its count for each word so left, and ``c`` how often its word occurs at all.
    """

    table: DataFrame
    marks: ContextMarks


def fit_word_contexts(docs: DataFrame, counts: DataFrame, split: Callable[[list[str]], pa.ListArray], text: str = "text", size: int = SIZE,
                      least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN, frequent_share: float = FREQUENT_SHARE) -> WordContexts:
    """Learn which words follow ``size`` others, from every text.

    ``counts`` has ``word, n`` of the same texts.  A context is kept if coding what
    follows it by its own distribution instead of the words' overall shares saves
    ``least_gain`` nats; words rarer than ``frequent_share`` count as that frequent there.  The marks take at most 32 MB; if more contexts than these can tell apart are
    kept, tasks look more words up, with the same result.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    slots = LEAST_SLOTS + total // SLOT_BYTES
    tokens = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    hashed = F.xxhash64("word").bitwiseAND(F.lit(WORD_MASK)).alias("word")
    frequent = counts.where(F.col("n") >= frequent_share * tokens).select(hashed, "n").orderBy("word").toArrow()
    known = np.append(frequent.column("word").to_numpy().astype(np.uint64), np.uint64(1 << 63))
    shares = np.append(frequent.column("n").to_numpy() / tokens, frequent_share)

    def share_of(words: np.ndarray) -> np.ndarray:
        place = np.searchsorted(known, words)
        return np.where(known[place] == words, shares[place], frequent_share)
    followers = repeated_followers(docs, text, split, size, slots, share_of, least_count, least_gain)
    repeated = counts.where(F.col("n") >= least_count).groupBy(hashed).agg(F.max("n").alias("c"))
    table = materialize(followers.join(repeated, "word", "left").select("slot", "key", "c", "factor"))
    own = table.where(F.col("key") % 2 == 0)
    bits = min(MOST_MARK_BITS, max(16, (16 * own.count()).bit_length()))
    marks = (own.groupBy(F.expr(f"shiftrightunsigned(key, {64 - bits + 6})").alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 63 as int))")).alias("bits")).toArrow())
    held = np.zeros(1 << (bits - 6), np.int64)
    held[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()
    return WordContexts(table, ContextMarks(held.view(np.uint64), size, slots))

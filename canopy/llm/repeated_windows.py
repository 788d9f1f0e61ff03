"""Remove passages that occur earlier in the corpus, whatever surrounds them.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark brings equal
hashes together; all places but a window's earliest go back to their documents,
where overlapping windows merge into the longest intervals to remove.

A corpus has about as many windows as words, so they travel packed: a task sorts
the windows of a few megabytes of text into slots and sends one row per slot,
with each window once.  However often a passage repeats, a slot gets it once per
such run of text.  The slot is chosen by a second hash; together they tell
windows apart by 64 bits and those of the slot's number, which grows with the
corpus: by chance, one of about ten trillion different windows counts as a
repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import map_arrow, read_table, text_slices
from canopy.llm.pairing import whole_groups
from canopy.llm.words import hashed, word_codes

ship_by_value(__name__)

WINDOW = 20
SLOT_BYTES = 8 << 20
LEAST_SLOTS = 128
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_PLACES = ["slot", "docs", "counts", "starts", "hashes"]


def window_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Rabin-Karp hash of every ``window`` values in a row, modulo 2**64."""
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(values), b, np.uint64)])) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[:-1])])
    hashes = (sums[window:] - sums[:-window]) * down[:len(values) + 1 - window]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def have_earlier(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands at an earlier place, by document, then start."""
    order = np.argsort(hashes)
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[same[1:] | same[:-1]]
    shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
    first = np.ones(len(shared), bool)
    first[1:] = hashes[shared[1:]] != hashes[shared[:-1]]
    first = shared[np.maximum.accumulate(np.where(first, np.arange(len(shared)), 0))]
    later = np.zeros(len(hashes), bool)
    later[shared] = (docs[shared] != docs[first]) | (starts[shared] != starts[first])
    return later


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones; high bytes, mostly zero, then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(content: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_places(slots: np.ndarray, docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per slot with its places and their hashes; places of a document must stand together, in order."""
    order = np.argsort(slots.astype(np.uint16 if slots.max(initial=0) < 1 << 16 else np.int64), kind="stable")
    slots, docs, starts = slots[order], docs[order], starts[order]
    new_slot = np.append(True, slots[1:] != slots[:-1])[:len(slots)]
    new_doc = np.flatnonzero(new_slot | np.append(True, docs[1:] != docs[:-1])[:len(slots)])
    steps = np.diff(starts, prepend=0)
    steps[new_doc] = starts[new_doc]
    counts = np.diff(np.append(new_doc, len(slots)))
    cuts = np.append(np.flatnonzero(new_slot), len(slots))
    heads = np.searchsorted(new_doc, cuts)
    steps, counts, ids = steps.astype(np.uint32), counts.astype(np.uint32), docs[new_doc]
    spans, head_spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist())), list(zip(heads[:-1].tolist(), heads[1:].tolist()))
    sent = [None] * len(spans) if hashes is None else [hashes[order[a:b]].tobytes() for a, b in spans]
    return pa.RecordBatch.from_arrays(
        [pa.array(slots[cuts[:-1]], pa.int32()), pa.array([_planes(ids[a:b]) for a, b in head_spans], pa.binary()),
         pa.array([_planes(counts[a:b]) for a, b in head_spans], pa.binary()), pa.array([_planes(steps[a:b]) for a, b in spans], pa.binary()),
         pa.array(sent, pa.binary())], _PLACES)


def unpack_places(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of every place in the rows; without hashes, an empty array of these."""
    read = lambda name, get: np.concatenate([get(b) for b in rows.column(name).to_pylist() if b is not None] or [get(b"")])
    ids, counts = read("docs", lambda b: _from_planes(b, np.int64)), read("counts", lambda b: _from_planes(b, np.uint32)).astype(np.int64)
    sums = np.cumsum(read("starts", lambda b: _from_planes(b, np.uint32)).astype(np.int64))
    ends = np.cumsum(counts)
    before = np.append(0, sums)[ends - counts]
    return np.repeat(ids, counts), sums - np.repeat(before, counts), read("hashes", lambda b: np.frombuffer(b, np.uint64))


def _sent_windows(docs: DataFrame, key: str, text: str, window: int, slots: int) -> DataFrame:
    """Packed places: with hashes, the earliest of each window in a run of text; without, those known to be repetitions."""
    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text, 4_000_000):
            words = word_codes([t.encode() for t in texts])
            if len(words.codes) < window:
                continue
            values, starts, row = hashed(words.distinct)[words.codes], words.starts, words.text
            at = np.flatnonzero(row[window - 1:] == row[:len(row) - window + 1])
            hashes, other = (window_hashes(values, window, base)[at] for base in _BASES)
            doc, start = part.column(key).to_numpy()[row[at]], at - starts[row[at]]
            slot = ((other >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            later = have_earlier(hashes, doc, start)
            yield pack_places(slot[~later], doc[~later], start[~later], hashes[~later])
            yield pack_places(doc[later] % slots, doc[later], start[later])
    return map_arrow(docs.select(key, text), work, "slot int, docs binary, counts binary, starts binary, hashes binary")


def repeated_places(docs: DataFrame, key: str, text: str, window: int, slots: int) -> DataFrame:
    """Packed places of the windows that occur earlier, in the slots of their documents' ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["slot"]):
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                group = table.slice(a, b - a)
                doc, start, hashes = unpack_places(group.filter(pc.is_valid(group.column("hashes"))))
                later = have_earlier(hashes, doc, start)
                known_doc, known_start, _ = unpack_places(group.filter(pc.is_null(group.column("hashes"))))
                doc, start = np.concatenate([doc[later], known_doc]), np.concatenate([start[later], known_start])
                order = np.lexsort((start, doc))
                yield pack_places(doc[order] % slots, doc[order], start[order])
    sent = _sent_windows(docs, key, text, window, slots).repartition("slot").sortWithinPartitions("slot")
    return sent.mapInArrow(run, sent.schema).drop("hashes")


def remove_repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key, n_words, removed, kept`` for every row of ``docs``.

    A word is removed if it lies in ``window`` words in a row that also occur earlier:
    in a document with a smaller key, or further up in the same one.  What
    counts is the input, not what is left of it.  ``removed`` lists the longest intervals
    taken out (``start, stop`` in words), ``kept`` the remaining words with single spaces.

    The key must be a column of integers.  Rows without a key keep all their words and
    make no other row lose any.  Rows that repeat a key count as one document:
    equal places of them are one place, and what one loses there, all lose.
    A null or blank text has no words; other columns are left out.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Odd, as ids often have an even spacing.
    slots = LEAST_SLOTS + size // SLOT_BYTES | 1
    places = repeated_places(docs.where("key IS NOT NULL"), "key", "text", window, slots)
    both = places.unionByName(docs.select("*", F.coalesce(F.pmod("key", F.lit(slots)), F.pmod(F.xxhash64("text"), F.lit(slots))).cast("int").alias("slot")),
                              allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, held = None, []
        for batch in batches:
            own = batch.column("slot").to_numpy()
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                if own[a] != slot:
                    slot, held = own[a], []
                is_places = pc.is_valid(rows.column("docs"))
                if (found := rows.filter(is_places)).num_rows:
                    held.append(unpack_places(found.append_column("hashes", pa.nulls(found.num_rows, pa.binary())))[:2])
                if (texts := rows.filter(pc.invert(is_places))).num_rows:
                    doc, start = (np.concatenate(x) for x in zip(*held)) if held else (np.zeros(0, np.int64),) * 2
                    order = np.lexsort((start, doc))
                    held = [(doc[order], start[order])]
                    for part, content in text_slices(texts, "text"):
                        yield _without(part.column("key"), content, *held[0], window)

    # The places of a slot come before its texts.
    dealt = both.repartition("slot").sortWithinPartitions("slot", F.col("docs").isNull())
    return dealt.mapInArrow(run, "key bigint, n_words bigint, removed array<struct<start: bigint, stop: bigint>>, kept string").withColumnRenamed("key", key)


def _without(keys: pa.Array, texts: list[str], docs: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """The texts without the windows at the given places, which are in order."""
    ids = keys.fill_null(0).to_numpy()
    spans = zip(np.searchsorted(docs, ids).tolist(), np.searchsorted(docs, ids, "right").tolist(), keys.is_valid().to_pylist())
    sizes, removed, kept = [], [], []
    for text, (a, b, has_key) in zip(texts, spans):
        words = text.encode().split()
        sizes.append(len(words))
        at = starts[a:b][starts[a:b] < len(words)] if has_key else starts[:0]
        gap = np.flatnonzero(np.diff(at) > window)
        begin, end = (at[np.append(0, gap + 1)].tolist(), np.minimum(at[np.append(gap, len(at) - 1)] + window, len(words)).tolist()) if len(at) else ([], [])
        removed.append([{"start": x, "stop": y} for x, y in zip(begin, end)])
        kept.append(b" ".join(w for x, y in zip([0, *end], [*begin, len(words)]) for w in words[x:y]).decode())
    return pa.RecordBatch.from_arrays([keys, pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                       pa.array(kept, pa.string())], ["key", "n_words", "removed", "kept"])


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document has and loses, and a digest of what is left."""
    cut = remove_repeated_windows(read_table(spark, folder, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r.stop - r.start)
    return cut.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))

"""Look up the words and contexts of many texts in tables that no single task could hold.

Tasks pack what they ask of a slot of the tables into one row for a few megabytes of text.
The answers go back, packed the same way, to where the totals of these texts are added up.
So a word costs a few bytes on its way, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.word_contexts import keys_of

ship_by_value(__name__)

TOTALS = ["tokens", "known", "base", "score"]
# Flat columns, since Spark hands nested ones to Python slowly.
FOUND_SCHEMA = "slot int, home bigint, texts binary, docs binary, spelled binary, contexts binary, words binary"


def texts_row(home: int, slot: int, ids: pa.Array, totals: list[np.ndarray]) -> pa.Table:
    """One row with the ids of a home's texts and their totals so far."""
    texts, sink = pa.RecordBatch.from_arrays([ids, *map(pa.array, totals)], ["id", *TOTALS]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, texts.schema) as stream:
        stream.write_batch(texts)
    return pa.table({"slot": pa.array([slot], pa.int32()), "home": pa.array([home]), "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def planes(values: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next ones; high bytes, mostly equal, then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(content: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` packed."""
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def shortened(values: np.ndarray) -> np.ndarray:
    """Doubles with 11 exact digits, whose two lowest bytes are zero and so take no room."""
    return ((values.view(np.int64) + 0x8000) & ~0xFFFF).view(np.float64)


def word_slot(word: str, slots: int) -> Column:
    """Slot of a counted word: a negative number, as slots of contexts count from 0."""
    return (-1 - F.shiftrightunsigned(F.xxhash64(word), 33) % slots).cast("int")


def word_slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """What ``word_slot`` gives for words with these hashes."""
    return -1 - (hashes >> np.uint64(33)).astype(np.int64) % slots


def asked_rows(home: int, slot: np.ndarray, docs: np.ndarray, spelled: np.ndarray, words: pa.Array | np.ndarray,
               contexts: np.ndarray | None = None) -> pa.Table:
    """One row per slot with all that is asked of it: words, or hashes of contexts and of the words after them."""
    order = np.argsort(slot, kind="stable")
    slot, docs, spelled = slot[order], docs[order].astype(np.uint32), spelled[order].astype(np.float32)
    cuts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])[:len(slot)]).tolist()
    spans = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(slot)])]
    if contexts is None:
        names = words.take(pa.array(order)).cast(pa.binary()).to_pylist()
        packed, before = [b" ".join(names[s]) for s in spans], pa.nulls(len(spans), pa.binary())
    else:
        words, contexts = words[order], contexts[order]
        packed, before = [planes(words[s]) for s in spans], pa.array([planes(contexts[s]) for s in spans], pa.binary())
    return pa.table({"slot": pa.array(slot[cuts].astype(np.int32)), "home": pa.array(np.full(len(cuts), home)),
                     "docs": pa.array([planes(docs[s]) for s in spans], pa.binary()), "spelled": pa.array([planes(spelled[s]) for s in spans], pa.binary()),
                     "contexts": before, "words": pa.array(packed, pa.binary())})


def text_totals(found: DataFrame, learnt: DataFrame, everything: float, tree_share: float, kind: str) -> DataFrame:
    """``id, tokens, known, base, score`` of every text, with what the tables know added.

    ``found`` has rows of ``texts_row`` and ``asked_rows``: for each home its texts' totals so far, and what they ask.
    ``learnt`` has ``slot, words, key, c, factor``: counted words, and contexts with the words after them.
    """
    def answer_words(known: dict[bytes, int], asked: dict) -> tuple:
        c = np.fromiter(map(known.get, asked["words"].split(b" "), repeat(0)), np.int64)
        share, spelled = (c + 1) / everything, from_planes(asked["spelled"], np.float32).astype(float)
        # Unknown words have one share together, which their spelling deals out.
        score = np.where(c > 0, np.log10((1 - tree_share) * share + tree_share * 10 ** spelled), spelled + np.log10(tree_share + (1 - tree_share) * share))
        return (c > 0).astype(np.uint32), np.log10(share), score

    def answer_contexts(slot: int, known: tuple[np.ndarray, ...], asked: dict) -> tuple:
        keys, c, factor = known
        contexts, words = from_planes(asked["contexts"], np.uint64), from_planes(asked["words"], np.uint64)
        score = np.zeros(len(words))
        own, both = keys_of(np.full(len(words), slot, np.uint64), contexts, words)
        place = np.searchsorted(keys, own)
        there = np.flatnonzero(keys[place] == own)
        score[there] = factor[place[there]]
        place = np.searchsorted(keys, both[there])
        pair = keys[place] == both[there]
        there, place = there[pair], place[pair]
        spelled = from_planes(asked["spelled"], np.float32)[there].astype(float)
        score[there] += np.log10(1 + factor[place] / ((1 - tree_share) * (c[place] + 1) / everything + tree_share * 10 ** spelled))
        return None, None, score

    def table_of(slot: int, rows: list[pa.RecordBatch]) -> dict[bytes, int] | tuple[np.ndarray, ...]:
        columns = {name: [r.column(name) for r in rows] for name in ("words", "key", "c", "factor")}
        if slot < 0:
            return {w: n for words, counts in zip(columns["words"], columns["c"]) for w, n in zip(words.to_pylist(), counts.to_pylist())}
        keys, c, factor = (np.concatenate([last, *(v.fill_null(0).to_numpy() for v in columns[name])])
                           for name, last in (("key", np.full(1, -1)), ("c", np.zeros(1, np.int64)), ("factor", np.zeros(1))))
        # The last key ends the search; it has no effect if it is asked for.
        keys = keys.view(np.uint64)
        order = np.argsort(keys, kind="stable")
        return keys[order], c[order], factor[order]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, rows, known = None, [], None
        for batch in batches:
            slots, asks = batch.column("slot").to_numpy(), batch.column("home").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (slots[1:] != slots[:-1]) | (asks[1:] != asks[:-1]))[:len(slots)]).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(slots)]):
                if slots[a] != slot:
                    slot, rows, known = int(slots[a]), [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    rows.append(part)
                    continue
                if known is None:
                    known, rows = table_of(slot, rows), []
                answers = []
                for asked in part.select(["docs", "spelled", "contexts", "words"]).to_pylist():
                    if asked["docs"] is None:
                        answers.append((None,) * 4)
                    else:
                        more, base, score = answer_words(known, asked) if slot < 0 else answer_contexts(slot, known, asked)
                        # Texts are in order; each one's answers from this slot go back as one.
                        docs = from_planes(asked["docs"], np.uint32)
                        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
                        more, base, score = (v if v is None else np.add.reduceat(v, first, dtype=v.dtype) for v in (more, base, score))
                        answers.append((planes(docs[first]), *(v if v is None else planes(v) for v in (more, base)), planes(shortened(score))))
                yield pa.RecordBatch.from_arrays([part.column("home"), part.column("texts"), *(pa.array(v, pa.binary()) for v in zip(*answers))],
                                                 ["home", "texts", "docs", "known", "base", "score"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, totals = None, {}
        for batch in batches:
            texts = batch.column("texts")
            for i, row in enumerate(batch.select(["docs", "known", "base", "score"]).to_pylist()):
                if row["docs"] is None:
                    if ids is not None:
                        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, totals.values())], ["id", *TOTALS])
                    own = pa.ipc.open_stream(texts[i].as_buffer()).read_next_batch()
                    ids, totals = own.column("id"), {name: own.column(name).to_numpy().copy() for name in TOTALS}
                    continue
                docs = from_planes(row["docs"], np.uint32)
                totals["score"][docs] += from_planes(row["score"], np.float64)
                if row["known"] is not None:
                    totals["known"][docs] += from_planes(row["known"], np.uint32)
                    totals["base"][docs] += from_planes(row["base"], np.float64)
        if ids is not None:
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, totals.values())], ["id", *TOTALS])

    # What a slot knows comes before what is asked of it, and the texts of a home before the answers.
    answers = (found.unionByName(learnt, allowMissingColumns=True).repartition("slot").sortWithinPartitions("slot", "home")
               .mapInArrow(answer, "home bigint, texts binary, docs binary, known binary, base binary, score binary"))
    return (answers.repartition("home").sortWithinPartitions("home", F.col("docs").isNotNull())
            .mapInArrow(add_up, f"id {kind}, tokens bigint, known bigint, base double, score double"))

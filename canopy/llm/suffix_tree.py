"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text letter by letter (byte by byte, in fact) from the
longest suffix of what came before that it knows, across words.  A context
enters the tree if its next-symbol distribution diverges enough from that of its
own suffix; distributions are smoothed with those of shorter contexts.  The tree
is turned into an automaton, so that a symbol costs one table look-up.

A text's probability is that of its words one after another.  Each word's is a
mixture of what the tree gives for spelling it there and of its share among
all training words, which is also the base line that scores are compared with.
Words that training never saw have one share together, which the tree deals out by
their spelling.  The probabilities of all texts so add up to one at most.

Longer contexts consist of whole words.  There are more of them the larger the corpus,
so they are joined to the texts instead of being part of the automaton; where one is
known, its distribution is smoothed with that mixture.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import fold_of, map_arrow, read_table, text_slices
from canopy.llm.word_contexts import WordContexts, fit_word_contexts, word_hashes
from canopy.llm.word_lookups import FOUND_SCHEMA, TOTALS, asked_rows, text_totals, texts_row, word_slot, word_slots
from canopy.session import brief_shuffles, materialize

ship_by_value(__name__)

DEPTH = 5
LEAST_SHARE = 1e-5
LEAST_GAIN = 1e-7
FREQUENT_SHARE = 1e-6
END = b"\n"
SEGMENT = 512
TREE_SHARE = 0.85
HOME_CHARS = 8_000_000
LEAST_SLOTS = 64
SLOT_WORDS = 200_000


def symbols(words: list[str]) -> list[bytes]:
    """Symbols of each word: its bytes and a space; the empty word, which ends a text, is the end symbol."""
    return [w.encode() + b" " if w else END for w in words]


def context_counts(docs: DataFrame, text: str = "text", depth: int = DEPTH) -> DataFrame:
    """``gram, n``: how often ``depth`` symbols and the next one occur.

    A gram is a bigint with the next symbol in the lowest byte.  A text begins
    after end symbols.  Each task adds up its counts before it sends them.
    """
    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = (np.concatenate(v) for v in zip(*held))
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        return grams[first], np.add.reduceat(counts, first) if len(first) else counts

    def count(batches):
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            for _, texts in text_slices(batch, text):
                own = [b" ".join([*t.encode().lower().split(), END]) for t in texts]
                line = np.frombuffer(b"".join(END * depth + s for s in own), np.uint8)
                grams = np.zeros(len(line) - depth, np.int64)
                for i in range(depth + 1):
                    grams = (grams << 8) | line[i:len(line) - depth + i]
                # The end symbols before a text are never next symbols.
                begins = np.cumsum([0, *(len(s) + depth for s in own[:-1])])
                within = np.ones(len(line), bool)
                for i in range(depth):
                    within[begins + i] = False
                grams = np.sort(grams[within[depth:]])
                first = np.flatnonzero(np.diff(grams, prepend=-1))
                held.append((grams[first], np.diff(np.append(first, len(grams)))))
                if len(held) > 4:
                    held = [merged(held)]
        grams, counts = merged(held)
        for i in range(0, len(grams), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(grams[i:i + 100_000]), pa.array(counts[i:i + 100_000])], ["gram", "n"])
    return docs.select(text).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """Automaton over contexts: next state and log10 probability per state and symbol class."""

    classes: np.ndarray
    step: np.ndarray
    chance: np.ndarray
    depth: int

    def spell(self, words: pa.ListArray) -> np.ndarray:
        """Log10 probability of each word of each text, given the words before it.

        Texts are followed side by side.  Long ones are cut into segments, each
        of which starts with the symbols before it to set its state.
        """
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        spelled = symbols(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        letters, first = self.classes[np.frombuffer(b"".join(spelled), np.uint8)].astype(np.int16), np.cumsum(size) - size
        size, ends = size[codes], np.cumsum(size[codes])
        line = letters[np.repeat(first[codes] - ends + size, size) + np.arange(ends[-1])]
        begin = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        pieces = -(-np.diff(begin) // SEGMENT)
        start = np.repeat(begin[:-1], pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
        length = np.minimum(np.repeat(begin[1:], pieces) - start, SEGMENT)
        order = np.argsort(-length, kind="stable")
        start, length, text_start = start[order], length[order], np.repeat(begin[:-1], pieces)[order]
        end_class, width = self.classes[END[0]], self.step.shape[1]
        step, chance, found = self.step.ravel(), self.chance.ravel(), np.empty(len(line), np.float32)
        state = np.zeros(len(start), np.int64)
        for back in range(self.depth, 0, -1):
            before = start - back
            state = step[state * width + np.where(before >= text_start, line[np.maximum(before, 0)], end_class)].astype(np.int64)
        active = np.searchsorted(-length, -np.arange(SEGMENT), "left")
        for t in range(int(length.max(initial=0))):
            at = state[:active[t]] * width + line[start[:active[t]] + t]
            found[start[:active[t]] + t] = chance[at]
            state[:active[t]] = step[at]
        return np.add.reduceat(found, ends - size, dtype=float)


def fit_suffix_tree(docs: DataFrame, text: str = "text", depth: int = DEPTH, least_share: float = LEAST_SHARE,
                    least_gain: float = LEAST_GAIN) -> SuffixTree:
    """Learn a suffix tree from every text.

    Contexts of up to ``depth`` symbols are considered if they make up ``least_share``
    of all symbols, so there are at most ``1 / least_share`` of each length.  One is
    kept if coding the corpus with its own distribution instead of its suffix's
    saves ``least_gain`` nats per symbol, or if a longer one that ends in it is kept.
    """
    grams = materialize(context_counts(docs, text, depth))
    total = grams.agg(F.sum("n")).first()[0] or 0
    sizes = F.array(*(F.lit(k) for k in range(depth + 1)))
    shorter = (grams.select("n", "gram", F.explode(sizes).alias("size"))
               .select("n", "size", F.expr("gram & (shiftleft(1L, 8 * (size + 1)) - 1)").alias("gram"))
               .groupBy("size", "gram").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 8)))
    frequent = shorter.groupBy("size", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= max(1.0, least_share * total)).drop("all")
    rows = shorter.join(frequent, ["size", "context"]).select("size", "context", (F.col("gram") % 256).alias("next"), "n").toPandas()
    return build_tree(rows, total, depth, least_gain)


def build_tree(rows: pd.DataFrame, total: int, depth: int, least_gain: float) -> SuffixTree:
    """The automaton for next-symbol counts (``size, context, next, n``) of frequent contexts."""
    seen = np.unique(np.append(rows.loc[rows["size"] == 0, "next"].to_numpy(np.int64), END[0]))
    classes = np.full(256, len(seen), np.int64)
    classes[seen] = np.arange(len(seen))
    width = len(seen) + 1  # the last class stands for any one symbol that was never seen
    at_depth, smooth, gains = [], [], []
    for size in range(depth + 1):
        own = rows[rows["size"] == size]
        contexts, row = np.unique(own["context"].to_numpy(np.int64), return_inverse=True)
        counts = np.zeros((len(contexts), width))
        counts[row, classes[own["next"].to_numpy(np.int64)]] = own["n"]
        n, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        if size == 0:
            if not len(contexts):
                contexts, counts, n, kinds = np.zeros(1, np.int64), np.zeros((1, width)), np.zeros((1, 1)), np.ones((1, 1))
            smooth.append((counts + kinds / 256) / (n + kinds))
            gains.append(np.full(1, np.inf))
        else:
            parent = smooth[-1][np.searchsorted(at_depth[-1], contexts & ((1 << 8 * (size - 1)) - 1))]
            smooth.append((counts + kinds * parent) / (n + kinds))
            with np.errstate(divide="ignore", invalid="ignore"):
                gains.append(np.where(counts > 0, counts * np.log(counts / n / parent), 0).sum(axis=1) / max(total, 1))
        at_depth.append(contexts)
    # Keep contexts that pass the test and all their suffixes; add prefixes, which the automaton passes through.
    kept = [gain >= least_gain for gain in gains]
    for size in range(depth, 0, -1):
        kept[size - 1][np.searchsorted(at_depth[size - 1], at_depth[size][kept[size]] & ((1 << 8 * (size - 1)) - 1))] = True
    states = [at_depth[size][kept[size]] for size in range(depth + 1)]
    for size in range(depth, 0, -1):
        states[size - 1] = np.union1d(states[size - 1], states[size] >> 8)
    base = np.cumsum([0, *map(len, states)])
    step, chance = np.zeros((base[-1], width), np.int64), np.zeros((base[-1], width))
    for size, own in enumerate(states):
        here = slice(base[size], base[size + 1])
        if size:
            suffix = base[size - 1] + np.searchsorted(states[size - 1], own & ((1 << 8 * (size - 1)) - 1))
            step[here], chance[here] = step[suffix], chance[suffix]
        known = at_depth[size][kept[size]]
        chance[base[size] + np.searchsorted(own, known)] = np.log10(smooth[size][kept[size]])
        if size < depth and len(states[size + 1]):
            longer = states[size + 1]
            step[base[size] + np.searchsorted(own, longer >> 8), classes[longer & 255]] = base[size + 1] + np.arange(len(longer))
    return SuffixTree(classes, step.astype(np.int32), chance.astype(np.float32), depth)


def split_words(texts: list[str]) -> pa.Array:
    """Lower-cased words of each text, then an empty one for its end."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[lists.offsets.to_numpy()]
    flat = pa.concat_arrays([flat.filter(full), pa.array([""])])
    order = np.insert(np.arange(len(flat) - 1), ends[1:], len(flat) - 1)
    return pa.ListArray.from_arrays((ends + np.arange(len(ends))).astype(np.int32), flat.take(pa.array(order)))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts; the empty word counts the texts' ends."""
    def count(batch: pa.RecordBatch):
        for _, texts in text_slices(batch, text):
            found = split_words(texts).flatten().value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
    return map_arrow(docs.select(text), count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(docs: DataFrame, counts: DataFrame, tree: SuffixTree, key: str = "doc_id", text: str = "text",
                frequent_share: float = FREQUENT_SHARE, tree_share: float = TREE_SHARE, contexts: WordContexts | None = None) -> DataFrame:
    """Log10 probability of every text under the model and under the base line.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``; a text's end
    counts as a token, and null texts as empty.  ``counts`` is what ``word_counts``
    returns for the training texts.  Words that make up at least ``frequent_share`` of
    these, at most ``1 / frequent_share`` of them, are looked up where the texts are
    read; all others in the slots of a partitioned table.  ``contexts`` adds what is known
    of words after several others.  Rows that repeat a key are added up.
    """
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    everything = float(size.tokens + size.words + 1)
    slots = LEAST_SLOTS + size.words // SLOT_WORDS
    is_frequent = F.col("n") >= max(1.0, frequent_share * size.tokens)
    frequent = counts.where(is_frequent).toPandas()
    marks = contexts.marks if contexts else None
    known, number = frequent["word"].tolist(), np.append(frequent["n"].to_numpy(np.int64), 0)
    kind = docs.schema[key].dataType.simpleString()

    def score_texts(texts: list[str], names: pa.Array) -> tuple[list[np.ndarray], tuple, tuple]:
        """Totals of texts over their frequent words, then all rare words and known contexts to look up."""
        words = split_words(texts)
        flat = words.flatten()
        spelled = tree.spell(words).astype(np.float32).astype(float)  # as it is sent, so that all parts of a score agree
        place = pc.fill_null(pc.index_in(flat, names), len(names)).to_numpy()
        rare = np.flatnonzero(place == len(names))
        row = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
        tokens, lost = np.bincount(row, minlength=len(texts)), np.bincount(row[rare], minlength=len(texts))
        share = (number[place] + 1.0) / everything
        logs = np.log10(share), np.log10((1 - tree_share) * share + tree_share * 10 ** spelled)
        for values in logs:
            values[rare] = 0
        after, *hashes = marks.lookups(words) if marks else (rare[:0],) * 4
        return ([tokens, tokens - lost, *(np.bincount(row, values, len(texts)) for values in logs)],
                (row[rare], spelled[rare], flat.take(pa.array(rare))), (row[after], spelled[after], *hashes))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, homes = pa.array(known, pa.string()), count(TaskContext.get().partitionId() << 32)
        for part in (part for batch in batches if batch.num_rows for part, _ in text_slices(batch, text, HOME_CHARS)):
            home, start, totals, rare, after = next(homes), 0, [], [], []
            for _, texts in text_slices(part, text):
                own, (row, *words), (row_after, *found) = score_texts(texts, names)
                totals.append(own)
                rare.append((row + start, *words))
                after.append((row_after + start, *found))
                start += len(texts)
            rows = [texts_row(home, home % slots, part.column(key), [np.concatenate(v) for v in zip(*totals)])]
            docs, spelled = (np.concatenate(v) for v in list(zip(*rare))[:2])
            words = pa.concat_arrays([v[2] for v in rare])
            rows.append(asked_rows(home, word_slots(word_hashes(words), slots), docs, spelled, words))
            docs, spelled, slot, before, words = (np.concatenate(v) for v in zip(*after))
            rows.append(asked_rows(home, slot, docs, spelled, words, before))
            yield from pa.concat_tables(rows, promote_options="default").to_batches()

    found = docs.select(key, text).mapInArrow(look_up, FOUND_SCHEMA)
    learnt = counts.where(~is_frequent).select(word_slot("word", slots).alias("slot"), F.col("word").cast("binary").alias("words"), F.lit(None).cast("bigint").alias("key"),
                                               F.col("n").alias("c"), F.lit(None).cast("double").alias("factor"))
    if contexts:
        learnt = learnt.unionByName(contexts.table, allowMissingColumns=True)
    sums = text_totals(found, learnt, everything, tree_share, kind).groupBy("id").agg(*(F.sum(name).alias(name) for name in TOTALS))
    return sums.select(F.col("id").alias(key), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                       F.lit(size.tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base-line score of every document, learnt from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 7) == 2
    train = docs.where(~held_out)
    with brief_shuffles(spark):
        counts = materialize(word_counts(train))
        tree, contexts = fit_suffix_tree(train), fit_word_contexts(train, counts, split_words)
    scores = word_scores(docs, counts, tree, contexts=contexts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

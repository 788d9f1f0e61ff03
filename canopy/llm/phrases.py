"""Find phrases of two and three words that occur together more often than their parts suggest.

Each task counts phrases in a trie of word ids whose leaves are hash tables.  The trie stays
shallow: a table that outgrows its limit bursts into a node with a table
for each range of the next word's ids.  When the trie holds too many phrases, its largest subtrees leave it
as sorted runs, cut into prefix partitions; Spark brings the runs of a partition
together, where they are merged and rare phrases end.

A word's id is a 64-bit hash of the word and its language, so languages share
one trie but no entry.  A prefix partition is chosen by a phrase's first word; for
words with more than a partition's share of the text, also by the second, and if
that is as frequent, by the third.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import map_arrow, read_table, text_slices
from canopy.llm.pairing import whole_groups
from canopy.llm.words import hashed, word_codes
from canopy.session import materialize

ship_by_value(__name__)

MIN_COUNT = 10
TOP = 2000
PART_BYTES = 8 << 20
LEAST_PARTS = 64
TRIE_PHRASES = 500_000
BURST = 16_384
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BREAKS = b".,;:!?\n\v\f\r"
_RUN = ["part", "firsts", "first_sizes", "seconds", "second_sizes", "thirds", "counts"]


def _mixed(*parts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


class PhraseTrie:
    """Counts of word-id triples: hash tables below a shallow trie over ranges of word ids."""

    def __init__(self, depth: int = 0):
        self.depth, self.tables = depth, {}

    def __len__(self) -> int:
        return sum(map(len, self.tables.values()))

    def add(self, triples: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Count the rows of a table of three word ids, each once or as often as told."""
        slot = triples[:, self.depth].astype(np.uint8)
        order = np.argsort(slot, kind="stable")
        slot, triples = slot[order], triples[order]
        cuts = np.append(np.flatnonzero(np.append(True, slot[1:] != slot[:-1])), len(slot)).tolist()
        for a, b in zip(cuts, cuts[1:]):
            table = self.tables.setdefault(int(slot[a]), Counter())
            if isinstance(table, PhraseTrie):
                table.add(triples[a:b], None if counts is None else counts[order[a:b]])
                continue
            keys = triples[a:b].view("V24").ravel().tolist()
            if counts is None:
                table.update(keys)
            else:
                for key, count in zip(keys, counts[order[a:b]].tolist()):
                    table[key] += count
            if len(table) > BURST and self.depth < 2:
                node = self.tables[int(slot[a])] = PhraseTrie(self.depth + 1)
                node.add(*_entries(table))

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for table in self.tables.values():
            yield from table.entries() if isinstance(table, PhraseTrie) else [_entries(table)]

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until at most ``keep`` phrases are left."""
        gone, left = PhraseTrie(self.depth), len(self)
        for slot in sorted(self.tables, key=lambda s: -len(self.tables[s])):
            if left <= keep:
                break
            gone.tables[slot] = self.tables.pop(slot)
            left -= len(gone.tables[slot])
        triples, counts = zip(*gone.entries())
        return np.concatenate(triples), np.concatenate(counts)


def _entries(table: Counter) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(table), np.uint64).reshape(-1, 3), np.fromiter(table.values(), np.int64, len(table)))


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _bytes_of(sizes: np.ndarray) -> bytes:
    """Small numbers with their lowest bytes first; the others are mostly zero and compress well."""
    return sizes.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def sorted_runs(triples: np.ndarray, counts: np.ndarray, parts: int, frequent: np.ndarray) -> pa.RecordBatch:
    """One sorted run per prefix partition; a word that starts several phrases is written once."""
    a, b, c = triples.T
    wide = np.isin(a, frequent)
    second = np.where(wide, b, np.uint64(0))
    third = np.where(wide & np.isin(b, frequent), c, np.uint64(0))
    part = ((_mixed(a, second, third) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((c, b, a, part))
    a, b, c, part, counts = a[order], b[order], c[order], part[order], counts[order]
    rows = []
    cuts = np.append(_heads(part), len(part)).tolist()
    for i, j in zip(cuts, cuts[1:]):
        pairs = _heads(a[i:j], b[i:j])
        firsts = _heads(a[i:j][pairs])
        rows.append((int(part[i]), a[i:j][pairs][firsts].tobytes(), _bytes_of(np.diff(np.append(firsts, len(pairs)))),
                     b[i:j][pairs].tobytes(), _bytes_of(np.diff(np.append(pairs, j - i))), c[i:j].tobytes(), _bytes_of(counts[i:j])))
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(zip(*rows))], _RUN)


def merged_runs(runs: pa.Table, min_count: int, frequent: np.ndarray) -> pa.RecordBatch:
    """Phrases of a prefix partition with their counts; ``third`` is null for pairs.

    Rare phrases are left out, except pairs of two frequent words: other
    partitions may hold the rest of their count.
    """
    read = lambda name: runs.column(name).to_pylist()
    ids = lambda name: np.concatenate([np.frombuffer(x, np.uint64) for x in read(name)])
    sizes = lambda name: np.concatenate([_numbers(x) for x in read(name)])
    a = np.repeat(np.repeat(ids("firsts"), sizes("first_sizes")), sizes("second_sizes"))
    b, c, counts = np.repeat(ids("seconds"), sizes("second_sizes")), ids("thirds"), sizes("counts")
    order = np.lexsort((c, b, a))
    a, b, c, counts = a[order], b[order], c[order], counts[order]
    triple, pair = _heads(a, b, c), _heads(a, b)
    of_triple, of_pair = np.add.reduceat(counts, triple), np.add.reduceat(counts, pair)
    triple, of_triple = (x[(of_triple >= min_count) & (c[triple] != 0)] for x in (triple, of_triple))
    pair, of_pair = (x[(b[pair] != 0) & ((of_pair >= min_count) | np.isin(a[pair], frequent) & np.isin(b[pair], frequent))] for x in (pair, of_pair))
    both = np.concatenate([triple, pair])
    signed = lambda x: pa.array(x.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [signed(a[both]), signed(b[both]), pa.array(c[both].view(np.int64), mask=np.arange(len(both)) >= len(triple)),
         pa.array(np.concatenate([of_triple, of_pair]))], ["first", "second", "third", "a"])


def _tokens(batch: pa.RecordBatch, texts: list[str]):
    """Word codes, the id of every word, and whether a piece ends after it."""
    content = [t.encode().translate(_LOWER) for t in texts]
    blank = bytes.maketrans(_BREAKS, b" " * len(_BREAKS))
    words = word_codes([t.translate(blank) for t in content])
    langs = batch.column("lang").dictionary_encode()
    lang = np.array([xxhash.xxh64_intdigest(x.encode(), 1) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    ids = _mixed(hashed(words.distinct)[words.codes], lang[words.text])
    ids[ids == 0] = 1
    # Texts in a row, each ended by a break: a word ends a piece if the breaks before the next word are more.
    row = np.frombuffer(b"\n".join(content) + b"\n", np.uint8)
    is_break = np.isin(row, np.frombuffer(_BREAKS, np.uint8))
    inside = ~(is_break | (row == 32) | (row == 9))
    breaks = np.cumsum(is_break)[np.flatnonzero(inside & ~np.append(False, inside[:-1]))]
    return words, ids, np.append(breaks[1:] != breaks[:-1], True)[:len(ids)]


def word_counts(docs: DataFrame) -> DataFrame:
    """``id, lang, word, n`` of every word; the row without a word has all words of the language."""
    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, "text", 2_000_000):
            words, ids, _ = _tokens(part, texts)
            _, at, n = np.unique(ids, return_index=True, return_counts=True)
            lang = part.column("lang").take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[at].view(np.int64)), lang, words.distinct.take(pa.array(words.codes[at])).cast(pa.string()),
                                              pa.array(n)], ["id", "lang", "word", "n"])
            yield pa.RecordBatch.from_arrays([pa.nulls(part.num_rows, pa.int64()), part.column("lang"), pa.nulls(part.num_rows, pa.string()),
                                              pa.array(words.sizes)], ["id", "lang", "word", "n"])
    return (map_arrow(docs, work, "id bigint, lang string, word string, n bigint")
            .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))


def phrase_counts(docs: DataFrame, parts: int, frequent: np.ndarray, min_count: int = MIN_COUNT) -> DataFrame:
    """``first, second, third, a`` of every phrase with at least ``min_count`` occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                _, ids, ends = _tokens(part, texts)
                second = np.where(ends, np.uint64(0), np.append(ids[1:], np.uint64(0))[:len(ids)])
                third = np.where(second == 0, np.uint64(0), np.append(second[1:], np.uint64(0))[:len(ids)])
                if (inside := second != 0).any():
                    trie.add(np.stack([ids, second, third], axis=1)[inside])
                if len(trie) > TRIE_PHRASES:
                    yield sorted_runs(*trie.spill(TRIE_PHRASES // 4), parts, frequent)
        if len(trie):
            yield sorted_runs(*trie.spill(0), parts, frequent)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["part"]):
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                yield merged_runs(table.slice(a, b - a), min_count, frequent)
    runs = docs.mapInArrow(count, "part int, " + ", ".join(f"{name} binary" for name in _RUN[1:]))
    # Runs are long rows, of which a task gets all at once; as many tasks as parts keep that little.
    merged = runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, "first bigint, second bigint, third bigint, a bigint")
    return merged.groupBy("first", "second", "third").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _score(a: str, left: str, right: str) -> Column:
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    numbers = {"top": F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a)), "below": wide(left) * wide(right)}
    return F.call_function("div", numbers["top"], numbers["below"])


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z only) and cut into pieces at ``.,;:!?`` and line ends; phrases lie
    within a piece.  A phrase with ``a`` occurrences, at least ``min_count``, is cut into two parts that occur
    ``l`` and ``r`` times; its score is ``a * a / (l * r)`` in millionths, for the cut
    where that is lowest, the earlier one of equals.  A pair that makes up at most twice the
    occurrences of a longer phrase around it is left out.  Equal scores are ranked by ``a``, then by phrase.
    ``n`` counts all words of the language.

    Rows without a language count as ``und``; null and blank texts have no words.
    Repeated rows count each time.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    parts = LEAST_PARTS + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    words = materialize(word_counts(docs).where((F.col("n") >= min_count) | F.col("word").isNull()))
    totals = words.where("word IS NULL").select("lang", F.col("n").alias("total"))
    words = words.where("word IS NOT NULL")
    # At most ``parts`` words can each have more than this share.
    share = (totals.agg(F.sum("total")).first()[0] or 0) // parts
    frequent = np.array([r.id for r in words.where(F.col("n") > share).select("id").collect()], np.int64).view(np.uint64)
    found = materialize(phrase_counts(docs, parts, frequent, min_count))
    pairs, triples = found.where("third IS NULL").drop("third"), found.where("third IS NOT NULL")

    def word(place: str, lang_column: bool = False) -> DataFrame:
        return words.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"), *(["lang"] if lang_column else []))
    around = (triples.select("first", "second", "a").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("first", "second").agg(F.max("a").alias("longer")))
    short = (pairs.join(around, ["first", "second"], "left").where("longer IS NULL OR 2 * longer < a")
             .join(word("first", True), "first").join(word("second"), "second")
             .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"))
             .withColumn("score", _score("a", "l", "r")))
    long = (triples.join(pairs.withColumnRenamed("a", "head"), ["first", "second"])
            .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail")), ["second", "third"])
            .join(word("first", True), "first").join(word("second"), "second").join(word("third"), "third")
            .withColumns({"early": _score("a", "first_n", "tail"), "late": _score("a", "head", "third_n")}))
    early = F.col("early") <= F.col("late")
    long = long.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                       F.when(early, F.col("first_n")).otherwise(F.col("head")).alias("l"), F.when(early, F.col("tail")).otherwise(F.col("third_n")).alias("r"),
                       F.least("early", "late").alias("score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each bucket, so that no task ranks all phrases of a language.
    ranked = (short.unionByName(long).withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*best))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in a folder's ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))

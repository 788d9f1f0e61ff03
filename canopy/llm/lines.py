"""Remove lines that repeat an earlier line, exactly or but for one word.

Distance counts inserted, deleted and replaced words.  Two lines are within one
edit exactly if they are equal after deleting at most one word from each, at the
same place if both lose one.  Every candidate line therefore emits a hashed key for each
of its deletion variants; lines that share a key are near copies, and the
earliest of a key is known from a plain minimum.

Most lines resemble no other.  An edit leaves either the first or the second
half of a line as it was, so only lines that share a half with another line
emit variants.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import free_name, map_arrow, read_table, text_slices
from canopy.session import materialize

ship_by_value(__name__)

NEAR_WORDS = 8
MARK_BITS = 24
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(values: np.ndarray, *salts: np.ndarray | int) -> np.ndarray:
    for salt in salts:
        values = values ^ (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


class LineHashes:
    """Hashes of any run of words in the lines of a text.

    Words end at ASCII white space.  A run's hash is a polynomial of its words'
    hashes, and a word's of its bytes, both taken from running sums, so that
    leaving out a word costs a few operations whatever the line's length.
    """

    def __init__(self, content: bytes):
        line = np.frombuffer(content, np.uint8)
        blank = np.concatenate([[True], (line == 32) | ((line >= 9) & (line <= 13)), [True]])
        start, stop = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
        self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(line) + 1, _BASE)]))
        self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(line) + 1, _INVERSE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((line + np.uint64(1)) * self.up[:len(line)])])
        words = _mixed(self.run(start, stop), stop - start)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.up[:len(words)])])
        breaks = np.flatnonzero(line == 10)
        self.begin, self.end = np.searchsorted(start, np.concatenate([[0], breaks])), np.searchsorted(start, np.append(breaks, len(line)))
        self.words = self.end - self.begin

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``begin`` to before ``end``."""
        return (self.sums[end] - self.sums[begin]) * self.down[begin]

    def whole(self) -> np.ndarray:
        return _mixed(self.run(self.begin, self.end), self.words)

    def halves(self) -> np.ndarray:
        """Four keys per line; lines within one edit of each other share one.

        Of two lines, the halves are those of the shorter one, so each line
        has keys for its own length and for one word less.
        """
        keys = []
        for short in (self.words, self.words - 1):
            half = np.maximum(short, 0) // 2
            keys += [_mixed(self.run(self.begin, self.begin + half), short, 0),
                     _mixed(self.run(self.end - np.maximum(short, 0) + half, self.end), short, 1)]
        return np.stack(keys, axis=1)

    def variants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of each line: the line, the word's place, and the hash
        of the line without it, equal to ``whole`` of such a line."""
        line = np.repeat(np.arange(len(self.words)), self.words)
        at = np.arange(len(line)) + np.repeat(self.begin - np.cumsum(self.words) + self.words, self.words)
        place = at - self.begin[line]
        rest = self.run(self.begin[line], at) + self.run(at + 1, self.end[line]) * self.up[place]
        return line, place, _mixed(rest, self.words[line] - 1)


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether two lists of words differ by at most one inserted, deleted or replaced word."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:]


def _line_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every line of the texts in a row: its text's number and its own within that."""
    count = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def line_hashes(docs: DataFrame, key: str, text: str, near_words: int) -> DataFrame:
    """``doc, line, hash, digest, halves`` of every line with a word; ``halves`` is empty for short lines.

    Hashes of words left out can be worked out from others, which also makes
    it possible to construct different lines with one hash; the digest tells these apart.
    """
    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text):
            row, line = _line_numbers(texts)
            content = "\n".join(texts).encode()
            hashes, lines = LineHashes(content), content.split(b"\n")
            some = np.flatnonzero(hashes.words)
            near = hashes.words[some] >= near_words
            digests = np.fromiter((xxhash.xxh64_intdigest(b" ".join(lines[i].split())) for i in some.tolist()), np.uint64, len(some))
            halves = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(near * 4)]), pa.int32()),
                                              pa.array(hashes.halves()[some[near]].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row[some])), pa.array(line[some], pa.int32()),
                                              pa.array(hashes.whole()[some].view(np.int64)), pa.array(digests.view(np.int64)), halves],
                                             ["doc", "line", "hash", "digest", "halves"])
    kind = docs.schema[key].dataType.simpleString()
    return map_arrow(docs.select(key, text), work, f"doc {kind}, line int, hash bigint, digest bigint, halves array<bigint>")


def _bitmap(values: DataFrame) -> np.ndarray:
    """Marks of fixed size for a column of hashes, to be sent to tasks.

    Tasks can so leave out most rows that a join would drop after shuffling
    them; what a bitmap lets through by chance is left to the join.
    """
    value = values.columns[0]
    marks = (values.groupBy(F.expr(f"shiftrightunsigned({value}, {64 - MARK_BITS + 6})").alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({value}, {64 - MARK_BITS}) & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (MARK_BITS - 6), np.int64)
    bitmap[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the bitmap has, or may have."""
    mark = hashes >> np.uint64(64 - MARK_BITS)
    return np.flatnonzero((bitmap[mark >> np.uint64(6)] >> (mark & np.uint64(63))) & np.uint64(1))


def _with_marks(rows: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Rows whose ``hash`` the bitmap has, or may have."""
    def work(batch: pa.RecordBatch):
        yield batch.take(pa.array(_marked(bitmap, batch.column("hash").to_numpy().view(np.uint64))))
    return map_arrow(rows, work, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))


def _similar(lines: DataFrame) -> DataFrame:
    """``hash`` of the lines that share a half with another line."""
    shared = materialize(lines.select("hash", F.explode("halves").alias("half")).groupBy("half")
                         .agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("half"))
    bitmap = _bitmap(shared)

    def work(batch: pa.RecordBatch):
        halves = batch.column("halves")
        at = _marked(bitmap, halves.flatten().to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([batch.column("hash").take(pc.list_parent_indices(halves).take(pa.array(at))), halves.flatten().take(pa.array(at))],
                                         ["hash", "half"])
    return map_arrow(lines.select("hash", "halves"), work, "hash bigint, half bigint").join(shared, "half", "left_semi").select("hash").distinct()


def _lines_of(docs: DataFrame, key: str, text: str, wanted: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``doc, line, text`` of the lines at the wanted places (``hash, first``), without shuffling whole texts."""

    def work(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, text):
            row, line = _line_numbers(texts)
            hashes = LineHashes("\n".join(texts).encode()).whole()
            at = _marked(bitmap, hashes)
            split = {r: texts[r].split("\n") for r in np.unique(row[at]).tolist()}
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row[at])), pa.array(line[at], pa.int32()),
                                              pa.array([split[r][i] for r, i in zip(row[at].tolist(), line[at].tolist())], pa.string())],
                                             ["doc", "line", "text"])
    found = map_arrow(docs.select(key, text), work, f"doc {docs.schema[key].dataType.simpleString()}, line int, text string")
    return found.join(wanted.select("first.doc", "first.line"), ["doc", "line"], "left_semi")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", near_words: int = NEAR_WORDS) -> DataFrame:
    """``doc, line`` of every line that repeats an earlier one.

    Lines count from 0 and are ordered by key, then place.  Lines are equal if
    they have the same words; lines of at least ``near_words`` words also repeat an
    earlier line of that length when one edit apart.  Lines without a word
    never repeat, nor do those of rows without a key.  Rows that repeat a key
    count as one document: a line at the same place of each is one line.
    """
    docs = docs.where(F.col(key).isNotNull())
    lines = materialize(line_hashes(docs, key, text, near_words))
    place = F.struct("doc", "line")
    similar = materialize(_similar(lines))
    bitmap = _bitmap(similar)
    same = ["hash", "digest"]
    wanted = materialize(_with_marks(lines.select("doc", "line", *same), bitmap).groupBy(same).agg(F.min(place).alias("first"))
                         .join(similar, "hash", "left_semi"))
    # Numbers that follow the order of places take less room than the places.
    candidates = materialize(_lines_of(docs, key, text, wanted, bitmap).orderBy("doc", "line").withColumn("place", F.monotonically_increasing_id()))
    near = (candidates.join(_near_copies(candidates), "place", "left_semi").select(place.alias("first"))
            .join(wanted, "first").select(*same, F.lit(None).alias("first"), F.lit(True).alias("near")))
    exact = lines.groupBy(same).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Written out, so that the join below may split a line that a large share of all texts repeat.
    marked = materialize(exact.select(*same, "first", F.lit(False).alias("near")).unionByName(near)
                         .groupBy(same).agg(F.min("first").alias("first"), F.max("near").alias("near")))
    return lines.select("doc", "line", *same).join(marked, same).where(F.col("near") | (place != F.col("first"))).select("doc", "line")


def _near_copies(candidates: DataFrame) -> DataFrame:
    """``place`` of the candidate lines that are one edit from an earlier one."""
    def variants(bitmap: np.ndarray | None = None) -> DataFrame:
        """Hashed deletion variants of every candidate, or those that a bitmap may have."""
        def work(batch: pa.RecordBatch):
            for part, texts in text_slices(batch, "text"):
                hashes = LineHashes("\n".join(texts).encode())
                line, place, without = hashes.variants()
                # Replaced words leave equal variants at one place; an inserted word, a variant that equals a whole line.
                keys = np.concatenate([hashes.whole(), without, _mixed(without, place)])
                kind = np.repeat(np.array([0, 1, 2], np.int8), [len(texts), len(line), len(line)])
                source = np.concatenate([np.arange(len(texts)), line, line])
                at = np.arange(len(keys)) if bitmap is None else _marked(bitmap, keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(kind[at]),
                                                  part.column("place").take(pa.array(source[at]))], ["variant", "kind", "place"])
        return map_arrow(candidates.select("place", "text"), work, "variant bigint, kind tinyint, place bigint")
    earliest = [F.min(F.when(F.col("kind") == k, F.col("place"))).alias(f"first{k}") for k in range(3)]
    groups = materialize(variants().groupBy("variant").agg(F.count(F.lit(1)).alias("n"), *earliest).where("n > 1").drop("n"))
    other = F.when(F.col("kind") == 0, F.col("first1")).when(F.col("kind") == 1, F.col("first0")).otherwise(F.col("first2"))
    pairs = variants(_bitmap(groups.select("variant"))).join(groups, "variant").select("place", other.alias("other")).where("other < place").groupBy("place").agg(F.min("other").alias("other"))
    texts = candidates.select("place", "text")
    checked = pairs.join(texts, "place").join(texts.toDF("other", "earlier"), "other")

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(x.encode().split(), y.encode().split()) for x, y in zip(a, b)], dtype=bool)
    return checked.where(close("text", "earlier")).select("place")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", near_words: int = NEAR_WORDS,
                          removed: str | None = None) -> DataFrame:
    """``docs`` with texts that lack the lines ``repeated_lines`` finds.

    Every row and column stays; a text may end up empty, a null text stays
    null.  With ``removed``, a column of that name counts the lines taken out.
    """
    doc, lines = free_name(docs, "repeat_doc"), free_name(docs, "repeat_lines")
    found = repeated_lines(docs, key, text, near_words).groupBy(F.col("doc").alias(doc)).agg(F.collect_list("line").alias(lines))

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or g is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in g)
                          for t, g in zip(texts, (None if g is None else set(g) for g in gone))], dtype=object)
    joined = docs.join(found, docs[key] == found[doc], "left")
    count = {removed: F.coalesce(F.size(lines), F.lit(0))} if removed else {}
    return joined.withColumns({text: without(F.col(text), F.col(lines)), **count}).drop(doc, lines)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"), removed="lines_removed")

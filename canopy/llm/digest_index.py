"""Exact duplicates through an index of text digests that can grow and shrink.

The index is a table of buckets.  Each bucket keeps its live digests, with the
smallest document id and the number of copies, and a cuckoo filter over them.
An arriving digest is first looked up in the filter: a miss is new for certain,
a hit is checked against the bucket's stored digests.  A filter that overflows
is built anew, twice as large, from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value
from canopy.llm.common import read_table
from canopy.session import materialize

ship_by_value(__name__)

INDEX_SCHEMA = "bucket bigint, digest string, keep_id bigint, copies bigint, filter binary"
DIGESTS_PER_BUCKET = 200_000
LEAST_BUCKETS = 1024
ROWS_AT_ONCE = 10_000


class CuckooFilter:
    """Set of 64-bit hashes that answers "perhaps" or "no" and allows removal.

    Each hash leaves a 16-bit tag in one of two places of four slots.
    """

    SLOTS, MOVES = 4, 200

    def __init__(self, capacity: int = 0, content: bytes | None = None):
        places = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / (0.85 * self.SLOTS)))))
        self.table = (np.frombuffer(content, np.uint16).reshape(-1, self.SLOTS).copy() if content
                      else np.zeros((places, self.SLOTS), np.uint16))

    def _tags(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return tags, (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, tags: np.ndarray, place: np.ndarray) -> np.ndarray:
        return place ^ (tags.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, place = self._tags(hashes)
        near = self.table[place] == tags[:, None]
        return (near | (self.table[self._other(tags, place)] == tags[:, None])).any(axis=1)

    def _fill(self, tags: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Put tags into free slots of their places; returns which did not fit."""
        order = np.argsort(place, kind="stable")
        at = place[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        free = self.table[at] == 0
        slot = free & (free.cumsum(axis=1) == rank[:, None] + 1)
        fits = slot.any(axis=1)
        self.table[at[fits], slot[fits].argmax(axis=1)] = tags[order[fits]]
        left = np.ones(len(tags), bool)
        left[order[fits]] = False
        return left

    def insert(self, hashes: np.ndarray) -> bool:
        """Add distinct hashes; False if there was no room for all of them."""
        tags, place = self._tags(hashes)
        for move in range(self.MOVES):
            for _ in range(2):
                left = self._fill(tags, place)
                tags, place = tags[left], place[left]
                if not len(tags):
                    return True
                place = self._other(tags, place)
            # Both places are full: one tag per place pushes out another, which moves on.
            _, first = np.unique(place, return_index=True)
            slot = (first + move) % self.SLOTS
            pushed = self.table[place[first], slot]
            self.table[place[first], slot] = tags[first]
            tags[first] = pushed
            place[first] = self._other(pushed, place[first])
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        for tag, place in zip(*self._tags(hashes)):
            for at in (place, int(self._other(np.array([tag]), np.array([place]))[0])):
                slots = np.flatnonzero(self.table[at] == tag)
                if len(slots):
                    self.table[at, slots[0]] = 0
                    break


def _hashes(digests: list[str]) -> np.ndarray:
    return np.array([int(d[:16], 16) for d in digests], np.uint64)


class Bucket:
    """Live digests of one bucket and their filter."""

    def __init__(self, stored: pd.DataFrame):
        kept = stored[stored["digest"].notna()]
        self.row = dict(zip(kept["digest"], range(len(kept))))
        self.keep, self.copies = kept["keep_id"].tolist(), kept["copies"].tolist()
        content = stored.loc[stored["digest"].isna(), "filter"]
        self.filter = CuckooFilter(content=content.iloc[0]) if len(content) else CuckooFilter(1024)

    def change(self, digests: list[str], keep: list[int], copies: list[int], replace: bool) -> None:
        """Count copies of distinct digests up or down; ``replace`` sets the kept ids instead of lowering them."""
        perhaps = self.filter.contains(_hashes(digests)).tolist()
        new, gone = [], []
        for digest, keep_id, n, hit in zip(digests, keep, copies, perhaps):
            at = self.row.get(digest) if hit else None
            if at is None:
                if n > 0:
                    self.row[digest] = len(self.keep)
                    self.keep.append(keep_id)
                    self.copies.append(n)
                    new.append(digest)
                continue
            self.copies[at] += n
            self.keep[at] = keep_id if replace else min(self.keep[at], keep_id)
            if self.copies[at] <= 0:
                del self.row[digest]
                gone.append(digest)
        if gone:
            self.filter.remove(_hashes(gone))
        if new and not self.filter.insert(_hashes(new)):
            room = 2 * self.filter.table.size
            self.filter = CuckooFilter(room)
            while not self.filter.insert(_hashes(list(self.row))):
                room *= 2
                self.filter = CuckooFilter(room)

    def rows(self, bucket: int) -> pd.DataFrame:
        at = list(self.row.values())
        return pd.DataFrame({
            "bucket": bucket, "digest": [*self.row, None], "keep_id": pd.array([self.keep[i] for i in at] + [None], "Int64"),
            "copies": pd.array([self.copies[i] for i in at] + [None], "Int64"),
            "filter": [None] * len(at) + [self.filter.table.tobytes()]})


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of ASCII white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def document_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, digest`` of every row."""
    return docs.select(F.col(key).alias("doc_id"), text_digest(F.col(text)).alias("digest"))


def new_index(spark: SparkSession) -> DataFrame:
    """An index without digests."""
    return spark.createDataFrame([], INDEX_SCHEMA)


def bucket_count(rows: int) -> int:
    """Buckets for an index that is to hold up to ``rows`` digests."""
    return max(LEAST_BUCKETS, -(-rows // DIGESTS_PER_BUCKET))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _changed(index: DataFrame, changes: DataFrame, replace: bool) -> DataFrame:
    def work(key: tuple, stored: pd.DataFrame, arriving: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(stored)
        for start in range(0, len(arriving), ROWS_AT_ONCE):
            part = (arriving.iloc[start:start + ROWS_AT_ONCE].groupby("digest", as_index=False, sort=False)
                    .agg({"keep_id": "min", "copies": "sum"}))
            bucket.change(part["digest"].tolist(), part["keep_id"].tolist(), part["copies"].tolist(), replace)
        return bucket.rows(key[0])
    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(work, INDEX_SCHEMA)


def insert_digests(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """The index with more documents (``doc_id, digest``); rows without an id are left out.

    Copies within a task are combined before they are sent to their bucket.
    ``buckets`` stays the same for the life of an index.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("doc_id", "count")])
                        .select(["digest", "doc_id_min", "doc_id_count"]).rename_columns(["digest", "keep_id", "copies"]).to_batches())
    partial = (digests.where("doc_id is not null").select("digest", F.col("doc_id").cast("bigint").alias("doc_id"))
               .mapInArrow(combine, "digest string, keep_id bigint, copies bigint"))
    return _changed(index, partial.withColumn("bucket", _bucket(buckets)), replace=False)


def remove_digests(index: DataFrame, gone: DataFrame, remaining: DataFrame, buckets: int) -> DataFrame:
    """The index without the documents in ``gone``; ``remaining`` are those still live.

    Both have ``doc_id, digest``.  A text whose kept document goes is kept
    under its smallest remaining id; a text without documents leaves the index.
    """
    fewer = gone.where("doc_id is not null").groupBy("digest").agg((-F.count(F.lit(1))).alias("copies"))
    still = (remaining.where("doc_id is not null").join(fewer.select("digest"), "digest", "left_semi")
             .groupBy("digest").agg(F.min("doc_id").cast("bigint").alias("keep_id")))
    changes = fewer.join(still, "digest", "left").select("digest", F.coalesce("keep_id", F.lit(0)).alias("keep_id"), "copies",
                                                         _bucket(buckets).alias("bucket"))
    return _changed(index, changes, replace=True)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which document stays for every document of a table.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are
    equal if they differ only in the kind and length of their white space; null and
    empty texts are equal.  The smallest id of a group stays.  A row without an
    id stands for itself (``keep_id`` null, size 1, kept).  Repeated rows count each.
    """
    digests = materialize(document_digests(docs, key, text))
    index = insert_digests(new_index(docs.sparkSession), digests, bucket_count(digests.count()))
    entries = index.where("digest is not null").select("digest", "keep_id", "copies")
    known = F.col("doc_id").isNotNull()
    return (digests.join(entries, "digest", "left")
            .select("doc_id", F.when(known, F.col("keep_id")).alias("keep_id"),
                    F.when(known, F.col("copies")).otherwise(F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-copy group of every document."""
    return exact_duplicates(read_table(spark, folder, "documents"))

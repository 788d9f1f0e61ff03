"""Compare the rows of a bucket with each other when buckets can be huge.

A bucket of n rows is dealt into chunks of about ``chunk`` rows, and every two
chunks meet in a task group of their own.  No group holds more than about two
chunks, whatever a bucket's size, and no pair of rows is written anywhere: the
comparison returns only links and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.shipping import ship_by_value

ship_by_value(__name__)

CHUNK = 1000


def deal_buckets(rows: DataFrame, bucket: str, member: str, order: list[str], chunk: int = CHUNK) -> DataFrame:
    """Rows that share their bucket with another row, grouped for ``compare``.

    Adds ``first`` and ``second`` (the two chunks that meet) and ``side`` (1
    for rows of the second chunk), and sorts each partition so that the rows
    of a group follow each other, in the given order.
    """
    sizes = (rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(bucket, F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64(F.col(member), F.lit("chunk")), F.col("chunks")).cast("int")
    met = (rows.join(sizes, bucket).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .select(*rows.columns, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                   (F.col("own") > F.col("other")).cast("int").alias("side")))
    return met.repartition(bucket, "first", "second").sortWithinPartitions(bucket, "first", "second", "side", *order)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the row number where each group starts."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        at = starts(table)
        if len(at) > 1:
            yield table.slice(0, at[-1]), at[:-1]
            held = table.slice(at[-1]).combine_chunks().to_batches()
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table, starts(table)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each of ``n`` rows over the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def compare(dealt: DataFrame, bucket: str, links_of: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``links_of(table of whole groups, group starts)`` over dealt buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, [bucket, "first", "second"]):
            yield from links_of(table, starts).to_batches()
    return dealt.mapInArrow(run, schema)

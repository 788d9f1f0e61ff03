"""Running totals and ranks over sorted tables, with no key in one task.

A global sort spreads the rows of a key over as many partitions as they need.
Each partition adds up its own rows; what lies before it is known from one small
row per key and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import materialize


def running_totals(df: DataFrame, keys: list[str], order: list, totals: dict[str, str]) -> DataFrame:
    """Add columns with the sum of a column over the key's rows up to and including each row.

    ``order`` must tell any two rows of a key apart; ``totals`` maps new
    columns to the summed ones.  The result does not depend on how rows are
    partitioned.
    """
    placed = materialize(df.orderBy(*keys, *order).withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_at", 33)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_part").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
    parts = parts.select(*keys, "_part", *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n in totals])
    within = Window.partitionBy(*keys, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(parts, [*keys, "_part"]).select(
        *df.columns, *[(F.col(f"_before_{n}") + F.sum(c).over(within)).alias(n) for n, c in totals.items()])


def mean_ranks(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add each row's rank by ``value`` within its key, from 1; equal values share their mean rank."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_totals(counts, keys, [value], {"_upto": "_n"})
    return df.join(ranks.select(*keys, value, (F.col("_upto") - (F.col("_n") - 1) / 2).alias(name)), [*keys, value])

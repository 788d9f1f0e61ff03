"""Take late catalog rows into a dataset that is already split.

The state has one row per image: its current catalog row, its pool and the label
combination it was split by.  Merging is a minimum per image over versions of
catalog rows, so late rows may come in any order, in any batches and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators.current import catalog_version_order

CATALOG_COLUMNS = ["image", "labels", "captured_at", "ingested_at"]


def initial_state(current: DataFrame, pools: DataFrame) -> DataFrame:
    """State of a dataset after its split: current catalog rows and ``image, pool, label_combo``."""
    return current.select(CATALOG_COLUMNS).join(pools.select("image", "pool", F.col("label_combo").alias("split_combo")), "image")


def merge_rows(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The state with more catalog rows taken in.

    An image of the state keeps its pool; any other joins the unlabeled pool,
    without a ``split_combo``.
    """
    version = F.min(F.struct(*catalog_version_order(), "labels", "captured_at", "ingested_at")).alias("best")
    both = state.unionByName(rows.select(CATALOG_COLUMNS), allowMissingColumns=True)
    merged = both.groupBy("image").agg(version, F.max("pool").alias("pool"), F.max("split_combo").alias("split_combo"))
    return merged.select("image", "best.labels", "best.captured_at", "best.ingested_at",
                         F.coalesce("pool", F.lit("unlabeled")).alias("pool"), "split_combo")


def extension_report(state: DataFrame) -> DataFrame:
    """Per image: labels, pool, whether it came after the split, and whether its classes changed since."""
    combo = L.label_combo(L.tokens(F.col("labels")))
    return state.select("image", "labels", combo.alias("label_combo"), "pool", F.col("split_combo").isNull().alias("is_new"),
                        F.coalesce(combo != F.col("split_combo"), F.lit(False)).alias("relabelled"))

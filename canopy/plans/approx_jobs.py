"""Approximate profiles for very large feeds, each taking (spark, data folder).

Quantiles use ``percentile_approx`` (mergeable quantile summaries, a partial
aggregate per task); distinct counts use ``approx_count_distinct``
(HyperLogLog++).  Both run in one pass with map-side combining, and their
state per group is bounded by the accuracy setting, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators.current import current_catalog, current_scores, valid_score
from canopy.sources import tables

AREA_QUANTILES = [0.5, 0.9, 0.99]
SCORE_QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]
# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.005
FREQUENT_SHARE = 0.01


def _quantile_rows(df: DataFrame, keys: list[str], value: str, qs: list[float], out_name: str,
                   out_type: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_qv"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(*keys, F.posexplode("_qv").alias("_i", "_v"), "n").select(
        *keys, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_v").cast(out_type).alias(out_name), F.col("n").cast("long"))


def component_area_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of component areas per frame size."""
    comps = tables.read_table(spark, root, "leaf_components")
    values = comps.dropDuplicates().filter(F.col("area").isNotNull())
    return _quantile_rows(values, ["frame_w", "frame_h"], "area", AREA_QUANTILES, "area_q", "long")


def score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of each round's current scores (null and NaN excluded)."""
    cur = current_scores(tables.read_table(spark, root, "query_scores")).filter(valid_score())
    return _quantile_rows(cur, ["round_id"], "query_score", SCORE_QUANTILES, "score_q", "double")


def distinct_scored_images(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct images scored per round (unknown images included)."""
    scores = tables.read_table(spark, root, "query_scores")
    return scores.groupBy("round_id").agg(
        F.approx_count_distinct("image", DISTINCT_RSD).cast("long").alias("images_est"))


def frequent_label_combos(spark: SparkSession, root: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Label combinations holding at least ``share`` of the current catalog images.

    The combination count is a partial aggregate whose size is bounded by the
    number of distinct combinations, so it runs in one pass with map-side
    combining and reports exact counts (well inside the allowed error).
    """
    cur = current_catalog(tables.read_catalog(spark, root))
    combos = cur.select(L.label_combo(L.tokens(F.col("labels"))).alias("label_combo"))
    counts = combos.groupBy("label_combo").agg(F.count(F.lit(1)).alias("images_est"))
    total = combos.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("images_est") >= F.lit(share) * F.col("_n"))
            .select("label_combo", F.col("images_est").cast("long")))

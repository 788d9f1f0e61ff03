"""Profiles of region manifests: sizes, annotation status, classes, histograms.

``manifest`` is the long manifest table with a ``split`` column (see
:func:`canopy.operators.regions.manifests`); an absent or empty split reports
zeros, because every profile starts from the fixed list of split names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.profiles import histogram, rank_rows
from canopy.operators.regions import SPLIT_NAMES

ANNOTATION_SPLITS = ["train_seed", "train_unlabeled", "val", "test"]


def _names(spark: SparkSession, names, col="split") -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{col} string, _o int")


def region_summary(manifest: DataFrame, splits=SPLIT_NAMES) -> DataFrame:
    """Regions, distinct images, annotated, unannotated and mean box area per split."""
    annotated = F.coalesce(F.col("is_annotated"), F.lit(0)) == 1
    agg = manifest.groupBy("split").agg(
        F.count(F.lit(1)).alias("num_lesions"),
        F.count_distinct("image").alias("num_images"),
        F.count_if(annotated).alias("annotated"),
        F.count_if(~annotated).alias("unannotated"),
        F.avg(F.col("box_area").cast("double")).alias("avg_box_area"))
    return (_names(manifest.sparkSession, splits).join(agg, "split", "left").orderBy("_o")
            .select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("num_lesions", "num_images", "annotated", "unannotated")],
                    "avg_box_area"))


def region_split_sizes(manifest: DataFrame) -> DataFrame:
    return region_summary(manifest).select("split", F.col("num_lesions").alias("regions"))


def annotation_status(manifest: DataFrame) -> DataFrame:
    s = region_summary(manifest.filter(F.col("split").isin(ANNOTATION_SPLITS)), ANNOTATION_SPLITS)
    return s.select("split", "annotated", "unannotated")


def region_class_distribution(seed_manifest: DataFrame, classes: list[str]) -> DataFrame:
    """Seed regions per class by annotation label (primary label if that column is absent)."""
    label_col = "annotation_label" if "annotation_label" in seed_manifest.columns else "primary_label"
    counts = seed_manifest.groupBy(F.col(label_col).alias("class_name")).agg(F.count(F.lit(1)).alias("regions"))
    vocab = _names(seed_manifest.sparkSession, classes, "class_name")
    return (vocab.join(counts, "class_name", "left").orderBy("_o")
            .select("class_name", F.coalesce("regions", F.lit(0)).cast("long").alias("regions")))


def regions_per_image(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("image").agg(F.count(F.lit(1)).alias("regions"))


def regions_per_image_hist(train_pool: DataFrame) -> DataFrame:
    """Histogram of regions per image; bins = min(20, max(5, distinct counts))."""
    return histogram(regions_per_image(train_pool), "regions", bins=None, count_name="images")


def box_area_hist(train_pool: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(train_pool.select("box_area"), "box_area", bins=bins, count_name="regions")


def top_images_by_regions(train_pool: DataFrame, k: int = 15) -> DataFrame:
    top = regions_per_image(train_pool).orderBy(F.col("regions").desc(), F.col("image").asc()).limit(k)
    return rank_rows(top, ["regions"], ["image"], ["image", F.col("regions").cast("long").alias("regions")])


def region_report(manifest: DataFrame, classes: list[str]) -> DataFrame:
    """All region profile entries as (section, name, value double)."""
    summ = region_summary(manifest)
    parts = [
        summ.select(F.lit("split_size").alias("section"), F.col("split").alias("name"),
                    F.col("num_lesions").cast("double").alias("value")),
        summ.filter(F.col("split").isin(ANNOTATION_SPLITS)).select(
            F.lit("annotated").alias("section"), F.col("split").alias("name"),
            F.col("annotated").cast("double").alias("value")),
        summ.filter(F.col("split").isin(ANNOTATION_SPLITS)).select(
            F.lit("unannotated").alias("section"), F.col("split").alias("name"),
            F.col("unannotated").cast("double").alias("value")),
        region_class_distribution(manifest.filter(F.col("split") == "train_seed"), classes).select(
            F.lit("labeled_class").alias("section"), F.col("class_name").alias("name"),
            F.col("regions").cast("double").alias("value")),
        summ.select(F.lit("summary_images").alias("section"), F.col("split").alias("name"),
                    F.col("num_images").cast("double").alias("value")),
        summ.select(F.lit("mean_box_area").alias("section"), F.col("split").alias("name"),
                    F.col("avg_box_area").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

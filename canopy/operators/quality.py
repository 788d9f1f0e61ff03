"""Input checks: detector output, raw catalog rows, incoming scores, label corrections.

Each check is a couple of grouped aggregates.  Exact repeats are found by
grouping on every column (``groupBy`` treats nulls, and NaNs, as equal keys),
which also yields the number of copies without a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators.current import catalog_version_order

# Issue codes that do not quarantine a row (the others do).
NON_QUARANTINE = ["repeated_row", "superseded"]


def component_quality(components: DataFrame, catalog: DataFrame):
    """One-row quality report over detector output, and the quarantined rows.

    Counts other than ``rows`` are over distinct rows.  Quarantined: null
    area, zero width or height, or an image absent from the catalog.
    """
    cols = components.columns
    distinct = components.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known = catalog.select("image").distinct().withColumn("_known", F.lit(True))
    per_image = (distinct.groupBy("image").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("area").isNull()).alias("null_area"),
        F.count_if((F.col("w") == 0) | (F.col("h") == 0)).alias("zero_size"),
        F.count_if((F.col("x") + F.col("w") > F.col("frame_w"))
                   | (F.col("y") + F.col("h") > F.col("frame_h"))).alias("past_frame"))
        .join(known, "image", "left"))
    report = per_image.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.sum("null_area").cast("long").alias("null_area"),
        F.sum("zero_size").cast("long").alias("zero_size"),
        F.sum("past_frame").cast("long").alias("past_frame"),
        F.count_if(F.col("_known").isNull()).alias("unknown_images"),
        F.count(F.lit(1)).alias("images"),
        F.try_divide(F.max("distinct_rows").cast("double"), F.sum("distinct_rows")).alias("largest_image_share"))
    bad = (distinct.join(known, "image", "left")
           .withColumn("reason", F.concat_ws(",",
                       F.when(F.col("area").isNull(), F.lit("null_area")),
                       F.when((F.col("w") == 0) | (F.col("h") == 0), F.lit("zero_size")),
                       F.when(F.col("_known").isNull(), F.lit("unknown_image"))))
           .filter(F.col("reason") != "").drop("_known"))
    return report, bad


def catalog_validation(catalog: DataFrame, classes: list[str]):
    """Issues of every distinct raw catalog row, and the quarantined rows.

    Returns (report, quarantine); report columns: image, labels, ingested_at,
    copies, issues (sorted distinct codes).
    """
    rows = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("copies"))
    toks = L.tokens(F.col("labels"))
    vocab = F.array(*[F.lit(c) for c in classes])
    latest = F.max("ingested_at").over(Window.partitionBy("image"))
    trimmed = L.trim_space(F.col("labels"))
    codes = F.array(
        F.when(F.size(toks) == 0, F.lit("blank_labels")),
        F.when(trimmed.startswith("[") & trimmed.endswith("]"), F.lit("bracketed")),
        F.when(F.col("labels").isNull(), F.lit("null_labels")),
        F.when(F.col("copies") > 1, F.lit("repeated_row")),
        F.when(F.size(F.array_distinct(toks)) < F.size(toks), F.lit("repeated_token")),
        F.when(F.col("ingested_at") < latest, F.lit("superseded")),
        F.when(F.size(F.array_except(toks, vocab)) > 0, F.lit("unknown_token")))
    report = rows.select("image", "labels", "ingested_at", "copies",
                         F.array_sort(F.array_compact(codes)).alias("issues"))
    quarantine = report.filter(F.size(F.array_except("issues", F.array(*[F.lit(c) for c in NON_QUARANTINE]))) > 0)
    return report, quarantine


def score_coverage(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per round: rows, images, unknown images, NaN and null scores,
    rescored images and the share of catalog images that got a score."""
    distinct = scores.groupBy(*scores.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_image = distinct.groupBy("round_id", "image").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.isnan("query_score"), F.col("_copies")).otherwise(0)).alias("nan_scores"),
        F.sum(F.when(F.col("query_score").isNull(), F.col("_copies")).otherwise(0)).alias("null_scores"))
    cat_images = catalog.select("image").distinct()
    known = cat_images.withColumn("_known", F.lit(True))
    total = cat_images.agg(F.count(F.lit(1)).alias("_catalog_images"))
    per_round = per_image.join(known, "image", "left").groupBy("round_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("images"),
        F.count_if(F.col("_known").isNull()).alias("unknown_images"),
        F.sum("nan_scores").cast("long").alias("nan_scores"),
        F.sum("null_scores").cast("long").alias("null_scores"),
        F.count_if(F.col("distinct_rows") > 1).alias("rescored_images"),
        F.count_if(F.col("_known")).alias("_scored_catalog"))
    return (per_round.crossJoin(F.broadcast(total))
            .select("round_id", "rows", "images", "unknown_images", "nan_scores", "null_scores",
                    "rescored_images",
                    F.coalesce(F.try_divide(F.col("_scored_catalog").cast("double"), F.col("_catalog_images")),
                               F.lit(0.0)).alias("catalog_coverage")))


def label_corrections(catalog: DataFrame, classes: list[str]) -> DataFrame:
    """Images with two or more label versions: first, latest, and whether classes changed.

    A version is a distinct (labels, ingested_at) pair.  Versions are ordered
    by ingested_at; at equal time the smaller labels (null last) is later,
    matching how the current row is chosen.
    """
    versions = catalog.select("image", "labels", "ingested_at").distinct()
    order = catalog_version_order()
    agg = versions.groupBy("image").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(*order, F.col("labels"))).alias("first"),
        F.min(F.struct(*order, F.col("labels"))).alias("latest"))
    first_y = L.target_from_list(L.tokens(F.col("first.labels")), classes)
    latest_y = L.target_from_list(L.tokens(F.col("latest.labels")), classes)
    return (agg.filter(F.col("versions") >= 2)
            .select("image", F.col("versions").cast("long"),
                    F.col("first.labels").alias("first_labels"),
                    F.col("latest.labels").alias("latest_labels"),
                    (first_y != latest_y).alias("classes_changed")))

"""Region manifests from a delivery of camera photographs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import regions as R
from canopy.operators.photos import photo_regions
from canopy.plans.prepare import prepare
from canopy.plans.region_jobs import read_manifests, write_manifests
from canopy.session import fresh_dir, materialize
from canopy.sources import tables


def photo_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered catalog photo with its pool, status, size and number of regions.

    Writes the five region manifests and, with the reason, the photos that have none.
    """
    prep, out = prepare(spark, root), fresh_dir(spark, "photo_manifests")
    photos = tables.read_table(spark, root, "leaf_photos").join(prep.rows.select("image"), "image", "left_semi")
    found = materialize(photo_regions(photos, f"{out}/files")).join(prep.rows.select("image", "pool"), "image")
    boxes = found.select("image", F.explode("boxes").alias("box")).select("image", "box.*")
    write_manifests(R.manifests(boxes, prep.rows, prep.classes), f"{out}/manifests")
    found.where("status <> 'ok'").select("image", "pool", F.col("status").alias("reason")).write.parquet(f"{out}/rejects")
    own = read_manifests(spark, f"{out}/manifests", prep.classes).where("split <> 'train_pool'")
    counts = own.groupBy("image").agg(F.count(F.lit(1)).cast("int").alias("regions"))
    return found.join(counts, "image", "left").select("image", "pool", "status", "height", "width", "regions")

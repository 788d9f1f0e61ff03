"""Streaming jobs, each taking (spark, data folder).

The feeds are read with the file stream source.  A glob that names exactly
the table's file (``<name>[.]parquet``) lets one table file act as a landing
folder; in production the same jobs take a folder that files arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import images as IM
from canopy.plans.dataset_jobs import CLASS_DISTRIBUTION_SQL
from canopy.plans.prepare import tokens_sql
from canopy.session import fresh_dir
from canopy.sources import tables
from canopy.streaming import feeds

BATCH_BYTES = 1 << 30


def feed_path(root: str, name: str) -> str:
    """Path pattern of one table file usable as a file stream source."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def stream(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table file read as a file stream source.

    Batches are cut by size, not by number of files: every batch costs a few
    jobs, so many small files must not become as many batches.
    """
    return (spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
            .parquet(feed_path(root, name)))


def catalog_upsert_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the catalog into a table of each image's current labels."""
    out_dir = out_dir or fresh_dir(spark, "catalog_stream")
    feeds.run_catalog_stream(spark, stream(spark, root, "leaf_catalog"), out_dir, tables.read_vocab(spark, root))
    return feeds.current_catalog_table(spark, out_dir)


def class_counts_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running class counts over the catalog stream, each image once by its current labels."""
    out_dir = out_dir or fresh_dir(spark, "catalog_stream")
    feeds.run_catalog_stream(spark, stream(spark, root, "leaf_catalog"), out_dir, tables.read_vocab(spark, root))
    return feeds.running_class_counts(spark, out_dir)


def score_dedup_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream scores and keep the current score per (image, round)."""
    out_dir = out_dir or fresh_dir(spark, "score_stream")
    feeds.run_score_stream(spark, stream(spark, root, "query_scores"), out_dir)
    return feeds.current_scores_table(spark, out_dir)


def ingest_lag_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per capture day: rows, late rows and the longest ingest delay, from the catalog stream."""
    out_dir = out_dir or fresh_dir(spark, "lag_stream")
    feeds.run_lag_stream(spark, stream(spark, root, "leaf_catalog"), out_dir)
    return feeds.lag_table(spark, out_dir)


def image_regions_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream image files and append each new image's kept regions (boxes and coverage)."""
    out_dir = out_dir or fresh_dir(spark, "image_stream")
    files = IM.with_image_name(stream(spark, root, "leaf_images"))
    regions = IM.extract_patches(files, with_pixels=False).drop("patch")
    feeds.run_image_stream(spark, regions, out_dir)
    return spark.read.parquet(f"{out_dir}/regions")


# ----------------------------------------------------------------- SQL statements
# DuckDB statements of the final tables the streams above converge to.
CATALOG_STREAM_UPSERT_SQL = f"""
SELECT image, labels, ingested_at, len(toks)::INTEGER AS num_labels,
       array_to_string(list_sort(toks), ' | ') AS label_combo
FROM (SELECT *, {tokens_sql('labels')} AS toks FROM (
  SELECT *, row_number() OVER (PARTITION BY image ORDER BY ingested_at DESC, labels ASC NULLS LAST) AS rn
  FROM leaf_catalog) WHERE rn = 1)"""

STREAM_CLASS_COUNTS_SQL = "SELECT class_name, images FROM (" + CLASS_DISTRIBUTION_SQL + ")"

SCORE_STREAM_DEDUP_SQL = """
SELECT image, round_id, query_score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY image, round_id ORDER BY scored_at DESC,
      (query_score IS NOT NULL AND NOT isnan(query_score)) DESC,
      CASE WHEN query_score IS NOT NULL AND NOT isnan(query_score) THEN query_score END DESC NULLS LAST,
      coalesce(isnan(query_score), false) DESC) AS rn
  FROM query_scores) WHERE rn = 1"""

INGEST_LAG_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM leaf_catalog),
l AS (SELECT CAST(date_trunc('day', captured_at AT TIME ZONE 'UTC') AS DATE) AS capture_day,
             (epoch_us(ingested_at) - epoch_us(captured_at)) / 3600000000.0 AS lag FROM d)
SELECT capture_day, count(*)::BIGINT AS rows, count_if(lag > 24)::BIGINT AS late_rows, max(lag) AS max_lag_hours
FROM l GROUP BY capture_day"""

"""Structured Streaming over the catalog, score and image feeds.

Every query keeps a checkpoint, so a stopped run resumes where it left off:
Spark's offsets remember what was read, and every way of writing a batch gives
the same result when the batch is replayed, so nothing is lost or doubled.

- Catalog and scores: each batch is merged into a versioned table of current
  rows, so reading it costs as much as there are keys, however many batches
  came.  Merging a batch again changes nothing.
- Ingest lag: a streaming aggregate in update mode.
- Images: a narrow pixel pass appended to an exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators.current import current_catalog, current_scores
from canopy.sources.versions import VersionedTable


def _upsert(table: VersionedTable, rows: DataFrame, current: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a batch into a table of current rows; ``current`` picks them out of old and new ones.

    A merge that stopped half-way is not visible, and merging a batch again changes nothing.
    """
    if table.latest() is None:
        table.create(current(rows))
    else:
        table.update(current(rows), lambda old, new: current(old.unionByName(new)))


def _run(changes: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str, mode: str = "append") -> None:
    """Hand everything that has arrived to ``write``, batch by batch, and remember it in a checkpoint."""
    (changes.writeStream.outputMode(mode).foreachBatch(write)
     .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Newest change per key (highest batch id)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def run_catalog_stream(spark: SparkSession, source: DataFrame, out_dir: str, classes: list[str]) -> None:
    """Stream catalog rows into a table of current rows and running class counts.

    ``source`` is a streaming DataFrame with the catalog columns.
    """
    table = VersionedTable(spark, f"{out_dir}/catalog", "image")

    def write(batch: DataFrame, batch_id: int) -> None:
        _upsert(table, batch, current_catalog)
        targets = table.load().select(L.target_from_list(L.tokens(F.col("labels")), classes).alias("y"))
        counts = targets.agg(*[F.coalesce(F.sum(F.get("y", F.lit(i))), F.lit(0)).cast("long").alias(f"n{i}")
                               for i in range(len(classes))])
        rows = F.array(*[F.struct(F.lit(c).alias("class_name"), F.col(f"n{i}").alias("images"))
                         for i, c in enumerate(classes)])
        counts.select(F.inline(rows)).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    _run(source, write, out_dir)


def current_catalog_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The catalog table kept by :func:`run_catalog_stream`: one row per image."""
    cur = VersionedTable(spark, f"{out_dir}/catalog", "image").load()
    lst = L.tokens(F.col("labels"))
    return cur.select("image", "labels", "ingested_at", F.size(lst).cast("int").alias("num_labels"),
                      L.label_combo(lst).alias("label_combo"))


def running_class_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/counts")
    last = counts.agg(F.max("batch_id").alias("b"))
    return counts.join(last, counts.batch_id == last.b).select("class_name", "images")


def run_score_stream(spark: SparkSession, source: DataFrame, out_dir: str) -> None:
    """Keep the current score per (image, round) from a streaming score feed."""
    table = VersionedTable(spark, f"{out_dir}/scores", "image")
    _run(source, lambda batch, _: _upsert(table, batch, current_scores), out_dir)


def current_scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The score table kept by :func:`run_score_stream`: one row per image and round."""
    return VersionedTable(spark, f"{out_dir}/scores", "image").load().select("image", "round_id", "query_score", "scored_at")


def capture_day(col: str = "captured_at"):
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def run_lag_stream(spark: SparkSession, source: DataFrame, out_dir: str, late_hours: float = 24.0) -> None:
    """Per capture day: rows, late rows and the longest ingest delay.

    Exact repeats count once; no watermark, so late rows are never dropped.
    """
    lag = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")) / F.lit(3_600_000_000.0)
    agg = (source.dropDuplicates()
           .groupBy(capture_day().alias("capture_day"))
           .agg(F.count(F.lit(1)).alias("rows"), F.count_if(lag > late_hours).alias("late_rows"),
                F.max(lag).alias("max_lag_hours")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    _run(agg, write, out_dir, "update")


def lag_table(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = _latest(spark.read.parquet(f"{out_dir}/changes"), ["capture_day"])
    return cur.select("capture_day", "rows", "late_rows", "max_lag_hours")


def run_image_stream(spark: SparkSession, regions: DataFrame, out_dir: str) -> None:
    """Append region rows of newly arrived images to a Parquet file sink.

    The file sink commits each batch in its own log, so every file is handled
    once across restarts.
    """
    q = (regions.writeStream.format("parquet").option("path", f"{out_dir}/regions")
         .option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()

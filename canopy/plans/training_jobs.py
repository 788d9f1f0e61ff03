"""Training jobs: fit heads on pooled features and evaluate them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import metrics as M
from canopy.operators import scoring as S
from canopy.operators import training as TR
from canopy.plans.prepare import Prepared, prepare
from canopy.session import fresh_dir
from canopy.sources import tables
from canopy.sources.tables import HEAD_PARAMS_SCHEMA


def _targets(prep: Prepared, pool: str) -> DataFrame:
    ys = F.array(*[F.col(f"y_{c}").cast("float") for c in prep.classes])
    return prep.pool(pool).select("image", ys.alias("target"))


def heads_frame(spark: SparkSession, heads: S.Heads) -> DataFrame:
    return spark.createDataFrame(heads.rows(), HEAD_PARAMS_SCHEMA)


def fit_on_pooled(spark: SparkSession, prep: Prepared, pooled: DataFrame, dims: int, out_dir: str,
                  cfg: TR.FitConfig | None = None) -> TR.FitResult:
    """Fit on labeled-pool images with pooled features; validate on the val pool.

    Class weights come from the training rows only.  Parameters of every
    epoch, the best epoch's parameters and the epoch history are written.
    """
    train = pooled.join(_targets(prep, "labeled"), "image").select("image", F.col("pooled").alias("features"), "target")
    val = pooled.join(_targets(prep, "val"), "image").select("image", F.col("pooled").alias("features"), "target")
    cw_frame = S.class_weights(train, prep.classes, target=F.col("target")).cache()
    cw_frame.coalesce(1).write.mode("overwrite").json(f"{out_dir}/class_weights")
    cw = cw_frame.orderBy("class_index").collect()
    weights = np.array([r.used_pos_weight for r in cw])

    def save(epoch, heads, record):
        heads_frame(spark, heads).write.mode("overwrite").parquet(f"{out_dir}/params/epoch={epoch}")

    result = TR.fit_heads(train, val, weights, dims, cfg, on_epoch=save)
    heads_frame(spark, result.heads).write.mode("overwrite").parquet(f"{out_dir}/params/best")
    spark.createDataFrame(result.history).coalesce(1).write.mode("overwrite").json(f"{out_dir}/history")
    return result


def fitted_heads(spark: SparkSession, root: str) -> DataFrame:
    """Fit heads on the stored patch features; return the best epoch's parameters."""
    prep = prepare(spark, root)
    pf = tables.read_table(spark, root, "patch_features")
    dims = int(pf.agg(F.max(F.size("features"))).collect()[0][0] or 0)
    pooled = S.masked_mean_pool(pf, dims).cache()
    out_dir = fresh_dir(spark, "fit_heads")
    result = fit_on_pooled(spark, prep, pooled, dims, out_dir)
    return spark.read.schema(HEAD_PARAMS_SCHEMA).parquet(f"{out_dir}/params/best")


def evaluate_heads(pooled: DataFrame, heads: S.Heads, targets: DataFrame, classes: list[str]) -> DataFrame:
    """Per-class tp, fp, fn, precision, recall, F1 plus a macro row."""
    scored = S.score_classes(pooled, heads)
    rows = scored.join(targets, "image").withColumn("run_id", F.lit(0))
    pc = M.per_class_metrics(rows, classes).drop("run_id")
    macro = pc.agg(F.lit("macro").alias("class_name"), F.lit(None).cast("long").alias("tp"),
                   F.lit(None).cast("long").alias("fp"), F.lit(None).cast("long").alias("fn"),
                   F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                   F.avg("f1").alias("f1"))
    return pc.unionByName(macro)

"""Temperature scaling of logged model outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.vectors import element, sigmoid, softplus

COLDEST, HOTTEST = 0.1, 10.0
CUTS = 8
PASSES = 10


def _cells(n_classes: int) -> list[tuple[Column, Column]]:
    return [(element(F.col("logits"), i), element(F.col("target"), i)) for i in range(n_classes)]


def mean_loss(n_classes: int, scale: Column) -> Column:
    """Mean cross-entropy over rows and classes with logits times ``scale``."""
    total = sum((y * softplus(-z * scale) + (1 - y) * softplus(z * scale) for z, y in _cells(n_classes)), F.lit(0.0))
    return F.avg(total) / n_classes


def fit_temperatures(outputs: DataFrame, n_classes: int) -> DataFrame:
    """``run_id, temperature`` with the lowest loss of each run's outputs, from 0.1 to 10.

    The loss is convex in the inverse temperature, so its slope changes sign
    once.  Each pass takes the slope at a row of points per run and goes on
    between the two where the sign changes; ten passes leave a span of about a hundred-millionth.
    """
    spark = outputs.sparkSession
    rows = outputs.select("run_id", "logits", "target").persist()
    spans = {r.run_id: (1 / HOTTEST, 1 / COLDEST) for r in rows.select("run_id").distinct().collect()}
    flat = {r.run_id for r in rows.groupBy("run_id").agg(F.max(F.array_max(F.transform("logits", F.abs))).alias("m")).where("m = 0").collect()}
    for _ in range(PASSES):
        if not spans:
            break
        near = F.broadcast(spark.createDataFrame([(r, a, b) for r, (a, b) in spans.items()], "run_id int, low double, high double"))
        at = [F.col("low") + (F.col("high") - F.col("low")) * (k / CUTS) for k in range(CUTS + 1)]
        slopes = rows.join(near, "run_id").groupBy("run_id").agg(
            *[F.sum(sum(((sigmoid(z * scale) - y) * z for z, y in _cells(n_classes)), F.lit(0.0))) for scale in at]).collect()
        for run, *slope in slopes:
            low, high = spans[run]
            point = lambda k: low + (high - low) * k / CUTS
            rising = next((k for k, s in enumerate(slope) if s >= 0), CUTS)
            spans[run] = (point(max(rising - 1, 0)), point(rising)) if slope[0] < 0 else (low, low)
    rows.unpersist()
    return spark.createDataFrame([(r, 1.0 if r in flat else 2 / (a + b)) for r, (a, b) in spans.items()], "run_id int, temperature double")


def calibration_report(validation: DataFrame, test: DataFrame, n_classes: int) -> DataFrame:
    """Each run's temperature and the mean loss it gives on validation and test outputs, before and after."""
    fitted = F.broadcast(fit_temperatures(validation, n_classes))

    def losses(outputs: DataFrame, name: str) -> DataFrame:
        return outputs.join(fitted, "run_id").groupBy("run_id").agg(
            mean_loss(n_classes, F.lit(1.0)).alias(f"{name}_loss_before"), mean_loss(n_classes, 1 / F.col("temperature")).alias(f"{name}_loss_after"))
    return fitted.join(losses(validation, "val"), "run_id").join(losses(test, "test"), "run_id", "left")

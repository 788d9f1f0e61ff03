"""Decision thresholds per class, chosen on one set of model outputs and judged on another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.vectors import element, sigmoid
from canopy.operators.running import running_totals

KEYS = ["run_id", "class_name"]


def class_logits(outputs: DataFrame, classes: list[str]) -> DataFrame:
    """``run_id, class_name, logit, y`` of every output row and class."""
    cells = [F.struct(F.lit(c).alias("class_name"), element(F.col("logits"), i).alias("logit"),
                      (element(F.col("target"), i) == 1).cast("long").alias("y")) for i, c in enumerate(classes)]
    return outputs.select("run_id", F.explode(F.array(*cells)).alias("s")).select("run_id", "s.*")


def f1(hits: Column, predicted: Column, positives: Column) -> Column:
    """F1 score from counts; 0 where nothing is predicted or positive."""
    return F.when(predicted + positives > 0, 2 * hits / (predicted + positives)).otherwise(0.0)


def tune_thresholds(validation: DataFrame, test: DataFrame, runs: DataFrame, classes: list[str]) -> DataFrame:
    """The logit threshold with the best validation F1 per run and class, and its effect on both sets.

    Candidates are 0, today's threshold, and every validation logit; equal
    scores go to the candidate nearest 0, then to the larger.  All candidates are judged from running
    totals over the sorted logits, so a class's outputs may lie in any number of tasks.
    """
    zero = runs.select("run_id", F.explode(F.array(*map(F.lit, classes))).alias("class_name"), F.lit(0.0).alias("logit"),
                       F.lit(0).cast("long").alias("y"), F.lit(0).cast("long").alias("n"))
    cuts = (class_logits(validation, classes).withColumn("n", F.lit(1).cast("long")).unionByName(zero)
            .groupBy(*KEYS, "logit").agg(F.sum("y").alias("y"), F.sum("n").alias("n")))
    totals = running_totals(cuts, KEYS, [F.desc("logit")], {"hits": "y", "predicted": "n"})
    judged = (totals.join(totals.groupBy(*KEYS).agg(F.max("hits").alias("positives")), KEYS)
              .withColumn("f1", f1(F.col("hits"), F.col("predicted"), F.col("positives"))))
    chosen = judged.groupBy(*KEYS).agg(
        F.max(F.struct("f1", -F.abs("logit"), "logit")).alias("best"),
        F.max(F.when(F.col("logit") == 0, F.col("f1"))).alias("val_f1_before"))
    chosen = chosen.select(*KEYS, F.col("best.logit").alias("cut"), F.col("best.f1").alias("val_f1_after"), "val_f1_before")

    def counted(name: str, predicted: Column) -> list[Column]:
        return [F.sum(F.when(predicted, F.col("y")).otherwise(0)).alias(f"{name}_hits"), F.count_if(predicted).alias(f"{name}_n")]
    tested = (class_logits(test, classes).join(chosen.select(*KEYS, "cut"), KEYS).groupBy(*KEYS)
              .agg(F.sum("y").alias("positives"), *counted("old", F.col("logit") >= 0), *counted("new", F.col("logit") >= F.col("cut"))))
    score = lambda name: F.coalesce(f1(F.col(f"{name}_hits"), F.col(f"{name}_n"), F.col("positives")), F.lit(0.0))
    return chosen.join(tested, KEYS, "left").select(
        *KEYS, sigmoid(F.col("cut")).alias("threshold"), "val_f1_before", "val_f1_after",
        score("old").alias("test_f1_before"), score("new").alias("test_f1_after"))

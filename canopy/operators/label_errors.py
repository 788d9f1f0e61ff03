"""Find images whose recorded labels their features contradict.

Every image is judged by linear models that never saw its labels.  Images fall into
folds by a hash of their name; one aggregate gives each fold's normal equations,
and a fold's models come from the sums of all other folds.  The sums are exact
decimals, so they do not depend on the order of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.vectors import dot_literal, element

FOLDS = 5
RIDGE = 1.0


def fold_models(rows: DataFrame, dims: int, n_classes: int, folds: int = FOLDS, ridge: float = RIDGE) -> np.ndarray:
    """Weights per fold and class, the intercept last, of ridge regressions on all other folds.

    ``rows`` has ``fold``, ``features`` and ``target``.
    """
    x = [element(F.col("features"), i) for i in range(dims)] + [F.lit(1.0)]
    y = [element(F.col("target"), i) for i in range(n_classes)]
    pairs = [(i, j) for i in range(dims + 1) for j in range(i, dims + 1)]
    exact = lambda c: F.sum(c.cast("decimal(24,9)"))
    sums = rows.groupBy("fold").agg(*[exact(x[i] * x[j]) for i, j in pairs], *[exact(a * b) for a in x for b in y]).collect()
    left, right = np.zeros((folds, dims + 1, dims + 1)), np.zeros((folds, dims + 1, n_classes))
    for fold, *values in sums:
        for (i, j), v in zip(pairs, values):
            left[fold, i, j] = left[fold, j, i] = float(v)
        right[fold] = np.array(values[len(pairs):], float).reshape(dims + 1, n_classes)
    penalty = ridge * np.eye(dims + 1)
    others = lambda sums, fold: np.delete(sums, fold, axis=0).sum(axis=0)
    return np.stack([np.linalg.solve(others(left, f) + penalty, others(right, f)).T for f in range(folds)])


def label_suspicions(rows: DataFrame, classes: list[str], dims: int, folds: int = FOLDS) -> DataFrame:
    """Add ``probabilities``, ``suspicion`` and ``suspect_class`` to rows of ``image, features, target``.

    ``suspicion`` is the largest gap between a label and its estimated
    probability, ``suspect_class`` the first class that has it.
    """
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("image"), F.lit(folds)).cast("int"))
    models = fold_models(rows, dims, len(classes), folds)

    def probability(c: int):
        value = F.lit(None).cast("double")
        for fold in range(folds):
            value = F.when(F.col("fold") == fold, dot_literal(F.col("features"), models[fold, c, :-1], models[fold, c, -1])).otherwise(value)
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
    judged = rows.withColumn("probabilities", F.array(*[probability(c) for c in range(len(classes))]))
    gaps = F.array(*[F.struct(F.abs(element(F.col("target"), c) - F.get("probabilities", c)).alias("gap"), F.lit(-c).alias("c"), F.lit(name).alias("name"))
                     for c, name in enumerate(classes)])
    worst = F.array_max(gaps)
    return judged.withColumns({"suspicion": worst["gap"], "suspect_class": worst["name"]}).drop("fold")

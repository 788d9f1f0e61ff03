"""Labelling-pool operators: attach scores, pick a batch, move it to labeled.

Selection is a global top-k (``orderBy(...).limit(k)``), which Spark runs as
a per-partition top-k followed by one small merge, so only k rows per
partition ever move.  Removing the batch from the unlabeled pool is an anti
join against those k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.current import current_scores, valid_score


class SelectionError(ValueError):
    """The pool, the scores or the selection cannot support a round."""


def round_scores(scores: DataFrame, round_id: int) -> DataFrame:
    """Current score per image for one round; NaN becomes missing."""
    cur = current_scores(scores.filter(F.col("round_id") == round_id))
    return cur.select("image", F.when(valid_score(), F.col("query_score")).alias("query_score"),
                      "uncertainty", "diversity")


def attach_scores(unlabeled: DataFrame, scores: DataFrame, score_col: str = "query_score",
                  check: bool = True, check_unique: bool = True) -> DataFrame:
    """Left-join one-per-image scores to the unlabeled pool.

    Scores for images outside the pool are dropped by the join.  ``scores``
    must hold one row per image (see :func:`round_scores`); with
    ``check_unique`` duplicate keys are rejected instead of multiplying pool
    rows (skip it for scores that are unique by construction, which saves a
    distinct count over the pool).  With ``check`` the job fails when the
    pool is empty or no pool row received a score.
    """
    if score_col not in scores.columns:
        raise SelectionError(f"scores lack column {score_col}")
    clash = [c for c in scores.columns if c != "image" and c in unlabeled.columns]
    pool = unlabeled.drop(*clash)
    out = pool.join(scores, "image", "left")
    if check:
        aggs = [F.count(F.lit(1)).alias("rows"), F.count(score_col).alias("scored")]
        if check_unique:
            aggs.append(F.count_distinct("image").alias("images"))
        stats = out.agg(*aggs).collect()[0]
        if stats.rows == 0:
            raise SelectionError("the unlabeled pool is empty")
        if stats.scored == 0:
            raise SelectionError("no unlabeled image has a score")
        if check_unique and stats.images != stats.rows:
            raise SelectionError("scores hold more than one row for an image")
    return out


def select_batch(scored: DataFrame, round_id: int, k: int = 200,
                 score_col: str = "query_score") -> DataFrame:
    """Top k rows by score descending (missing scores last), then image.

    Rows gain ``selected_for_query`` 1, ``query_round`` and ``pool`` 'queried'
    and a 1-based ``rank``.  Unscored rows are taken only when fewer than k
    rows have a score.
    """
    order = [F.col(score_col).desc_nulls_last(), F.col("image").asc()]
    scored = scored.drop("selected_for_query", "query_round", "rank")
    top = scored.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        "*",
        F.lit(1).alias("selected_for_query"),
        F.lit(round_id).cast("int").alias("query_round"),
        F.row_number().over(w).cast("int").alias("rank"),
    ).drop("pool").withColumn("pool", F.lit("queried"))


def remaining_pool(unlabeled: DataFrame, selected: DataFrame) -> DataFrame:
    """Unlabeled rows that were not selected, with their own columns only.

    ``selected`` is bounded by k, so Spark broadcasts it when small.
    """
    return unlabeled.join(selected.select("image").distinct(), "image", "left_anti")


def upsert_labeled(labeled: DataFrame, selected: DataFrame) -> DataFrame:
    """Union by column name; for an image on both sides the selected row wins.

    Columns missing on one side are null there.  Old rows whose image was
    selected are removed with an anti join, so no sort or window is needed.
    """
    new = selected.drop("rank").withColumn("pool", F.lit("labeled"))
    old = labeled.join(new.select("image").distinct(), "image", "left_anti") \
                 .withColumn("pool", F.lit("labeled"))
    return old.unionByName(new, allowMissingColumns=True)


def round_summary_row(round_id: int, selection_size: int, remaining: int,
                      labeled_after: int, unlabeled_after: int) -> dict:
    return {
        "round_id": round_id, "selection_size": selection_size,
        "remaining_unlabeled": remaining, "newly_added": selection_size,
        "total_labeled_after_update": labeled_after,
        "total_unlabeled_after_update": unlabeled_after,
    }

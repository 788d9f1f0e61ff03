"""A whole active-learning run: fit, rate, select, commit, and fit again.

Each round leaves its pools, its scored and selected images, its heads and one result row.
The result row comes last and makes the round complete; a stopped run goes on after the
newest complete round and repeats only what that round had not finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import scoring as S
from canopy.operators.acquisition import rate_images
from canopy.operators.pools import SelectionError
from canopy.plans.curation_jobs import feature_means
from canopy.plans.labelling import DEFAULT_K, LabellingSession
from canopy.plans.prepare import Prepared, init_pools, prepare
from canopy.plans.training_jobs import _targets, evaluate_heads, fit_on_pooled
from canopy.session import fresh_dir, materialize
from canopy.sources import tables
from canopy.sources.stores import path_exists

RESULT = "selected long, labeled_images long, unlabeled_images long, val_macro_f1 double, test_macro_f1 double"


def completed_rounds(spark: SparkSession, out_dir: str) -> DataFrame:
    """One result row per complete round of a run."""
    if not path_exists(spark, f"{out_dir}/results"):
        return spark.createDataFrame([], f"round_id int, {RESULT}")
    rows = spark.read.parquet(f"{out_dir}/results").dropDuplicates(["round_id"])
    return rows.select(F.col("round_id").cast("int"), *[c.split()[0] for c in RESULT.split(", ")])


def _finish_round(spark: SparkSession, session: LabellingSession, pooled: DataFrame, dims: int, classes: list[str], round_id: int) -> None:
    """Fit heads on a committed round's labeled pool and write its result row."""
    state = materialize(session.state(round_id))
    pools = Prepared(state, classes, None)
    heads = fit_on_pooled(spark, pools, pooled, dims, f"{session.out_dir}/heads/round_id={round_id}").heads
    score = {p: evaluate_heads(pooled, heads, _targets(pools, p), classes).where("class_name = 'macro'").first().f1 or 0.0 for p in ("val", "test")}
    chosen = F.count_if((F.col("query_round") == round_id) & (F.col("pool") == "labeled")) if "query_round" in state.columns else F.lit(0)
    n = state.agg(chosen.alias("selected"), F.count_if(F.col("pool") == "labeled").alias("l"), F.count_if(F.col("pool") == "unlabeled").alias("u")).first()
    row = [(n.selected, n.l, n.u, float(score["val"]), float(score["test"]))]
    spark.createDataFrame(row, RESULT).coalesce(1).write.mode("append").parquet(f"{session.out_dir}/results/round_id={round_id}")


def active_learning_run(spark: SparkSession, root: str, rounds: int = 3, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Run rounds 0 to ``rounds``, or what is left of them in ``out_dir``; one row per complete round.

    The run ends early when no unlabeled image can be rated.
    """
    out_dir = out_dir or fresh_dir(spark, "active_learning")
    session, classes = LabellingSession(spark, out_dir), tables.read_vocab(spark, root)
    committed = session.store.latest_round()
    if committed is None:
        init_pools(spark, prepare(spark, root), out_dir)
        committed = 0
    done = {r.round_id for r in completed_rounds(spark, out_dir).collect()}
    pooled, dims = feature_means(spark, root)
    for round_id in range(rounds + 1):
        if round_id in done:
            continue
        if round_id > committed:
            heads = S.Heads.from_frame(spark.read.parquet(f"{out_dir}/heads/round_id={round_id - 1}/params/best"))
            labeled = session.state(round_id - 1).where("pool = 'labeled'")
            try:
                session.run_round(round_id, k, ratings=materialize(rate_images(pooled, heads, labeled, classes)))
            except SelectionError:
                break
        _finish_round(spark, session, pooled, dims, classes, round_id)
    return completed_rounds(spark, out_dir)

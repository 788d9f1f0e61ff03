"""Labelling rounds: score the unlabeled pool, select a batch, commit it.

State lives in a :class:`~canopy.sources.stores.PoolStore`.  Round r starts
from the newest committed round before r, writes its snapshots, then writes the
new pools as one job and commits them.  A stopped run restarts from the newest
committed round.  Running a round again gives the same rows in new files, so
whoever reads the earlier state is not disturbed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import pools as P
from canopy.plans.prepare import Prepared, init_pools, prepare
from canopy.session import fresh_dir, materialize
from canopy.sources import tables
from canopy.sources.stores import PoolStore, SnapshotStore, write_json

DEFAULT_K = 200


@dataclass
class RoundOutcome:
    round_id: int
    scored: DataFrame
    selected: DataFrame
    labeled: DataFrame
    unlabeled: DataFrame
    summary: dict


class LabellingSession:
    """Pool state and snapshots of one labelling workspace."""

    def __init__(self, spark: SparkSession, out_dir: str, scores: DataFrame | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self.store = PoolStore(spark, f"{out_dir}/pools")
        self.snaps = SnapshotStore(spark, f"{out_dir}/snapshots")
        self.scores = scores

    def state(self, round_id: int | None = None) -> DataFrame:
        return self.store.load(round_id)

    def select(self, round_id: int, k: int = DEFAULT_K, write: bool = True, ratings: DataFrame | None = None):
        """Attach round scores to the unlabeled pool that the round starts from and pick the top k.

        ``ratings`` (one row per image, with ``query_score``) replace the session's scores.
        """
        state = self.state(self.store.latest_round(before=round_id))
        unlabeled = state.filter(F.col("pool") == "unlabeled").drop("pool", "round_id")
        scores = P.round_scores(self.scores, round_id) if ratings is None else ratings
        scored = materialize(P.attach_scores(unlabeled, scores, check_unique=ratings is not None))
        selected = materialize(P.select_batch(scored, round_id, k))
        if write:
            self.snaps.write(round_id, "scored_unlabeled", scored)
            self.snaps.write(round_id, "selected_for_query", selected)
        return state, scored, selected

    def run_round(self, round_id: int, k: int = DEFAULT_K, commit: bool = True,
                  ratings: DataFrame | None = None) -> RoundOutcome:
        """One full round; with ``commit=False`` it stops after writing the labeled pool."""
        state, scored, selected = self.select(round_id, k, ratings=ratings)
        labeled = state.filter(F.col("pool") == "labeled").drop("pool", "round_id")
        unlabeled = state.filter(F.col("pool") == "unlabeled").drop("pool", "round_id")
        n_selected = selected.count()
        if n_selected == 0:
            raise P.SelectionError("the selection is empty; nothing to commit")
        committed = selected.withColumn("pool", F.lit("labeled"))
        self.snaps.write(round_id, "selected_committed", committed)
        new_labeled = P.upsert_labeled(labeled, selected)
        new_unlabeled = P.remaining_pool(unlabeled, selected)
        if not commit:
            self.store.write_pools(round_id, {"labeled": new_labeled})
            return RoundOutcome(round_id, scored, selected, new_labeled, new_unlabeled, {})
        self.store.save(round_id, {"labeled": new_labeled, "unlabeled": new_unlabeled})
        after = self.state(round_id)
        self.snaps.write(round_id, "labeled_after_update", after.filter(F.col("pool") == "labeled"))
        self.snaps.write(round_id, "unlabeled_after_update", after.filter(F.col("pool") == "unlabeled"))
        counts = after.agg(F.count_if(F.col("pool") == "labeled").alias("l"),
                           F.count_if(F.col("pool") == "unlabeled").alias("u")).collect()[0]
        summary = P.round_summary_row(round_id, n_selected, counts.u, counts.l, counts.u)
        write_json(self.spark.createDataFrame([summary]), f"{self.out_dir}/round_summary/round_id={round_id}")
        return RoundOutcome(round_id, scored, selected,
                            after.filter(F.col("pool") == "labeled"),
                            after.filter(F.col("pool") == "unlabeled"), summary)

    def summaries(self) -> DataFrame:
        schema = ("round_id long, selection_size long, remaining_unlabeled long, newly_added long, "
                  "total_labeled_after_update long, total_unlabeled_after_update long")
        return self.spark.read.schema(schema).json(f"{self.out_dir}/round_summary")


def start(spark: SparkSession, root: str, name: str, out_dir: str | None = None):
    """Prepare the dataset, write round-0 pools and open a labelling session."""
    out_dir = out_dir or fresh_dir(spark, name)
    prep = prepare(spark, root)
    init_pools(spark, prep, out_dir)
    scores = tables.read_table(spark, root, "query_scores")
    return prep, LabellingSession(spark, out_dir, scores)


def pool_rows(state: DataFrame, with_score: bool = False) -> DataFrame:
    """labeled and unlabeled rows as (image, pool, query_round[, query_score])."""
    s = state.filter(F.col("pool").isin("labeled", "unlabeled"))
    cols = ["image", "pool", F.col("query_round").cast("int").alias("query_round")]
    if with_score:
        cols.append(F.col("query_score").cast("double").alias("query_score"))
    if "query_round" not in s.columns:
        s = s.withColumn("query_round", F.lit(None).cast("int"))
    if with_score and "query_score" not in s.columns:
        s = s.withColumn("query_score", F.lit(None).cast("double"))
    return s.select(*cols)


def labelling_round(spark: SparkSession, root: str, round_id: int = 1, k: int = DEFAULT_K,
                    out_dir: str | None = None) -> DataFrame:
    """One round from the round-0 pools: image, pool, query_round, query_score."""
    _, sess = start(spark, root, "labelling_round", out_dir)
    out = sess.run_round(round_id, k)
    return pool_rows(sess.state(out.round_id), with_score=True)


def multi_round_labelling(spark: SparkSession, root: str, rounds=(1, 2, 3), k: int = DEFAULT_K,
                          out_dir: str | None = None):
    """Run rounds in order, resuming after the newest committed round.

    Returns the session so callers can read each round's state and summary.
    """
    out_dir = out_dir or fresh_dir(spark, "multi_round_labelling")
    store = PoolStore(spark, f"{out_dir}/pools")
    done = store.latest_round()
    if done is None:
        _, sess = start(spark, root, "multi_round_labelling", out_dir)
        done = 0
    else:
        sess = LabellingSession(spark, out_dir, tables.read_table(spark, root, "query_scores"))
    for r in rounds:
        if r <= done:
            continue
        sess.run_round(r, k)
    return sess


def pool_class_balance(sess: LabellingSession, classes: list[str], rounds=(0, 1, 2, 3)) -> DataFrame:
    """Labeled images per class after each round, with the labeled total and share."""
    parts = []
    for r in rounds:
        lab = sess.state(r).filter(F.col("pool") == "labeled")
        agg = lab.agg(F.count(F.lit(1)).alias("labeled_total"),
                      *[F.sum(F.col(f"y_{c}").cast("long")).alias(f"n{i}") for i, c in enumerate(classes)])
        parts.append(agg.select(F.lit(r).cast("int").alias("round_id"), "labeled_total", F.explode(F.array(*[
            F.struct(F.lit(c).alias("class_name"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("labeled_images"))
            for i, c in enumerate(classes)])).alias("s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("round_id", "s.class_name", F.col("s.labeled_images").cast("long").alias("labeled_images"),
                      F.col("labeled_total").cast("long").alias("labeled_total"),
                      F.coalesce(F.try_divide(F.col("s.labeled_images").cast("double"), F.col("labeled_total")),
                                 F.lit(0.0)).alias("share"))


def resume_pool_state(spark: SparkSession, root: str, k: int = DEFAULT_K,
                      out_dir: str | None = None) -> DataFrame:
    """Run rounds 1 and 2, stop round 3 before it commits, then reload.

    The reload returns the newest committed round (2): image, pool, round_id.
    """
    sess = multi_round_labelling(spark, root, rounds=(1, 2), k=k, out_dir=out_dir)
    try:
        sess.run_round(3, k, commit=False)
    except P.SelectionError:
        pass  # the third round stops before its pools exist either way
    state = sess.store.load()
    return state.select("image", "pool", F.col("round_id").cast("int"))


def prepared_and_round1(spark: SparkSession, root: str, name: str, k: int = DEFAULT_K):
    """Prepared rows plus round-1 selection, for the single-step pool queries."""
    prep, sess = start(spark, root, name)
    state, scored, selected = sess.select(1, k)
    return prep, sess, state, scored, selected


__all__ = ["LabellingSession", "Prepared", "labelling_round", "multi_round_labelling",
           "pool_class_balance", "resume_pool_state", "prepared_and_round1", "pool_rows"]

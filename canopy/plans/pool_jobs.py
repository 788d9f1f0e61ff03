"""Jobs over the split and the labelling pools, each taking (spark, data folder).

Each job reads the input tables below the data folder, runs the shared
preparation, and returns one result table.  Jobs that persist state write it
below a fresh folder in the session's shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import pools as P
from canopy.operators import profiles
from canopy.operators.splits import RANDOM_SEED, TEST_FRACTION, holdout_size, stratified_draw, stratify_check
from canopy.plans import labelling as LB
from canopy.plans.prepare import CLASSES_SQL, PREPARED_CTE, init_pools, label_frame, prepare
from canopy.operators.current import current_catalog
from canopy.session import fresh_dir, materialize
from canopy.sources import tables
from canopy.sources.stores import PoolStore, write_json


def split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Pool of every distinct image: image, label_combo, pool."""
    return prepare(spark, root).split.pools.select("image", "label_combo", "pool")


def stratification_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per split stage: input rows, strata, smallest stratum, stratified or not."""
    checks = prepare(spark, root).split.checks
    rows = [(c.stage, c.input_rows, c.strata, c.smallest_stratum, c.stratified) for c in checks]
    return spark.createDataFrame(
        rows, "stage string, input_rows long, strata long, smallest_stratum long, stratified boolean")


def test_holdout_flags(spark: SparkSession, root: str) -> DataFrame:
    """The test-stage draw alone: image, label_combo, held_out."""
    classes = tables.read_vocab(spark, root)
    base = materialize(label_frame(current_catalog(tables.read_catalog(spark, root)), classes)
                       .select("image", "label_combo"))
    check = stratify_check(base, "label_combo", "test")
    m = holdout_size(check.input_rows, TEST_FRACTION)
    return stratified_draw(base, "image", "label_combo", m, check, RANDOM_SEED, "test", "held_out")


def seed_flags(spark: SparkSession, root: str) -> DataFrame:
    """The seed draw over images in neither test nor val: image, label_combo, in_seed."""
    pools = prepare(spark, root).split.pools
    return (pools.filter(F.col("pool").isin("labeled", "unlabeled"))
            .select("image", "label_combo", (F.col("pool") == "labeled").alias("in_seed")))


def round0_pool_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write round-0 pool state and snapshots; return the four pool counts."""
    prep = prepare(spark, root)
    return init_pools(spark, prep, fresh_dir(spark, "init_pools"))


def pool_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the round-0 pools, load them back: image, pool, labels."""
    prep = prepare(spark, root)
    store = PoolStore(spark, f"{fresh_dir(spark, 'pool_store')}/pools")
    store.save(0, {p: prep.pool(p).drop("pool") for p in ("labeled", "unlabeled", "val", "test")})
    return store.load().select("image", "pool", "labels")


def attached_scores(spark: SparkSession, root: str) -> DataFrame:
    """Round-1 scores attached to every unlabeled image."""
    prep = prepare(spark, root)
    scores = P.round_scores(tables.read_table(spark, root, "query_scores"), 1)
    unlabeled = prep.pool("unlabeled").select("image")
    return P.attach_scores(unlabeled, scores).select("image", "query_score", "uncertainty", "diversity")


def selected_batch(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Round-1 top-k selection, with scored, selected and remaining snapshots written."""
    _, sess, state, scored, selected = LB.prepared_and_round1(spark, root, "select_batch", k)
    unlabeled = state.filter(F.col("pool") == "unlabeled").drop("pool", "round_id")
    remaining = P.remaining_pool(unlabeled, selected)
    sess.snaps.write(1, "remaining_unlabeled", remaining)
    n_sel = selected.count()
    summary = spark.createDataFrame([{"round_id": 1, "selection_size": n_sel, "k": k}])
    write_json(summary, f"{sess.out_dir}/selection_summary/round_id=1")
    return selected.select("image", "query_score", "selected_for_query", "query_round", "pool", "rank")


def remaining_unlabeled(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Unlabeled images not selected in round 1, with their original columns."""
    _, _, state, _, selected = LB.prepared_and_round1(spark, root, "remaining_pool", k)
    unlabeled = state.filter(F.col("pool") == "unlabeled").drop("pool", "round_id")
    return P.remaining_pool(unlabeled, selected).select("image", "labels", "label_combo")


def upserted_labeled(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Round-1 selection merged into the labeled pool."""
    _, _, state, _, selected = LB.prepared_and_round1(spark, root, "upsert_labeled", k)
    labeled = state.filter(F.col("pool") == "labeled").drop("pool", "round_id")
    out = P.upsert_labeled(labeled, selected)
    return out.select("image", "labels", "pool", F.col("query_round").cast("int"),
                      F.col("query_score").cast("double"), F.col("selected_for_query").cast("int"))


def committed_batch(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Commit the round-1 selection: image, pool, query_round of both new pools."""
    _, sess = LB.start(spark, root, "commit_batch")
    sess.run_round(1, k)
    return LB.pool_rows(sess.state(1))


def round_summaries(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Selected, remaining, newly added and total counts for rounds 1 to 3."""
    sess = LB.multi_round_labelling(spark, root, k=k)
    s = sess.summaries()
    return s.select(F.col("round_id").cast("int"), "selection_size", "remaining_unlabeled", "newly_added",
                    "total_labeled_after_update", "total_unlabeled_after_update")


def final_pools_after_rounds(spark: SparkSession, root: str, k: int = LB.DEFAULT_K,
                             workspace: str | None = None) -> DataFrame:
    """Rounds 1 to 3 in sequence: final image, pool, query_round.

    Given the workspace of a stopped run, goes on after its newest committed round.
    """
    sess = LB.multi_round_labelling(spark, root, k=k, out_dir=workspace)
    return LB.pool_rows(sess.state())


def class_balance_by_round(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Labeled class mix after rounds 0 to 3."""
    classes = tables.read_vocab(spark, root)
    sess = LB.multi_round_labelling(spark, root, k=k)
    return LB.pool_class_balance(sess, classes)


def resumed_state(spark: SparkSession, root: str) -> DataFrame:
    """Pools of the newest committed round after a stopped third round."""
    return LB.resume_pool_state(spark, root)


def round_snapshot_rows(spark: SparkSession, root: str, k: int = LB.DEFAULT_K) -> DataFrame:
    """Snapshots of rounds 0 and 1 read back: round_id, snapshot, image, query_score."""
    _, sess = LB.start(spark, root, "round_snapshots")
    sess.run_round(1, k)
    snaps = sess.snaps.read()
    if "query_score" not in snaps.columns:
        snaps = snaps.withColumn("query_score", F.lit(None).cast("double"))
    return snaps.select(F.col("round_id").cast("int"), "snapshot", "image",
                        F.col("query_score").cast("double"))


def labelling_round_result(spark: SparkSession, root: str) -> DataFrame:
    """One labelling round from the round-0 pools: both pools afterwards."""
    return LB.labelling_round(spark, root)


def class_counts_by_pool(spark: SparkSession, root: str) -> DataFrame:
    """Images of each class in each pool after the stratified split."""
    prep = prepare(spark, root)
    return profiles.class_distribution_by_pool(prep.rows, prep.classes)


# ----------------------------------------------------------------- SQL statements
# DuckDB statements of what the jobs above return, used to test them.

SPLIT_DATASET_SQL = PREPARED_CTE + "SELECT image, label_combo, pool FROM prepared"

STRATIFY_CHECK_SQL = PREPARED_CTE + """
SELECT 'test' AS stage, n AS input_rows, strata::BIGINT AS strata, smallest::BIGINT AS smallest_stratum,
       coalesce(smallest >= 2, false) AS stratified FROM t_chk
UNION ALL SELECT 'val', n, strata::BIGINT, smallest::BIGINT, coalesce(smallest >= 2, false) FROM v_chk
UNION ALL SELECT 'seed', n, strata::BIGINT, smallest::BIGINT, coalesce(smallest >= 2, false) FROM s_chk"""

STRATIFIED_HOLDOUT_SQL = PREPARED_CTE + "SELECT image, label_combo, picked AS held_out FROM t_sel"

SEED_SAMPLE_SQL = PREPARED_CTE + "SELECT image, label_combo, picked AS in_seed FROM s_sel"

INIT_POOLS_SQL = PREPARED_CTE + """
SELECT count_if(pool = 'labeled')::BIGINT AS num_labeled_images,
       count_if(pool = 'unlabeled')::BIGINT AS num_unlabeled_images,
       count_if(pool = 'val')::BIGINT AS num_val_images, count_if(pool = 'test')::BIGINT AS num_test_images
FROM prepared"""

POOL_STORE_SQL = PREPARED_CTE + "SELECT image, pool, labels FROM prepared"

_Y_SUMS = ", ".join(f"sum(y_{c})::BIGINT AS n_{c}" for c in CLASSES_SQL)
_Y_UNPIVOT = " UNION ALL ".join(
    f"SELECT pool, '{c}' AS class_name, n_{c} AS images, rows FROM per_pool" for c in CLASSES_SQL)

CLASS_DISTRIBUTION_BY_POOL_SQL = PREPARED_CTE + f""",
per_pool AS (SELECT pool, count(*) AS rows, {_Y_SUMS} FROM prepared GROUP BY pool),
long AS ({_Y_UNPIVOT}),
grid AS (SELECT p.pool, v.class_name FROM (VALUES ('labeled'), ('unlabeled'), ('val'), ('test')) p(pool)
         CROSS JOIN label_vocab v)
SELECT g.pool, g.class_name, coalesce(l.images, 0)::BIGINT AS images,
       coalesce(l.images::DOUBLE / nullif(l.rows, 0), 0.0) AS share
FROM grid g LEFT JOIN long l USING (pool, class_name)"""


def _scores_cte(name: str, round_id: int) -> str:
    """Current score per image of one round (NaN treated as missing)."""
    return f"""{name} AS (
  SELECT image, CASE WHEN query_score IS NOT NULL AND NOT isnan(query_score) THEN query_score END AS query_score,
         uncertainty, diversity FROM (
    SELECT *, row_number() OVER (PARTITION BY image ORDER BY scored_at DESC,
        (query_score IS NOT NULL AND NOT isnan(query_score)) DESC,
        CASE WHEN query_score IS NOT NULL AND NOT isnan(query_score) THEN query_score END DESC NULLS LAST,
        coalesce(isnan(query_score), false) DESC, uncertainty DESC NULLS LAST, diversity DESC NULLS LAST) AS rn
    FROM query_scores WHERE round_id = {round_id}) WHERE rn = 1)"""


def _select_cte(r: int, unlabeled: str, k: int = 200) -> str:
    """Round r: scores attached to the given unlabeled images and the top k."""
    return f""",
{_scores_cte(f'sc{r}', r)},
att{r} AS (SELECT u.image, s.query_score, s.uncertainty, s.diversity FROM {unlabeled} u LEFT JOIN sc{r} s USING (image)),
sel{r} AS (SELECT image, query_score,
             row_number() OVER (ORDER BY query_score DESC NULLS LAST, image ASC)::INTEGER AS rank
           FROM att{r} QUALIFY rank <= {k})"""


ROUND1_CTE = PREPARED_CTE + """,
u0 AS (SELECT image FROM prepared WHERE pool = 'unlabeled')""" + _select_cte(1, "u0")

ATTACH_SCORES_SQL = ROUND1_CTE + " SELECT image, query_score, uncertainty, diversity FROM att1"

SELECT_BATCH_SQL = ROUND1_CTE + """
SELECT image, query_score, 1 AS selected_for_query, 1 AS query_round, 'queried' AS pool, rank FROM sel1"""

REMAINING_POOL_SQL = ROUND1_CTE + """
SELECT image, labels, label_combo FROM prepared
WHERE pool = 'unlabeled' AND image NOT IN (SELECT image FROM sel1)"""

UPSERT_LABELED_SQL = ROUND1_CTE + """
SELECT image, labels, 'labeled' AS pool, NULL::INTEGER AS query_round, NULL::DOUBLE AS query_score,
       NULL::INTEGER AS selected_for_query
FROM prepared WHERE pool = 'labeled' AND image NOT IN (SELECT image FROM sel1)
UNION ALL
SELECT s.image, p.labels, 'labeled', 1, s.query_score, 1 FROM sel1 s JOIN prepared p USING (image)"""

_ROUND1_POOLS = """
SELECT image, 'labeled' AS pool, NULL::INTEGER AS query_round{score_null}
FROM prepared WHERE pool = 'labeled' AND image NOT IN (SELECT image FROM sel1)
UNION ALL SELECT image, 'labeled', 1{score} FROM sel1
UNION ALL SELECT image, 'unlabeled', NULL::INTEGER{score_null}
FROM prepared WHERE pool = 'unlabeled' AND image NOT IN (SELECT image FROM sel1)"""

COMMIT_BATCH_SQL = ROUND1_CTE + _ROUND1_POOLS.format(score_null="", score="")

LABELLING_ROUND_SQL = ROUND1_CTE + _ROUND1_POOLS.format(score_null=", NULL::DOUBLE AS query_score",
                                                        score=", query_score")


RESUME_POOL_STATE_SQL = ROUND1_CTE + """,
u1 AS (SELECT image FROM u0 WHERE image NOT IN (SELECT image FROM sel1))""" + _select_cte(2, "u1") + """
SELECT image, 'labeled' AS pool, 2 AS round_id FROM prepared
WHERE pool = 'labeled' OR image IN (SELECT image FROM sel1) OR image IN (SELECT image FROM sel2)
UNION ALL SELECT image, 'unlabeled', 2 FROM u1 WHERE image NOT IN (SELECT image FROM sel2)
UNION ALL SELECT image, pool, 2 FROM prepared WHERE pool IN ('val', 'test')"""

ROUND_SNAPSHOTS_SQL = ROUND1_CTE + """
SELECT 0 AS round_id, 'labeled_before_training' AS snapshot, image, NULL::DOUBLE AS query_score
FROM prepared WHERE pool = 'labeled'
UNION ALL SELECT 0, 'unlabeled_before_query', image, NULL::DOUBLE FROM prepared WHERE pool = 'unlabeled'
UNION ALL SELECT 1, 'scored_unlabeled', image, query_score FROM att1
UNION ALL SELECT 1, 'selected_for_query', image, query_score FROM sel1
UNION ALL SELECT 1, 'selected_committed', image, query_score FROM sel1
UNION ALL SELECT 1, 'labeled_after_update', image, NULL::DOUBLE FROM prepared
  WHERE pool = 'labeled' AND image NOT IN (SELECT image FROM sel1)
UNION ALL SELECT 1, 'labeled_after_update', image, query_score FROM sel1
UNION ALL SELECT 1, 'unlabeled_after_update', image, NULL::DOUBLE FROM prepared
  WHERE pool = 'unlabeled' AND image NOT IN (SELECT image FROM sel1)"""

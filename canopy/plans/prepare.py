"""Dataset preparation: current catalog rows, label fields, exact split, pools.

``prepare`` is the shared front half of most jobs; ``prepare_dataset`` is the
whole preparation run with its writes (split tables, summaries, round-0 pool
state, table shapes).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators.current import current_catalog
from canopy.operators.splits import SplitResult, split_dataset
from canopy.session import fresh_dir, materialize
from canopy.sources import tables
from canopy.sources.stores import PoolStore, SnapshotStore, write_json


@dataclass
class Prepared:
    """Prepared catalog (one row per image, with pool) and its context."""

    rows: DataFrame
    classes: list[str]
    split: SplitResult

    def pool(self, name: str) -> DataFrame:
        return self.rows.filter(F.col("pool") == name)


def prepared_columns(classes: list[str]) -> list[str]:
    return (["image", "labels", "label_list", "num_labels", "label_combo", "primary_label",
             "is_multilabel"] + L.y_columns(classes))


def label_frame(current: DataFrame, classes: list[str]) -> DataFrame:
    """Current catalog rows with label fields and y_ columns."""
    lst = L.tokens(F.col("labels"))
    return current.select(
        "image", "labels", *L.label_fields(F.col("labels")),
        *[F.array_contains(lst, c).cast("float").alias(f"y_{c}") for c in classes])


# The six classes of the leaf-disease collection, in vocabulary order; used
# when a dataset comes without a vocabulary table.
DEFAULT_CLASSES = ["complex", "frog_eye_leaf_spot", "healthy", "powdery_mildew", "rust", "scab"]


def prepare(spark: SparkSession, root: str, classes: list[str] | None = None) -> Prepared:
    """Current rows per image, label fields and the four pools.

    Fails when the catalog lacks ``image`` or ``labels`` or has no rows.
    """
    classes = classes if classes is not None else tables.read_vocab(spark, root)
    return prepare_catalog(tables.read_catalog(spark, root), classes)


def prepare_catalog(catalog: DataFrame, classes: list[str]) -> Prepared:
    """:func:`prepare` over any catalog frame with ``image`` and ``labels``.

    Missing ``captured_at`` / ``ingested_at`` columns count as null, so
    repeated images are then resolved by their labels alone.
    """
    tables.require_columns(catalog, ["image", "labels"], "catalog")
    for c in ("captured_at", "ingested_at"):
        if c not in catalog.columns:
            catalog = catalog.withColumn(c, F.lit(None).cast("timestamp"))
    catalog = catalog.select("image", "labels", "captured_at", "ingested_at")
    labelled = materialize(label_frame(current_catalog(catalog), classes))
    result = split_dataset(labelled)
    if result.checks[0].input_rows == 0:
        raise tables.MissingInputError("leaf_catalog has no rows")
    rows = labelled.join(result.pools.select("image", "pool"), "image")
    return Prepared(rows, classes, result)


def split_frames(prep: Prepared) -> dict[str, DataFrame]:
    """The six named preparation tables as filters of the prepared rows."""
    r = prep.rows
    return {
        "full": r,
        "train_pool": r.filter(F.col("pool").isin("labeled", "unlabeled")),
        "val": r.filter(F.col("pool") == "val"),
        "test": r.filter(F.col("pool") == "test"),
        "initial_labeled": r.filter(F.col("pool") == "labeled"),
        "unlabeled": r.filter(F.col("pool") == "unlabeled"),
    }


def init_pools(spark: SparkSession, prep: Prepared, out_dir: str, counts: dict | None = None) -> DataFrame:
    """Write round-0 pool state and snapshots; return the four pool counts.

    ``counts`` (pool name to images), when already known, saves a pass.
    """
    store = PoolStore(spark, f"{out_dir}/pools")
    pools = {p: prep.pool(p).drop("pool") for p in ("labeled", "unlabeled", "val", "test")}
    store.save(0, pools)
    state = store.load(0)
    snaps = SnapshotStore(spark, f"{out_dir}/snapshots")
    snaps.write(0, "labeled_before_training", state.filter(F.col("pool") == "labeled"))
    snaps.write(0, "unlabeled_before_query", state.filter(F.col("pool") == "unlabeled"))
    if counts is None:
        row = state.agg(*[F.count_if(F.col("pool") == p).alias(p)
                          for p in ("labeled", "unlabeled", "val", "test")]).collect()[0]
        counts = row.asDict()
    summary = spark.createDataFrame(
        [(int(counts["labeled"]), int(counts["unlabeled"]), int(counts["val"]), int(counts["test"]))],
        "num_labeled_images long, num_unlabeled_images long, num_val_images long, num_test_images long")
    write_json(summary.withColumn("round_id", F.lit(0)), f"{out_dir}/pool_summary/round_id=0")
    return summary


def preparation_report(written: DataFrame, submission: DataFrame, classes: list[str]) -> dict:
    """Summary, split sizes, pool counts and table shapes from one pass over the rows."""
    pools = ("labeled", "unlabeled", "val", "test")
    row = written.agg(
        F.count(F.lit(1)).alias("num_images"),
        F.count_if("is_multilabel").alias("multi"),
        F.count_distinct("label_combo").alias("combos"),
        *[F.count_if(F.col("pool") == p).alias(p) for p in pools]).collect()[0]
    n_sub = submission.count()
    c = {p: int(row[p]) for p in pools}
    n, cols = int(row.num_images), len(written.columns)
    summary = {"num_images": n, "num_classes": len(classes), "num_multilabel_images": int(row.multi),
               "num_singlelabel_images": n - int(row.multi),
               "num_unique_label_combinations": int(row.combos),
               "train_pool": c["labeled"] + c["unlabeled"], "validation": c["val"], "test": c["test"],
               "initial_labeled": c["labeled"], "unlabeled_pool": c["unlabeled"]}
    splits = {k: summary[k] for k in ("train_pool", "validation", "test", "initial_labeled", "unlabeled_pool")}
    shapes = {"train_df": (n, cols), "train_pool_df": (splits["train_pool"], cols), "val_df": (c["val"], cols),
              "test_df": (c["test"], cols), "initial_labeled_df": (c["labeled"], cols),
              "unlabeled_pool_df": (c["unlabeled"], cols), "sample_df": (n_sub, len(submission.columns))}
    return {"dataset_summary": summary, "split_sizes": splits, "pool_counts": c, "table_shapes": shapes}


def prepare_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation run.

    Reads the catalog and submission list, derives label fields and y_
    columns, assigns pools, and writes: split tables partitioned by pool, a
    preparation report (dataset summary, split sizes, pool counts and table
    shapes, submission list included) as one JSON document, and round-0 pool
    state with its counts.  Returns the prepared rows as written.
    """
    out_dir = out_dir or fresh_dir(spark, "prepare_dataset")
    return write_preparation(spark, prepare(spark, root), tables.read_submission(spark, root), out_dir)


def prepare_dataset_csv(spark: SparkSession, dataset_root: str, out_dir: str | None = None,
                        classes: list[str] | None = None, child_folders=None) -> DataFrame:
    """The whole preparation run over ``train.csv`` and ``sample_submission.csv``.

    The files are found in ``dataset_root`` or its first child folder that
    holds both; the vocabulary defaults to :data:`DEFAULT_CLASSES`.
    """
    train, submission = tables.read_catalog_csv(spark, dataset_root, child_folders)
    prep = prepare_catalog(train, classes if classes is not None else DEFAULT_CLASSES)
    return write_preparation(spark, prep, submission, out_dir or fresh_dir(spark, "prepare_dataset"))


def write_preparation(spark: SparkSession, prep: Prepared, submission: DataFrame, out_dir: str) -> DataFrame:
    """Write split tables, the preparation report and round-0 pools; return the rows as written."""
    cols = prepared_columns(prep.classes) + ["pool"]
    prep.rows.select(*cols).write.mode("overwrite").partitionBy("pool").parquet(f"{out_dir}/splits")
    written = spark.read.parquet(f"{out_dir}/splits").select(*cols)
    prep = Prepared(written, prep.classes, prep.split)
    report = preparation_report(written, submission, prep.classes)
    shapes = [{"table_name": k, "num_rows": v[0], "num_columns": v[1]} for k, v in report["table_shapes"].items()]
    doc = {**report, "table_shapes": shapes}
    spark.createDataFrame([json.dumps(doc)], "string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/preparation_report")
    init_pools(spark, prep, out_dir, report["pool_counts"])
    return written


# ----------------------------------------------------------------- SQL statement
# DuckDB statement of the prepared rows, used to test the jobs above.  Unicode
# white space (the characters Java's \p{IsWhite_Space} matches) separates tokens.
UNICODE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CLASSES_SQL = DEFAULT_CLASSES


def tokens_sql(col: str) -> str:
    return f"coalesce(regexp_extract_all({col}, '[^{UNICODE_SPACE}]+'), []::VARCHAR[])"


def _stage_sql(p: str, src: str, stage: str, m_expr: str) -> str:
    return f"""
{p}_str0 AS (SELECT label_combo, count(*) AS c FROM {src} GROUP BY label_combo),
{p}_chk AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, min(c) AS smallest, count(*) AS strata FROM {p}_str0),
{p}_m AS (SELECT n, least(n, {m_expr})::BIGINT AS m FROM {p}_chk),
{p}_rows AS (SELECT s.image, s.label_combo,
        CASE WHEN (SELECT smallest FROM {p}_chk) >= 2 THEN s.label_combo ELSE '__all__' END AS st,
        md5('42:{stage}:' || s.image) AS h FROM {src} s),
{p}_str AS (SELECT st, count(*)::BIGINT AS c FROM {p}_rows GROUP BY st),
{p}_q0 AS (SELECT st, (c * (SELECT m FROM {p}_m)) // (SELECT n FROM {p}_m) AS base,
                  (c * (SELECT m FROM {p}_m)) % (SELECT n FROM {p}_m) AS rem FROM {p}_str),
{p}_q AS (SELECT st, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, st ASC)
                 <= (SELECT m FROM {p}_m) - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM {p}_q0),
{p}_sel AS (SELECT r.image, r.label_combo,
        row_number() OVER (PARTITION BY r.st ORDER BY r.h, r.image) <= q.quota AS picked
        FROM {p}_rows r JOIN {p}_q q USING (st))"""


_Y_SQL = ",\n         ".join(f"list_contains(toks, '{c}')::FLOAT AS y_{c}" for c in CLASSES_SQL)

PREPARED_CTE = f"""WITH
cur AS (
  SELECT image, labels, captured_at, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY image ORDER BY ingested_at DESC, labels ASC NULLS LAST) AS rn
    FROM leaf_catalog) WHERE rn = 1),
lab AS (
  SELECT image, labels, toks AS label_list, len(toks)::INTEGER AS num_labels,
         array_to_string(list_sort(toks), ' | ') AS label_combo,
         coalesce(toks[1], 'unknown') AS primary_label, len(toks) > 1 AS is_multilabel,
         {_Y_SQL}
  FROM (SELECT *, {tokens_sql('labels')} AS toks FROM cur)),
t_in AS (SELECT image, label_combo FROM lab),
{_stage_sql('t', 't_in', 'test', 'CAST(ceil(0.1::DOUBLE * n) AS BIGINT)')},
v_in AS (SELECT image, label_combo FROM t_sel WHERE NOT picked),
{_stage_sql('v', 'v_in', 'val',
            'CAST(ceil((0.1::DOUBLE / 0.9::DOUBLE) * ((SELECT n FROM t_chk) - (SELECT m FROM t_m))) AS BIGINT)')},
s_in AS (SELECT image, label_combo FROM v_sel WHERE NOT picked),
{_stage_sql('s', 's_in', 'seed',
            'greatest(1, least(CAST(round_even(0.05::DOUBLE * (SELECT n FROM t_chk), 0) AS BIGINT), n))')},
pools AS (SELECT image, 'test' AS pool FROM t_sel WHERE picked
          UNION ALL SELECT image, 'val' FROM v_sel WHERE picked
          UNION ALL SELECT image, CASE WHEN picked THEN 'labeled' ELSE 'unlabeled' END FROM s_sel),
prepared AS (SELECT lab.*, pools.pool FROM lab JOIN pools USING (image))
"""

PREPARE_DATASET_SQL = PREPARED_CTE + f"""
SELECT image, labels, label_list, num_labels, label_combo, primary_label, is_multilabel,
       {', '.join('y_' + c for c in CLASSES_SQL)}, pool
FROM prepared"""

"""Catalog and dataset-profile jobs, each taking (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import labels as L
from canopy.operators import profiles
from canopy.plans.prepare import CLASSES_SQL, PREPARED_CTE, UNICODE_SPACE, prepare, split_frames, tokens_sql
from canopy.session import fresh_dir
from canopy.sources import tables
from canopy.sources.stores import write_document, write_json


def catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog and submission rows as read: image, labels, source, ingested_at."""
    return tables.read_catalog_and_submission(spark, root)


def labelled_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row with its tokenised label fields (repeats kept)."""
    cat = tables.read_catalog(spark, root)
    return cat.select("image", "labels", *L.label_fields(F.col("labels")))


def normalized_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row with labels read as plain text, JSON or a list literal."""
    cat = tables.read_catalog(spark, root)
    return cat.select("image", "labels", L.normalize_labels(F.col("labels")).alias("label_list"))


def resolved_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """label_list, primary_label and is_multilabel from the columns the catalog has."""
    cat = tables.read_catalog(spark, root)
    return cat.select("image", *L.resolve_label_fields(cat.columns))


def multi_hot_rows(spark: SparkSession, root: str) -> DataFrame:
    """One y_<class> float per vocabulary class for every catalog row."""
    classes = tables.read_vocab(spark, root)
    cat = tables.read_catalog(spark, root)
    return cat.select("image", *L.multi_hot(L.tokens(F.col("labels")), classes))


def target_vector_rows(spark: SparkSession, root: str) -> DataFrame:
    """Class target vector of every catalog row, from whichever label columns exist."""
    classes = tables.read_vocab(spark, root)
    cat = tables.read_catalog(spark, root)
    return cat.select("image", L.target_vector(cat.columns, classes).alias("target"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Images per vocabulary class over the prepared catalog, zeros included."""
    prep = prepare(spark, root)
    return profiles.class_distribution(prep.rows, prep.classes)


def top_label_combos(spark: SparkSession, root: str) -> DataFrame:
    """The twelve most frequent label combinations, ties by combination."""
    return profiles.top_label_combos(prepare(spark, root).rows, 12)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Images in each of the five named splits."""
    return profiles.split_sizes(prepare(spark, root).rows)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row dataset summary, also written as JSON."""
    prep = prepare(spark, root)
    summary = profiles.dataset_summary(prep.rows, prep.classes)
    write_json(summary, fresh_dir(spark, "dataset_summary"))
    return summary


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the seven preparation tables; metadata written as JSON."""
    prep = prepare(spark, root)
    f = split_frames(prep)
    shapes = profiles.table_shapes({
        "train_df": f["full"], "train_pool_df": f["train_pool"], "val_df": f["val"],
        "test_df": f["test"], "initial_labeled_df": f["initial_labeled"],
        "unlabeled_pool_df": f["unlabeled"], "sample_df": tables.read_submission(spark, root)})
    shapes = shapes.cache()
    write_document(fresh_dir(spark, "table_shapes"), table_shapes=shapes, pool_counts=profiles.split_counts(prep.rows))
    return shapes


def dataset_eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, top combinations, split sizes and summary as one report."""
    prep = prepare(spark, root)
    report = profiles.dataset_report(prep.rows, prep.classes).cache()
    write_document(fresh_dir(spark, "dataset_eda_report"), report=report)
    return report


def validated_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Issues of every distinct raw catalog row; bad rows go to a quarantine table."""
    from canopy.operators.quality import catalog_validation
    classes = tables.read_vocab(spark, root)
    report, quarantine = catalog_validation(tables.read_catalog(spark, root), classes)
    quarantine.write.mode("overwrite").parquet(fresh_dir(spark, "catalog_quarantine"))
    return report


def incoming_score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per round: how complete and clean the incoming scores are."""
    from canopy.operators.quality import score_coverage
    return score_coverage(tables.read_table(spark, root, "query_scores"), tables.read_catalog(spark, root))


def label_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Images whose labels arrived more than once, first versus latest."""
    from canopy.operators.quality import label_corrections as corrections
    return corrections(tables.read_catalog(spark, root), tables.read_vocab(spark, root))


SPLIT_TABLES = ["full", "train_pool", "val", "test", "initial_labeled", "unlabeled"]


def written_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write the six split tables in one job, read them back.

    Parquet keeps ``label_list`` as a real array (empty arrays, quotes,
    brackets and non-ASCII tokens survive) and empty strings stay empty.
    Each row goes to every split it belongs to, so one write produces all six.
    """
    prep = prepare(spark, root)
    member = (F.when(F.col("pool") == "labeled", F.array(*[F.lit(s) for s in ("full", "train_pool", "initial_labeled")]))
              .when(F.col("pool") == "unlabeled", F.array(*[F.lit(s) for s in ("full", "train_pool", "unlabeled")]))
              .when(F.col("pool") == "val", F.array(F.lit("full"), F.lit("val")))
              .otherwise(F.array(F.lit("full"), F.lit("test"))))
    out = fresh_dir(spark, "splits")
    (prep.rows.select(F.explode(member).alias("split"), "image", "label_list", "label_combo", "num_labels", "pool")
     .write.mode("overwrite").partitionBy("split").parquet(out))
    back = spark.read.parquet(out)
    return back.select("split", "image", "label_list", "label_combo", F.col("num_labels").cast("int"))


# ----------------------------------------------------------------- SQL statements
# DuckDB statements of what the jobs above return, used to test them.
_TOK = tokens_sql("labels")
_VOCAB_LIST = "[" + ", ".join(f"'{c}'" for c in CLASSES_SQL) + "]"
_TRIMMED = f"regexp_replace(labels, '^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$', '', 'g')"

PREPARE_LABELS_SQL = f"""
SELECT image, labels, toks AS label_list, len(toks)::INTEGER AS num_labels,
       array_to_string(list_sort(toks), ' | ') AS label_combo, coalesce(toks[1], 'unknown') AS primary_label,
       len(toks) > 1 AS is_multilabel
FROM (SELECT *, {_TOK} AS toks FROM leaf_catalog)"""

MULTI_HOT_SQL = f"""
SELECT image, {', '.join(f"list_contains(toks, '{c}')::FLOAT AS y_{c}" for c in CLASSES_SQL)}
FROM (SELECT *, {_TOK} AS toks FROM leaf_catalog)"""

READ_CATALOG_SQL = """
SELECT image, labels, 'train' AS source, ingested_at FROM leaf_catalog
UNION ALL SELECT image, labels, 'submission', NULL::TIMESTAMPTZ FROM submission_list"""

_SUMS = ", ".join(f"sum(y_{c})::BIGINT AS n_{c}" for c in CLASSES_SQL)
_LONG = " UNION ALL ".join(f"SELECT '{c}' AS class_name, n_{c} AS images FROM sums" for c in CLASSES_SQL)

CLASS_DISTRIBUTION_SQL = PREPARED_CTE + f""",
sums AS (SELECT {_SUMS} FROM prepared),
long AS ({_LONG})
SELECT v.class_index, v.class_name, coalesce(l.images, 0)::BIGINT AS images
FROM label_vocab v LEFT JOIN long l USING (class_name)"""

_TOP_COMBOS = """top AS (SELECT row_number() OVER (ORDER BY count(*) DESC, label_combo ASC)::INTEGER AS rank,
                    label_combo, count(*)::BIGINT AS images
             FROM prepared GROUP BY label_combo QUALIFY rank <= 12)"""

TOP_LABEL_COMBOS_SQL = PREPARED_CTE + f", {_TOP_COMBOS} SELECT rank, label_combo, images FROM top"

_SPLITS = """splits AS (
  SELECT 'train_pool' AS split, count_if(pool IN ('labeled', 'unlabeled'))::BIGINT AS images FROM prepared
  UNION ALL SELECT 'validation', count_if(pool = 'val')::BIGINT FROM prepared
  UNION ALL SELECT 'test', count_if(pool = 'test')::BIGINT FROM prepared
  UNION ALL SELECT 'initial_labeled', count_if(pool = 'labeled')::BIGINT FROM prepared
  UNION ALL SELECT 'unlabeled_pool', count_if(pool = 'unlabeled')::BIGINT FROM prepared)"""

SPLIT_SIZES_SQL = PREPARED_CTE + f", {_SPLITS} SELECT split, images FROM splits"

_SUMMARY = """summ AS (SELECT count(*)::BIGINT AS num_images, 6 AS num_classes,
  count_if(is_multilabel)::BIGINT AS num_multilabel_images, count_if(NOT is_multilabel)::BIGINT AS num_singlelabel_images,
  count(DISTINCT label_combo)::BIGINT AS num_unique_label_combinations,
  count_if(pool IN ('labeled', 'unlabeled'))::BIGINT AS train_pool, count_if(pool = 'val')::BIGINT AS validation,
  count_if(pool = 'test')::BIGINT AS test, count_if(pool = 'labeled')::BIGINT AS initial_labeled,
  count_if(pool = 'unlabeled')::BIGINT AS unlabeled_pool FROM prepared)"""

DATASET_SUMMARY_SQL = PREPARED_CTE + f", {_SUMMARY} SELECT * FROM summ"

DATASET_EDA_REPORT_SQL = PREPARED_CTE + f""",
sums AS (SELECT {_SUMS} FROM prepared),
long AS ({_LONG}), {_TOP_COMBOS}, {_SPLITS}, {_SUMMARY}
SELECT 'class' AS section, v.class_name AS name, coalesce(l.images, 0)::BIGINT AS value
FROM label_vocab v LEFT JOIN long l USING (class_name)
UNION ALL SELECT 'combo', label_combo, images FROM top
UNION ALL SELECT 'split', split, images FROM splits
UNION ALL SELECT 'summary', 'num_images', num_images FROM summ
UNION ALL SELECT 'summary', 'num_classes', num_classes FROM summ
UNION ALL SELECT 'summary', 'num_multilabel_images', num_multilabel_images FROM summ
UNION ALL SELECT 'summary', 'num_singlelabel_images', num_singlelabel_images FROM summ
UNION ALL SELECT 'summary', 'num_unique_label_combinations', num_unique_label_combinations FROM summ"""

WRITE_SPLITS_SQL = PREPARED_CTE + """,
member AS (SELECT * FROM (VALUES ('labeled', 'full'), ('labeled', 'train_pool'), ('labeled', 'initial_labeled'),
  ('unlabeled', 'full'), ('unlabeled', 'train_pool'), ('unlabeled', 'unlabeled'), ('val', 'full'), ('val', 'val'),
  ('test', 'full'), ('test', 'test')) m(pool, split))
SELECT m.split, p.image, p.label_list, p.label_combo, p.num_labels FROM prepared p JOIN member m USING (pool)"""

SCORE_COVERAGE_SQL = """
WITH d AS (SELECT image, round_id, query_score, uncertainty, diversity, scored_at, count(*) AS copies
           FROM query_scores GROUP BY ALL),
per AS (SELECT round_id, image, sum(copies) AS rows, count(*) AS distinct_rows,
               sum(CASE WHEN isnan(query_score) THEN copies ELSE 0 END) AS nan_scores,
               sum(CASE WHEN query_score IS NULL THEN copies ELSE 0 END) AS null_scores
        FROM d GROUP BY round_id, image),
cat AS (SELECT DISTINCT image AS cimage FROM leaf_catalog),
tot AS (SELECT count(*) AS n FROM cat)
SELECT round_id, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS images,
       count_if(cimage IS NULL)::BIGINT AS unknown_images, sum(nan_scores)::BIGINT AS nan_scores,
       sum(null_scores)::BIGINT AS null_scores, count_if(distinct_rows > 1)::BIGINT AS rescored_images,
       coalesce(count_if(cimage IS NOT NULL)::DOUBLE / nullif((SELECT n FROM tot), 0), 0.0) AS catalog_coverage
FROM per LEFT JOIN cat ON per.image = cat.cimage GROUP BY round_id"""

_Y_OF = "[" + ", ".join(f"list_contains({{t}}, '{c}')::FLOAT" for c in CLASSES_SQL) + "]"

CATALOG_LABEL_CORRECTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT image, labels, ingested_at FROM leaf_catalog),
o AS (SELECT *, row_number() OVER (PARTITION BY image ORDER BY ingested_at ASC, labels IS NULL DESC, labels DESC) AS rf,
             row_number() OVER (PARTITION BY image ORDER BY ingested_at DESC, labels IS NULL ASC, labels ASC) AS rl,
             count(*) OVER (PARTITION BY image) AS versions FROM v),
fl AS (SELECT image, any_value(versions) AS versions,
              max(CASE WHEN rf = 1 THEN labels END) AS first_labels, max(CASE WHEN rl = 1 THEN labels END) AS latest_labels
       FROM o GROUP BY image HAVING any_value(versions) >= 2)
SELECT image, versions::BIGINT AS versions, first_labels, latest_labels,
       {_Y_OF.format(t=tokens_sql('first_labels'))} <> {_Y_OF.format(t=tokens_sql('latest_labels'))} AS classes_changed
FROM fl"""

CATALOG_VALIDATION_SQL = f"""
WITH g AS (SELECT image, labels, captured_at, ingested_at, count(*) AS copies FROM leaf_catalog GROUP BY ALL),
t AS (SELECT *, {_TOK} AS toks, {_TRIMMED} AS tr, max(ingested_at) OVER (PARTITION BY image) AS latest FROM g)
SELECT image, labels, ingested_at, copies::BIGINT AS copies,
  list_sort(list_filter([
    CASE WHEN len(toks) = 0 THEN 'blank_labels' END,
    CASE WHEN starts_with(tr, '[') AND ends_with(tr, ']') THEN 'bracketed' END,
    CASE WHEN labels IS NULL THEN 'null_labels' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END,
    CASE WHEN len(list_distinct(toks)) < len(toks) THEN 'repeated_token' END,
    CASE WHEN ingested_at < latest THEN 'superseded' END,
    CASE WHEN len(list_filter(toks, lambda x: NOT list_contains({_VOCAB_LIST}, x))) > 0 THEN 'unknown_token' END
  ], lambda c: c IS NOT NULL)) AS issues
FROM t"""


def export_splits_csv(prep_rows: DataFrame, out_dir: str) -> None:
    """CSV export of the split tables, partitioned by pool.

    CSV has no array type, so ``label_list`` is written as JSON text; read it
    back with ``from_json(label_list, 'array<string>')``.  Empty strings are
    quoted so they do not come back as null.
    """
    (prep_rows.withColumn("label_list", F.to_json("label_list"))
     .write.mode("overwrite").partitionBy("pool").option("header", "true").option("escape", '"')
     .option("emptyValue", '""').csv(out_dir))


def read_splits_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.option("header", "true").option("escape", '"').csv(path)
    # CSV cannot tell an empty string from null; label_combo is never null.
    return (df.withColumn("label_list", F.from_json("label_list", "array<string>"))
            .withColumn("label_combo", F.coalesce("label_combo", F.lit(""))))

# Prepared tables carry image, labels, five label fields, one y_ column per
# class and pool; the submission list is read as it is.
TABLE_SHAPES_SQL = PREPARED_CTE + f""",
ncols AS (SELECT {7 + len(CLASSES_SQL) + 1} AS c)
SELECT 'train_df' AS table_name, count(*)::BIGINT AS num_rows, (SELECT c FROM ncols)::INTEGER AS num_columns
FROM prepared
UNION ALL SELECT 'train_pool_df', count_if(pool IN ('labeled', 'unlabeled'))::BIGINT, (SELECT c FROM ncols)::INTEGER
FROM prepared
UNION ALL SELECT 'val_df', count_if(pool = 'val')::BIGINT, (SELECT c FROM ncols)::INTEGER FROM prepared
UNION ALL SELECT 'test_df', count_if(pool = 'test')::BIGINT, (SELECT c FROM ncols)::INTEGER FROM prepared
UNION ALL SELECT 'initial_labeled_df', count_if(pool = 'labeled')::BIGINT, (SELECT c FROM ncols)::INTEGER
FROM prepared
UNION ALL SELECT 'unlabeled_pool_df', count_if(pool = 'unlabeled')::BIGINT, (SELECT c FROM ncols)::INTEGER
FROM prepared
UNION ALL SELECT 'sample_df', count(*)::BIGINT, 2 FROM submission_list"""

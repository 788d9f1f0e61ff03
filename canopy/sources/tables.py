"""Readers for the input tables, each with a declared schema.

Reading with a declared schema (never inference) keeps the plan stable and
lets Parquet prune columns and push filters into the scan.  A missing table
or a missing required column fails early with a clear message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.session import table_path

CATALOG_SCHEMA = T.StructType([
    T.StructField("image", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("image", T.StringType()),
    T.StructField("labels", T.StringType()),
])

VOCAB_SCHEMA = T.StructType([
    T.StructField("class_index", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

IMAGES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

COMPONENTS_SCHEMA = T.StructType([
    T.StructField("component_id", T.LongType()),
    T.StructField("image", T.StringType()),
    T.StructField("component", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("area", T.LongType()),
    T.StructField("frame_w", T.IntegerType()),
    T.StructField("frame_h", T.IntegerType()),
    T.StructField("detected_at", T.TimestampType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("image", T.StringType()),
    T.StructField("round_id", T.IntegerType()),
    T.StructField("query_score", T.DoubleType()),
    T.StructField("uncertainty", T.DoubleType()),
    T.StructField("diversity", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

PATCH_FEATURES_SCHEMA = T.StructType([
    T.StructField("image", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("mask", T.FloatType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

HEAD_PARAMS_SCHEMA = T.StructType([
    T.StructField("head", T.StringType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])

EPOCH_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("target", T.ArrayType(T.FloatType())),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("proto_logits", T.ArrayType(T.FloatType())),
])

PHOTOS_SCHEMA = T.StructType([
    T.StructField("image", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "leaf_catalog": CATALOG_SCHEMA,
    "submission_list": SUBMISSION_SCHEMA,
    "label_vocab": VOCAB_SCHEMA,
    "leaf_images": IMAGES_SCHEMA,
    "leaf_components": COMPONENTS_SCHEMA,
    "query_scores": SCORES_SCHEMA,
    "patch_features": PATCH_FEATURES_SCHEMA,
    "head_params": HEAD_PARAMS_SCHEMA,
    "epoch_outputs": EPOCH_OUTPUTS_SCHEMA,
    "leaf_photos": PHOTOS_SCHEMA,
}


class MissingInputError(ValueError):
    """A required table or column is absent."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The file's own columns are checked against the schema first, so a table
    that lacks a declared column fails instead of reading back nulls.
    """
    path = table_path(root, name)
    try:
        file_columns = spark.read.parquet(path).columns
    except Exception as exc:  # path missing or unreadable
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"table {name} not found at {path}") from exc
        raise
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in file_columns]
    if missing:
        raise MissingInputError(f"table {name} lacks column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_vocab(spark: SparkSession, root: str) -> list[str]:
    """Class names in class_index order.

    The vocabulary is a fixed, tiny table (one row per class) that decides the
    output schema (one ``y_<class>`` column per class), so it is read to the
    driver once.
    """
    rows = read_table(spark, root, "label_vocab").orderBy("class_index").collect()
    return [r.class_name for r in rows]


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The raw training catalog; fails when it lacks ``image`` or ``labels``."""
    df = read_table(spark, root, "leaf_catalog")
    require_columns(df, ["image", "labels"], "leaf_catalog")
    return df


def read_submission(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "submission_list")
    require_columns(df, ["image", "labels"], "submission_list")
    return df


def read_catalog_and_submission(spark: SparkSession, root: str,
                                extra_columns: bool = False) -> DataFrame:
    """Both catalog tables as one frame with a ``source`` column.

    Text is left untouched (no trimming, no case change), repeats and nulls
    are kept.  With ``extra_columns`` the catalog's other columns pass
    through (null on submission rows).
    """
    train = read_catalog(spark, root)
    sub = read_submission(spark, root)
    train_cols = ["image", "labels", F.lit("train").alias("source"), "ingested_at"]
    sub_cols = ["image", "labels", F.lit("submission").alias("source"),
                F.lit(None).cast("timestamp").alias("ingested_at")]
    if extra_columns:
        extra = [c for c in train.columns if c not in ("image", "labels", "ingested_at")]
        train_cols += extra
        sub_cols += [F.lit(None).cast(train.schema[c].dataType).alias(c) for c in extra]
    return train.select(*train_cols).unionByName(sub.select(*sub_cols))


# ---------------------------------------------------------------- CSV and files

TRAIN_CSV = "train.csv"
SUBMISSION_CSV = "sample_submission.csv"


def _has_files(spark: SparkSession, folder: str, names) -> bool:
    for name in names:
        try:
            spark.read.text(f"{folder.rstrip('/')}/{name}").schema
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise
    return True


def _child_folders_with(spark: SparkSession, root: str, names) -> list[str]:
    """Child folders of ``root`` (sorted) that hold every file in ``names``.

    Lists the files one level down with the binary file source, selecting
    only their paths, so no file is read.
    """
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
                   .load(f"{root.rstrip('/')}/*").select("path"))
        paths = [r.path for r in listing.collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    found = {}
    for path in paths:
        folder, _, name = path.rstrip("/").rpartition("/")
        found.setdefault(folder, set()).add(name)
    return sorted(f for f, have in found.items() if set(names) <= have)


def locate_dataset(spark: SparkSession, root: str, child_folders=None) -> str:
    """The folder holding both catalog CSV files: ``root`` itself, else the
    first child folder that has both (``child_folders`` names the candidates
    in order; by default every child folder, sorted).  Fails otherwise."""
    names = (TRAIN_CSV, SUBMISSION_CSV)
    if _has_files(spark, root, names):
        return root
    if child_folders is not None:
        for c in child_folders:
            folder = f"{root.rstrip('/')}/{c}"
            if _has_files(spark, folder, names):
                return folder
    else:
        hits = _child_folders_with(spark, root, names)
        if hits:
            return hits[0]
    raise MissingInputError(f"no folder under {root} holds both {TRAIN_CSV} and {SUBMISSION_CSV}")


def read_catalog_csv(spark: SparkSession, root: str, child_folders=None) -> tuple[DataFrame, DataFrame]:
    """Training and submission CSV files as string tables (image, labels, ...).

    Header rows name the columns; quotes are escaped by doubling.  Fails when
    a file or the image / labels column is missing.
    """
    folder = locate_dataset(spark, root, child_folders)
    out = []
    for name in (TRAIN_CSV, SUBMISSION_CSV):
        df = (spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
              .csv(f"{folder}/{name}"))
        require_columns(df, ["image", "labels"], name)
        out.append(df)
    return out[0], out[1]


def read_image_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Image files of a folder as (path, modified_at, length, content) rows.

    Uses Spark's binary file source; ``path`` is relative to the folder's
    parent, e.g. ``train_images/<name>``.
    """
    base = folder.rstrip("/")
    parent = base.rsplit("/", 1)[0] + "/"
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(base)
    return files.select(
        F.regexp_replace(F.col("path"), "^.*?" + parent.split("://")[-1].replace(".", r"\."), "").alias("path"),
        F.col("modificationTime").alias("modified_at"), F.col("length"), F.col("content"))

"""Dataset and region profiles: the tables behind class, combination, split
and region charts.

Everything here is an aggregate.  Global scalars (bounds, bin counts) come from
one-row aggregates cross-joined back, so no value ever travels through the
driver and the one-row side has a proven size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_NAMES = ["train_pool", "validation", "test", "initial_labeled", "unlabeled_pool"]
POOLS = ["labeled", "unlabeled", "val", "test"]


def class_distribution(prepared: DataFrame, classes: list[str]) -> DataFrame:
    """Images per vocabulary class (rows whose y_<class> is 1), zeros included."""
    sums = prepared.agg(*[F.sum(F.col(f"y_{c}").cast("long")).alias(f"n{i}")
                          for i, c in enumerate(classes)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("class_index"), F.lit(c).alias("class_name"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("images"))
        for i, c in enumerate(classes)]))
    return sums.select(stack.alias("s")).select("s.*")


def class_distribution_by_pool(prepared: DataFrame, classes: list[str],
                               pools=POOLS) -> DataFrame:
    """Images per (pool, class) with each class's share of its pool."""
    spark = prepared.sparkSession
    grid = spark.createDataFrame([(p, i, c) for p in pools for i, c in enumerate(classes)],
                                 "pool string, class_index int, class_name string")
    per_pool = prepared.groupBy("pool").agg(
        F.count(F.lit(1)).alias("pool_rows"),
        *[F.sum(F.col(f"y_{c}").cast("long")).alias(f"n{i}") for i, c in enumerate(classes)])
    long = per_pool.select("pool", "pool_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("class_index"), F.col(f"n{i}").alias("images"))
        for i in range(len(classes))])).alias("s")).select("pool", "pool_rows", "s.*")
    return (grid.join(long, ["pool", "class_index"], "left")
            .select("pool", "class_name",
                    F.coalesce("images", F.lit(0)).cast("long").alias("images"),
                    F.coalesce(F.try_divide(F.col("images").cast("double"), F.col("pool_rows")),
                               F.lit(0.0)).alias("share")))


def top_label_combos(prepared: DataFrame, k: int = 12) -> DataFrame:
    """The k most frequent label combinations, ties by combination ascending."""
    counts = prepared.groupBy("label_combo").agg(F.count(F.lit(1)).alias("images"))
    top = counts.orderBy(F.col("images").desc(), F.col("label_combo").asc()).limit(k)
    return rank_rows(top, ["images"], ["label_combo"], ["label_combo", "images"])


def rank_rows(df: DataFrame, desc_cols, asc_cols, keep) -> DataFrame:
    """Number an already-cut top-k result 1..k (k is small and bounded)."""
    from pyspark.sql import Window
    w = Window.orderBy(*[F.col(c).desc() for c in desc_cols], *[F.col(c).asc() for c in asc_cols])
    return df.select(F.row_number().over(w).cast("int").alias("rank"), *keep)


def split_counts(prepared: DataFrame) -> DataFrame:
    """One row with the four pool counts."""
    return prepared.agg(*[F.count_if(F.col("pool") == p).alias(p) for p in POOLS])


def split_sizes(prepared: DataFrame) -> DataFrame:
    """Images in each of the five named splits."""
    c = split_counts(prepared)
    stack = F.explode(F.array(
        F.struct(F.lit("train_pool").alias("split"), (F.col("labeled") + F.col("unlabeled")).alias("images")),
        F.struct(F.lit("validation").alias("split"), F.col("val").alias("images")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("images")),
        F.struct(F.lit("initial_labeled").alias("split"), F.col("labeled").alias("images")),
        F.struct(F.lit("unlabeled_pool").alias("split"), F.col("unlabeled").alias("images"))))
    return c.select(stack.alias("s")).select("s.split", F.col("s.images").cast("long").alias("images"))


def dataset_summary(prepared: DataFrame, classes: list[str]) -> DataFrame:
    """One-row summary: images, classes, multi/single-label, combinations, split sizes."""
    return prepared.agg(
        F.count(F.lit(1)).alias("num_images"),
        F.lit(len(classes)).cast("int").alias("num_classes"),
        F.count_if("is_multilabel").alias("num_multilabel_images"),
        F.count_if(~F.col("is_multilabel")).alias("num_singlelabel_images"),
        F.count_distinct("label_combo").alias("num_unique_label_combinations"),
        F.count_if(F.col("pool").isin("labeled", "unlabeled")).alias("train_pool"),
        F.count_if(F.col("pool") == "val").alias("validation"),
        F.count_if(F.col("pool") == "test").alias("test"),
        F.count_if(F.col("pool") == "labeled").alias("initial_labeled"),
        F.count_if(F.col("pool") == "unlabeled").alias("unlabeled_pool"))


def dataset_report(prepared: DataFrame, classes: list[str], top_k: int = 12) -> DataFrame:
    """All dataset profile entries as (section, name, value) rows."""
    cls = class_distribution(prepared, classes).select(
        F.lit("class").alias("section"), F.col("class_name").alias("name"), F.col("images").alias("value"))
    combo = top_label_combos(prepared, top_k).select(
        F.lit("combo").alias("section"), F.col("label_combo").alias("name"), F.col("images").alias("value"))
    split = split_sizes(prepared).select(
        F.lit("split").alias("section"), F.col("split").alias("name"), F.col("images").alias("value"))
    summary_cols = ["num_images", "num_classes", "num_multilabel_images",
                    "num_singlelabel_images", "num_unique_label_combinations"]
    summ = dataset_summary(prepared, classes).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("long").alias("value")) for c in summary_cols
    ])).alias("s")).select(F.lit("summary").alias("section"), "s.name", "s.value")
    return cls.unionByName(combo).unionByName(split).unionByName(summ)


def table_shapes(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Rows and columns per named table; an absent table is 0 by 0."""
    parts = []
    spark = None
    for name, df in tables.items():
        if df is None:
            continue
        spark = df.sparkSession
        parts.append(df.agg(F.count(F.lit(1)).alias("num_rows"))
                     .select(F.lit(name).alias("table_name"), "num_rows",
                             F.lit(len(df.columns)).cast("int").alias("num_columns")))
    absent = [(n, 0, 0) for n, df in tables.items() if df is None]
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    if absent:
        a = spark.createDataFrame(absent, "table_name string, num_rows long, num_columns int")
        out = a if out is None else out.unionByName(a)
    return out


def histogram(values: DataFrame, value_col: str, bins=None, min_bins: int = 5,
              max_bins: int = 20, count_name: str = "count") -> DataFrame:
    """Equal-width histogram with NumPy's bin rules, empty bins included.

    ``bins`` fixes the bin count; when None it is
    ``min(max_bins, max(min_bins, distinct values))``.  Bins run from the
    smallest to the largest value (a constant column spans value +- 0.5), are
    closed below and open above, except the last, which is closed.
    """
    v = values.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    nbins = F.lit(int(bins)) if bins is not None else \
        F.least(F.lit(max_bins), F.greatest(F.lit(min_bins), F.count_distinct("v")))
    stats = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), nbins.alias("nb"))
    stats = stats.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        F.col("nb").cast("int").alias("nb"))

    def edge(i):
        return F.when(i >= F.col("nb"), F.col("hi")).otherwise(
            i * ((F.col("hi") - F.col("lo")) / F.col("nb")) + F.col("lo"))

    raw = F.least(F.col("nb") - 1,
                  F.floor((F.col("v") - F.col("lo")) * F.col("nb") / (F.col("hi") - F.col("lo"))).cast("int"))
    binned = v.crossJoin(F.broadcast(stats.filter(F.col("lo").isNotNull()))).withColumn("b0", raw)
    binned = binned.withColumn("b1", F.when(F.col("v") < edge(F.col("b0")), F.col("b0") - 1).otherwise(F.col("b0")))
    binned = binned.withColumn("bin", F.when((F.col("v") >= edge(F.col("b1") + 1)) & (F.col("b1") != F.col("nb") - 1),
                                             F.col("b1") + 1).otherwise(F.col("b1")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = stats.filter(F.col("lo").isNotNull()).select(
        "lo", "hi", "nb", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
            .orderBy("bin"))

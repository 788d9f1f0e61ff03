"""Jobs that complete and check the labels of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.vectors import dot_literal, sigmoid
from canopy.operators import scoring as S
from canopy.operators.label_errors import label_suspicions
from canopy.plans.prepare import prepare
from canopy.plans.training_jobs import fit_on_pooled
from canopy.session import fresh_dir, materialize
from canopy.sources import tables


def feature_means(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Pooled features of every image, written out, and their length."""
    features = tables.read_table(spark, root, "patch_features")
    known = features.where("features IS NOT NULL").select(F.size("features")).first()
    dims = known[0] if known else 0
    return materialize(S.masked_mean_pool(features, dims)), dims


def labelled_collection(spark: SparkSession, root: str) -> DataFrame:
    """Every image with labels: recorded ones where they may be used, else those of heads fitted on the labeled pool."""
    prep = prepare(spark, root)
    pooled, dims = feature_means(spark, root)
    heads = fit_on_pooled(spark, prep, pooled, dims, fresh_dir(spark, "labelled_collection")).heads
    p = [sigmoid(dot_literal(F.col("pooled"), w, b)) for w, b in zip(heads.classifier_w, heads.classifier_b)]
    rated = pooled.where("valid_slots > 0").select("image", F.array(*p).alias("p"))
    named = F.arrays_zip(F.col("p"), F.array(*map(F.lit, prep.classes)).alias("name"))
    likely = F.transform(F.filter(named, lambda c: c["p"] >= S.THRESHOLD), lambda c: c["name"])
    likeliest = F.get(F.array(*map(F.lit, prep.classes)), F.array_position("p", F.array_max("p")).cast("int") - 1)
    guessed = F.when(F.size(likely) > 0, likely).otherwise(F.array(likeliest))
    open_ = F.col("pool") == "unlabeled"
    return prep.rows.join(rated, "image", "left").select(
        "image", "pool", F.when(~open_, "recorded").when(F.col("p").isNotNull(), "model").otherwise("none").alias("source"),
        F.when(~open_, F.col("label_list")).when(F.col("p").isNotNull(), guessed).alias("label_list"), F.when(open_, F.col("p")).alias("probabilities"))


def suspicious_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every image with features, with how strongly these contradict its labels."""
    prep = prepare(spark, root)
    pooled, dims = feature_means(spark, root)
    target = F.array(*[F.col(f"y_{c}") for c in prep.classes])
    rows = prep.rows.select("image", "labels", target.alias("target")).join(
        pooled.where("valid_slots > 0").select("image", F.col("pooled").alias("features")), "image")
    return label_suspicions(rows, prep.classes, dims).select("image", "labels", "probabilities", "suspicion", "suspect_class")

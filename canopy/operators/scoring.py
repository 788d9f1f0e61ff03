"""Vector scoring: pooling patch features, linear heads, projection, prototypes.

Heads are small parameter tables (``head, row_index, weights, bias``).  They
are read as model parameters and applied as literal expressions, except the
projection, whose exact GELU needs ``erf``: that runs as a vectorised pandas
UDF over Arrow batches with the weights shipped in the closure.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.shipping import ship_by_value
from canopy.functions.vectors import dot_literal, element, float_array, norm, sigmoid

ship_by_value(__name__)

THRESHOLD = 0.5
NORM_EPS = 1e-12


@dataclass
class Heads:
    """Parameters of the classifier, projection and prototype heads."""

    classifier_w: np.ndarray      # (C, D)
    classifier_b: np.ndarray      # (C,)
    hidden_w: np.ndarray          # (H, D)
    hidden_b: np.ndarray          # (H,)
    out_w: np.ndarray             # (E, H)
    out_b: np.ndarray             # (E,)
    prototypes: np.ndarray        # (C, E)

    @staticmethod
    def from_frame(df: DataFrame) -> "Heads":
        """Read a head-parameter table (a few dozen rows) into arrays."""
        rows = df.dropDuplicates(["head", "row_index"]).collect()
        by = {}
        for r in rows:
            by.setdefault(r.head, []).append((r.row_index, list(r.weights), r.bias))

        def mat(name):
            items = sorted(by.get(name, []))
            w = np.array([i[1] for i in items], dtype=np.float64)
            b = np.array([0.0 if i[2] is None else i[2] for i in items], dtype=np.float64)
            return w, b
        cw, cb = mat("classifier")
        hw, hb = mat("proj_hidden")
        ow, ob = mat("proj_out")
        pw, _ = mat("prototype")
        return Heads(cw, cb, hw, hb, ow, ob, pw)

    def rows(self) -> list[tuple]:
        """The parameters as (head, row_index, weights, bias) rows."""
        out = []
        for name, w, b in (("classifier", self.classifier_w, self.classifier_b),
                           ("proj_hidden", self.hidden_w, self.hidden_b),
                           ("proj_out", self.out_w, self.out_b)):
            out += [(name, i, [float(v) for v in w[i]], float(b[i])) for i in range(len(w))]
        out += [("prototype", i, [float(v) for v in self.prototypes[i]], None)
                for i in range(len(self.prototypes))]
        return out


def masked_mean_pool(patch_features: DataFrame, dims: int) -> DataFrame:
    """Mean of each image's valid patch vectors.

    Exact repeated rows count once; null features count as mask 0.  Per
    dimension: sum(features * mask) / max(sum(mask), 1), as a partial
    aggregate per image.  Output: image, valid_slots (double), pooled.
    """
    rows = patch_features.dropDuplicates()
    mask = F.when(F.col("features").isNull(), F.lit(0.0)).otherwise(F.col("mask").cast("double"))
    sums = [F.sum(F.coalesce(element(F.col("features"), d), F.lit(0.0)) * mask).alias(f"_s{d}")
            for d in range(dims)]
    agg = rows.groupBy("image").agg(F.sum(mask).alias("valid_slots"), *sums)
    denom = F.greatest(F.col("valid_slots"), F.lit(1.0))
    return agg.select("image", F.col("valid_slots").cast("double"),
                      float_array([F.col(f"_s{d}") / denom for d in range(dims)]).alias("pooled"))


def masked_mean_pool_bags(bags: DataFrame, features: str = "features", mask: str = "patch_mask") -> DataFrame:
    """Masked mean of one bag row per image, without regrouping.

    ``features`` is an array of slot vectors and ``mask`` the slot validity;
    the mean is sum(v * mask) / max(sum(mask), 1) per dimension, computed
    with higher-order array functions inside the row.
    """
    valid = F.aggregate(mask, F.lit(0.0), lambda acc, m: acc + m.cast("double"))
    pairs = F.arrays_zip(F.col(features).alias("v"), F.col(mask).alias("m"))
    dims = F.size(F.get(F.col(features), 0))
    zero = F.array_repeat(F.lit(0.0), dims)
    summed = F.aggregate(pairs, zero, lambda acc, p: F.zip_with(
        acc, F.coalesce(p["v"], F.array_repeat(F.lit(0.0).cast("float"), dims)),
        lambda a, x: a + x.cast("double") * F.coalesce(p["m"], F.lit(0.0)).cast("double")))
    denom = F.greatest(valid, F.lit(1.0))
    return bags.select("*", valid.alias("valid_slots"),
                       F.transform(summed, lambda x: (x / denom).cast("float")).alias("pooled"))


def score_classes(pooled: DataFrame, heads: Heads, threshold: float = THRESHOLD,
                  features: str = "pooled") -> DataFrame:
    """Linear logits, sigmoid probabilities and 0/1 predictions per class."""
    logits = [dot_literal(F.col(features), heads.classifier_w[c], heads.classifier_b[c])
              for c in range(len(heads.classifier_w))]
    probs = [sigmoid(z).cast("float") for z in logits]
    return pooled.select(
        "image",
        float_array(logits).alias("logits"),
        F.array(*probs).alias("prob"),
        F.array(*[(p >= F.lit(threshold).cast("float")).cast("int") for p in probs]).alias("pred"))


def explain_logits(patch_features: DataFrame, heads: Heads, classes: list[str]) -> DataFrame:
    """``image, slot, class_name, contribution, is_strongest`` for every valid patch and class.

    The pooled vector is a mean over patches, so a class logit is the sum of its
    patches' contributions and the bias.  Rows count as in :func:`masked_mean_pool`.
    """
    rows = patch_features.dropDuplicates().where("features IS NOT NULL AND mask > 0")
    mask = F.col("mask").cast("double")
    parts = [F.sum(mask * dot_literal(F.col("features"), w)).alias(f"_c{i}") for i, w in enumerate(heads.classifier_w)]
    slots = rows.groupBy("image", "slot").agg(F.sum(mask).alias("_m"), *parts)
    slots = slots.withColumn("_share", F.greatest(F.sum("_m").over(Window.partitionBy("image")), F.lit(1.0)))
    each = slots.select("image", "slot", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class_name"), (F.col(f"_c{i}") / F.col("_share")).alias("contribution")) for i, c in enumerate(classes)])).alias("s"))
    best = F.max(F.struct("contribution", -F.col("slot"))).over(Window.partitionBy("image", "class_name"))
    return each.select("image", "slot", "s.*").withColumn("is_strongest", best == F.struct("contribution", -F.col("slot")))


def _erf(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erf, otypes=[np.float64])(x)


def project(x: np.ndarray, heads: Heads) -> np.ndarray:
    """Two-layer projection with exact GELU and unit-length output (NumPy)."""
    a = x @ heads.hidden_w.T + heads.hidden_b
    h = a * (1.0 + _erf(a / math.sqrt(2.0))) / 2.0
    z = h @ heads.out_w.T + heads.out_b
    n = np.maximum(np.linalg.norm(z, axis=1, keepdims=True), NORM_EPS)
    return z / n


def projection_udf(heads: Heads):
    dims = heads.hidden_w.shape[1]

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _project(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype=object)
        x = np.stack([np.asarray(v, dtype=np.float64) if v is not None else np.zeros(dims)
                      for v in col])
        out = project(x, heads).astype(np.float32)
        return pd.Series(list(out))
    return _project


def project_embeddings(pooled: DataFrame, heads: Heads, features: str = "pooled") -> DataFrame:
    """Unit-length embedding of each pooled vector: image, embedding."""
    return pooled.select("image", projection_udf(heads)(F.col(features)).alias("embedding"))


def prototype_similarity(embedded: DataFrame, heads: Heads) -> DataFrame:
    """Cosine of each embedding with each class prototype: image, proto_logits."""
    e = F.col("embedding")
    dims = heads.prototypes.shape[1]
    e_norm = F.greatest(norm([element(e, i) for i in range(dims)]), F.lit(NORM_EPS))
    sims = []
    for p in heads.prototypes:
        p_norm = max(float(np.linalg.norm(p)), NORM_EPS)
        sims.append(dot_literal(e, p) / (e_norm * F.lit(p_norm)))
    return embedded.select("image", float_array(sims).alias("proto_logits"))


def class_weights(labeled: DataFrame, classes: list[str], use_sqrt: bool = True,
                  max_weight: float = 10.0, target: Column | None = None) -> DataFrame:
    """Positive-class weight per class from the given (labeled) rows.

    raw = 1 when a class has no positives, else max(1, neg / (pos + 1e-6));
    used = min(max_weight, max(1, sqrt(raw))).  An empty input gives zero
    counts and weight 1.  ``target`` overrides the y_ columns with an array.
    """
    def y(i, c):
        return element(target, i) if target is not None else F.col(f"y_{c}").cast("double")
    agg = labeled.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.sum(F.when(y(i, c) == 1.0, 1).otherwise(0)).alias(f"_p{i}")
                        for i, c in enumerate(classes)])
    stacked = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("class_index"), F.lit(c).alias("class_name"),
                 F.coalesce(F.col(f"_p{i}"), F.lit(0)).cast("long").alias("positive_count"))
        for i, c in enumerate(classes)])).alias("s")).select("_n", "s.*")
    pos = F.col("positive_count")
    neg = (F.col("_n") - pos).cast("long")
    raw = F.when(pos == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(1.0), neg / (pos + F.lit(1e-6))))
    used = F.sqrt(raw) if use_sqrt else raw
    return stacked.select("class_index", "class_name", "positive_count", neg.alias("negative_count"),
                          raw.alias("raw_pos_weight"),
                          F.least(F.lit(max_weight), F.greatest(F.lit(1.0), used)).alias("used_pos_weight"))

"""Rate unlabeled images by the model's own view of them, without outside scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.vectors import dot_literal, element, mean_entropy, norm
from canopy.operators import scoring as S


def rate_images(pooled: DataFrame, heads: S.Heads, labeled: DataFrame, classes: list[str]) -> DataFrame:
    """``image, uncertainty, diversity, class_balance, query_score`` of every image with a valid patch.

    ``uncertainty`` is the mean entropy of the class probabilities; ``diversity``
    half of one minus the cosine between the image's embedding and the mean embedding of
    the labeled images; ``class_balance`` the predicted classes' mean rarity among labeled
    images.  ``query_score`` is their sum.  Of all images, only those in
    ``labeled`` have their labels read.
    """
    rated = pooled.where("valid_slots > 0")
    embedded = S.project_embeddings(rated, heads)
    size = len(heads.out_w)
    centre = embedded.join(labeled.select("image"), "image", "left_semi").agg(
        *[F.avg(element(F.col("embedding"), i)) for i in range(size)]).first()
    centre = np.array([x or 0.0 for x in centre])
    shares = [x or 0.0 for x in labeled.agg(*[F.avg(F.col(f"y_{c}").cast("double")) for c in classes]).first()]

    length = norm([element(F.col("embedding"), i) for i in range(size)]) * float(np.linalg.norm(centre))
    cosine = F.when(length > 0, dot_literal(F.col("embedding"), centre) / length).otherwise(0.0)
    p = [element(F.col("prob"), i) for i in range(len(classes))]
    rare = sum((x * (1 - share) for x, share in zip(p, shares)), F.lit(0.0))
    return (S.score_classes(rated, heads).join(embedded, "image")
            .select("image", mean_entropy(p).alias("uncertainty"), ((1 - cosine) / 2).alias("diversity"),
                    F.coalesce(F.try_divide(rare, sum(p, F.lit(0.0))), F.lit(0.0)).alias("class_balance"))
            .withColumn("query_score", F.col("uncertainty") + F.col("diversity") + F.col("class_balance")))

"""Keep the current row per key out of a feed with late, repeated and corrected rows.

Both feeds (catalog and scores) resolve versions with a max/min over an
ordering struct, which Spark runs as a partial (map-side) aggregate followed
by a final aggregate: one hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_version_order() -> list:
    """Ordering fields of a catalog version, smallest first = current.

    Latest ``ingested_at`` wins; at equal time the smaller ``labels`` wins,
    with null labels last.
    """
    return [
        (-F.unix_micros("ingested_at")).alias("neg_ingested"),
        F.col("labels").isNull().alias("labels_null"),
        F.col("labels").alias("labels_key"),
    ]


def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per image: its current catalog row.

    Exact repeats collapse naturally (they share the same ordering key).
    Output keeps image, labels, captured_at and ingested_at of the chosen row.
    """
    best = F.min(F.struct(*catalog_version_order(), F.col("labels"),
                          F.col("captured_at"), F.col("ingested_at"))).alias("best")
    return (catalog.groupBy("image").agg(best)
            .select("image", "best.labels", "best.captured_at", "best.ingested_at"))


def valid_score(col: str = "query_score"):
    """True when a score is present and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per (image, round_id): the current score row.

    Latest ``scored_at`` wins; exact repeats count once; a remaining tie goes
    to the larger score, NaN and null lowest.  ``query_score`` keeps NaN as
    NaN; use :func:`valid_score` to treat it as missing.
    """
    key = F.struct(
        F.col("scored_at"),
        valid_score().alias("valid"),
        F.when(valid_score(), F.col("query_score")).alias("clean"),
        F.isnan(F.col("query_score")).alias("is_nan"),
        F.col("query_score"),
        F.col("uncertainty"),
        F.col("diversity"),
    )
    return (scores.groupBy("image", "round_id").agg(F.max(key).alias("best"))
            .select("image", "round_id", "best.query_score", "best.uncertainty",
                    "best.diversity", "best.scored_at"))

"""Exact, reproducible stratified splits.

A draw of ``m`` rows out of ``N`` gives each stratum of ``c`` rows
``floor(c * m / N)`` places, hands the leftover places one each to the strata
with the largest remainders (ties by stratum name), and inside a stratum takes
the rows with the smallest ``md5("<seed>:<stage>:<key>")`` (ties by key).
A stage is stratified only when every stratum holds at least two rows;
otherwise its whole input is one stratum.

Scale: no task ever ranks a whole stratum.  A row's hash prefix names a bucket
of its stratum; rows are counted per (stratum, bucket) with a partial
aggregate, and cumulative counts over that small table say how many rows
precede each bucket.  A row's place in its stratum is that number plus its
place within the bucket, so joins and windows run on (stratum, bucket).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.running import running_totals
from canopy.session import materialize

TEST_FRACTION = 0.10
VAL_FRACTION = 0.10
SEED_FRACTION = 0.05
RANDOM_SEED = 42

# Hex digits of the md5 prefix that name a bucket: 16**4 buckets per stratum.
BUCKET_HEX_DIGITS = 4

# Up to this many strata, one task ranks their remainders.
STRATA_PER_TASK = 200_000

_ALL = "__all__"


@dataclass
class StageCheck:
    """Outcome of the stratification check on one stage's input."""

    stage: str
    input_rows: int
    strata: int
    smallest_stratum: int | None

    @property
    def stratified(self) -> bool:
        return self.smallest_stratum is not None and self.smallest_stratum >= 2


def stratify_check(df: DataFrame, stratum: str, stage: str) -> StageCheck:
    """Row count, stratum count and smallest stratum of one stage's input."""
    row = (df.groupBy(stratum).agg(F.count(F.lit(1)).alias("c"))
           .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"), F.min("c").alias("smallest"))
           .collect()[0])
    return StageCheck(stage, int(row.n or 0), int(row.k or 0),
                      None if row.smallest is None else int(row.smallest))


def holdout_size(n: int, fraction: float) -> int:
    """ceil(fraction * n), in doubles."""
    return int(math.ceil(fraction * n))


def val_size(n: int, n_test: int, val_fraction: float = VAL_FRACTION,
             test_fraction: float = TEST_FRACTION) -> int:
    """Validation draw from what is left after the test draw, computed in doubles."""
    return int(math.ceil((val_fraction / (1.0 - test_fraction)) * (n - n_test)))


def seed_size(n_full: int, n_pool: int, fraction: float = SEED_FRACTION) -> int:
    """max(1, min(round-half-even(fraction * N), pool)); 5% of the full table."""
    return max(1, min(int(round(fraction * n_full)), n_pool))


def _hash(key: str, seed: int, stage: str):
    return F.md5(F.concat(F.lit(f"{seed}:{stage}:"), F.col(key).cast("string")))


def _quotas(strata: DataFrame, m: int, n: int, ranked_at_once: bool) -> DataFrame:
    """Largest-remainder quota per stratum from (_s, _c) counts.

    Remainders are ranked in one task if there are few strata, else by
    running totals over their sorted table.
    """
    prod = F.col("_c").cast("decimal(38,0)") * F.lit(m).cast("decimal(38,0)")
    strata = (strata
              .withColumn("_base", F.expr(f"cast(_c as decimal(38,0)) * {m} div {max(n, 1)}").cast("long"))
              .withColumn("_rem", (prod % F.lit(max(n, 1))).cast("long")))
    if not ranked_at_once:
        strata = materialize(strata)
        left = m - (strata.agg(F.sum("_base")).first()[0] or 0)
        ranked = running_totals(strata.withColumn("_one", F.lit(1)), [], [F.desc("_rem"), "_s"], {"_rank": "_one"})
        return ranked.select("_s", (F.col("_base") + (F.col("_rank") <= left).cast("long")).alias("_quota"))
    whole = Window.partitionBy()
    by_rem = Window.orderBy(F.col("_rem").desc(), F.col("_s").asc())
    return (strata
            .withColumn("_left", F.lit(m) - F.sum("_base").over(whole))
            .withColumn("_quota", F.col("_base") + (F.row_number().over(by_rem) <= F.col("_left")).cast("long"))
            .select("_s", "_quota"))


def stratified_draw(df: DataFrame, key: str, stratum: str, m: int, check: StageCheck,
                    seed: int = RANDOM_SEED, stage: str = "test",
                    out_col: str = "selected", bucket_digits: int = BUCKET_HEX_DIGITS,
                    strata_per_task: int = STRATA_PER_TASK) -> DataFrame:
    """Flag exactly ``m`` rows of ``df`` (all rows if ``m`` covers them).

    Returns ``df`` with a boolean ``out_col``.  ``check`` is the stage's
    :func:`stratify_check` result, which supplies N and the fallback decision.
    """
    n = check.input_rows
    m = max(0, min(m, n))
    rows = (df.withColumn("_s", F.col(stratum) if check.stratified else F.lit(_ALL))
            .withColumn("_h", _hash(key, seed, stage))
            .withColumn("_b", F.substring("_h", 1, bucket_digits)))

    counts = rows.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    quotas = _quotas(counts.groupBy("_s").agg(F.sum("_n").alias("_c")), m, n, check.strata <= strata_per_task)
    earlier = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .join(quotas, "_s")
               .select("_s", "_b", (F.col("_quota") - F.col("_before")).alias("_places")))

    within = Window.partitionBy("_s", "_b").orderBy("_h", key)
    return (rows.join(buckets, ["_s", "_b"])
            .withColumn(out_col, F.row_number().over(within) <= F.col("_places"))
            .select(*df.columns, out_col))


@dataclass
class SplitResult:
    """Pool assignment plus the per-stage checks and sizes."""

    pools: DataFrame          # key, stratum, pool
    checks: list[StageCheck]
    sizes: dict[str, int]


def split_dataset(df: DataFrame, key: str = "image", stratum: str = "label_combo",
                  seed: int = RANDOM_SEED, test_fraction: float = TEST_FRACTION,
                  val_fraction: float = VAL_FRACTION, seed_fraction: float = SEED_FRACTION,
                  bucket_digits: int = BUCKET_HEX_DIGITS) -> SplitResult:
    """Assign each row to test, val, labeled (the seed) or unlabeled.

    Stages run in order on what the previous ones left: test draws
    ceil(0.10 N) of all rows, val ceil((0.10 / 0.90)(N - n_test)) of the rest,
    the seed max(1, min(round-half-even(0.05 N), pool)) of what remains; the
    rest is unlabeled.  Each stage re-checks its own strata.  Every stage's
    result is checkpointed, so later stages never recompute earlier ones.
    """
    base = df.select(key, stratum)

    c_test = stratify_check(base, stratum, "test")
    n_full = c_test.input_rows
    n_test = holdout_size(n_full, test_fraction)
    t = materialize(stratified_draw(base, key, stratum, n_test, c_test, seed, "test",
                                    "_in", bucket_digits))
    rest = t.filter(~F.col("_in")).select(key, stratum)

    c_val = stratify_check(rest, stratum, "val")
    n_val = val_size(n_full, n_test, val_fraction, test_fraction)
    v = materialize(stratified_draw(rest, key, stratum, n_val, c_val, seed, "val",
                                    "_in", bucket_digits))
    pool = v.filter(~F.col("_in")).select(key, stratum)

    c_seed = stratify_check(pool, stratum, "seed")
    n_seed = seed_size(n_full, c_seed.input_rows, seed_fraction)
    s = stratified_draw(pool, key, stratum, n_seed, c_seed, seed, "seed", "_in", bucket_digits)

    pools = (t.filter("_in").select(key, stratum, F.lit("test").alias("pool"))
             .unionByName(v.filter("_in").select(key, stratum, F.lit("val").alias("pool")))
             .unionByName(s.select(key, stratum, F.when(F.col("_in"), "labeled")
                                   .otherwise("unlabeled").alias("pool"))))
    n_seed_taken = min(n_seed, c_seed.input_rows)
    sizes = {"test": min(n_test, n_full), "val": min(n_val, c_val.input_rows),
             "labeled": n_seed_taken, "unlabeled": c_seed.input_rows - n_seed_taken}
    return SplitResult(materialize(pools), [c_test, c_val, c_seed], sizes)

"""Persistent state for labelling rounds, snapshots, manifests and reports.

Pool state is immutable Parquet: every attempt at a round writes its pools, in
one job, to a new folder ``state/round_id=<r>/attempt=<id>``; only after that
write succeeds does a commit row in ``commits/round_id=<r>`` name the folder.
Readers take the round's newest commit, so an attempt that stopped half-way
never shows, and committing a round again never changes files that someone is
reading.  Only Spark's own readers and writers are used, so the same code runs
on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_POOLS = ("labeled", "unlabeled")
OPTIONAL_POOLS = ("val", "test")
COMMIT_SCHEMA = "pools array<string>, attempt string, committed_at timestamp"


class StateError(ValueError):
    """A required pool, round or file is missing."""


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def _stack_pools(pools: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in pools.items():
        part = df.withColumn("pool", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


class PoolStore:
    """Round-by-round pool state below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def state_dir(self) -> str:
        return f"{self.root}/state"

    @property
    def commit_dir(self) -> str:
        return f"{self.root}/commits"

    def _folder(self, round_id: int, attempt: str) -> str:
        return f"{self.state_dir}/round_id={round_id}/attempt={attempt}"

    def save(self, round_id: int, pools: dict[str, DataFrame], commit: bool = True) -> None:
        """Write all given pools of a round in one job, then commit the round.

        Labeled and unlabeled pools are required.  With ``commit=False`` the
        data is written but the round stays invisible (used to model a stop).
        """
        for name in REQUIRED_POOLS:
            if name not in pools or pools[name] is None:
                raise StateError(f"pool {name} is required to save a round")
        attempt = self.write_pools(round_id, pools)
        if commit:
            self.commit(round_id, attempt, sorted(k for k, v in pools.items() if v is not None))

    def write_pools(self, round_id: int, pools: dict[str, DataFrame]) -> str:
        """Write pools to a new folder that no reader sees yet; returns the attempt's id."""
        attempt = uuid.uuid4().hex
        present = {k: v for k, v in pools.items() if v is not None}
        _stack_pools(present).write.partitionBy("pool").parquet(self._folder(round_id, attempt))
        return attempt

    def commit(self, round_id: int, attempt: str, pool_names: list[str]) -> None:
        """Make an attempt the round's current state."""
        row = [(pool_names, attempt, dt.datetime.now(dt.timezone.utc))]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.commit_dir}/round_id={round_id}"))

    def committed_rounds(self) -> DataFrame:
        """The newest commit of each round."""
        if not path_exists(self.spark, self.commit_dir):
            return self.spark.createDataFrame([], COMMIT_SCHEMA + ", round_id int")
        newest = F.max(F.struct("committed_at", "attempt", "pools")).alias("c")
        return (self.spark.read.parquet(self.commit_dir).groupBy("round_id").agg(newest)
                .select("c.pools", "c.attempt", "c.committed_at", "round_id"))

    def latest_round(self, before: int | None = None) -> int | None:
        """Newest committed round, or the newest one before a given round."""
        rounds = self.committed_rounds()
        if before is not None:
            rounds = rounds.filter(F.col("round_id") < before)
        return rounds.agg(F.max("round_id").alias("r")).collect()[0].r

    def load(self, round_id: int | None = None) -> DataFrame:
        """Pools of a committed round (the latest by default) with a ``pool`` column.

        Fails when no round is committed or the round lacks a required pool.
        Val and test pools that the round did not write come from round 0;
        if round 0 lacks them too they load as empty.
        """
        commits = {r.round_id: r for r in self.committed_rounds().collect()}
        if round_id is None:
            if not commits:
                raise StateError(f"no committed pool state below {self.root}")
            round_id = max(commits)
        if round_id not in commits:
            raise StateError(f"round {round_id} is not committed below {self.root}")
        names = commits[round_id].pools
        for req in REQUIRED_POOLS:
            if req not in names:
                raise StateError(f"round {round_id} has no {req} pool")
        df = self.spark.read.parquet(self._folder(round_id, commits[round_id].attempt))
        missing = [p for p in OPTIONAL_POOLS if p not in names]
        if missing and round_id != 0 and 0 in commits:
            have0 = [p for p in missing if p in commits[0].pools]
            if have0:
                base = self.spark.read.parquet(self._folder(0, commits[0].attempt)).filter(F.col("pool").isin(have0))
                df = df.unionByName(base, allowMissingColumns=True)
        return df.withColumn("round_id", F.lit(round_id).cast("int"))


class SnapshotStore:
    """Named per-round snapshots, partitioned by round and snapshot name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, round_id: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/round_id={round_id}/snapshot={name}")

    def read(self, round_id: int | None = None) -> DataFrame:
        df = self.spark.read.option("mergeSchema", "true").option("basePath", self.root).parquet(self.root)
        if round_id is not None:
            df = df.filter(F.col("round_id") == round_id)
        return df


def write_document(path: str, **parts: DataFrame) -> None:
    """Write small reports as one JSON document that lists each report's rows under its name."""
    document = None
    for name, rows in parts.items():
        part = rows.agg(F.collect_list(F.struct("*")).alias(name))
        document = part if document is None else document.crossJoin(part)
    write_json(document, path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a small report as one JSON document (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)

"""Session helpers: building a session, the shared work folder and lineage cuts.

Jobs write their side outputs (pools, snapshots, manifests, reports) below a
work root.  On a cluster that root must be shared storage, so it is taken from
the session: ``spark.checkpoint.dir`` when the cluster names one, else the SQL
warehouse folder.  Every run writes below a fresh, uniquely named folder and
never deletes anything it did not create.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "canopy-work"


def build_session(master: str | None = None, app_name: str = "canopy",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Let adaptive execution size shuffle partitions from measured
               # data (about 128 MB each) instead of a fixed count.
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Uses the checkpoint folder named by the session.  When none is set (a
    local session or a test), falls back to a folder under the SQL warehouse
    and registers it as the checkpoint folder, so ``checkpoint()`` works.
    """
    base = _checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/" + WORK_SUBDIR
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder below the work root for one job run."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder.

    Used between dependent stages (the three split draws, labelling rounds)
    so a lost executor recomputes from the checkpoint, not from the raw scan,
    and so later stages do not re-run earlier ones.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage.  This suits steps whose
    results are collected or checkpointed; a DataFrame run again shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table below a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"

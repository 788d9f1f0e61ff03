"""A keyed table kept as a row of readable versions.

Rows lie in file groups by a hash of their key.  A new version writes only the groups
that its changes touch and refers to the earlier files for all others, so the
cost of a small change follows the groups it touches, not the table.  Files are never
overwritten: whoever reads an old version goes on undisturbed, and a version
shows only once all its files are written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.session import materialize
from canopy.sources.stores import StateError, path_exists

GROUPS = 16
_ENTRY = "file_group int, folder string, num_groups int, table_schema string"


class VersionedTable:
    """Versions 0, 1, 2, ... of a table below one folder; rows of equal ``key`` share a file group.

    Any number of jobs may read; one at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def latest(self) -> int | None:
        """Number of the newest complete version."""
        if not path_exists(self.spark, f"{self.root}/versions"):
            return None
        return self.spark.read.parquet(f"{self.root}/versions").agg(F.max("version")).first()[0]

    def _entries(self, version: int | None) -> tuple[int, dict[int, str], int, T.StructType]:
        """A version's number, its files by group, the number of groups and the schema."""
        number = self.latest() if version is None else version
        if number is None or not path_exists(self.spark, f"{self.root}/versions/version={number}"):
            raise StateError(f"no version {'' if version is None else version} of a table below {self.root}")
        rows = self.spark.read.parquet(f"{self.root}/versions/version={number}").collect()
        files = {r.file_group: r.folder for r in rows if r.file_group is not None}
        return number, files, rows[0].num_groups, T.StructType.fromJson(json.loads(rows[0].table_schema))

    def _group(self, groups: int):
        return F.pmod(F.xxhash64(self.key), F.lit(groups)).cast("int")

    def _read(self, files: dict[int, str], schema: T.StructType) -> DataFrame:
        paths = [f"{folder}/file_group={group}" for group, folder in sorted(files.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, number: int, files: dict[int, str], groups: int, schema: T.StructType) -> None:
        # The first row keeps the schema of a table without rows.
        rows = [(None, None, groups, schema.json()), *((g, f, groups, schema.json()) for g, f in sorted(files.items()))]
        self.spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/versions/version={number}")

    def _write(self, rows: DataFrame, groups: int) -> dict[int, str]:
        folder = f"{self.root}/files/{uuid.uuid4().hex}"
        rows.withColumn("file_group", self._group(groups)).repartition("file_group").write.partitionBy("file_group").parquet(folder)
        if not path_exists(self.spark, folder):
            return {}
        return {r.file_group: folder for r in self.spark.read.parquet(folder).select("file_group").distinct().collect()}

    def create(self, rows: DataFrame, groups: int = GROUPS) -> int:
        """Write version 0 in ``groups`` file groups."""
        self._commit(0, self._write(rows, groups), groups, rows.schema)
        return 0

    def load(self, version: int | None = None) -> DataFrame:
        """Rows of a version, by default the newest."""
        _, files, _, schema = self._entries(version)
        return self._read(files, schema)

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Make a new version in which ``merge(rows, changes)`` replaces the rows of the touched groups.

        ``changes`` has the table's key; ``merge`` gets all rows that share a
        group with a change, and must keep those it does not mean to change.
        Without changes the newest version stays as it is.  Returns its number.
        """
        number, files, groups, schema = self._entries(None)
        changes = materialize(changes)
        touched = {r[0] for r in changes.select(self._group(groups)).distinct().collect()}
        if not touched:
            return number
        old = self._read({g: f for g, f in files.items() if g in touched}, schema)
        new = merge(old, changes).select(schema.names)
        self._commit(number + 1, {g: f for g, f in files.items() if g not in touched} | self._write(new, groups), groups, schema)
        return number + 1

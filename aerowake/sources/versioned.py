"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``data/`` and becomes visible only once an empty marker of
the same name exists under ``commits/``. Readers never see a partial write, and writes that use the
batch ID as the version are idempotent. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.operators.ordering import get_latest_per_key
from aerowake.sources.folders import Folder
from aerowake.sources.tables import create_empty_df

# Upserts store only changed rows; after this many, they are compacted into a full snapshot.
MAX_PENDING_UPSERTS = 16

_FULL, _CHANGES = "full", "changes"


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


class VersionedTable:
    """A table that supports overwrite, append and, if it has ``keys``, upsert.

    If a ``schema`` is given, a table with no commits reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._partition_by = list(partition_by)
        self._data = Folder(spark, f"{path}/data")
        self._markers = Folder(spark, f"{path}/commits")
        self._written: list[_Commit] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        commits = self._written or self._commits()
        return commits[-1].version if commits else -1

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        commits = self._commits()
        if not commits and self._schema is None:
            raise FileNotFoundError(self._markers.path)
        if not commits:
            return create_empty_df(self._spark, self._schema)
        paths = [f"{self._data.path}/{commit.name}" for commit in commits]
        schema = self._schema or _to_ddl_schema(
            self._spark.read.parquet(paths[0]).drop("_version")
        )
        if not self._keys or len(commits) == 1:
            return self._spark.read.schema(schema).parquet(*paths)
        versioned_df = self._spark.read.schema(f"{schema}, _version bigint").parquet(
            *paths
        )
        return get_latest_per_key(versioned_df, self._keys, ["_version"]).drop(
            "_version"
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, _FULL, version)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, _CHANGES, version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update ``rows``, which must have unique keys."""
        if len(self._commits()) <= MAX_PENDING_UPSERTS:
            self.append(rows, version)
            return
        combined_df = self.read().withColumn("_new", F.lit(False))
        combined_df = combined_df.unionByName(rows.withColumn("_new", F.lit(True)))
        self.replace(
            get_latest_per_key(combined_df, self._keys, ["_new"]).drop("_new"), version
        )

    def _commits(self) -> list[_Commit]:
        """List the active commits: the latest full snapshot and all subsequent commits."""
        commits: list[_Commit] = []
        for name in self._markers.names():
            version, kind, _ = name.split("-")
            if kind == _FULL:
                commits.clear()
            commits.append(_Commit(int(version), kind, name))
        return commits

    def _commit(self, rows: DataFrame, kind: str, version: int | None) -> None:
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        commit = _Commit(version, kind, f"{version:012d}-{kind}-{uuid.uuid4().hex}")
        self._schema = self._schema or _to_ddl_schema(rows)
        if self._keys:
            rows = rows.withColumn("_version", F.lit(version).cast("bigint"))
        rows.write.partitionBy(*self._partition_by).parquet(
            f"{self._data.path}/{commit.name}"
        )
        self._markers.add_marker(commit.name)
        self._written.append(commit)
        self._prune()

    def _prune(self) -> None:
        """Delete this writer's stale commits, retaining the previous snapshot for active readers."""
        snapshot_versions = [
            commit.version for commit in self._written if commit.kind == _FULL
        ]
        while (
            len(snapshot_versions) > 1
            and self._written[0].version < snapshot_versions[-2]
        ):
            stale_commit = self._written.pop(0)
            self._markers.remove_entry(stale_commit.name)
            self._data.remove_entry(stale_commit.name)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, partition_by=partition_by)
    table.replace(rows)
    return table.read().select(*rows.columns)


def _to_ddl_schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)

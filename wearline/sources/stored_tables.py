"""Merge-on-read Parquet tables that support inserts, updates and deletes without rewriting existing data.

Each commit is a versioned directory of changed rows that becomes visible once Spark writes its `_SUCCESS` marker.
Interrupted commits are therefore invisible, and repeated commits are skipped, giving restarted jobs exactly-once
semantics. Commits are merged at read time and periodically compacted into a snapshot.
Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wearline.filesystem import HadoopPath
from wearline.functions.columns import quoted
from wearline.operators.lookups import join_summary
from wearline.operators.ordering import get_last_row

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_FOLDER_NAME = re.compile(rf"(\d+)-({_CHANGES}|{_SNAPSHOT})-\w+")
_VERSION_COLUMN = "_version"
_CLUSTERED_PAGE_ROWS = 1024

RowFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class AppendTable:
    """An append-only table.

    Compaction runs when more than `snapshot_after` commits are active and the newer ones total at least a quarter
    of the size of the oldest. This keeps write amplification bounded as the table grows.

    With `cluster_by`, commits are sorted by those columns and written in small Parquet pages, so reads that filter
    on them can skip most of the data.
    """

    _bookkeeping = f"{_VERSION_COLUMN} bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        snapshot_after: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshot_after = snapshot_after
        self.cluster_by = list(cluster_by)
        self._columns = [quoted(name) for name in StructType.fromDDL(schema).names]
        self._stored_schema = StructType.fromDDL(f"{schema}, {self._bookkeeping}")
        self._folder = HadoopPath(spark, self.path)

    def _attempts(self) -> list[_Commit]:
        """List all commits, including incomplete ones, newest first. A snapshot precedes the changes it includes."""
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self._folder.entries()))
        return sorted(
            (_Commit(int(match[1]), match[2], match[0]) for match in matches),
            reverse=True,
        )

    def _finished(self) -> Iterator[_Commit]:
        return (
            commit
            for commit in self._attempts()
            if self._folder.holds(f"{commit.folder}/_SUCCESS")
        )

    def _in_use(self) -> list[_Commit]:
        """List the active commits (the latest snapshot and all later commits), newest first."""
        commits = []
        for commit in self._finished():
            commits.append(commit)
            if commit.kind == _SNAPSHOT:
                break
        return commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *(f"{self.path}/{c.folder}" for c in commits)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        versioned_df = df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint")).to(
            self._stored_schema
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.cluster_by:
            versioned_df = versioned_df.repartitionByRange(
                *self.cluster_by
            ).sortWithinPartitions(*self.cluster_by)
            options["parquet.page.row.count.limit"] = _CLUSTERED_PAGE_ROWS
        versioned_df.write.options(**options).parquet(
            f"{self.path}/{version:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        )

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._finished()), -1)

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit `changes` as `version` (default: the next one), unless the table has already reached that version."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(changes, version, _CHANGES)
        if len(active_commits := self._in_use()) > self.snapshot_after:
            *delta_sizes, base_size = (
                self._folder.bytes_in(commit.folder) for commit in active_commits
            )
            if 4 * sum(delta_sizes) >= base_size:
                self.snapshot()

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by commit `version`."""
        commit = next(
            c for c in self._finished() if (c.version, c.kind) == (version, _CHANGES)
        )
        return self._scan([commit]).selectExpr(*self._columns)

    def log(self) -> DataFrame:
        """Return all rows in the active commits, including superseded ones. Requires no shuffle."""
        return self._scan(self._in_use()).selectExpr(*self._columns)

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the table's current rows. `key_filter` selects rows by key before commits are merged."""
        stored_df = self._scan(self._in_use())
        return self._resolve(
            key_filter(stored_df) if key_filter else stored_df
        ).selectExpr(*self._columns)

    def snapshot(self) -> None:
        """Compact the active commits into a single snapshot so that reads open fewer files."""
        active_commits = self._in_use()
        if len(active_commits) > 1:
            self._write(
                self._resolve(self._scan(active_commits)),
                active_commits[0].version,
                _SNAPSHOT,
            )

    def obsolete_folders(self) -> list[str]:
        """List directories that new reads and restarts no longer need. Deletion is left to a retention policy."""
        min_version = min((commit.version for commit in self._in_use()), default=0)
        return sorted(
            f"{self.path}/{commit.folder}"
            for commit in self._attempts()
            if commit.version < min_version
        )


class UpsertTable(AppendTable):
    """A table with one row per `key`. Keeps the row with the highest `sequence`, breaking ties by latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sequence: Sequence[str] = (),
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.key = list(key)
        self.sequence = list(sequence)

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        return get_last_row(stored_df, self.key, [*self.sequence, _VERSION_COLUMN])


class GroupOverwriteTable(AppendTable):
    """A table in which a commit overwrites all rows of the specified groups."""

    _bookkeeping = f"{_VERSION_COLUMN} bigint, _is_marker boolean"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        group_keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.group = list(group_keys)

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        group_versions = (
            stored_df.where("_is_marker")
            .groupBy(*self.group)
            .agg(F.max(_VERSION_COLUMN).alias("_replaced_in"))
        )
        joined_df = join_summary(
            stored_df.where(col("_is_marker").isNull()), group_versions, self.group
        )
        return joined_df.where(
            col("_replaced_in").isNull() | (col(_VERSION_COLUMN) >= col("_replaced_in"))
        )

    def replace(
        self, groups: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite `groups` with the rows in `df`, deleting any of those groups that has no rows in `df`."""
        markers = groups.select(*self.group, lit(True).alias("_is_marker"))
        self.commit(df.unionByName(markers, allowMissingColumns=True), version)

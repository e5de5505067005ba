"""Intermediate tables in the cluster's shared checkpoint directory.

Writing Parquet there truncates lineage, so results survive executor loss and later passes benefit from column
pruning. All data is written under a uniquely named directory that this module creates, and nothing outside
that directory is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wearline.filesystem import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_dir(spark: SparkSession) -> str:
    parent = get_shared_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_dirs:
        path = f"{parent}/wearline-{uuid.uuid4().hex}"
        app_dir = HadoopPath(spark, path)
        app_dir.file_system.mkdirs(app_dir.hadoop_path)
        app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
        _application_dirs[key] = path
    return _application_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the active `scratch_scope` exits, or otherwise on application exit."""
    return f"{_active_scope.get() or _get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables of the enclosed job or micro-batch on exit."""
    path = new_scratch_path(spark, "job")
    token = _active_scope.set(path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scope_dir = HadoopPath(spark, path)
        scope_dir.file_system.delete(scope_dir.hadoop_path, True)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Compute `df` once and return a scan of the stored result."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))

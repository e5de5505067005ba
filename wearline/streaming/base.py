"""Base class and shared helpers for streaming jobs.

Messages can arrive arbitrarily late and must not be dropped, so no watermark can be used to evict entries from
Spark's state store. The jobs keep their state in stored tables instead, where old data costs only storage.
Each micro-batch recomputes just the affected engines or days, using the same operators as the batch jobs.

A micro-batch commits to each table with its batch ID as the version, which makes writes idempotent. When Spark
replays a batch after a restart, tables that already have that commit skip it and the others apply it.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.lookups import join_summary
from wearline.schema import ENGINE_KEYS, TABLE_SCHEMAS
from wearline.scratch import new_scratch_path, scratch_scope
from wearline.sources.stored_tables import RowFilter
from wearline.sources.tables import nan_as_null, table_path

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`. Reuse the same folder to resume it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its latest micro-batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing `trigger` to `DataStreamWriter.trigger`."""

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_in_scope)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()


def build_engine_filter(
    engines: DataFrame, join_keys: Sequence[str] = ENGINE_KEYS
) -> RowFilter:
    """Build a filter that semi-joins a stored table to `engines`. For a few engines, only their Parquet pages are read."""
    return lambda df: join_summary(df, engines, join_keys, "left_semi")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, using the schema of table `name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_as_null(reader.parquet(folder))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of roughly `n_batches` micro-batches, for example for a backfill.

    A file cannot span micro-batches, so a table with too few files is first copied into smaller files.
    """
    folder = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder)
    if len(df.inputFiles()) < max(n_batches, 2):
        folder = new_scratch_path(spark, f"replay-{name}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
        df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder)
    return stream_table(spark, folder, name, max(len(df.inputFiles()) // n_batches, 1))

"""Streaming ingestion of log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from wearline.operators.lookups import compute_once, join_summary
from wearline.schema import CHANNELS, build_ddl
from wearline.sources.catalog import Catalog
from wearline.sources.logs import REJECTED_DDL, ParsedLogs
from wearline.sources.stored_tables import AppendTable, UpsertTable
from wearline.streaming.base import StreamJob, build_engine_filter

_ENGINE_KEYS = ("subset", "split", "unit")
_COLUMNS = (*_ENGINE_KEYS, "cycle", *CHANNELS)


class LogIngest(StreamJob):
    """Parses lines from `stream_lines` and appends the deduplicated readings to a typed table.

    Deduplication compares parsed values, so whitespace and source folder are ignored, while a repeated cycle
    with different values is kept. Invalid lines are written to `rejected` with the rejection reason.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog = Catalog.standard()
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        engine_ddl = "subset string, split string, unit bigint"
        schema = f"{engine_ddl}, cycle bigint, {build_ddl(CHANNELS)}"
        self.telemetry = AppendTable(
            spark,
            f"{self.folder}/telemetry",
            schema,
            cluster_by=(*_ENGINE_KEYS, "cycle"),
        )
        self.engines = UpsertTable(
            spark,
            f"{self.folder}/engines",
            f"{engine_ddl}, reached bigint",
            _ENGINE_KEYS,
            cluster_by=_ENGINE_KEYS,
        )
        self.rejected = AppendTable(spark, f"{self.folder}/rejected", REJECTED_DDL)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        logs = ParsedLogs.parse(self.catalog.tag(batch_df), strict=False)
        self.rejected.commit(logs.rejected(), batch_id)

        incoming = logs.telemetry().selectExpr(*_COLUMNS)
        cycle_ranges = incoming.groupBy(*_ENGINE_KEYS).agg(
            F.min("cycle").alias("first_cycle"), F.max("cycle").alias("last_cycle")
        )
        cycle_ranges = compute_once(cycle_ranges)
        affected_engines = compute_once(
            cycle_ranges.join(
                self.engines.read(build_engine_filter(cycle_ranges, _ENGINE_KEYS)),
                list(_ENGINE_KEYS),
                "left",
            )
        )
        new_readings = incoming.distinct()
        # Most batches contain only new engines or later cycles, which cannot duplicate stored rows, so they skip the scan.
        if not (
            late_engines := affected_engines.where("first_cycle <= reached")
        ).isEmpty():
            history = join_summary(
                self.telemetry.read(), late_engines, _ENGINE_KEYS, "inner"
            )
            overlap = history.where("cycle BETWEEN first_cycle AND last_cycle")
            is_duplicate = expr(
                " AND ".join(f"arrived.{name} <=> stored.{name}" for name in _COLUMNS)
            )
            new_readings = new_readings.alias("arrived").join(
                overlap.alias("stored"), is_duplicate, "left_anti"
            )
        self.telemetry.commit(new_readings, batch_id)
        self.engines.commit(
            affected_engines.withColumn("reached", greatest("reached", "last_cycle")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.telemetry.read()

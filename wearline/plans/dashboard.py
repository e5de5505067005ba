"""Jobs that build BI extracts from raw run-to-failure logs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import fleet
from wearline.operators.health import DASHBOARD_DDL, build_dashboard
from wearline.schema import ENGINE_CYCLE
from wearline.scratch import materialize, scratch_scope
from wearline.sources.catalog import TRAIN
from wearline.sources.logs import LogSource
from wearline.sources.sinks import read_csv, write_csv, write_table

log = logging.getLogger(__name__)

CHARTS = {
    "scorecard": fleet.scorecard,
    "overview": fleet.overview,
    "heatmap": fleet.heatmap,
}


def extract_dashboard(
    spark: SparkSession, logs: LogSource, out_path: str, single_file: bool = False
) -> int:
    """Write the dashboard CSV for the train files and return its row count.

    `single_file` writes one sorted part file for desktop tools; use it only for extracts small enough for them.
    """
    with scratch_scope(spark):
        dashboard = build_dashboard(logs.read(spark, [TRAIN], strict=True))
        if single_file:
            dashboard = dashboard.repartition(1).sortWithinPartitions(*ENGINE_CYCLE)
        row_count = write_csv(dashboard, out_path, "dashboard")
    log.info("The dashboard at %s has %d rows", out_path, row_count)
    return row_count


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, DASHBOARD_DDL)


def publish_fleet_report(
    spark: SparkSession, logs: LogSource, out_dir: str
) -> dict[str, DataFrame]:
    """Write the dashboard CSV under `out_dir`, then read it back to build and write a table for each of `CHARTS`."""
    extract_dashboard(spark, logs, f"{out_dir}/dashboard")
    chart_tables = {}
    with scratch_scope(spark):
        engines = materialize(
            fleet.summarize_engines(read_dashboard(spark, f"{out_dir}/dashboard")),
            "engines",
        )
        for name, build_chart in CHARTS.items():
            table = build_chart(engines)
            write_table(table, f"{out_dir}/{name}", name)
            chart_tables[name] = spark.read.schema(table.schema).parquet(
                f"{out_dir}/{name}"
            )
    return chart_tables

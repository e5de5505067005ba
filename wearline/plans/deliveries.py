"""Validation of delivered logs before downstream jobs consume them."""

from pyspark.sql import SparkSession

from wearline.operators import log_lines
from wearline.scratch import scratch_scope
from wearline.sources.catalog import Catalog
from wearline.sources.logs import Paths, read_log_lines
from wearline.sources.sinks import write_table

CHECKS = {
    "inventory": log_lines.file_inventory,
    "files": log_lines.validate_files,
    "bad_lines": log_lines.bad_lines,
}


def validate_deliveries(
    spark: SparkSession,
    paths: Paths,
    out_dir: str,
    catalog: Catalog = Catalog.standard(),
) -> None:
    """Run each check in `CHECKS` and write its result table under `out_dir`."""
    with scratch_scope(spark):
        lines = read_log_lines(spark, paths)
        for name, check in CHECKS.items():
            write_table(check(lines, catalog), f"{out_dir}/{name}", name)

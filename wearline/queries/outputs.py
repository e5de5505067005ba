"""Helpers for writing and logging a query's side outputs."""

import logging

from pyspark.sql import DataFrame

from wearline.scratch import new_scratch_path

log = logging.getLogger(__name__)


def write_output(df: DataFrame, label: str) -> str:
    """Write a DataFrame as Parquet to the shared scratch directory, then log and return its path."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    log.info("Stored %s at %s", label, path)
    return path


def report(df: DataFrame, label: str) -> None:
    """Write a DataFrame with `write_output` and log every row. Intended for outputs of one or two rows per subset."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(write_output(df, label))
    for row in stored_df.toLocalIterator():
        log.info("%s: %s", label, row.asDict())

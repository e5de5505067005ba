"""Joins against summary tables, such as per-subset statistics and models, or the engines affected by a change.

Summaries are often small and their join keys are often skewed on the other side, so a broadcast join is
preferred. Their size is not guaranteed, however, so each summary is materialized once and broadcast only if
both its byte size and its row count are within the configured limits.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.filesystem import HadoopPath
from wearline.operators.skew import GroupSpec, filter_by_key_ranges
from wearline.scratch import new_scratch_path, write_and_read_back

MAX_ROWS_SETTING = "spark.wearline.maxSummaryRows"
DEFAULT_MAX_ROWS = 20_000
MAX_BYTES_SETTING = "spark.wearline.maxSummaryBytes"
DEFAULT_MAX_BYTES = 32 << 20


def max_summary_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _materialize_summary(summary: DataFrame) -> tuple[DataFrame, pa.Table | None]:
    """Materialize a summary so that it is cheap to read again.

    Return a local relation and its Arrow table if it is within the size limits, otherwise the materialized
    DataFrame and None.
    """
    spark = summary.sparkSession
    max_rows = max_summary_rows(spark)
    max_bytes = int(spark.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    schema = summary.schema
    if not summary.isLocal():
        path = new_scratch_path(spark, "summary")
        summary = write_and_read_back(summary, path)
        if HadoopPath(spark, path).bytes_in(".") > max_bytes:
            return summary, None
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > max_bytes:
        return summary, None
    return spark.createDataFrame(arrow_table, schema), arrow_table


def compute_once(summary: DataFrame) -> DataFrame:
    """Materialize a summary for reuse: as a local relation if it is small, otherwise in scratch storage."""
    return _materialize_summary(summary)[0]


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary using a broadcast join if it is small, otherwise a skew-aware shuffle join.

    Oversized groups bypass the shuffle.
    """
    summary, arrow_table = _materialize_summary(summary)
    if arrow_table is None:
        return GroupSpec.of(df, on).join(df, summary, how)
    if how in ("inner", "left_semi"):
        df = filter_by_key_ranges(df, arrow_table.select(list(on)))
    return df.join(broadcast(summary), list(on), how)


def try_collect(summary: DataFrame) -> list[Row] | None:
    """Collect a summary to the driver, or return None if it exceeds the row or byte limit."""
    summary, arrow_table = _materialize_summary(summary)
    return None if arrow_table is None else summary.collect()


def collect_bounded(summary: DataFrame, description: str) -> list[Row]:
    """Collect a table of settings or fitted parameters, raising ValueError if it exceeds the row or byte limit."""
    rows = try_collect(summary)
    if rows is None:
        raise ValueError(
            f"More {description} than {MAX_ROWS_SETTING} and {MAX_BYTES_SETTING} allow"
        )
    return rows

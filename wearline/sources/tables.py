"""Read the Parquet tables in a fleet data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from wearline.functions.columns import quoted, with_sql_columns
from wearline.schema import CHANNELS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in channel columns, since all operators expect missing values to be null.

    Spark's aggregates skip null but not NaN, and NaN compares greater than every number.
    """
    channels = [
        f.name
        for f in df.schema
        if f.name in CHANNELS and isinstance(f.dataType, DoubleType)
    ]
    return (
        with_sql_columns(
            df, {name: f"nanvl({quoted(name)}, NULL)" for name in channels}
        )
        if channels
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` from `{data_dir}/{name}.parquet`."""
    return nan_as_null(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    )

"""Build dense feature vectors from raw columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, transform
from pyspark.sql.types import StringType

from wearline.functions.columns import (
    array_sql,
    quoted,
    require_columns,
    with_sql_columns,
)
from wearline.functions.feature_names import DEFAULT_WINDOW, rolling_feature_names
from wearline.functions.numbers import parse_number
from wearline.operators.life import label_with_rul
from wearline.operators.rolling import FeatureScan
from wearline.operators.skew import GroupSpecLike
from wearline.schema import CHANNELS, ENGINE_KEYS, HISTORY_ORDER

NAMES_METADATA = "feature_names"


def channel_columns(df: DataFrame) -> list[str]:
    """Return the setting and sensor columns present in `df`, in schema order."""
    return [name for name in df.columns if name in CHANNELS]


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast columns (the channels by default) to double. Non-numeric values become null."""
    columns = channel_columns(df) if columns is None else list(columns)
    schema = df.schema
    require_columns(schema.names, columns)
    string_columns = [
        name for name in columns if isinstance(schema[name].dataType, StringType)
    ]
    cast_exprs = {
        name: f"nanvl(try_cast({quoted(name)} AS double), NULL)" for name in columns
    }
    if not string_columns:
        return with_sql_columns(df, cast_exprs)
    cast_exprs.update(
        {name: f"_numbers[{index}]" for index, name in enumerate(string_columns)}
    )
    parsed = df.withColumn(
        "_numbers",
        transform(expr(array_sql(map(quoted, string_columns))), parse_number),
    )
    return with_sql_columns(parsed, cast_exprs).drop("_numbers")


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in numeric columns (the channels by default) with 0. No rows are dropped."""
    columns = channel_columns(df) if columns is None else columns
    return with_sql_columns(
        df, {name: f"coalesce({quoted(name)}, 0D)" for name in columns}
    )


def pack_features(
    df: DataFrame, columns: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Assemble numeric columns into an array column with their names as metadata; see `get_feature_names`."""
    vector = expr(array_sql(map(quoted, columns))).cast("array<double>")
    return df.select(
        "*", vector.alias(output_column, metadata={NAMES_METADATA: list(columns)})
    )


def add_feature_vector(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    fill: bool = True,
    output_column: str = "features",
) -> DataFrame:
    """Cast columns to double, zero-fill nulls if `fill` is true, and assemble a vector in the given order."""
    columns = channel_columns(df) if columns is None else list(columns)
    numeric = coerce_numeric(df, columns)
    return pack_features(
        fill_missing(numeric, columns) if fill else numeric, columns, output_column
    )


def get_feature_names(df: DataFrame, vector_column: str = "features") -> list[str]:
    """Return the ordered feature names from a vector column's metadata, which survives a Parquet round trip."""
    return list(df.schema[vector_column].metadata[NAMES_METADATA])


def build_training_scan(
    histories: DataFrame,
    window: int = DEFAULT_WINDOW,
    by: GroupSpecLike = ENGINE_KEYS,
    order: Sequence[str] = HISTORY_ORDER,
) -> FeatureScan:
    """Label run-to-failure histories with `rul` and prepare them for rolling features in a single shuffle."""
    return FeatureScan.ordered(histories, window, by, order, prepare=label_with_rul)


def build_training_frame(
    histories: DataFrame,
    window: int = DEFAULT_WINDOW,
    by: GroupSpecLike = ENGINE_KEYS,
    order: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Return the histories with added columns for `rul` and every channel's rolling features."""
    feature_names = rolling_feature_names(window)
    return build_training_scan(histories, window, by, order).select(
        [*histories.columns, "rul"], feature_names
    )

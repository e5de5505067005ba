"""Helpers for applying the same transformation to many columns.

They take SQL snippets because parsing a string costs one JVM call, whereas building the same expression
from `Column` operators costs dozens. Across 24 channels, that adds up to most of a second per step.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def without_whole_stage_codegen(numeric_expr: str) -> str:
    """Return an equivalent numeric expression that excludes its projection from whole-stage code generation.

    Spark fuses a scan, a join and a projection into one method. With arithmetic on every channel, that
    method exceeds the JVM's JIT size limit and runs five times slower. A projection that contains a lambda
    is generated separately instead, as many small methods.
    """
    return f"{numeric_expr} * aggregate(array(), 1D, (one, nothing) -> one)"


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str = "the table"
) -> None:
    """Raise `KeyError` for missing columns. Unlike Spark's resolver, this check is case-sensitive."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise KeyError(f"Not in {source_name}: {', '.join(missing)}")


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Apply SQL snippets like `withColumns`: replace existing columns in place and append new ones."""
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in columns.items()}
    )
    return df.selectExpr(*select_exprs.values())


def aggregate_sql(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and aggregate using named SQL snippets."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items())
    )


def unpivot_channels(
    df: DataFrame,
    id_cols: Sequence[str],
    channels: Sequence[str],
    value_col: str = "value",
) -> DataFrame:
    """Unpivot channel columns into rows of (`id_cols`..., `place`, `value_col`), preserving nulls.

    One aggregate over these rows generates far less code than one per column. Channels are identified by index
    (`place`) because an integer is a cheaper key than a string; `name_channels` restores the names afterwards.
    """
    explode_expr = f"posexplode({array_sql(map(quoted, channels))}) AS (place, {quoted(value_col)})"
    return df.selectExpr(*map(quoted, id_cols), explode_expr)


def name_channels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Replace the `place` index column from `unpivot_channels` with a `channel` name column."""
    channel_expr = f"{array_sql(map(text_literal, channels))}[place] AS channel"
    return df.selectExpr(
        *(
            channel_expr if column == "place" else quoted(column)
            for column in df.columns
        )
    )

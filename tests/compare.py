"""Helpers for comparing query results regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pd.DataFrame:
    """Flatten arrays into one float column per element, then sort by the non-float columns followed by the floats."""
    exact_cols, float_cols = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            float_cols.update(
                {
                    f"{name}[{i}]": values
                    for i, values in enumerate(np.array(column.to_pylist(), float).T)
                }
            )
        elif pa.types.is_floating(column.type):
            float_cols[name] = column.to_numpy()
            assert (
                np.isnan(float_cols[name]).sum() == column.null_count
            ), f"{name} holds NaN"
        else:
            exact_cols[name] = column.to_pandas(types_mapper=pd.ArrowDtype)
    # Sort by rounded values first, so floating-point noise in one column cannot override a real difference in the next.
    rounded_cols = {
        f"about {name}": np.round(values + 1e-7 * np.pi, 4)
        for name, values in float_cols.items()
    }
    df = pd.DataFrame({**exact_cols, **rounded_cols, **float_cols})
    return df.sort_values(list(df.columns), ignore_index=True).drop(
        columns=list(rounded_cols)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame,
    atol: float = 1e-7,
):
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(expected, pd.DataFrame):
        assert list(expected.columns) == actual.column_names
        expected = pa.table(
            {
                f.name: pa.array(expected[f.name], f.type, from_pandas=True)
                for f in actual.schema
            }
        )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            left.type == right.type
            or pa.types.is_list(left.type)
            and pa.types.is_list(right.type)
        ), (left, right)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _normalize_table(actual),
        _normalize_table(expected),
        check_exact=False,
        rtol=1e-9,
        atol=atol,
    )

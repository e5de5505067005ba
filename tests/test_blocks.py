"""Tests that packing and unpacking blocks is a bit-exact round trip."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wearline.operators.blocks import pack_blocks, unpack_blocks

SCHEMA = pa.schema(
    [("whole", pa.int64()), ("measured", pa.float64()), ("any", pa.float64())]
)
MEASUREMENTS = st.integers(-(10**7), 10**7).map(
    lambda unscaled: unscaled / 1000
) | st.sampled_from([None, np.nan, -0.0, np.pi])


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            MEASUREMENTS,
            st.none() | st.floats(),
        ),
        min_size=2,
    )
)
def test_round_trip_preserves_values_and_nulls(rows):
    table = pa.table([list(column) for column in zip(*rows)], SCHEMA)
    restored = unpack_blocks(
        pack_blocks(table, [slice(0, 1), np.arange(1, len(rows))]), SCHEMA
    )
    assert restored.schema == SCHEMA
    for actual, expected in zip(restored.columns, table.columns):
        assert actual.is_null().equals(expected.is_null())
        assert (
            actual.drop_null().to_numpy().tobytes()
            == expected.drop_null().to_numpy().tobytes()
        )

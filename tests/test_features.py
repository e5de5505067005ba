import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tests.small_fleet import make_df, with_row_ids, make_reading
from wearline.operators.features import (
    add_feature_vector,
    channel_columns,
    coerce_numeric,
    get_feature_names,
)
from wearline.operators.health import build_dashboard
from wearline.operators.lookups import create_local_table
from wearline.operators.rolling import add_rolling_features, trailing_statistics
from wearline.operators.scaling import Scaler
from wearline.schema import CHANNELS

HISTORY = st.lists(
    st.one_of(st.just(np.nan), st.floats(-1e4, 1e4)), min_size=1, max_size=12
)


@given(st.lists(HISTORY, min_size=1, max_size=4), st.integers(2, 15))
def test_trailing_statistics_match_numpy_per_window_frame(histories, window):
    rows_before = np.concatenate([np.arange(len(values)) for values in histories])
    actual = trailing_statistics(np.concatenate(histories), rows_before, window)
    frames = (
        np.array(values[max(end - window, 0) : end])
        for values in histories
        for end in range(1, len(values) + 1)
    )
    non_nan_frames = [frame[~np.isnan(frame)] for frame in frames]
    np.testing.assert_allclose(
        actual["mean"],
        [x.mean() if len(x) else np.nan for x in non_nan_frames],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["std"], [x.std() if len(x) else 0.0 for x in non_nan_frames], atol=1e-9
    )


def test_rolling_statistics_of_a_constant_are_exact():
    actual = trailing_statistics(
        np.array([1_000_000.7] * 4 + [np.nan, 1_000_000.7]), np.arange(6), 5
    )
    assert set(actual["mean"]) == {1_000_000.7}
    assert set(actual["std"]) == {0.0}


def test_rolling_features_use_row_based_windows(spark):
    data = [
        (1, 6, 5.0),
        (1, 80, 9.0),
        (2, 1, None),
        (2, 2, 1.0),
        (2, 3, None),
        (2, 4, 3.0),
        (2, 5, None),
    ]
    rows = with_row_ids(
        (make_reading(unit, cycle, s02=s02) for unit, cycle, s02 in data), "reading_id"
    )
    result_df = add_rolling_features(
        make_df(spark, "readings", rows[::-1]), 3, channels=["s02"]
    ).orderBy("reading_id")
    assert result_df.columns[-2:] == ["s02_roll_mean_3", "s02_roll_std_3"]
    assert [row[-2:] for row in result_df.collect()] == [
        (5, 0),
        (7, 2),
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_rolling_features_reject_short_window_and_missing_channel(spark):
    readings = make_df(spark, "readings", [])
    with pytest.raises(ValueError, match="at least 2"):
        add_rolling_features(readings, window=1)
    with pytest.raises(KeyError, match="s21"):
        add_rolling_features(readings.drop("s21"))


def test_channel_columns_excludes_non_channel_columns(spark):
    assert channel_columns(build_dashboard(make_df(spark, "readings", []))) == list(
        CHANNELS
    )


def test_feature_vectors_preserve_order_and_names(spark, tmp_path):
    input_df = create_local_table(
        spark, [("1", 2), ("x", float("nan"))], "s02 string, s01 double"
    )
    add_feature_vector(input_df, ["s01", "s02"]).coalesce(1).write.parquet(
        f"{tmp_path}/vectors"
    )
    vectors = spark.read.parquet(f"{tmp_path}/vectors")
    assert get_feature_names(vectors) == ["s01", "s02"]
    assert [row.features for row in vectors.collect()] == [[2, 1], [0, 0]]
    assert [
        row.features for row in add_feature_vector(input_df, fill=False).collect()
    ] == [[1, 2], [None, None]]
    with pytest.raises(KeyError, match="S01"):
        add_feature_vector(input_df, ["S01"])


def test_scaler_can_be_saved_and_reloaded(spark, tmp_path):
    schema = "subset string, s01 string, s02 double"
    train_df = coerce_numeric(
        create_local_table(
            spark, [("A", x, 1_000_000.7) for x in ("1", "3", "x")], schema
        )
    )
    Scaler.fit(train_df, ["s01", "s02"]).statistics.write.parquet(
        f"{tmp_path}/statistics"
    )
    scaler = Scaler.from_table(spark.read.parquet(f"{tmp_path}/statistics"))
    statistics = (
        scaler.statistics.orderBy("channel").select("mean_value", "std_value").collect()
    )
    assert statistics == [(2, 1), (1_000_000.7, 0)]
    assert scaler.transform(train_df).collect() == [
        ("A", -1, 0),
        ("A", 1, 0),
        ("A", None, 0),
    ]

    test_df = coerce_numeric(
        create_local_table(spark, [("A", "7", 1_000_002.7), ("B", "7", 1.0)], schema)
    )
    assert scaler.transform(test_df).collect() == [("A", 5, 2), ("B", None, None)]
    with pytest.raises(KeyError, match="statistics: s03"):
        scaler.transform(test_df.withColumnRenamed("s01", "s03"), ["s03"])


def make_fleets_df(spark, sizes):
    rows = [
        (f"of {size}", unit, cycle)
        for size in sizes
        for unit in range(size)
        for cycle in range(1 + unit % 3)
    ]
    return create_local_table(spark, rows, "subset string, unit bigint, cycle bigint")

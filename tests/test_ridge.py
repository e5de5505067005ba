import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.conftest import configured
from tests.costs import make_noisy_readings, measure_shuffle_write
from tests.small_fleet import (
    make_df,
    history,
    format_log_line,
    model,
    with_row_ids,
    write_tables,
)
from wearline.functions.feature_names import model_feature_names
from wearline.models.design_matrix import standardized_features
from wearline.models.linear import validate_models, load_models, save_models
from wearline.models.moments import Moments
from wearline.models.ridge import fit_ridge
from wearline.models.scoring import add_predictions, filter_valid_models
from wearline.operators.features import get_feature_names
from wearline.operators.lookups import MAX_ROWS_SETTING, create_local_table
from wearline.queries import logs, service, sql, streams
from wearline.queries.features import STANDARDIZE_FEATURES_SQL
from wearline.schema import CHANNELS
from wearline.sources.catalog import Catalog
from wearline.sources.tables import read_table


def reference_channel_ridge(data_dir: str, l2: float) -> pd.DataFrame:
    rows = brute_force.with_rul(brute_force.table(data_dir, "readings"))
    models = brute_force.fit_ridge_models(
        rows, rows[list(CHANNELS)].fillna(0).to_numpy(), l2
    )
    return brute_force.coefficient_table(models, list(CHANNELS))


def reading_features(data_dir: str, window: int = 5):
    rows = brute_force.with_rul(brute_force.table(data_dir, "readings"))
    return brute_force.with_features(rows, ["cycle", "reading_id"], window)


def log_features(data_dir: str, split: str):
    rows = run_sql(
        f"SELECT * FROM {sql.TOLERANT_TELEMETRY} WHERE split = '{split}'", data_dir
    ).to_pandas()
    return brute_force.with_features(
        brute_force.with_rul(rows), ["cycle", "folder", "line_no"]
    )


@given(st.lists(st.floats(-1e3, 1e3), min_size=2, max_size=30), st.data())
def test_merged_moments_match_full_dataset_and_keep_constants_exact(values, data):
    matrix = np.array([values, np.square(values), np.full(len(values), 1_000_000.7)])
    split_index = data.draw(st.integers(1, len(values) - 1))
    merged = Moments.of(matrix[:, :split_index]) + Moments.of(matrix[:, split_index:])
    np.testing.assert_allclose(
        merged.products[:2, :2],
        np.cov(matrix[:2], ddof=0) * len(values),
        rtol=1e-9,
        atol=1e-4,
    )
    assert merged.means[2] == 1_000_000.7
    assert not merged.products[2].any()


def test_saved_model_round_trips_and_predicts_expected_values(spark, tmp_path):
    schema = "subset string, s01 double, s02 double, rul bigint"
    fitted = fit_ridge(
        create_local_table(spark, [("A", 5, 1, 10), ("A", 5, 3, 0)], schema),
        ["s01", "s02"],
        l2=2,
    )
    save_models(fitted, f"{tmp_path}/new/folder")
    models = load_models(spark, f"{tmp_path}/new/folder")
    assert tuple(models.first()) == ("A", ["s01", "s02"], [0, -2.5], 5, [5, 2], [1, 1])

    rows = create_local_table(
        spark, [("A", 5, x, 0) for x in (1, 3, 6, None)] + [("B", 5, 1, 0)], schema
    )
    assert [row.pred_rul for row in add_predictions(rows, models).collect()] == [
        7.5,
        2.5,
        -5,
        10,
    ]
    with pytest.raises(KeyError, match="s02"):
        add_predictions(rows.drop("s02"), models)


def test_constant_label_gives_zero_coefficients_and_negative_penalty_is_rejected(spark):
    rows = create_local_table(
        spark,
        [("A", x, 7) for x in (1.1, 2.3, 9.7)],
        "subset string, s02 double, rul bigint",
    )
    assert fit_ridge(rows, ["s02"]).first().coef == [0.0]
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(rows, ["s02"], l2=-1)


def test_fit_without_standardization(spark):
    rows = create_local_table(
        spark, [("A", 1.0, 10), ("A", 3.0, 0)], "subset string, s02 double, rul bigint"
    )
    assert tuple(fit_ridge(rows, ["s02"], l2=10, standardize=False).first()) == (
        "A",
        ["s02"],
        [-0.5],
        5,
        [0],
        [1],
    )


def test_streaming_model_matches_batch_fit(spark, odd_dir):
    assert_same_rows(
        streams.stream_ridge_refresh(spark, odd_dir),
        reference_channel_ridge(odd_dir, 10.0),
    )


def test_training_on_log_files(spark, odd_dir, at_scale):
    models = brute_force.fit_ridge_models(*log_features(odd_dir, "train"), 10.0)
    assert_same_rows(
        logs.train_rul_model(spark, odd_dir),
        brute_force.coefficient_table(models, model_feature_names()),
    )


def test_train_then_score(spark, odd_dir):
    models = brute_force.fit_ridge_models(*log_features(odd_dir, "train"), 10.0)
    rows, features = log_features(odd_dir, "test")
    expected = rows[["subset", "unit", "cycle"]].assign(
        pred_rul=brute_force.predictions(models, rows, features)
    )
    assert_same_rows(logs.train_then_score(spark, odd_dir), expected.dropna())


def test_feature_matrix_includes_names_and_scaling_parameters(spark, odd_dir):
    matrix, scaling_params = standardized_features(
        read_table(spark, odd_dir, "readings")
    )
    models = brute_force.fit_ridge_models(*reading_features(odd_dir), 1.0)
    assert get_feature_names(matrix) == model_feature_names()
    for row in scaling_params.collect():
        assert row.feature_names == model_feature_names()
        np.testing.assert_allclose(row.x_mean, models[row.subset].x_mean, atol=1e-9)
        np.testing.assert_allclose(row.x_std, models[row.subset].x_std, atol=1e-9)


def test_feature_matrix_shuffles_a_fraction_of_input_size(spark):
    readings = make_noisy_readings(spark, 50_000)
    _, shuffle_bytes = measure_shuffle_write(
        spark, lambda: standardized_features(readings)[0]
    )
    assert 0 < shuffle_bytes < 0.25 * 50_000 * 8 * len(CHANNELS)


def test_window_frames_and_labels_span_chunk_boundaries(
    spark, odd_dir, at_scale, monkeypatch
):
    for name, n_rows in {
        "_STRETCH_ROWS": 16,
        "_ROWS_SORTED_AT_ONCE": 100,
        "_ROWS_SCANNED_AT_ONCE": 7,
    }.items():
        monkeypatch.setattr(f"wearline.operators.stretches.{name}", n_rows)
    matrix, _ = standardized_features(
        read_table(spark, odd_dir, "readings").repartition(3)
    )
    assert_same_rows(matrix, run_sql(STANDARDIZE_FEATURES_SQL, odd_dir))


def test_scoring_falls_back_to_join_when_models_exceed_broadcast_limit(spark, odd_dir):
    with configured(spark, {MAX_ROWS_SETTING: 2}):
        result = service.score_archived_models(spark, odd_dir)
        assert_same_rows(result, run_sql(service.SCORE_ARCHIVED_MODELS_SQL, odd_dir))


def test_invalid_models_are_reported_with_reason(spark, caplog):
    feature_lists = [
        ["s02"],
        ["s02", "s03_roll_std_12"],
        ["S02"],
        ["s02_roll_mean_05"],
        ["s02_roll_mean_1"],
    ]
    feature_lists.append(["s02_roll_mean_3", "s02_roll_std_5"])
    rows = (
        {"model_id": i, **model("A", names, [1.0] * len(names), 0.0)}
        for i, names in enumerate(feature_lists)
    )
    archive = make_df(spark, "model_archive", rows)
    assert [
        (row.rolling_window, row.problem) for row in validate_models(archive).collect()
    ] == [
        (None, None),
        (12, None),
        (None, "unknown features: S02"),
        (None, "unknown features: s02_roll_mean_05"),
        (1, "bad window: 1"),
        (3, "several windows: 3, 5"),
    ]
    assert [
        row.model_id for row in filter_valid_models(archive, "model_id").collect()
    ] == [0, 1]
    assert "Model 5 cannot be used: several windows" in caplog.text


def test_each_file_name_is_fitted_and_scored_as_a_separate_subset(spark, tmp_path):
    # The logs, including the truncated line, are synthetic.
    rng = np.random.default_rng(2)
    names = ["engines.txt", "Engines.TXT", "_old copy=1.gz", "007"]
    readings = [
        row
        for name in [*names, "test_FD001.txt"]
        for unit in (1, 2)
        for row in history(rng, name, unit, range(1, 25), 0)
    ]
    lines = [
        {
            "folder": f"w{row['cycle'] // 20}",
            "file_name": row["subset"],
            "line_text": format_log_line(row),
        }
        for row in readings
    ]
    lines = with_row_ids(
        [*lines, {"folder": "w0", "file_name": "notes", "line_text": "1 2 3"}],
        "line_no",
    )
    catalog = [entry._asdict() for entry in Catalog.standard().entries]
    write_tables(str(tmp_path), {"log_lines": lines, "subset_catalog": catalog})

    rows, features = brute_force.with_features(
        brute_force.with_rul(pd.DataFrame(readings).query("subset in @names")),
        ["cycle"],
    )
    rows["pred_rul"] = brute_force.predictions(
        brute_force.fit_ridge_models(rows, features, 10.0), rows, features
    )
    expected = rows.assign(
        folder="w" + (rows.cycle // 20).astype(str), file_name=rows.subset
    )
    actual = logs.train_and_score_named_files(spark, str(tmp_path))
    assert_same_rows(
        actual, expected[["folder", "file_name", "unit", "cycle", "rul", "pred_rul"]]
    )

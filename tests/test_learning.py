"""Tests for clustering and trained models, checked against their invariants and on held-out engines."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.small_fleet import make_df, history, with_row_ids, make_reading
from wearline.models.failure_patterns import group_failure_patterns, lifetime_drift
from wearline.models.operating_points import OperatingPoints
from wearline.operators.scaling import Scaler
from wearline.queries import channels
from wearline.schema import SENSORS, SETTINGS
from wearline.sources.tables import read_table


def test_regimes_are_a_converged_clustering_in_ascending_order(spark, odd_dir):
    readings = brute_force.table(odd_dir, "readings")
    result_df = channels.operating_regimes(spark, odd_dir).toPandas().merge(readings)
    assert len(result_df) == len(readings)
    assert (
        result_df.regime.isna() == result_df[list(SETTINGS)].isna().any(axis=1)
    ).all()
    result_df = result_df.dropna(subset="regime")
    centroids = result_df.groupby("regime")[list(SETTINGS)].mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert centroids.setting_1.is_monotonic_increasing
    distances = np.linalg.norm(
        result_df[list(SETTINGS)].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == result_df.regime).all()


def test_regimes_recover_the_operating_points(spark, tiny_dir):
    points = (
        OperatingPoints.fit(read_table(spark, tiny_dir, "readings"))
        .table(spark)
        .toPandas()
    )
    nominal_settings = (
        brute_force.table(tiny_dir, "readings")
        .dropna(subset=list(SETTINGS))
        .setting_1.round()
    )
    assert (
        dict(zip(points.setting_1.round(), points.n_rows))
        == nominal_settings.value_counts().to_dict()
    )


def test_clustering_unimodal_settings_converges_in_few_iterations(spark):
    samples = np.random.default_rng(4).normal(size=(5000, 3)) * (0.02, 0.003, 0)
    readings = spark.createDataFrame(pd.DataFrame(samples, columns=SETTINGS))
    centroids = np.array(OperatingPoints.fit(readings, max_steps=20).centres)
    assignments = np.linalg.norm(samples[:, None] - centroids, axis=2).argmin(axis=1)
    np.testing.assert_allclose(
        [samples[assignments == cluster].mean(axis=0) for cluster in range(6)],
        centroids,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("settings", "regimes"),
    [([0.1, 0.3, 0.1, 0.1, None], [1, 2, 1, 1, None]), ([None], [None])],
)
def test_regime_count_is_limited_by_distinct_settings(spark, settings, regimes):
    readings = make_df(
        spark,
        "readings",
        with_row_ids((make_reading(1, 1, setting_1=x) for x in settings), "reading_id"),
    )
    assert [
        row.regime for row in OperatingPoints.fit(readings).assign(readings).collect()
    ] == regimes


def test_failure_patterns_recover_two_wear_modes_despite_outlier(spark):
    rng = np.random.default_rng(3)
    rows = [
        row
        for unit in range(1, 19)
        for row in history(rng, "FD001", unit, range(1, 90))
    ]
    for row in rows:
        if row["unit"] > 12:
            reversal = 2 * (row["cycle"] / 89) ** 2
            row.update(
                {
                    name: row[name] and row[name] - reversal
                    for name in ("s03", "s05", "s07")
                }
            )
    rows[85]["s04"] += 25.0
    rows += history(rng, "FD001", 99, [1, 2, 3])
    groups = (
        group_failure_patterns(
            make_df(spark, "readings", with_row_ids(rows, "reading_id"))
        )
        .orderBy("unit")
        .collect()
    )
    assert [engine.pattern for engine in groups] == [1] * 12 + [2] * 6 + [None]
    assert set(groups[12].leading_sensors.split(", ")) == {
        "s03 falls",
        "s05 falls",
        "s07 falls",
    }
    assert all(engine.similarity > 0.95 for engine in groups[:-1])
    assert [engine.no_pattern_reason for engine in groups] == [None] * 18 + [
        "history too short or unchanging"
    ]


def test_single_wear_mode_yields_one_pattern(spark):
    rng = np.random.default_rng(4)
    rows = [
        row
        for unit in range(1, 31)
        for row in history(rng, "FD001", unit, range(1, 90))
    ]
    groups = group_failure_patterns(
        make_df(spark, "readings", with_row_ids(rows, "reading_id"))
    )
    assert [engine.pattern for engine in groups.collect()] == [1] * 30


def test_sustained_twelve_sigma_shift_dominates_engine_drift(spark):
    rng = np.random.default_rng(5)
    rows = [
        row
        for unit in range(1, 101)
        for row in history(rng, "FD001", unit, range(1, 90), holes=0)
    ]
    shift = 12 * np.std([row["s02"] for row in rows])
    for row in rows[64:89]:
        row["s02"] += shift
    drift = (
        lifetime_drift(make_df(spark, "readings", with_row_ids(rows, "reading_id")))
        .where("unit = 1")
        .first()
        .drift
    )
    assert SENSORS[np.argmax(np.abs(drift))] == "s02" and max(drift) > 8


@pytest.mark.parametrize(("cycles", "pattern"), [(3, None), (90, 1)])
def test_failure_patterns_of_a_single_engine(spark, cycles, pattern):
    rows = with_row_ids(
        history(np.random.default_rng(1), "FD001", 1, range(1, cycles)), "reading_id"
    )
    assert [
        engine.pattern
        for engine in group_failure_patterns(make_df(spark, "readings", rows)).collect()
    ] == [pattern]

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.conftest import configured, get_data_dir
from wearline.models.hazard import fit_hazard_model
from wearline.models.newton import maximize
from wearline.models.scoring import Scorer
from wearline.models.spares import forecast_failures
from wearline.models.survival import fit_weibull, kaplan_meier
from wearline.operators.lookups import MAX_ROWS_SETTING, create_local_table
from wearline.queries import features, reliability
from wearline.schema import CHANNELS
from wearline.sources.tables import read_table

LIFE_TABLE_SCHEMA = "subset string, cycle bigint, n_failed bigint, n_running bigint"


def numeric_gradient(objective, point: np.ndarray, step: float = 1e-5) -> np.ndarray:
    offsets = step * np.eye(len(point))
    return np.array(
        [objective(point + offset) - objective(point - offset) for offset in offsets]
    ) / (2 * step)


def test_newton_backtracks_when_full_steps_would_diverge(spark):
    def evaluate(points):
        return points.selectExpr("*", "hypot(1, point[0]) AS root").selectExpr(
            "subset",
            "-root AS value",
            "array(-point[0] / root) AS gradient",
            "array(pow(root, -3)) AS curvature",
        )

    initial_points = create_local_table(
        spark, [("far", [8.0]), ("near", [0.3])], "subset string, point array<double>"
    )
    actual = dict(maximize(evaluate, initial_points, tolerance=1e-9).collect())
    assert actual == {
        "far": pytest.approx([0], abs=1e-9),
        "near": pytest.approx([0], abs=1e-9),
    }


def test_kaplan_meier_worked_example(spark):
    life_table = create_local_table(
        spark,
        [("A", 10, 1, 0), ("A", 20, 0, 1), ("A", 40, 1, 0), ("A", 71, 1, 0)],
        LIFE_TABLE_SCHEMA,
    )
    curve = [
        tuple(row)[1:] for row in kaplan_meier(life_table).orderBy("cycle").collect()
    ]
    assert curve == [
        pytest.approx(row)
        for row in [(10, 4, 1, 0.75, 0.5), (40, 2, 1, 0.375, 0), (71, 1, 1, 0, None)]
    ]


def test_weibull_fit_maximizes_likelihood(spark, odd_dir):
    failed, running = (
        brute_force.table(odd_dir, name)
        .groupby(["subset", "unit"])
        .cycle.max()
        .reset_index()
        .query("cycle >= 1")
        for name in ("readings", "service_feed")
    )
    fits = reliability.weibull_life_fit(spark, odd_dir).collect()
    assert {fit.subset for fit in fits} == {*failed.subset, *running.subset}
    for fit in fits:
        failure_times, censored_times = (
            df.cycle[df.subset == fit.subset].to_numpy(float)
            for df in (failed, running)
        )
        assert (fit.n_failed, fit.n_running) == (
            len(failure_times),
            len(censored_times),
        )
        if len(set(failure_times)) < 2:
            assert fit.shape is None and fit.scale_cycles is None
            continue

        def log_likelihood(
            log_params, failure_times=failure_times, censored_times=censored_times
        ):
            shape, scale = np.exp(log_params)
            log_hazards = np.log(shape / scale * (failure_times / scale) ** (shape - 1))
            return (
                log_hazards.sum()
                - ((np.append(failure_times, censored_times) / scale) ** shape).sum()
            )

        np.testing.assert_allclose(
            numeric_gradient(log_likelihood, np.log([fit.shape, fit.scale_cycles])),
            0,
            atol=1e-6,
        )


def test_weibull_fit_handles_very_narrow_and_very_wide_lifetime_ranges(spark):
    lifetimes = {"tight": (10_000, 10_001), "wide": (1, 10**14)}
    life_table = create_local_table(
        spark,
        [(name, age, 1, 0) for name, ages in lifetimes.items() for age in ages],
        LIFE_TABLE_SCHEMA,
    )
    for fit in fit_weibull(life_table).collect():
        # With two failures, the shape is this constant divided by the log of the ratio of their lifetimes.
        assert fit.shape == pytest.approx(
            2.399357280515 / np.log(lifetimes[fit.subset][1] / lifetimes[fit.subset][0])
        )


def test_failure_forecast_worked_example(spark):
    prediction_rows = [("A", 1, 5.0), ("A", 2, 20.0), ("A", 3, 50.0), ("B", 1, None)]
    latest = create_local_table(
        spark, prediction_rows, "subset string, unit bigint, pred_rul double"
    )
    outcome_rows = [("A", 1, 15), ("A", 2, 10), ("A", 3, None), ("B", 1, 4)]
    outcomes = create_local_table(
        spark, outcome_rows, "subset string, unit bigint, remaining_cycles bigint"
    )
    # The residuals are +10 and -10. With +10, no engine fails within 10 cycles; with -10, two do.
    assert sorted(forecast_failures(latest, outcomes, [10]).collect()) == [
        ("A", 10, 3, 1.0, pytest.approx((2 * 0.25 + 1 / 2) ** 0.5)),
        ("B", 10, 1, None, None),
    ]


def test_failure_forecast_generalizes_to_holdout_engines_and_is_robust_to_an_outlier(
    spark,
):
    models, feed, outcomes = (
        read_table(spark, get_data_dir("sf0.1"), name)
        for name in ("live_models", "service_feed", "service_outcomes")
    )
    latest = (
        Scorer(models)
        .score_latest(feed)
        .join(outcomes.dropna(), ["subset", "unit"])
        .drop("cycle")
        .checkpoint()
    )

    def forecast(engines):
        known_outcomes = engines.where("unit % 2 = 0").drop("pred_rul")
        return (
            forecast_failures(engines.drop("remaining_cycles"), known_outcomes)
            .toPandas()
            .set_index(["subset", "horizon"])
        )

    overall = forecast(latest)
    in_sample = forecast(latest.where("unit % 2 = 0"))
    holdout = latest.where("unit % 2 = 1").toPandas()
    for (subset, horizon), expected in (
        overall.expected_failures - in_sample.expected_failures
    ).items():
        n_failed = (
            (holdout.subset == subset) & (holdout.remaining_cycles <= horizon)
        ).sum()
        assert (
            abs(expected - n_failed) <= 3 * in_sample.failures_std[subset, horizon]
        ), (subset, horizon)

    outlier = spark.createDataFrame([("FD004", 900_002, 140.0, 15_000)], latest.schema)
    assert (
        (
            forecast(latest.union(outlier)).expected_failures
            / overall.expected_failures
            - 1
        ).abs()
        < 0.03
    ).all()


@pytest.mark.parametrize(
    "query",
    [
        features.standardize_features,
        reliability.weibull_life_fit,
        reliability.spare_engine_forecast,
        reliability.sensor_hazard_model,
    ],
)
def test_results_are_unchanged_when_subset_count_exceeds_broadcast_limit(
    spark, odd_dir, query
):
    expected = query(spark, odd_dir).toArrow()
    with configured(spark, {MAX_ROWS_SETTING: 1}):
        assert_same_rows(query(spark, odd_dir), expected)


def test_hazard_model_maximizes_partial_likelihood(spark, odd_dir, at_scale):
    fitted = fit_hazard_model(
        read_table(spark, odd_dir, "readings"), block_rows=3
    ).toPandas()
    readings = brute_force.table(odd_dir, "readings").sort_values("reading_id")
    deduplicated = brute_force.with_rul(
        readings.drop_duplicates(["subset", "unit", "cycle"], keep="last")
    )
    assert len(fitted) == deduplicated.subset.nunique() * len(CHANNELS)
    for subset, group in deduplicated.groupby("subset"):
        z = brute_force.z_scores(group[list(CHANNELS)], group[list(CHANNELS)])

        def objective(coef, group=group, z=z):
            risk = pd.Series(z @ coef, group.index)
            return (risk - np.log(np.exp(risk).groupby(group.cycle).transform("sum")))[
                group.rul == 0
            ].sum() - coef @ coef

        coef = (
            fitted[fitted.subset == subset]
            .set_index("channel")
            .coef[list(CHANNELS)]
            .to_numpy()
        )
        np.testing.assert_allclose(numeric_gradient(objective, coef), 0, atol=1e-5)

"""Example-based tests for failure risk, maintenance buckets and health scores."""

import pytest
from pyspark.sql.functions import col

from tests.small_fleet import make_df, with_row_ids, make_reading
from wearline.functions.scores import clip_score, failure_probability
from wearline.operators import fleet
from wearline.operators.health import add_baseline, add_health_scores, build_dashboard
from wearline.operators.life import add_failure_probability, add_maintenance_buckets
from wearline.operators.lookups import create_local_table
from wearline.operators.planning import build_prediction_dashboard, stagger_maintenance

# unit, cycle, setting_1, s02 | rul, health_rul, sensor_delta_norm, health_sensor, component_health_score
HEALTH_CASES = [
    (1, 1, 0, 10, 5, 1.0, 4, 0.6, 0.8),
    (1, 2, 0, 12, 4, 0.8, 2, 0.8, 0.8),
    (1, 3, 0, 14, 3, 0.6, 0, 1.0, 0.8),
    (1, 4, 0, 16, 2, 0.4, 2, 0.8, 0.6),
    (1, 5, 0, 18, 1, 0.2, 4, 0.6, 0.4),
    (1, 6, 6, 22, 0, 0.0, 10, 0.0, 0.0),
    (2, 1, 0, 7, 0, 0.0, 0, 1.0, 0.5),
    (3, 6, 0, 5, 2, 1.0, None, 1.0, 1.0),
    (3, 8, 0, 9, 0, 0.0, None, 1.0, 0.5),
    (4, 1, 0, 1, 2, 1.0, 1, 0.0, 0.5),
    (4, 2, 0, float("nan"), 1, 0.5, None, None, None),
    (4, 3, 0, 3, 0, 0.0, 1, 0.0, 0.0),
]

RUL_CASES = [
    (-1, 0.956893, None, "Due <=30"),
    (0, 0.952574, "0-10", "Due <=30"),
    (10, 0.880797, "0-10", "Due <=30"),
    (11, 0.869892, "11-20", "Due <=30"),
    (20, 0.731059, "11-20", "Due <=30"),
    (21, 0.710950, "21-30", "Due <=30"),
    (30, 0.5, "21-30", "Due <=30"),
    (31, 0.475021, "31-50", "Not due"),
    (50, 0.119203, "31-50", "Not due"),
    (51, 0.109097, "51-100", "Not due"),
    (100, 0.000911, "51-100", "Not due"),
    (101, 0.000824, "100+", "Not due"),
    (10000, 0.0, "100+", "Not due"),
    (10001, 0.0, None, "Not due"),
]


@pytest.fixture
def readings(spark):
    rows = (
        make_reading(unit, cycle, setting_1=setting, s02=s02)
        for unit, cycle, setting, s02, *_ in HEALTH_CASES
    )
    return make_df(spark, "readings", with_row_ids(rows, "reading_id"))


def test_health_scores(readings):
    scores = add_health_scores(readings).orderBy("reading_id")
    rows = scores.select(
        "rul",
        "health_rul",
        "sensor_delta_norm",
        "health_sensor",
        "component_health_score",
    ).collect()
    assert [tuple(row) for row in rows] == [
        pytest.approx(row[4:]) for row in HEALTH_CASES
    ]


def test_engine_without_early_readings_is_kept_with_null_baseline(readings):
    baselines = [
        row.baseline
        for row in add_baseline(readings, channels=["s02"])
        .orderBy("reading_id")
        .collect()
    ]
    assert baselines == [[14]] * 6 + [[7]] + [None] * 2 + [[2]] * 3


def test_constant_readings_score_healthy_despite_floating_point_error(spark):
    assert (0.1 + 0.1 + 0.1) / 3 != 0.1
    rows = with_row_ids(
        (make_reading(1, cycle, s02=0.1) for cycle in (1, 2, 3, 9)), "reading_id"
    )
    assert {
        row.health_sensor
        for row in add_health_scores(make_df(spark, "readings", rows)).collect()
    } == {1.0}


def test_risk_buckets_and_flags_at_boundary_values(spark):
    rul_df = create_local_table(spark, [row[:1] for row in RUL_CASES], "rul bigint")
    rows = (
        add_maintenance_buckets(add_failure_probability(rul_df))
        .drop("maintenance_due_in_cycles")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        pytest.approx(row, abs=1e-6) for row in RUL_CASES
    ]


def test_predictions_are_truncated_towards_zero(spark):
    rows = build_prediction_dashboard(
        create_local_table(
            spark, [(-1.0,), (-0.9,), (30.99,), (1e30,)], "pred_rul double"
        )
    ).collect()
    assert [tuple(row)[2:] for row in rows] == [
        (-1, None, "Due <=30"),
        (0, "0-10", "Due <=30"),
        (30, "21-30", "Due <=30"),
        (None, None, "Not due"),
    ]


def test_clip_score_preserves_nulls(spark):
    scores = create_local_table(
        spark, [(-0.5,), (0.25,), (7.0,), (None,)], "score double"
    )
    assert [row[0] for row in scores.select(clip_score(col("score"))).collect()] == [
        0,
        0.25,
        1,
        None,
    ]


def test_failure_probability_rejects_zero_scale(spark):
    with pytest.raises(ValueError, match="scale"):
        failure_probability(col("rul"), scale=0)


def test_charts_accept_cycle_cutoff_and_custom_thresholds(readings):
    engines = fleet.summarize_engines(build_dashboard(readings), as_of_cycle=2)
    assert [
        (row.unit, row.n_rows, row.mean_rul)
        for row in engines.orderBy("unit").collect()
    ] == [
        (1, 2, 4.5),
        (2, 1, 0),
        (4, 2, 1.5),
    ]
    assert [
        row.unit
        for row in fleet.divergence(engines, 0.8, 0.9).where("is_divergent").collect()
    ] == [1]


def test_capacity_limit_shifts_maintenance_to_earlier_and_negative_slots(spark):
    predictions = [("A", 1, 1e30), ("A", 2, 25.0), ("B", 1, 29.0), ("A", 3, 21.0)]
    predictions += [("A", 4, -5.0), ("A", 5, 3.0), ("A", 6, 0.0)]
    plan = stagger_maintenance(
        create_local_table(
            spark, predictions, "subset string, unit bigint, pred_rul double"
        ),
        fleet_slots=4,
    )
    assert [row.planned_slot for row in plan.orderBy("subset", "unit").collect()] == [
        2**63 - 1,
        2,
        2,
        0,
        0,
        -1,
        1,
    ]

"""Tests with hand-computed results, including ties and nulls, as a check independent of the reference SQL."""

from datetime import date, datetime

import pytest

from tests.small_fleet import (
    make_df,
    format_log_line,
    model,
    with_row_ids,
    make_reading,
)
from wearline.models import evaluation
from wearline.models.design_matrix import gram_matrix
from wearline.models.scoring import Scorer
from wearline.operators import audit, channels, fleet, planning
from wearline.operators.feed import find_inactive_engines
from wearline.operators.health import final_deviation_drivers
from wearline.operators.log_lines import label_test_readings
from wearline.operators.lookups import create_local_table
from wearline.sources.catalog import Catalog


def assert_rows(df, expected: list[tuple]) -> None:
    """Assert that the rows, sorted in ascending order, match `expected` in all columns except `subset`."""
    actual = df.orderBy(df.columns).drop("subset").collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def readings(spark, *rows):
    return make_df(spark, "readings", with_row_ids(rows, "reading_id"))


def feed(spark, *rows):
    return make_df(spark, "service_feed", with_row_ids(rows, "message_id"))


def make_single_subset_df(spark, schema: str, rows: list[tuple]):
    return create_local_table(
        spark, [("FD001", *row) for row in rows], f"subset string, {schema}"
    )


@pytest.fixture(scope="module")
def dashboard(spark):
    rows = [
        *[(1, 1, 11, 0.75, 1.0), (1, 2, 10, 0.5, 0.5), (1, 12, 0, 0.25, 0.0)],
        *[(2, 1, 2, None, 1.0), (2, 3, 0, 0.5, 0.0)],
        *[(3, 1, 2, None, 1.0), (3, 3, 0, None, 0.0)],
        *[
            (4, 1, 10_001, 0.1, 1.0),
            (4, 9902, 100, 1.0, 0.5),
            (4, 10_002, 0, 0.75, 0.0),
        ],
        (5, 7, 0, 0.5, 0.0),
    ]
    df = make_single_subset_df(
        spark,
        f"unit long, cycle long, rul long, {fleet.HEALTH} double, health_rul double",
        rows,
    )
    return df.selectExpr("*", "cycle AS reading_id", f"0.5D AS {fleet.RISK}")


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [
        (1, 1, 31.0),
        (1, 2, 30.9),
        (1, 3, 40.0),
        (1, 4, 20.0),
        (1, 5, 10.0),
        (2, 1, 99.0),
    ]
    return make_single_subset_df(spark, "unit long, cycle long, pred_rul double", rows)


def test_overview_aggregates_ignore_null_health(spark):
    engines = make_single_subset_df(
        spark, "unit long, mean_health double", [(1, 0.25), (2, 0.75), (3, None)]
    )
    health_stats = (0.25, 0.5, 0.75)
    assert_rows(
        fleet.overview(engines),
        [
            (1, 0.25, *health_stats, -0.25),
            (2, 0.75, *health_stats, 0.25),
            (3, None, *health_stats, None),
        ],
    )


def test_heatmap_breaks_ties_by_mean_life_and_then_by_unit(dashboard):
    expected = [
        (1, 4, 0.5, 0.375, 0.75, None, None, None, None),
        (2, 2, 0.5, 0.5, None, None, None, None, None),
        (3, 3, 0.5, None, None, None, None, None, None),
        (4, 5, 0.5, 0.75, None, None, None, 1.0, None),
        (5, 1, 0.0, 0.5, None, None, None, None, None),
    ]
    assert_rows(fleet.heatmap(fleet.summarize_engines(dashboard)), expected)


def test_velocity_requires_last_two_buckets(dashboard):
    velocity = fleet.degradation_velocity(
        fleet.summarize_engines(dashboard.where("unit < 4"))
    )
    assert_rows(
        velocity, [(1, 0.75, 0.375, 0.375), (2, None, 0.5, None), (3, None, None, None)]
    )


def test_concern_threshold_breaks_ties_by_earliest_drop(dashboard):
    expected = [
        ("0-10", 0.5, 0.25, False),
        ("11-20", 0.75, 0.25, True),
        ("51-100", 1.0, None, False),
    ]
    assert_rows(fleet.concern_threshold(dashboard), expected)


def test_maintenance_load_counts_engines_as_of_cutoff(dashboard):
    assert_rows(fleet.maintenance_load(dashboard, 2), [("0-10", 3), ("none", 1)])


def test_status_ranks_engines_active_after_cutoff(dashboard):
    expected = [
        (1, 2, 10, 0.5, 0.5, 3),
        (2, 1, 2, None, 0.5, 1),
        (3, 1, 2, None, 0.5, 2),
        (4, 1, 10_001, 0.1, 0.5, 4),
    ]
    assert_rows(fleet.status_as_of(dashboard, 2), expected)
    assert_rows(fleet.status_as_of(dashboard, 3).select("unit"), [(1,), (4,)])


def test_gram_matrix_imputes_missing_values_before_scaling(spark):
    df = readings(
        spark,
        make_reading(1, 1, s02=1.0, s03=None),
        make_reading(1, 2, s02=3.0, s03=-4.0),
    )
    gram_df = (
        gram_matrix(df)
        .where("pos_a IN (3, 4, 72) AND pos_b IN (4, 5, 72)")
        .drop("n_rows")
    )
    assert_rows(
        gram_df,
        [
            (3, 4, 0),
            (3, 5, 0),
            (3, 72, 0),
            (4, 4, 2),
            (4, 5, -2),
            (4, 72, -1),
            (72, 72, 0.5),
        ],
    )


def test_deviation_drivers_use_latest_duplicate_and_break_ties_by_name(spark):
    latest = make_reading(1, 9, s02=-2.0, s03=2.0, s04=1.0, s05=None)
    df = readings(
        spark,
        make_reading(1, 1),
        make_reading(1, 9, s07=50.0),
        latest,
        make_reading(2, 6, s02=1.0),
    )
    assert_rows(
        final_deviation_drivers(df, top=2),
        [(1, 1, "s02", -2.0, 4 / 9), (1, 2, "s03", 2.0, 4 / 9)],
    )


def test_audit_counts_duplicates_conflicts_gaps_and_late_rows(spark):
    unit_1_rows = [
        make_reading(1, 1),
        make_reading(1, 4),
        make_reading(1, 2),
        make_reading(1, 4, s02=None),
        make_reading(1, 1),
    ]
    df = readings(spark, *unit_1_rows, make_reading(2, 5, s02=None), make_reading(2, 6))
    assert_rows(
        audit.audit_histories(df),
        [(1, 5, 3, 1, 4, 1, 1, 2, 1, True), (2, 2, 2, 5, 6, 0, 0, 0, 1, False)],
    )


def test_outage_spans_cycle_gap(spark):
    df = readings(
        spark,
        *(
            make_reading(1, cycle, s02=0.0 if cycle == 8 else None)
            for cycle in (1, 2, 7, 8, 9, 10)
        ),
    )
    assert_rows(audit.find_channel_outages(df), [(1, "s02", 1, 7, 3)])


def test_wear_correlation_excludes_engines_with_constant_channel(spark):
    values = {1: (1.0, 2.0, 3.0), 2: (3.0, None, 1.0), 3: (5.0, 5.0, 5.0)}
    df = readings(
        spark,
        *(
            make_reading(unit, cycle, s02=x)
            for unit, xs in values.items()
            for cycle, x in enumerate(xs)
        ),
    )
    assert_rows(
        channels.wear_correlation(df, ["s02", "s03"]),
        [("s02", 2, 0.0, 1.0), ("s03", 0, None, None)],
    )


def test_drift_is_null_without_service_values(spark):
    train = readings(spark, make_reading(1, 1, s02=1.0), make_reading(1, 2, s02=3.0))
    service = feed(
        spark, *(make_reading(1, 1, s02=value, s03=None) for value in (3.0, 5.0, None))
    )
    assert_rows(
        channels.drift(train, service, ["s02", "s03"]),
        [("s02", 2, 2, 2.0, 0.5), ("s03", 2, 0, None, None)],
    )


def test_labels_are_assigned_in_unit_order_only_when_counts_match(spark):
    # The log lines are synthetic.
    log_lines = [
        format_log_line(make_reading(unit, cycle))
        for unit, cycle in ((7, 1), (7, 2), (3, 5))
    ]
    files = {
        ("w1", "test"): log_lines,
        ("w1", "RUL"): ["10", "", "20"],
        ("w2", "test"): log_lines[1:],
        ("w2", "RUL"): ["10"],
    }
    rows = [
        {"folder": folder, "file_name": f"{kind}_FD001.txt", "line_text": text}
        for (folder, kind), texts in files.items()
        for text in texts
    ]
    labelled = label_test_readings(
        make_df(spark, "log_lines", with_row_ids(rows, "line_no")), Catalog.standard()
    )
    assert_rows(
        labelled,
        [
            ("w1", 3, 5, 10),
            ("w1", 7, 1, 21),
            ("w1", 7, 2, 20),
            ("w2", 3, 5, None),
            ("w2", 7, 2, None),
        ],
    )


def test_select_most_urgent_breaks_ties_by_unit(spark):
    latest = make_single_subset_df(
        spark, "unit long, pred_rul double", [(3, 5.0), (2, 5.0), (9, -1.0)]
    )
    assert_rows(planning.select_most_urgent(latest, 2), [(1, 9, -1.0), (2, 2, 5.0)])


def test_explanations_sum_by_channel_and_report_only_negative_contributions(spark):
    models = make_df(
        spark,
        "live_models",
        [
            model(
                "FD001", ["s02", "s03", "s04", "s02_roll_mean_5"], [-1, -2, 1, -1], 0.0
            )
        ],
    )
    messages = feed(
        spark,
        make_reading(1, 1, s02=1.0, s03=1.0, s04=1.0),
        make_reading(2, 1, s02=None),
    )
    assert_rows(
        Scorer(models).explain_latest(messages),
        [(1, 1, 1, "s02", -2.0), (1, 1, 2, "s03", -2.0)],
    )


def test_prediction_intervals_use_observed_residuals(spark):
    rows = [*(("FD001", unit, 50.0) for unit in range(5)), ("FD002", 4, 50.0)]
    latest = create_local_table(
        spark, rows, "subset string, unit long, pred_rul double"
    )
    outcomes = make_single_subset_df(
        spark,
        "unit long, remaining_cycles long",
        list(enumerate([40, 50, 80, 90, None])),
    )
    intervals = evaluation.prediction_intervals(latest, outcomes, coverage=0.5)
    assert_rows(
        intervals.where("unit = 4"), [(4, 50.0, 40.0, 80.0), (4, 50.0, None, None)]
    )


def test_confusion_matrix_counts_corrected_readings_of_labelled_engines(spark):
    models = make_df(spark, "live_models", [model("FD001", ["s02"], [1.0], 0.0)])
    messages = feed(
        spark,
        make_reading(1, 1, s02=10.9),
        make_reading(1, 2, s02=50.0),
        make_reading(1, 2, s02=-1.0),
        make_reading(2, 1),
    )
    outcomes = make_single_subset_df(
        spark, "unit long, remaining_cycles long", [(1, 10), (2, None)]
    )
    assert_rows(
        evaluation.bucket_confusion_matrix(models, messages, outcomes),
        [("0-10", "none", 1), ("11-20", "0-10", 1)],
    )


def test_lead_time_starts_at_first_warning_even_if_retracted(predictions):
    assert_rows(
        planning.warning_lead_time(predictions, ["cycle"]),
        [(1, 5, 2, 3, 1), (2, 1, None, None, 0)],
    )


def test_maintenance_threshold_is_exclusive(predictions):
    assert_rows(
        planning.threshold_tradeoff(predictions, [20, 31], notice=3),
        [(20, 2, 2, 0.0, 1.0), (31, 2, 1, 3.0, 0.5)],
    )


def test_inactivity_is_measured_in_calendar_days(spark):
    sent_at_by_unit = {
        1: datetime(2025, 1, 16),
        2: datetime(2025, 1, 2),
        3: datetime(2025, 1, 1, 23, 59),
    }
    messages = feed(
        spark,
        *(
            make_reading(unit, 8, sent_at=timestamp)
            for unit, timestamp in sent_at_by_unit.items()
        ),
    )
    assert_rows(find_inactive_engines(messages), [(3, 8, date(2025, 1, 1), 15)])

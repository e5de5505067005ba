"""Test that skewed groups are detected and split across tasks, while unskewed groups use the simpler query plan."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.conftest import configured
from wearline.operators.lookups import (
    MAX_BYTES_SETTING,
    MAX_ROWS_SETTING,
    collect_bounded,
    join_summary,
)
from wearline.operators.ordering import (
    SEGMENT,
    add_running_aggregates,
    partition_and_sort,
    running_max,
    running_min,
    running_sum,
)
from wearline.operators.rolling import add_rolling_features
from wearline.operators.skew import GroupSpec
from wearline.queries import features, fleet, health, service
from wearline.schema import ENGINE_KEYS, HISTORY_ORDER

ROWS = 900
HOT_KEY_CYCLE_EXPRS = {
    "long history": "id",
    "sparse history": "id * 1000000",
    "one cycle copied": "7L",
}


def make_skewed_fleet(spark, hot_key_cycle_expr: str = "id") -> DataFrame:
    """Build readings in which the hot key, unit 0, has a third of the rows."""
    return spark.range(ROWS).selectExpr(
        "id AS reading_id",
        "'A' AS subset",
        "if(id % 3 = 0, 0, 1 + id % 50) AS unit",
        f"if(id % 3 = 0, {hot_key_cycle_expr}, id) AS cycle",
        "if(id % 7 < 2 OR id < 100, NULL, sin(id)) AS s02",
    )


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", explain_plan(df)))


def test_only_hot_key_is_flagged_as_oversized(spark, at_scale):
    assert GroupSpec.of(
        make_skewed_fleet(spark), ENGINE_KEYS
    ).oversized.to_pylist() == [{"subset": "A", "unit": 0}]
    assert (
        GroupSpec.of(make_skewed_fleet(spark).where("unit > 0"), ENGINE_KEYS).oversized
        is None
    )


@pytest.mark.parametrize(
    "rig_cycle", HOT_KEY_CYCLE_EXPRS.values(), ids=HOT_KEY_CYCLE_EXPRS
)
def test_hot_key_is_split_into_small_segments(spark, at_scale, rig_cycle):
    partitioned = partition_and_sort(
        make_skewed_fleet(spark, rig_cycle), ENGINE_KEYS, HISTORY_ORDER, lookback=4
    )
    assert (
        partitioned.groupBy("unit", SEGMENT).count().agg(F.max("count")).first()[0]
        < ROWS / 30
    )


@pytest.mark.parametrize(
    ("rig_cycle", "window"), [("id", 2), ("7L", 5), ("id * 1000000", 70)]
)
def test_window_frames_span_segment_boundaries(spark, at_scale, rig_cycle, window):
    rows = make_skewed_fleet(spark, rig_cycle)
    over_clause = f"OVER (PARTITION BY unit ORDER BY cycle, reading_id ROWS {window - 1} PRECEDING)"
    expected = rows.selectExpr(
        "*",
        f"avg(s02) {over_clause} AS s02_roll_mean_{window}",
        f"nvl(stddev_pop(s02) {over_clause}, 0) AS s02_roll_std_{window}",
    )
    assert_same_rows(add_rolling_features(rows, window, channels=["s02"]), expected)


def test_running_aggregates_carry_across_segments_including_all_null_ones(
    spark, at_scale
):
    rows = make_skewed_fleet(spark)
    value = col("s02")
    actual = add_running_aggregates(
        rows,
        ENGINE_KEYS,
        ["cycle"],
        sum=running_sum(value),
        max=running_max(value),
        min=running_min(value),
    )
    window_exprs = (
        f"{name}(s02) OVER (PARTITION BY unit ORDER BY cycle) AS {name}"
        for name in ("sum", "max", "min")
    )
    assert_same_rows(actual, rows.selectExpr("*", *window_exprs).select(actual.columns))


def test_summary_is_broadcast_only_within_row_limit(spark, at_scale):
    rows = make_skewed_fleet(spark).where("unit > 0")
    summary = rows.groupBy("unit").count()
    broadcast = join_summary(rows, summary, ["unit"])
    assert "BroadcastExchange" in explain_plan(broadcast)
    with configured(spark, {MAX_ROWS_SETTING: 10}):
        shuffled = join_summary(rows, summary, ["unit"])
        assert "BroadcastExchange" not in explain_plan(shuffled)
        assert_same_rows(shuffled, broadcast)
        with pytest.raises(ValueError, match=MAX_ROWS_SETTING):
            collect_bounded(summary, "units")


def test_summary_over_byte_limit_is_not_broadcast_and_is_evaluated_once(
    spark, at_scale
):
    rows = make_skewed_fleet(spark).where("unit > 0")
    n_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_evaluated.add(len(batch))
            yield batch

    summary = spark.range(51).selectExpr("id AS unit", "repeat('x', 10000) AS note")
    with configured(spark, {MAX_BYTES_SETTING: 200_000}):
        joined = join_summary(
            rows, summary.mapInArrow(count_rows, summary.schema), ["unit"], "inner"
        )
    assert "BroadcastExchange" not in explain_plan(joined)
    assert (joined.count(), n_evaluated.value) == (rows.count(), 51)


@pytest.mark.parametrize(
    ("query", "scans"), [(health.health_scores, 3), (features.split_by_unit, 1)]
)
def test_readings_scan_count_with_skew(spark, odd_dir, at_scale, query, scans):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert explain_plan(query(spark, odd_dir)).count("/readings.parquet") == scans


def test_large_summary_broadcasts_only_hot_key_row(spark, at_scale):
    rows = make_skewed_fleet(spark)
    summary = rows.groupBy("unit").count()
    with configured(spark, {MAX_ROWS_SETTING: 10}):
        joined = join_summary(rows, summary, ["unit"])
        assert re.findall(r"(\w+Join) .*LeftOuter", explain_plan(joined)) == [
            "SortMergeJoin",
            "BroadcastHashJoin",
        ]
        assert_same_rows(joined, rows.join(summary, "unit"))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.rolling_features, 1),
        (features.training_frame, 1),
        (service.ridge_predict, 1),
        (health.history_audit, 1),
        (features.split_by_unit, 0),
        (features.standardize_fit, 0),
        # The second shuffle is for the baselines, which have one row per engine.
        (health.dashboard_table, 2),
        (fleet.fleet_scorecard, 2),
    ],
)
def test_shuffle_count_without_skew(spark, tiny_dir, query, expected):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffles(query(spark, tiny_dir)) == expected


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    pruned_schema = "struct<reading_id:bigint,subset:string,unit:bigint,cycle:bigint>"
    assert pruned_schema in explain_plan(health.rul_label(spark, tiny_dir))
    assert "LessThanOrEqual(cycle,5)" in explain_plan(
        health.early_life_baseline(spark, tiny_dir)
    )


def test_latest_predictions_apply_window_group_limit_before_first_shuffle(
    spark, tiny_dir
):
    before_first_shuffle = explain_plan(
        service.in_service_dashboard(spark, tiny_dir)
    ).rpartition("Exchange ")[2]
    assert "WindowGroupLimit" in before_first_shuffle

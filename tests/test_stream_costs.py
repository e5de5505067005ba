"""Test that streaming jobs process in-order messages from stored state without rescanning the history."""

import uuid

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows, run_sql
from wearline.queries import streams
from wearline.schema import CHANNELS
from wearline.sources.catalog import Catalog
from wearline.sources.logs import ParsedLogs
from wearline.sources.tables import read_table, table_path
from wearline.streaming.feed import DueAlerts, SensorHealth
from wearline.streaming.logs import LogIngest
from wearline.streaming.ridge import RidgeRefresh


def measure_rows_read(spark, action) -> int:
    """Return the number of rows that tasks read from files while `action` runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [
        info.stageId
        for info in map(tracker.getStageInfo, stages)
        if info and info.numCompletedTasks
    ]
    return sum(
        store.lastStageAttempt(stage).inputRecords() for stage in executed_stages
    )


def make_feed_df(spark, units: range, cycles: range):
    keys = spark.range(units.start, units.stop, units.step).selectExpr(
        "'FD001' AS subset",
        "id AS unit",
        f"explode(sequence({cycles[0]}L, {cycles[-1]}L)) AS cycle",
    )
    channel_exprs = (
        f"sin(unit + cycle * {i}) AS {name}" for i, name in enumerate(CHANNELS)
    )
    return keys.selectExpr("*", "cycle AS message_id", *channel_exprs)


def as_log_lines(readings):
    """Return synthetic lines for one train file, with the schema of a text file scan."""
    metadata_exprs = (
        "'week' AS folder",
        "'train_FD001.txt' AS file_name",
        "0 AS file_part",
        "0L AS block_start",
    )
    return readings.selectExpr(
        *metadata_exprs,
        f"concat(unit, ' ', cycle, repeat(' 1.5', {len(CHANNELS)})) AS line_text",
    )


@pytest.mark.parametrize("job_type", [DueAlerts, SensorHealth, RidgeRefresh])
def test_small_batch_reads_similar_row_count_with_10x_history(
    spark, odd_dir, tmp_path, job_type
):
    model_args = [table_path(odd_dir, "live_models")] if job_type is DueAlerts else []

    def measure_batch_reads(n_engines: int, n_cycles: int) -> int:
        job = job_type(spark, f"{tmp_path}/{n_engines}", *model_args)
        job.process(make_feed_df(spark, range(n_engines), range(1, n_cycles + 1)), 0)
        return measure_rows_read(
            spark,
            lambda: job.process(
                make_feed_df(spark, range(5, n_engines, n_engines // 2), range(50, 53)),
                1,
            ),
        )

    assert 0 < measure_batch_reads(15_000, 20) < 1.5 * measure_batch_reads(3000, 10)


def test_in_order_log_ingest_reads_no_extra_rows_with_10x_history(spark, tmp_path):
    def measure_batch_reads(n_cycles: int) -> int:
        job = LogIngest(spark, f"{tmp_path}/{n_cycles}")
        job.process(
            as_log_lines(make_feed_df(spark, range(200), range(1, n_cycles + 1))), 0
        )
        rows_read = measure_rows_read(
            spark,
            lambda: job.process(
                as_log_lines(make_feed_df(spark, range(2), range(50, 53))), 1
            ),
        )
        assert job.read().count() == 200 * n_cycles + 6
        return rows_read

    assert 0 < measure_batch_reads(40) <= measure_batch_reads(4)


def test_valid_logs_are_not_rescanned_for_rejects(spark):
    logs = ParsedLogs.parse(
        Catalog.standard().tag(
            as_log_lines(make_feed_df(spark, range(3), range(1, 5)))
        ),
        strict=True,
    )
    assert (logs.n_lines, logs.n_rejected) == (12, 0)
    assert (
        measure_rows_read(spark, logs.raise_if_malformed)
        == measure_rows_read(spark, logs.rejected().collect)
        == 0
    )


def test_in_order_micro_batches_match_full_feed_results(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "service_feed")
    cycles_from_end = expr("max(cycle) OVER (PARTITION BY subset, unit) - cycle")
    alerts = DueAlerts(spark, f"{tmp_path}/alerts", table_path(odd_dir, "live_models"))
    health = SensorHealth(spark, f"{tmp_path}/health")
    for batch_id, batch_filter in enumerate(["> 12", "BETWEEN 2 AND 12", "= 1", "= 0"]):
        for job in (alerts, health):
            job.process(
                feed.withColumn("to_go", cycles_from_end)
                .where(f"to_go {batch_filter}")
                .drop("to_go"),
                batch_id,
            )
    assert_same_rows(
        alerts.predictions.read(), run_sql(streams.STREAM_RUL_SCORING_SQL, odd_dir)
    )
    assert_same_rows(alerts.read(), run_sql(streams.STREAM_DUE_ALERTS_SQL, odd_dir))
    assert_same_rows(health.read(), run_sql(streams.STREAM_SENSOR_HEALTH_SQL, odd_dir))

"""Streaming jobs recover from a mid-batch failure without data loss or duplicates."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.small_fleet import make_arrow_table, model, make_reading
from tests.test_log_jobs import write_log_file, make_engine_log_lines
from tests.test_ridge import reference_channel_ridge
from wearline.cli import main
from wearline.models.linear import coefficients
from wearline.queries import streams
from wearline.sources.logs import stream_lines
from wearline.sources.tables import table_path
from wearline.streaming.base import replay_table
from wearline.streaming.feed import (
    CurrentReadings,
    DailyFeedMonitor,
    DueAlerts,
    SensorHealth,
)
from wearline.streaming.logs import LogIngest
from wearline.streaming.ridge import RidgeRefresh


def resumed(job_factory, stream, stop_after: str):
    """Inject a failure after the second batch commits to the table `stop_after`, then resume with a new job."""
    job = job_factory()
    table = getattr(job, stop_after)
    original_commit = table.commit

    def commit_then_fail(changes, version):
        original_commit(changes, version)
        if version == 1:
            raise OSError("stopped for the test")

    table.commit = commit_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(stream)
    job = job_factory()
    job.catch_up(stream)
    return job


@pytest.mark.parametrize(
    ("job_type", "stop_after", "sql"),
    [
        (CurrentReadings, "readings", streams.STREAM_FEED_UPSERT_SQL),
        (SensorHealth, "readings", streams.STREAM_SENSOR_HEALTH_SQL),
        (DailyFeedMonitor, "ledger", streams.STREAM_FEED_DAILY_SQL),
    ],
    ids=["readings", "health", "daily"],
)
def test_feed_jobs_resume(spark, odd_dir, tmp_path, job_type, stop_after, sql):
    job = resumed(
        lambda: job_type(spark, str(tmp_path)),
        replay_table(spark, odd_dir, "service_feed"),
        stop_after,
    )
    assert_same_rows(job.read(), run_sql(sql, odd_dir))


def test_predictions_and_alerts_resume(spark, odd_dir, tmp_path):
    models_path = table_path(odd_dir, "live_models")
    stream = replay_table(spark, odd_dir, "service_feed")
    job = resumed(
        lambda: DueAlerts(spark, str(tmp_path), models_path), stream, "predictions"
    )
    assert_same_rows(
        job.predictions.read(), run_sql(streams.STREAM_RUL_SCORING_SQL, odd_dir)
    )
    assert_same_rows(job.read(), run_sql(streams.STREAM_DUE_ALERTS_SQL, odd_dir))


def test_model_refresh_resumes(spark, odd_dir, tmp_path):
    job = resumed(
        lambda: RidgeRefresh(spark, str(tmp_path)),
        replay_table(spark, odd_dir, "readings", 2),
        "engines",
    )
    assert_same_rows(coefficients(job.read()), reference_channel_ridge(odd_dir, 10.0))


def test_log_ingest_resumes_and_deduplicates_lines(spark, tmp_path):
    # All lines, including the truncated one, are synthetic.
    lines = make_engine_log_lines(1, range(1, 10))
    for batch in range(3):
        respaced = [
            line.replace(" ", " " * (batch + 1)) for line in lines[: 3 * batch + 3]
        ]
        write_log_file(
            tmp_path / "in" / f"drop {batch}", "train_FD001.txt", [*respaced, "1 2 3"]
        )
    job = resumed(
        lambda: LogIngest(spark, f"{tmp_path}/job"),
        stream_lines(spark, f"{tmp_path}/in", 1),
        "telemetry",
    )
    assert sorted(row.cycle for row in job.read().collect()) == list(range(1, 10))
    assert sorted(
        job.rejected.read().select("folder", "line_no", "reason").collect()
    ) == [(f"drop {batch}", 3 * batch + 4, "too_few_fields") for batch in range(3)]


def test_late_messages_open_close_and_retract_an_alert(spark, tmp_path):
    pq.write_table(
        make_arrow_table("live_models", [model("FD001", ["s02"], [1.0], 0.0)]),
        tmp_path / "models.parquet",
    )
    (tmp_path / "feed").mkdir()

    def ingest_and_get_alerts(
        message_id: int, rul_by_cycle: dict[int, float]
    ) -> list[tuple]:
        rows = (
            {"message_id": message_id + cycle, **make_reading(1, cycle, s02=rul)}
            for cycle, rul in rul_by_cycle.items()
        )
        pq.write_table(
            make_arrow_table("service_feed", rows),
            tmp_path / "feed" / f"{message_id}.parquet",
        )
        output_dir = f"{tmp_path}/job"
        models_path = f"{tmp_path}/models.parquet"
        main(
            [
                "stream",
                "alerts",
                f"{tmp_path}/feed",
                "--out",
                output_dir,
                "--models",
                models_path,
            ]
        )
        return [
            row[2:]
            for row in DueAlerts(spark, output_dir, models_path).read().collect()
        ]

    assert ingest_and_get_alerts(100, {1: 31.0, 2: 30.9, 4: 20.0, 9: 10.0}) == [
        (2, 9, 3, True)
    ]
    assert ingest_and_get_alerts(0, {4: 99.0, 10: 99.0}) == [(2, 9, 3, False)]
    assert ingest_and_get_alerts(200, {5: 99.0}) == []

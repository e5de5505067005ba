"""Helpers for measuring shuffle writes and generating enough fleet data to make them measurable."""

import uuid

from wearline.schema import CHANNELS


def measure_shuffle_write(spark, build_df) -> tuple[int, int]:
    """Return the shuffle records and bytes written while calling `build_df` and materializing its result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    build_df().write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [
        info.stageId
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    attempts = [store.lastStageAttempt(stage) for stage in executed_stages]
    return sum(stage.shuffleWriteRecords() for stage in attempts), sum(
        stage.shuffleWriteBytes() for stage in attempts
    )


def make_noisy_readings(spark, n_rows: int):
    """Generate synthetic readings rounded to two decimals, with 100 cycles per engine."""
    keys = (
        "id AS reading_id",
        "'FD001' AS subset",
        "id DIV 100 AS unit",
        "id % 100 + 1 AS cycle",
    )
    channels = (
        f"round({50 * i} + 0.3 * randn({100 * i}), 2) AS {name}"
        for i, name in enumerate(CHANNELS)
    )
    return (
        spark.range(0, n_rows, numPartitions=2)
        .selectExpr(*keys, *channels)
        .localCheckpoint()
    )

"""Run a pipeline of corpus stages with checkpoints, so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from wearline.filesystem import HadoopPath
from wearline.llm.frames import materialize_at
from wearline.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SUCCESS_MARKER = "_finished"


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet checkpoint under `work_dir`.

    Completed stages are skipped. A failed stage is rerun in a new attempt directory, so nothing in `work_dir` is
    ever overwritten or deleted. A stage's intermediate tables are released when it ends.
    """
    spark = docs.sparkSession
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{work_dir}/{stage_number}-{name}"
        n_attempts = sum(
            entry.startswith("attempt-")
            for entry in HadoopPath(spark, stage_dir).entries()
        )
        attempt_dir = f"{stage_dir}/attempt-{n_attempts}"
        if HadoopPath(spark, attempt_dir).holds(_SUCCESS_MARKER):
            log.info("Stage %s was finished before, at %s", name, attempt_dir)
            docs = spark.read.parquet(attempt_dir)
            continue
        attempt_dir = f"{stage_dir}/attempt-{n_attempts + 1}"
        with scratch_scope(spark):
            docs = materialize_at(stage(spark, docs, data_dir), attempt_dir)
        HadoopPath(spark, attempt_dir).add_empty_file(_SUCCESS_MARKER)
        log.info("Stage %s is finished, at %s", name, attempt_dir)
    return docs


def fingerprint_input_files(scan: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files a scan returns rows from. Reads no data columns."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        scan.select(file_hash.alias("file"))
        .distinct()
        .agg(F.hex(bit_xor("file")))
        .first()[0]
        or "empty"
    )

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from wearline.llm.frames import materialize
from wearline.llm.stages import fingerprint_input_files, run_stages


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls = []

    def double(spark, docs, data_dir):
        calls.append("double")
        return docs.withColumn("id", 2 * col("id"))

    def add_one(spark, docs, data_dir):
        calls.append("add_one")
        increment = (
            raise_error("cut off").cast("long")
            if calls.count("add_one") == 1
            else lit(1)
        )
        return docs.withColumn("id", col("id") + increment)

    def run_and_collect_ids():
        result = run_stages(
            [("double", double), ("add_one", add_one)],
            spark.range(3),
            "",
            str(tmp_path),
        )
        return sorted(row.id for row in result.collect())

    with pytest.raises(SparkRuntimeException, match="cut off"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [1, 3, 5]
    assert calls == ["double", "add_one", "add_one"]


def test_intermediate_tables_are_deleted_after_stage_completes(spark, tmp_path):
    files = []

    def materialize_stage(spark, docs, data_dir):
        materialized_df = materialize(docs, "intermediate")
        files.extend(Path(urlparse(file).path) for file in materialized_df.inputFiles())
        assert all(file.exists() for file in files)
        return materialized_df

    assert (
        run_stages(
            [("copy", materialize_stage)], spark.range(3), "", str(tmp_path)
        ).count()
        == 3
    )
    assert files and not any(file.exists() for file in files)


def test_input_fingerprint_changes_when_rows_are_appended(spark, tmp_path):
    def append_and_fingerprint(row_count: int) -> str:
        spark.range(row_count).write.mode("append").parquet(str(tmp_path))
        return fingerprint_input_files(spark.read.parquet(str(tmp_path)))

    empty, first, unchanged, second = map(append_and_fingerprint, (0, 2, 0, 2))
    assert first == unchanged
    assert len({empty, first, second}) == 3

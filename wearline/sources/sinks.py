"""Writers for job outputs. Each output is a directory of part files with a marker file identifying its kind.

A rerun overwrites an existing output of the same kind and fails if the directory contains anything else.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from wearline.filesystem import HadoopPath

# Use RFC 4180 quoting and no trimming so that BI tools and `read_csv` read back exactly what was written.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OUTPUT_FILE_PREFIXES = ("part-", "_", ".part-", "._")
# A failed write leaves only this staging directory behind.
_TEMPORARY_DIR = "_temporary"


@contextmanager
def _overwrite_writer(df: DataFrame, path: str, kind: str) -> Iterator[DataFrameWriter]:
    output_dir = HadoopPath(df.sparkSession, path)
    marker = f"_wearline_{kind}"
    entries = [name for name in output_dir.entries() if name != _TEMPORARY_DIR]
    if entries and not (
        marker in entries
        and all(name.startswith(_OUTPUT_FILE_PREFIXES) for name in entries)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output of {kind}"
        )
    yield df.write.mode("overwrite")
    output_dir.add_empty_file(marker)


def write_table(df: DataFrame, path: str, kind: str) -> None:
    with _overwrite_writer(df, path, kind) as writer:
        writer.parquet(path)


def write_csv(df: DataFrame, path: str, kind: str) -> int:
    """Write CSV with a header in every part file and return the row count observed during the write."""
    observation = Observation()
    with _overwrite_writer(
        df.observe(observation, count("*").alias("rows")), path, kind
    ) as writer:
        writer.options(**_CSV_OPTIONS).csv(path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match `schema`."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )

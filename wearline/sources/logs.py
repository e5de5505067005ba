"""Read telemetry logs from text files.

Two directory layouts are supported under the input paths::

    .../<folder>/<file name>                              a raw delivery
    folder=<folder>/file_name=<file name>/part-<n>-...    a partitioned export written by `export_logs`

A delivery is identified by its folder path relative to the common prefix of the input paths, or "." for the
prefix itself. Delivery names sort in arrival order.

Large files are read in parallel input splits, so a line's position is (part, input split, row within the split).
This is enough to order lines; actual line numbers are computed only where they are reported.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wearline.filesystem import HadoopPath
from wearline.functions.log_format import BLANK, PARSEABLE_STATUSES, WELL_FORMED
from wearline.operators.log_lines import FILE_KEYS, parse_lines
from wearline.schema import CHANNELS
from wearline.scratch import materialize
from wearline.sources.catalog import TEST, TRAIN, PassthroughCatalog, Catalog
from wearline.sources.sinks import write_table

LINE_ORDER = ("folder", "file_part", "block_start", "block_row")
# Delivery order breaks ties when a cycle is logged more than once.
LOG_ORDER = ("cycle", *LINE_ORDER)
TELEMETRY_COLUMNS = ("folder", "subset", "split", "unit", "cycle", *CHANNELS)
REJECTED_DDL = (
    "folder string, file_name string, line_no bigint, reason string, line_text string"
)

_BLOCK_KEYS = (*FILE_KEYS, "file_part", "block_start")

Paths = str | Sequence[str]


class MalformedLogError(ValueError):
    """Raised when a log contains a line that is invalid in the selected parsing mode."""


def _is_export(spark: SparkSession, path: str) -> bool:
    return HadoopPath(spark, path).has_match("folder=*")


def _common_prefix_depth(spark: SparkSession, paths: Sequence[str]) -> int:
    """Count the leading segments shared by all paths, stopping at the first that contains a wildcard."""
    common_prefix = os.path.commonprefix(
        [HadoopPath(spark, path).segments() for path in paths]
    )
    return next(
        (depth for depth, name in enumerate(common_prefix) if set(name) & set("*?[{")),
        len(common_prefix),
    )


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    paths: Paths,
    is_export: bool,
) -> DataFrame:
    """Read text lines along with their delivery folder, file name, part number and input split offset."""
    # Treat carriage returns as field separators, not line terminators.
    reader = reader.option("lineSep", "\n")
    if is_export:
        raw_df = reader.schema("value string, folder string, file_name string").text(
            paths
        )
        source_exprs = (
            "coalesce(folder, '')",
            "file_name",
            "CAST(split_part(_metadata.file_name, '-', 2) AS int)",
        )
    else:
        raw_df = reader.option("recursiveFileLookup", True).text(paths)
        folder_pattern = f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{_common_prefix_depth(spark, _as_path_list(paths))}}}/(.+)/"
        encoded_exprs = (
            f"coalesce(nullif(regexp_extract(_metadata.file_path, '{folder_pattern}'), ''), '.')",
            "_metadata.file_name",
        )
        source_exprs = (
            *(f"url_decode(replace({expr}, '+', '%2B'))" for expr in encoded_exprs),
            "0",
        )
    lines = raw_df.selectExpr(*source_exprs, "_metadata.file_block_start", "value")
    return lines.toDF(*_BLOCK_KEYS, "line_text")


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Scan the lines of all files at or under `paths`. Filtering on `file_name` prunes non-matching files."""
    path_list = _as_path_list(paths)
    if missing_paths := [
        path for path in path_list if not HadoopPath(spark, path).has_match(".")
    ]:
        raise FileNotFoundError(f"No such file or folder: {', '.join(missing_paths)}")
    export_paths = [path for path in path_list if _is_export(spark, path)]
    scans = [
        _read_lines(spark, spark.read, path, is_export=True) for path in export_paths
    ]
    if delivery_paths := [path for path in path_list if path not in export_paths]:
        scans.append(_read_lines(spark, spark.read, delivery_paths, is_export=False))
    return reduce(DataFrame.union, scans)


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as `scan_lines`."""
    return _read_lines(
        spark,
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        path,
        _is_export(spark, path),
    )


def _with_block_row(lines: DataFrame) -> DataFrame:
    return lines.withColumn("block_row", monotonically_increasing_id())


def _with_line_no(selected_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to `selected_lines` using the row counts of the preceding input splits."""
    blocks = all_lines.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("size"), F.min("block_row").alias("first_row")
    )
    file_window = Window.partitionBy(*FILE_KEYS).orderBy("file_part", "block_start")
    offset = F.sum("size").over(file_window) - col("size") - col("first_row") + 1
    joined_df = selected_lines.join(
        blocks.select(*_BLOCK_KEYS, offset.alias("shift")), list(_BLOCK_KEYS)
    )
    return joined_df.withColumn("line_no", col("block_row") + col("shift"))


def read_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all files at or under `paths` as rows of (folder, file_name, line_no, line_text)."""
    lines = materialize(_with_block_row(scan_lines(spark, paths)), "log-lines")
    return _with_line_no(lines, lines).select(*FILE_KEYS, "line_no", "line_text")


def export_logs(lines: DataFrame, path: str) -> None:
    """Write rows of (folder, file_name, line_no, line_text) as text logs under a new directory.

    Lines are range-partitioned, so a very large log is split into consecutive part files.
    """
    text = col("line_text")
    # Readers strip a byte order mark at the start of a file. Preserve it by prepending a space, which is only a separator.
    escaped_text = when(text.startswith("\ufeff"), concat(lit(" "), text)).otherwise(
        text
    )
    sorted_lines = lines.repartitionByRange(*FILE_KEYS, "line_no").sortWithinPartitions(
        *FILE_KEYS, "line_no"
    )
    writer = sorted_lines.select(
        *FILE_KEYS, escaped_text.alias("value")
    ).write.partitionBy(*FILE_KEYS)
    writer.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def _is_accepted(strict: bool) -> Column:
    return col("verdict").isin([WELL_FORMED] if strict else list(PARSEABLE_STATUSES))


def _is_rejected(strict: bool) -> Column:
    return ~_is_accepted(strict) & (col("verdict") != BLANK)


@dataclass(frozen=True)
class ParsedLogs:
    """Log lines parsed once and materialized as a columnar table, so later steps read only what they need.

    Strict mode accepts lines of exactly 26 fields; tolerant mode also accepts padded lines. Counts are collected
    during the write, so a clean delivery needs no scan for rejected lines and no line numbering.
    """

    lines: DataFrame
    strict: bool
    n_lines: int
    n_rejected: int

    @classmethod
    def parse(cls, tagged_lines: DataFrame, strict: bool) -> ParsedLogs:
        """Parse the output of `scan_lines` after `Catalog.tag`."""
        parsed_df = parse_lines(_with_block_row(tagged_lines))
        malformed_text = when(col("verdict") != WELL_FORMED, col("line_text"))
        observation = Observation()
        observed_df = parsed_df.withColumn("line_text", malformed_text).observe(
            observation,
            count("*").alias("n_lines"),
            count_if(_is_rejected(strict)).alias("n_rejected"),
        )
        lines = materialize(observed_df, "parsed-logs")
        return cls(lines, strict, **observation.get)

    def telemetry(self) -> DataFrame:
        """Return the accepted lines as typed rows, including the `LINE_ORDER` columns as tiebreakers."""
        return self.lines.where(_is_accepted(self.strict)).selectExpr(
            *dict.fromkeys(TELEMETRY_COLUMNS + LINE_ORDER)
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their location and rejection reason. Blank lines are excluded."""
        rejected_lines = (
            self.lines.where(_is_rejected(self.strict))
            if self.n_rejected
            else self.lines.limit(0)
        )
        numbered_lines = _with_line_no(rejected_lines, self.lines)
        return numbered_lines.select(
            *FILE_KEYS, "line_no", col("verdict").alias("reason"), "line_text"
        )

    def raise_if_malformed(self) -> None:
        if self.n_rejected:
            first = (
                self.rejected().drop("line_text").orderBy(*FILE_KEYS, "line_no").first()
            )
            raise MalformedLogError(
                f"{first.folder}/{first.file_name}, line {first.line_no}: {first.reason}"
            )


@dataclass(frozen=True)
class LogSource:
    """A job's log locations and its policy for malformed lines.

    Malformed lines are dropped, and quarantined in a table if `rejects_path` is set. With `fail_on_malformed`,
    they fail the job. If `subsets` is unset, every delivered subset in the catalog is read; explicitly requested
    subsets must be in the catalog and delivered. If a path is missing or no non-empty file matches, `read`
    raises `FileNotFoundError` before any output is written, leaving existing outputs unchanged.
    """

    paths: Paths
    catalog: Catalog | PassthroughCatalog = Catalog.standard()
    subsets: Sequence[str] | None = None
    rejects_path: str | None = None
    fail_on_malformed: bool = False

    def read(
        self,
        spark: SparkSession,
        splits: Sequence[str] = (TRAIN, TEST),
        strict: bool = False,
    ) -> DataFrame:
        """Read typed telemetry from the catalog's files for `splits`; see `ParsedLogs.telemetry`."""
        catalog = (
            self.catalog if self.subsets is None else self.catalog.only(self.subsets)
        )
        lines = scan_lines(spark, self.paths)
        for subset in self.subsets or ():
            if catalog.only([subset]).select(lines, splits).isEmpty():
                raise FileNotFoundError(
                    f"No {' or '.join(splits)} file of subset {subset} below {self.paths}"
                )
        logs = ParsedLogs.parse(catalog.tag(lines, splits), strict)
        if not logs.n_lines:
            raise FileNotFoundError(f"No {' or '.join(splits)} file below {self.paths}")
        if self.rejects_path:
            write_table(logs.rejected(), self.rejects_path, "rejected_lines")
        if self.fail_on_malformed:
            logs.raise_if_malformed()
        return logs.telemetry()

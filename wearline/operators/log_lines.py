"""Parsing and validation of delivered logs, given as rows of (folder, file_name, line_no, line_text)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    regexp_extract,
    size,
    when,
)

from wearline.functions import log_format
from wearline.functions.columns import with_sql_columns
from wearline.functions.log_format import (
    BLANK,
    KEY_FIELD_COUNT,
    PADDED,
    PARSEABLE_STATUSES,
    WELL_FORMED,
)
from wearline.operators.lookups import join_summary
from wearline.operators.ordering import add_row_number
from wearline.schema import CHANNELS
from wearline.scratch import materialize
from wearline.sources.catalog import LABELS, TEST, TRAIN, Catalog

FILE_KEYS = ("folder", "file_name")
# A label is a single field of one to nine digits.
_LABEL_LINE_PATTERN = r"\A[ \t\r]*+([0-9]{1,9}+)[ \t\r]*+\z"


def add_verdict(lines: DataFrame) -> DataFrame:
    return lines.withColumn("verdict", log_format.verdict(col("line_text")))


def parse_lines(lines: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add each line's `verdict` and, if it is parseable, its `unit`, `cycle` and leading `channels`."""
    numbers = log_format.parse_leading_numbers(
        col("line_text"), KEY_FIELD_COUNT + len(channels)
    )
    field_exprs = {
        "unit": "CAST(_numbers[0] AS bigint)",
        "cycle": "CAST(_numbers[1] AS bigint)",
    }
    field_exprs.update(
        {
            name: f"nanvl(_numbers[{index}], NULL)"
            for index, name in enumerate(channels, KEY_FIELD_COUNT)
        }
    )
    parsed_df = add_verdict(lines).withColumn(
        "_numbers", when(col("verdict").isin(*PARSEABLE_STATUSES), numbers)
    )
    return with_sql_columns(parsed_df, field_exprs).drop("_numbers")


def bad_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the train and test lines that all readers reject, with their location and rejection reason."""
    classified_df = add_verdict(catalog.select(lines, (TRAIN, TEST)))
    malformed_df = classified_df.where(~col("verdict").isin(*PARSEABLE_STATUSES, BLANK))
    return malformed_df.select(
        *FILE_KEYS, "line_no", col("verdict").alias("reason"), "line_text"
    )


def validate_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Report line and field counts per train or test file, and whether it passes strict and tolerant validation."""
    verdict = col("verdict")
    field_count = when(verdict == WELL_FORMED, log_format.FIELD_COUNT).when(
        verdict != BLANK, size(log_format.fields(col("line_text")))
    )
    file_stats = (
        add_verdict(catalog.select(lines, (TRAIN, TEST)))
        .withColumn("width", field_count)
        .groupBy(*FILE_KEYS)
        .agg(
            count("width").alias("n_lines"),
            F.min("width").alias("min_fields"),
            F.max("width").alias("max_fields"),
            count_if(verdict == PADDED).alias("n_padded"),
            count_if(~verdict.isin(*PARSEABLE_STATUSES, BLANK)).alias("n_bad"),
        )
    )
    tolerant_ok = (col("n_lines") > 0) & (col("n_bad") == 0)
    return file_stats.withColumns(
        {"strict_ok": tolerant_ok & (col("n_padded") == 0), "tolerant_ok": tolerant_ok}
    )


def file_inventory(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the lines in the train, test and label files per delivery folder and subset; 0 for a missing file."""
    splits = (TRAIN, TEST, LABELS)
    catalog_entries = array(*(lit(list(entry)) for entry in catalog.entries)).cast(
        "array<array<string>>"
    )
    files = (
        lines.groupBy(*FILE_KEYS)
        .agg(count("*").alias("n_lines"))
        .withColumn("entry", explode(catalog_entries))
    )
    line_count_aggs = (
        F.sum(
            when(col("file_name") == col("entry")[index], col("n_lines")).otherwise(0)
        ).alias(f"{split}_lines")
        for index, split in enumerate(splits, 1)
    )
    inventory = files.groupBy("folder", col("entry")[0].alias("subset")).agg(
        *line_count_aggs
    )
    return inventory.withColumn(
        "is_complete", least(*(f"{split}_lines" for split in splits)) > 0
    )


def _compute_failure_cycles(readings: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Compute each unit's failure cycle, for test files that have exactly one label per unit."""
    delivery_keys = ["folder", "subset"]
    units = readings.groupBy(*delivery_keys, "unit").agg(
        F.max("cycle").alias("last_cycle")
    )
    labels = label_lines.where(col("line_text").rlike(r"[^ \t\r]")).select(
        *delivery_keys,
        "line_no",
        regexp_extract("line_text", _LABEL_LINE_PATTERN, 1)
        .try_cast("bigint")
        .alias("label"),
    )
    unit_labels = materialize(
        add_row_number(units, delivery_keys, ["unit"], "place").join(
            add_row_number(labels, delivery_keys, ["line_no"], "place"),
            [*delivery_keys, "place"],
            "full",
        ),
        "unit-labels",
    )
    mismatched_deliveries = (
        unit_labels.where(col("unit").isNull() | col("line_no").isNull())
        .select(*delivery_keys)
        .distinct()
    )
    valid_df = join_summary(
        unit_labels, mismatched_deliveries, delivery_keys, "left_anti"
    )
    return valid_df.select(
        *delivery_keys, "unit", (col("last_cycle") + col("label")).alias("end_of_life")
    )


def label_test_readings(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the ground-truth remaining useful life for every parseable line of the test files.

    A folder's label file lists the remaining cycles for its test file's units, in ascending unit order.
    Labels are matched by position only, so a label file of the wrong length is ignored and `rul` is null.
    """
    engine_keys = ("folder", "subset", "unit")
    parsed_df = parse_lines(catalog.tag(lines, [TEST]), channels=()).select(
        *engine_keys, "cycle"
    )
    readings = materialize(parsed_df, "test-keys").where(col("unit").isNotNull())
    labelled_df = join_summary(
        readings,
        _compute_failure_cycles(readings, catalog.tag(lines, [LABELS])),
        engine_keys,
    )
    return labelled_df.select(
        *engine_keys, "cycle", (col("end_of_life") - col("cycle")).alias("rul")
    )

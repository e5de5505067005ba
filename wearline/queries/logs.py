"""Queries over raw log files.

The `log_lines` table archives incoming files with one row per line. Queries that run a job on text
files first export the files that the job needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.models.linear import coefficients
from wearline.operators import log_lines
from wearline.plans import dashboard, life_model
from wearline.queries import sql
from wearline.schema import ENGINE_KEYS
from wearline.scratch import new_scratch_path
from wearline.sources.catalog import LABELS, TEST, TRAIN, PassthroughCatalog, Catalog
from wearline.sources.logs import (
    REJECTED_DDL,
    TELEMETRY_COLUMNS,
    LogSource,
    export_logs,
)
from wearline.sources.sinks import read_csv, write_table
from wearline.sources.tables import read_table, table_path


def _load_lines_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalog]:
    return read_table(spark, data_dir, "log_lines"), Catalog.from_table(
        read_table(spark, data_dir, "subset_catalog")
    )


def export_archived_logs(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = (TRAIN, TEST)
) -> LogSource:
    """Export the archived files for the given splits to a scratch directory as text and return their `LogSource`."""
    lines, catalog = _load_lines_and_catalog(spark, data_dir)
    log_dir = new_scratch_path(spark, "deliveries")
    export_logs(catalog.select(lines, splits), log_dir)
    return LogSource(
        log_dir, catalog, rejects_path=new_scratch_path(spark, "rejected-lines")
    )


def scan_telemetry_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with exactly 26 fields into typed telemetry, quarantining padded and malformed lines."""
    return (
        export_archived_logs(spark, data_dir)
        .read(spark, strict=True)
        .selectExpr(*TELEMETRY_COLUMNS)
    )


SCAN_TELEMETRY_STRICT_SQL = f"SELECT * EXCLUDE (line_no) FROM {sql.STRICT_TELEMETRY}"


def scan_telemetry_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into typed telemetry, allowing extra trailing null markers and quarantining malformed lines."""
    return (
        export_archived_logs(spark, data_dir).read(spark).selectExpr(*TELEMETRY_COLUMNS)
    )


SCAN_TELEMETRY_TOLERANT_SQL = (
    f"SELECT * EXCLUDE (line_no) FROM {sql.TOLERANT_TELEMETRY}"
)


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log file parses without rejected lines in strict and tolerant mode."""
    return log_lines.validate_files(*_load_lines_and_catalog(spark, data_dir))


LOG_FILE_VALIDATION_SQL = f"""
    SELECT *, n_lines > 0 AND n_bad = 0 AND n_padded = 0 AS strict_ok, n_lines > 0 AND n_bad = 0 AS tolerant_ok
    FROM (
        SELECT folder, file_name, count(*) FILTER (verdict <> 'blank') AS n_lines,
            min(nullif(len(fields), 0))::INT AS min_fields, max(nullif(len(fields), 0))::INT AS max_fields,
            count(*) FILTER (verdict = 'padded') AS n_padded,
            count(*) FILTER (verdict NOT IN ('blank', 'padded', 'well_formed')) AS n_bad
        FROM {sql.CLASSIFIED_LINES} GROUP BY ALL)"""


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of lines rejected by both readers, with source location and reason."""
    path = new_scratch_path(spark, "quarantine")
    write_table(
        log_lines.bad_lines(*_load_lines_and_catalog(spark, data_dir)),
        path,
        "rejected_lines",
    )
    return spark.read.schema(REJECTED_DDL).parquet(path)


REJECTED_LOG_LINES_SQL = f"""
    SELECT folder, file_name, line_no, verdict AS reason, line_text
    FROM {sql.CLASSIFIED_LINES} WHERE verdict NOT IN ('blank', 'padded', 'well_formed')"""


def subset_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which train, test and label files are present or missing in each delivery folder."""
    return log_lines.file_inventory(*_load_lines_and_catalog(spark, data_dir))


SUBSET_FILE_INVENTORY_SQL = """
    SELECT *, least(train_lines, test_lines, rul_lines) > 0 AS is_complete
    FROM (
        SELECT folder, entry.subset, count(*) FILTER (file_name = entry.train_file) AS train_lines,
            count(*) FILTER (file_name = entry.test_file) AS test_lines,
            count(*) FILTER (file_name = entry.rul_file) AS rul_lines
        FROM (SELECT *, unnest((SELECT list(subset_catalog) FROM subset_catalog)) AS entry FROM log_lines)
        GROUP BY ALL)"""


def label_test_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the truncated histories in test files with ground-truth RUL from the matching label files."""
    return log_lines.label_test_readings(*_load_lines_and_catalog(spark, data_dir))


LABEL_TEST_FILES_SQL = rf"""
    WITH tested AS (
        SELECT folder, subset, unit, cycle, max(cycle) OVER (PARTITION BY folder, subset, unit) AS last_cycle,
            dense_rank() OVER (PARTITION BY folder, subset ORDER BY unit) AS place,
            count(DISTINCT unit) OVER (PARTITION BY folder, subset) AS places
        FROM {sql.TOLERANT_TELEMETRY} WHERE split = 'test'),
    known AS (
        SELECT folder, subset, row_number() OVER (PARTITION BY folder, subset ORDER BY line_no) AS place,
            count(*) OVER (PARTITION BY folder, subset) AS places,
            try_cast(regexp_extract(line_text, '^[ \t\r]*([0-9]{{1,9}})[ \t\r]*$', 1) AS BIGINT) AS cycles_left
        FROM log_lines JOIN subset_catalog ON file_name = rul_file WHERE regexp_matches(line_text, '[^ \t\r]'))
    SELECT folder, subset, unit, cycle, cycles_left + last_cycle - cycle AS rul
    FROM tested LEFT JOIN known USING (folder, subset, place, places)"""


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard CSV (RUL, risk, maintenance buckets and health) from raw train files and read it back."""
    path = new_scratch_path(spark, "dashboard")
    dashboard.extract_dashboard(
        spark, export_archived_logs(spark, data_dir, [TRAIN]), path
    )
    return dashboard.read_dashboard(spark, path)


DASHBOARD_EXTRACT_SQL = f"SELECT * FROM {sql.dashboard(sql.STRICT_TRAIN_TELEMETRY)}"


def publish_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard CSV and the three chart tables, and return summary metrics per engine."""
    logs = export_archived_logs(spark, data_dir, [TRAIN])
    charts = dashboard.publish_fleet_report(
        spark, logs, new_scratch_path(spark, "fleet-report")
    )
    return (
        charts["scorecard"]
        .drop("n_rows")
        .join(
            charts["overview"].select(*ENGINE_KEYS, "gap_to_fleet"), list(ENGINE_KEYS)
        )
    )


PUBLISH_FLEET_REPORT_SQL = f"""
    SELECT * EXCLUDE (n_rows), mean_health - avg(mean_health) OVER (PARTITION BY subset) AS gap_to_fleet
    FROM {sql.engine_means(sql.STRICT_TRAIN_TELEMETRY)}"""


def train_rul_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ridge model per subset from the raw train files, and return the coefficients."""
    logs = export_archived_logs(spark, data_dir, [TRAIN])
    return coefficients(
        life_model.train_from_logs(spark, logs, new_scratch_path(spark, "models"))
    )


def score_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the train and test files with the live models, write the predictions CSV and read it back."""
    path = new_scratch_path(spark, "predictions")
    life_model.score_logs(
        spark,
        table_path(data_dir, "live_models"),
        export_archived_logs(spark, data_dir),
        path,
        window=5,
    )
    return life_model.read_predictions(spark, path)


SCORE_LOG_FILES_SQL = f"""
    SELECT subset, split, unit, cycle, pred_rul
    FROM {sql.predicted(sql.TOLERANT_TELEMETRY, "cycle, folder, line_no", "subset, split, unit")}"""


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models on the train files, save them, and score the test files with the reloaded models."""
    path = new_scratch_path(spark, "predictions")
    life_model.train_then_score(
        spark,
        export_archived_logs(spark, data_dir),
        new_scratch_path(spark, "models"),
        path,
    )
    return life_model.read_predictions(spark, path).drop("split")


def train_and_score_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and backtest one model per file name, treating each name as a subset and excluding test and label files."""
    lines, catalog = _load_lines_and_catalog(spark, data_dir)
    log_dir, models_path, predictions_path = (
        new_scratch_path(spark, label)
        for label in ("deliveries", "models", "predictions")
    )
    export_logs(lines.where(~catalog.holds([TEST, LABELS])), log_dir)
    life_model.train_from_logs(
        spark,
        LogSource(
            log_dir,
            PassthroughCatalog(),
            rejects_path=new_scratch_path(spark, "rejects"),
        ),
        models_path,
    )
    life_model.backtest_logs(
        spark, models_path, LogSource(log_dir, PassthroughCatalog()), predictions_path
    )
    return read_csv(spark, predictions_path, life_model.BACKTEST_DDL).withColumnRenamed(
        "subset", "file_name"
    )

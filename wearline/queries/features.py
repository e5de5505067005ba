"""Feature engineering queries: cleaning, rolling features, train/validation splits and scaling."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.feature_names import (
    DEFAULT_WINDOW,
    model_feature_names,
    rolling_feature_names,
)
from wearline.models.design_matrix import standardized_features
from wearline.operators import features, scaling, split
from wearline.operators.feed import current_readings, build_current_scan
from wearline.queries import sql
from wearline.queries.outputs import write_output
from wearline.schema import ENGINE_CYCLE, READING_KEY_COLUMNS
from wearline.sources.tables import read_table

_KEYS = ", ".join(READING_KEY_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast manually entered sheet values to numbers, returning null for unparseable values."""
    return features.coerce_numeric(read_table(spark, data_dir, "sheet_readings"))


_CELL_VALUE_SQL = sql.parse_number("trim({c}, ' ' || chr(9))")
COERCE_NUMERIC_SQL = f"SELECT entry_id, subset, unit, cycle, {sql.for_each_channel(_CELL_VALUE_SQL + ' AS {c}')} FROM sheet_readings"


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each sheet entry's 24 channels into a zero-imputed vector with feature names in its metadata."""
    vectors = features.add_feature_vector(read_table(spark, data_dir, "sheet_readings"))
    return vectors.select("entry_id", *ENGINE_CYCLE, "features")


FEATURE_VECTOR_SQL = f"""
    SELECT entry_id, subset, unit, cycle, [{sql.for_each_channel("coalesce({c}, 0)")}] AS features FROM ({COERCE_NUMERIC_SQL})"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's rolling mean and standard deviation over the last five current readings per in-service engine."""
    scan = build_current_scan(
        read_table(spark, data_dir, "service_feed"), DEFAULT_WINDOW
    )
    return scan.select(ENGINE_CYCLE, rolling_feature_names(DEFAULT_WINDOW))


ROLLING_FEATURES_SQL = f"""
    SELECT subset, unit, cycle, {", ".join(rolling_feature_names())} FROM {sql.with_rolling_features(sql.CURRENT_READINGS, "cycle")}"""


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscaled readings with the RUL label and 48 rolling features, for use with other estimators."""
    return features.build_training_frame(read_table(spark, data_dir, "readings"))


TRAINING_FRAME_SQL = f"SELECT * FROM {sql.with_rolling_features(sql.with_rul(sql.READINGS), 'cycle, reading_id')}"


def sample_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of each subset's engines for validation and return them with their sampling order."""
    return split.sample_engines(read_table(spark, data_dir, "readings"))


SAMPLE_UNITS_SQL = """
    SELECT subset, unit, row_number() OVER (PARTITION BY subset ORDER BY md5(concat_ws(':', 0, subset, unit))) AS draw
    FROM (SELECT DISTINCT subset, unit FROM readings)
    QUALIFY draw <= greatest(1, round_even(count(*) OVER (PARTITION BY subset) * 0.2, 0))"""


def split_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the train or validation split, keeping each engine in a single split."""
    return split.add_side(
        read_table(spark, data_dir, "readings"), fraction=0.2, seed=0
    ).select(*READING_KEY_COLUMNS, "side")


SPLIT_BY_UNIT_SQL = f"""
    SELECT {_KEYS}, CASE WHEN draw IS NULL THEN 'train' ELSE 'validation' END AS side
    FROM readings LEFT JOIN ({SAMPLE_UNITS_SQL}) USING (subset, unit)"""


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full readings for engines in the training split."""
    return split.split_by_engine(read_table(spark, data_dir, "readings"))[0].drop(
        "side"
    )


TRAINING_ROWS_SQL = (
    f"SELECT * FROM {sql.READINGS} ANTI JOIN ({SAMPLE_UNITS_SQL}) USING (subset, unit)"
)


def validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full readings for engines in the validation split."""
    return split.split_by_engine(read_table(spark, data_dir, "readings"))[1].drop(
        "side"
    )


VALIDATION_ROWS_SQL = (
    f"SELECT * FROM {sql.READINGS} SEMI JOIN ({SAMPLE_UNITS_SQL}) USING (subset, unit)"
)


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean and population standard deviation per subset and channel."""
    return scaling.column_statistics(read_table(spark, data_dir, "readings"))


CHANNEL_STATS_SQL = f"""
    SELECT subset, channel, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
        stddev_pop(value) AS std_value, n_values > 0 AND (min(value) = max(value) OR std_value <= 1e-12) AS is_constant
    FROM {sql.unpivot_channels(sql.READINGS)} GROUP BY subset, channel"""


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize readings to z-scores within each subset and save the fitted statistics for reuse."""
    readings = read_table(spark, data_dir, "readings")
    scaler = scaling.Scaler.fit(readings)
    write_output(scaler.statistics, "channel-statistics")
    return scaler.transform(readings)


STANDARDIZE_FIT_SQL = f"""
    SELECT {_KEYS}, {sql.for_each_channel(sql.Z_SCORE + " AS {c}")} FROM {sql.READINGS} WINDOW peers AS (PARTITION BY subset)"""


def standardize_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the current readings of in-service engines with a scaler fitted on failed engines."""
    scaler = scaling.Scaler.fit(read_table(spark, data_dir, "readings"))
    service_readings = current_readings(read_table(spark, data_dir, "service_feed"))
    return scaler.transform(service_readings.selectExpr(*ENGINE_CYCLE, *scaler.columns))


STANDARDIZE_APPLY_SQL = f"""
    WITH statistics AS (
        SELECT subset, {sql.for_each_channel("avg({c}) AS {c}_mean, " + sql.divisor("stddev_pop({c})") + " AS {c}_std")}
        FROM {sql.READINGS} GROUP BY subset)
    SELECT subset, unit, cycle, {sql.for_each_channel("({c} - {c}_mean) / {c}_std AS {c}")}
    FROM {sql.CURRENT_READINGS} LEFT JOIN statistics USING (subset)"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 72 zero-imputed, standardized features per reading and save their names, means and scales for reuse."""
    design_matrix, scaling_params = standardized_features(
        read_table(spark, data_dir, "readings")
    )
    write_output(scaling_params, "feature-scaling")
    return design_matrix


STANDARDIZE_FEATURES_SQL = f"""
    SELECT {_KEYS}, rul, [{sql.for_each_channel(sql.Z_SCORE, model_feature_names())}] AS features
    FROM (SELECT {_KEYS}, rul, {sql.for_each_channel("coalesce({c}, 0) AS {c}", model_feature_names())} FROM ({TRAINING_FRAME_SQL}))
    WINDOW peers AS (PARTITION BY subset)"""

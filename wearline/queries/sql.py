"""Shared DuckDB SQL fragments for the reference queries.

They define the expected results as simply as possible and are not optimized for scale.
"""

from collections.abc import Sequence

from wearline.schema import CHANNELS

ENGINE_KEYS = "subset, unit"


def for_each_channel(
    template: str, channels: Sequence[str] = CHANNELS, separator: str = ", "
) -> str:
    """Render `template` for each channel, replacing `{c}` with the channel name, and join the results."""
    return separator.join(template.replace("{c}", name) for name in channels)


def nan_to_null(table: str) -> str:
    replacements = for_each_channel("CASE WHEN isfinite({c}) THEN {c} END AS {c}")
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


READINGS = nan_to_null("readings")
CURRENT_READINGS = f"""(
    SELECT * FROM {nan_to_null("service_feed")}
    QUALIFY row_number() OVER (PARTITION BY subset, unit, cycle ORDER BY message_id DESC) = 1)"""
LATEST_FIXES = f"""(
    SELECT * FROM {nan_to_null("reading_fixes")}
    QUALIFY row_number() OVER (PARTITION BY subset, unit, cycle ORDER BY fix_id DESC) = 1)"""


def unpivot_channels(relation: str, channels: Sequence[str] = CHANNELS) -> str:
    """Unpivot the channels into `channel` and `value` columns, one row per input row and channel."""
    return f"(SELECT * FROM {relation} UNPIVOT INCLUDE NULLS (value FOR channel IN ({for_each_channel('{c}', channels)})))"


def parse_number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = f"try_cast({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END)"


def risk(rul: str = "rul", horizon: int = 30) -> str:
    return f"(1 / (1 + exp(least(({rul} - {horizon}) / 10, 700))))"


def bucket(cycles: str = "rul", outside: str = "NULL") -> str:
    return f"""(CASE WHEN {cycles} BETWEEN 0 AND 10 THEN '0-10' WHEN {cycles} BETWEEN 11 AND 20 THEN '11-20'
        WHEN {cycles} BETWEEN 21 AND 30 THEN '21-30' WHEN {cycles} BETWEEN 31 AND 50 THEN '31-50'
        WHEN {cycles} BETWEEN 51 AND 100 THEN '51-100' WHEN {cycles} BETWEEN 101 AND 10000 THEN '100+'
        ELSE {outside} END)"""


def maintenance_flag(cycles: str = "rul") -> str:
    return f"(CASE WHEN {cycles} <= 30 THEN 'Due <=30' ELSE 'Not due' END)"


def divisor(stddev: str) -> str:
    return f"(CASE WHEN {stddev} > 1e-12 THEN {stddev} ELSE 1 END)"


Z_SCORE = "({c} - avg({c}) OVER peers) / " + divisor("stddev_pop({c}) OVER peers")


def with_rul(relation: str) -> str:
    return f"(SELECT *, max(cycle) OVER (PARTITION BY {ENGINE_KEYS}) - cycle AS rul FROM {relation})"


def baselines(relation: str, channels: Sequence[str] = CHANNELS) -> str:
    means = for_each_channel(
        "CASE WHEN min({c}) = max({c}) THEN min({c}) ELSE avg({c}) END AS {c}_baseline",
        channels,
    )
    return f"(SELECT {ENGINE_KEYS}, count(*) AS n_rows, {means} FROM {relation} WHERE cycle <= 5 GROUP BY ALL)"


def with_health_scores(
    relation: str, channels: Sequence[str] = CHANNELS, tolerance: float = 0
) -> str:
    """Add the baseline, `rul`, `peak_norm` and health score columns."""
    squared_deltas = for_each_channel("({c} - {c}_baseline) ** 2", channels, " + ")
    return f"""(
        WITH history AS {with_rul(relation)},
        drifted AS (
            SELECT *, sqrt({squared_deltas}) AS sensor_delta_norm
            FROM history LEFT JOIN {baselines("history", channels)} USING ({ENGINE_KEYS})),
        peaks AS (
            SELECT *, max(rul) OVER engine AS peak_rul, max(sensor_delta_norm) OVER engine AS peak_norm
            FROM drifted WINDOW engine AS (PARTITION BY {ENGINE_KEYS}))
        SELECT *,
            CASE WHEN peak_rul > 0 THEN rul / peak_rul ELSE 0 END AS health_rul,
            CASE WHEN peak_norm > {tolerance} THEN 1 - sensor_delta_norm / peak_norm ELSE 1 END AS health_sensor,
            (health_rul + health_sensor) / 2 AS component_health_score
        FROM peaks)"""


SCORED_READINGS = with_health_scores(READINGS)


def dashboard(relation: str) -> str:
    return f"""(
        SELECT subset, 'train' AS split, unit, cycle, rul, {risk()} AS failure_probability_30,
            rul AS maintenance_due_in_cycles, {bucket()} AS maintenance_bucket, {maintenance_flag()} AS maintenance_flag,
            component_health_score, health_rul, health_sensor, sensor_delta_norm, {for_each_channel("{c}")}
        FROM {with_health_scores(relation)})"""


def engine_means(relation: str) -> str:
    return f"""(
        SELECT {ENGINE_KEYS}, count(*) AS n_rows, avg(component_health_score) AS mean_health,
            avg({risk()}) AS mean_failure_probability, avg(rul) AS mean_rul
        FROM {with_health_scores(relation)} GROUP BY ALL)"""


def with_rolling_features(
    relation: str, order_by: str, engine: str = ENGINE_KEYS
) -> str:
    """Add each channel's rolling mean and standard deviation over a five-row window."""
    features = for_each_channel(
        "avg({c}) OVER frame AS {c}_roll_mean_5, coalesce(stddev_pop({c}) OVER frame, 0) AS {c}_roll_std_5"
    )
    window_spec = f"PARTITION BY {engine} ORDER BY {order_by} ROWS 4 PRECEDING"
    return f"(SELECT *, {features} FROM {relation} WINDOW frame AS ({window_spec}))"


def predicted(relation: str, order_by: str, engine: str = ENGINE_KEYS) -> str:
    """Add `pred_rul` using each subset's live model, dropping subsets that have none."""
    feature_names = for_each_channel("'{c}', '{c}_roll_mean_5', '{c}_roll_std_5'")
    feature_values = for_each_channel("{c}, {c}_roll_mean_5, {c}_roll_std_5")
    return f"""(
        SELECT features.*, intercept + coalesce(list_sum([
            coef[i] * (coalesce(x[places[i]], 0) - x_mean[i]) / x_std[i] FOR i IN generate_series(1, len(coef))
        ]), 0) AS pred_rul
        FROM (SELECT *, [{feature_values}] AS x FROM {with_rolling_features(relation, order_by, engine=engine)}) AS features
        JOIN (SELECT *, [list_position([{feature_names}], f) FOR f IN feature_names] AS places FROM live_models)
        USING (subset))"""


CURRENT_PREDICTIONS = predicted(CURRENT_READINGS, "cycle")
LATEST_PREDICTIONS = f"""(
    SELECT {ENGINE_KEYS}, cycle, pred_rul FROM {CURRENT_PREDICTIONS}
    QUALIFY cycle = max(cycle) OVER (PARTITION BY {ENGINE_KEYS}))"""

_IS_NULL_MARKER = "f IN ('NaN', 'nan', 'NA')"
CLASSIFIED_LINES = rf"""(
    WITH files AS (
        SELECT subset, 'train' AS split, train_file AS file_name FROM subset_catalog
        UNION ALL SELECT subset, 'test', test_file FROM subset_catalog)
    SELECT *, CASE
        WHEN len(fields) = 0 THEN 'blank'
        WHEN len(fields) < 26 THEN 'too_few_fields'
        WHEN len([f FOR f IN fields[27:] IF NOT {_IS_NULL_MARKER}]) > 0 THEN 'extra_fields'
        WHEN len([f FOR f IN fields[1:2] IF abs({parse_number("f")}) < 1e15]) < 2 THEN 'bad_key'
        WHEN len([f FOR f IN fields[3:26] IF {_IS_NULL_MARKER} OR {parse_number("f")} IS NOT NULL]) < 24 THEN 'bad_value'
        WHEN len(fields) > 26 THEN 'padded'
        ELSE 'well_formed' END AS verdict
    FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\r]+') AS fields FROM log_lines)
    JOIN files USING (file_name))"""


def _telemetry(statuses: str) -> str:
    keys = (
        f"trunc(try_cast(fields[{index}] AS DOUBLE))::BIGINT AS {key}"
        for index, key in enumerate(("unit", "cycle"), 1)
    )
    channels = (
        f"{parse_number(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(CHANNELS, 3)
    )
    return f"""(
        SELECT folder, subset, split, line_no, {", ".join((*keys, *channels))}
        FROM {CLASSIFIED_LINES} WHERE verdict IN ({statuses}))"""


STRICT_TELEMETRY = _telemetry("'well_formed'")
TOLERANT_TELEMETRY = _telemetry("'well_formed', 'padded'")
STRICT_TRAIN_TELEMETRY = f"(SELECT * FROM {STRICT_TELEMETRY} WHERE split = 'train')"

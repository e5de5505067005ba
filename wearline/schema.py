"""Column names and table schemas for fleet telemetry."""

from collections.abc import Iterable

SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSORS = tuple(f"s{number:02d}" for number in range(1, 22))
CHANNELS = SETTINGS + SENSORS

SUBSET_KEYS = ("subset",)
ENGINE_KEYS = ("subset", "unit")
ENGINE_CYCLE = ("subset", "unit", "cycle")
READING_KEY_COLUMNS = ("reading_id", *ENGINE_CYCLE)

# A cycle can be loaded more than once, so load order breaks ties between duplicates.
HISTORY_ORDER = ("cycle", "reading_id")


def build_ddl(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


ENGINE_DDL = "subset string, unit bigint"
ENGINE_CYCLE_DDL = f"{ENGINE_DDL}, cycle bigint"
MODEL_DDL = "feature_names array<string>, coef array<double>, intercept double, x_mean array<double>, x_std array<double>"

TABLE_SCHEMAS = {
    "readings": f"reading_id bigint, {ENGINE_CYCLE_DDL}, {build_ddl(CHANNELS)}",
    "reading_fixes": f"fix_id bigint, {ENGINE_CYCLE_DDL}, withdrawn boolean, {build_ddl(CHANNELS)}",
    "sheet_readings": f"entry_id bigint, {ENGINE_CYCLE_DDL}, {build_ddl(CHANNELS, 'string')}",
    "service_feed": (
        f"message_id bigint, {ENGINE_CYCLE_DDL}, recorded_at timestamp_ntz, sent_at timestamp_ntz, {build_ddl(CHANNELS)}"
    ),
    "service_outcomes": f"{ENGINE_DDL}, remaining_cycles bigint",
    "log_lines": "folder string, file_name string, line_no bigint, line_text string",
    "subset_catalog": "subset string, train_file string, test_file string, rul_file string",
    "live_models": f"subset string, {MODEL_DDL}",
    "model_archive": f"model_id bigint, subset string, {MODEL_DDL}",
}

"""Test data for a small fleet, covering every known edge case in the tables. All data is synthetic,
including the corrupted log lines and spreadsheet cells."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.feature_names import model_feature_names
from wearline.schema import CHANNELS, SENSORS, TABLE_SCHEMAS
from wearline.sources.catalog import Catalog
from wearline.sources.tables import nan_as_null

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
START_TIME = datetime(2025, 1, 1)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (
        column.replace("`", "").split() for column in TABLE_SCHEMAS[name].split(",")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return nan_as_null(
        spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])
    )


def write_tables(data_dir: str, tables: Mapping[str, list[dict]]) -> None:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )


def make_reading(unit: int, cycle: int, subset: str = "FD001", **overrides) -> dict:
    """Build a reading row, defaulting unspecified channels to 0."""
    return {
        "subset": subset,
        "unit": unit,
        "cycle": cycle,
        **dict.fromkeys(CHANNELS, 0.0),
        **overrides,
    }


def with_row_ids(rows: Iterable[dict], id_column: str) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def model(
    subset: str, names: list[str], coef: Iterable[float], intercept: float, **overrides
) -> dict:
    default_scaling = {"x_mean": [0.0] * len(names), "x_std": [1.0] * len(names)}
    return {
        "subset": subset,
        "feature_names": names,
        "coef": list(coef),
        "intercept": intercept,
        **default_scaling,
        **overrides,
    }


def format_log_line(row: Mapping, separator: str = " ") -> str:
    return separator.join(
        "NA" if row[name] is None else str(row[name])
        for name in ("unit", "cycle", *CHANNELS)
    )


def history(
    rng: np.random.Generator,
    subset: str,
    unit: int,
    cycles: Iterable[int],
    holes: float = 0.004,
) -> list[dict]:
    """Generate readings that degrade towards the last cycle, with missing values at rate `holes`.

    `s01` is a constant that accumulates floating-point error when summed.
    """
    cycles, rows = list(cycles), []
    for cycle in cycles:
        regime = int(rng.choice([3, 7, 13])) if subset == "FD002" else 3
        wear = (cycle / max(max(cycles), 1)) ** 2
        values = {
            name: 50.0 * i + regime + (-1) ** i * wear + rng.normal(0, 0.3)
            for i, name in enumerate(SENSORS)
        }
        values.update(
            setting_1=regime + rng.normal(0, 0.01),
            setting_2=rng.normal(),
            setting_3=95.0,
        )
        values = {name: round(float(value), 4) for name, value in values.items()}
        values.update(
            {
                name: [None, np.nan][rng.integers(2)]
                for name in CHANNELS
                if rng.random() < holes
            }
        )
        rows.append(make_reading(unit, cycle, subset, **{**values, "s01": 518.67}))
    return rows


def _make_history_rows(rng: np.random.Generator) -> list[dict]:
    rows = [
        row
        for unit in range(1, 8)
        for row in history(rng, "FD001", unit, range(1, 20 + 13 * unit))
    ]
    rows += [
        row
        for unit in (-3, 1, 2, 6)
        for row in history(rng, "FD002", unit, range(1, 70 + 7 * unit))
    ]
    rows += history(rng, "FD001", 8, [4])
    rows += history(rng, "FD001", 9, [6, 8, 40, 41, 130])
    rows += history(rng, "FD001", 10, [101, 150])
    rows += history(rng, "FD002", 11, [-2, -1, 0])
    rows += history(rng, "FD003", 1, range(1, 30))
    constant_reading = history(rng, "FD001", 12, [1], holes=0)[0]
    rows += [
        {**constant_reading, "cycle": cycle} for cycle in (1, 2, 4, 6, 7, 8, 9, 10)
    ]
    rows += [{**row, "s07": None} for row in history(rng, "FD001", 13, range(1, 25))]
    rows += [
        {**row, "s09": None} if 8 < row["cycle"] < 18 else row
        for row in history(rng, "FD002", 14, range(1, 30))
    ]
    # Skewed key: a test rig with a third of all rows, long cycle gaps, and one cycle ingested sixty times.
    rig_rows = history(
        rng, "FD004", 900001, [*range(1, 200), *range(300, 12000, 80), *[150] * 60]
    )
    rows += [
        {**row, "s21": None} for row in history(rng, "FD004", 2, range(1, 12))
    ] + rig_rows
    rows += [dict(rows[i]) for i in rng.integers(len(rows), size=15)]
    rows += [{**rows[i], "s02": 49.0} for i in rng.integers(400, size=10)]
    is_late = rng.random(len(rows)) < 0.03
    return [rows[i] for i in np.argsort(is_late, kind="stable")]


def _make_feed_rows(rng: np.random.Generator) -> list[dict]:
    rows = [
        row for row in _make_history_rows(rng) if row["subset"] != "FD003"
    ] + history(rng, "FD005", 1, range(1, 9))
    messages = with_row_ids(rows, "message_id")
    for message in messages:
        recorded_at = START_TIME + timedelta(
            hours=int(message["cycle"] % 400 * 5 + message["unit"] % 50)
        )
        message["sent_at"] = recorded_at + timedelta(
            hours=int(rng.choice([-2, 1, 24, 25, 200]))
        )
        message["recorded_at"] = None if rng.random() < 0.05 else recorded_at
    messages += [messages[i] for i in rng.integers(len(messages), size=40)] + [
        messages[30]
    ] * 50
    return [messages[i] for i in rng.permutation(len(messages))]


def _make_fix_rows(rng: np.random.Generator) -> list[dict]:
    upserts = history(rng, "FD001", 1, [2, 2, 60]) + history(
        rng, "FD004", 900001, [150, 12500]
    )
    upserts += history(rng, "FD009", 1, [1, 2, 3])
    deletes = [
        make_reading(8, 4),
        make_reading(2, 45),
        make_reading(77, 1),
        make_reading(1, 3, "FD009"),
        make_reading(3, 3),
    ]
    fixes = [{**row, "withdrawn": False} for row in upserts] + [
        {**row, "withdrawn": True} for row in deletes
    ]
    fixes = with_row_ids(
        [*fixes, {**make_reading(3, 3, s02=np.nan), "withdrawn": False}], "fix_id"
    )
    return fixes[::-1] + fixes[:3]


EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    " 7.5\t",
    "+.5",
    "5.",
    "-1E3",
    "1e999",
    "1e-999",
    "7,5",
    "7.5d",
    "0x10",
    "1_0",
    "NaN",
]
EDGE_CASE_CELLS += [
    "inf",
    "\uff17",
    "\u22121",
    "7\u00a0",
    "7\n",
    ".",
    "e5",
    "1e",
    "--1",
    "1 2",
]
EDGE_CASE_CELLS += ["9" * 400, "see remark " * 500]


def _make_sheet_rows(rng: np.random.Generator) -> list[dict]:
    cells = (
        {name: EDGE_CASE_CELLS[rng.integers(len(EDGE_CASE_CELLS))] for name in CHANNELS}
        for _ in range(20)
    )
    return with_row_ids((make_reading(1, 1, **row) for row in cells), "entry_id")


def make_edge_case_log_lines(valid_line: str) -> list[str]:
    """Return parseable and malformed variants of a valid log line."""
    unit, cycle, *values = valid_line.split()

    def join_fields(*fields: str) -> str:
        return " ".join(fields)

    return [
        "",
        " \t\r",
        f"  {valid_line}  \r",
        valid_line.replace(" ", "\t"),
        join_fields(f"{unit}.0", "3.7", *values),
        join_fields(
            f"+{unit}", "-0.5e1", "nan", "NaN", "1e-3", ".5", "+5.", *values[5:]
        ),
        join_fields(valid_line, "NaN", "NA"),
        join_fields(valid_line, *["nan"] * 5000),
        join_fields(valid_line, "NaN", "1"),
        join_fields(*[valid_line] * 150),
        join_fields(unit, cycle, *values[1:]),
        valid_line.replace(" ", ","),
        valid_line.replace(" ", "\u00a0", 1),
        "\ufeff" + valid_line,
        join_fields("unit", "cycle", *CHANNELS),
        join_fields("NaN", cycle, *values),
        join_fields(unit, "1e15", *values),
        *(
            join_fields(unit, cycle, invalid_value, *values[1:])
            for invalid_value in ("1e999", "9" * 310, "7.5d", "na", "Infinity", "\x0b1")
        ),
    ]


def _make_log_rows(rng: np.random.Generator) -> list[dict]:
    def make_lines(subset: str, unit: int, cycles: Iterable[int]) -> list[str]:
        return [format_log_line(row) for row in history(rng, subset, unit, cycles)]

    valid_line = format_log_line(history(rng, "FD001", 2, [9], holes=0)[0])
    files = {
        ("d 1+%20", "train_FD001.txt"): make_lines("FD001", 1, range(1, 40))
        + make_edge_case_log_lines(valid_line),
        ("d 1+%20", "test_FD001.txt"): make_lines("FD001", 10, range(1, 9))
        + make_edge_case_log_lines(valid_line)
        + make_lines("FD001", 7, [3]),
        ("d 1+%20", "RUL_FD001.txt"): ["12 \r", "", "1.5", "\t007"],
        ("d 1+%20", "train_FD004.txt"): make_lines(
            "FD004", 900001, [*range(1, 90), *[40] * 30]
        ),
        ("d2", "train_FD001.txt"): [
            "\ufeff" + valid_line,
            valid_line,
            *make_lines("FD001", 1, [38, 39, 39, 41, 45]),
        ],
        ("d2", "train_FD004.txt"): make_lines(
            "FD004", 900001, [40, *range(90, 11000, 150)]
        ),
        ("d2", "test_FD004.txt"): make_lines("FD004", 1, range(1, 9)),
        ("d2", "test_FD002.txt"): make_lines("FD002", 1, range(1, 5))
        + make_lines("FD002", 2, range(1, 5)),
        ("d2", "RUL_FD002.txt"): ["5"],
        ("d2", "train_FD003.txt"): ["", " "],
        ("d2", "RUL_FD003.txt"): ["8"],
        ("d3/\u00e9", "test_FD001.txt"): make_lines("FD001", 10, [8, 9]),
        ("d3/\u00e9", "RUL_FD001.txt"): ["5", "6"],
        ("d4", "Train_FD001.TXT"): [valid_line],
        ("d4", "train_FD001.txt "): [valid_line],
    }
    rows = [
        {"folder": folder, "file_name": name, "line_no": line_no, "line_text": text}
        for (folder, name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [rows[i] for i in rng.permutation(len(rows))]


def _models(rng: np.random.Generator) -> tuple[list[dict], list[dict]]:
    def make_full_model(subset: str, window: int) -> dict:
        names = list(rng.permutation(model_feature_names(window)))
        coef = rng.normal(0, 0.004, 72)
        x_mean = rng.normal(size=72)
        x_std = rng.uniform(1, 2, 72)
        return model(subset, names, coef, 35.0, x_mean=x_mean, x_std=x_std)

    live_models = [
        model(
            "FD001",
            ["s03_roll_mean_5", "s02", "s07_roll_std_5"],
            [-40, 10, 3],
            45.0,
            x_mean=[103.0, 53.0, 0.0],
        ),
        make_full_model("FD002", 5),
        model("FD004", ["setting_2", "setting_2_roll_mean_5"], [2, 9], 31.0),
    ]
    archived_models = [
        make_full_model("FD001", 3),
        make_full_model("FD001", 20),
        make_full_model("FD003", 5),
        make_full_model("FD004", 10),
    ]
    archived_models.append(model("FD004", ["s02"], [1], 0.0))
    for names in (
        ["S02"],
        ["s02", "cycle"],
        ["s02_roll_mean_1"],
        ["s02_roll_mean_3", "s02_roll_std_5"],
    ):
        archived_models.append(model("FD002", names, [1.0] * len(names), 0.0))
    return live_models, with_row_ids(archived_models, "model_id")


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    live_models, archived_models = _models(rng)
    outcomes = [("FD001", unit, 9 * unit) for unit in range(1, 9)] + [
        ("FD001", 9, None),
        ("FD001", 55, 3),
    ]
    outcomes += [("FD004", 900001, 12), ("FD005", 1, 4), ("FD002", 1, None)]
    return {
        "readings": with_row_ids(_make_history_rows(rng), "reading_id"),
        "reading_fixes": _make_fix_rows(rng),
        "sheet_readings": _make_sheet_rows(rng),
        "service_feed": _make_feed_rows(rng),
        "service_outcomes": [
            dict(zip(("subset", "unit", "remaining_cycles"), row)) for row in outcomes
        ],
        "log_lines": _make_log_rows(rng),
        "subset_catalog": [entry._asdict() for entry in Catalog.standard().entries],
        "live_models": live_models,
        "model_archive": archived_models,
    }

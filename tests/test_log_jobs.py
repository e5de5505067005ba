"""Tests for the jobs that read raw text log files. The logs and their malformed lines are synthetic."""

import csv
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.small_fleet import history, format_log_line, make_edge_case_log_lines
from wearline.cli import main
from wearline.operators.health import DASHBOARD_COLUMNS, build_dashboard
from wearline.plans.dashboard import (
    extract_dashboard,
    publish_fleet_report,
    read_dashboard,
)
from wearline.plans.deliveries import CHECKS
from wearline.plans.life_model import score_logs, train_from_logs, train_then_score
from wearline.sources.catalog import TRAIN, Catalog, SubsetFiles
from wearline.sources.logs import (
    LogSource,
    MalformedLogError,
    export_logs,
    read_log_lines,
)
from wearline.sources.tables import read_table


def write_log_file(folder: Path, name: str, lines: list[str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())


def make_engine_log_lines(unit: int, cycles: range) -> list[str]:
    return [
        format_log_line(row)
        for row in history(np.random.default_rng(unit), "FD001", unit, cycles)
    ]


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for part in sorted(folder.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture
def deliveries(tmp_path) -> str:
    """Write train logs (40 well-formed lines, one padded, one malformed) and a test log (5 lines)."""
    root = tmp_path / "deliveries"
    lines = make_engine_log_lines(1, range(1, 21))
    write_log_file(
        root / "week 1+", "train_FD001.txt", [*lines, "", f"{lines[0]} NaN", "1 2 3"]
    )
    write_log_file(root / "week 1+", "train_FD001.txt.bak", lines)
    write_log_file(
        root / "week 2", "train_FD001.txt", make_engine_log_lines(1, range(21, 31))
    )
    write_log_file(
        root / "week 2", "train_FD002.txt", make_engine_log_lines(1, range(1, 11))
    )
    write_log_file(
        root / "week 2", "test_FD001.txt", make_engine_log_lines(1, range(1, 6))
    )
    return str(root)


def test_readers_quarantine_malformed_lines(spark, deliveries, tmp_path):
    source = LogSource(deliveries, rejects_path=f"{tmp_path}/rejects")
    expected_reject = ("week 1+", "train_FD001.txt", 23, "too_few_fields", "1 2 3")
    assert source.read(spark, strict=True).count() == 45
    padded, truncated = (
        spark.read.parquet(source.rejects_path).orderBy("line_no").collect()
    )
    assert (padded.line_no, padded.reason, truncated) == (22, "padded", expected_reject)
    assert source.read(spark).count() == 46
    assert spark.read.parquet(source.rejects_path).collect() == [expected_reject]


@pytest.mark.parametrize(
    ("strict", "complaint"),
    [(True, "line 22: padded"), (False, "line 23: too_few_fields")],
)
def test_fail_on_malformed_reports_file_and_line(spark, deliveries, strict, complaint):
    with pytest.raises(
        MalformedLogError, match=rf"week 1\+/train_FD001.txt, {complaint}"
    ):
        LogSource(deliveries, fail_on_malformed=True).read(spark, strict=strict)
    assert (
        LogSource(f"{deliveries}/week 2/train_FD002.txt", fail_on_malformed=True)
        .read(spark)
        .count()
        == 10
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = make_engine_log_lines(1, range(1, 200))
    lines += make_edge_case_log_lines(lines[0]) + lines
    write_log_file(tmp_path / "drop", "train_FD001.txt", lines)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = (
            read_log_lines(spark, str(tmp_path))
            .orderBy("line_no")
            .select("line_no", "line_text")
            .collect()
        )
    assert actual == list(enumerate(lines, 1))


def test_exported_logs_round_trip(spark, tiny_dir, tmp_path):
    lines = read_table(spark, tiny_dir, "log_lines")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        export_logs(lines, f"{tmp_path}/export")
    assert_same_rows(read_log_lines(spark, f"{tmp_path}/export"), lines)


def test_check_command_writes_data_quality_reports(spark, deliveries, tmp_path):
    main(["check", deliveries, "--out", f"{tmp_path}/checks"])
    inventory, files, malformed_lines = (
        spark.read.parquet(f"{tmp_path}/checks/{name}") for name in CHECKS
    )
    assert sorted(
        inventory.where("subset = 'FD001'")
        .select("folder", "train_lines", "test_lines")
        .collect()
    ) == [
        ("week 1+", 23, 0),
        ("week 2", 10, 5),
    ]
    assert files.where("NOT tolerant_ok").collect() == [
        ("week 1+", "train_FD001.txt", 22, 3, 27, 1, 1, False, False)
    ]
    assert [row.line_no for row in malformed_lines.collect()] == [23]


def test_dashboard_csv_is_lossless_and_overwritten_on_rerun(
    spark, deliveries, tmp_path
):
    out = tmp_path / "new" / "dashboard"
    catalog = Catalog(
        (
            SubsetFiles(' "A", B ', "train_FD001.txt", "-", "--"),
            *Catalog.standard().entries[1:],
        )
    )
    assert extract_dashboard(spark, LogSource(deliveries, catalog), str(out)) == 40
    expected = build_dashboard(
        LogSource(deliveries, catalog).read(spark, [TRAIN], strict=True)
    )
    assert_same_rows(read_dashboard(spark, str(out)), expected, atol=0)

    assert (
        extract_dashboard(
            spark, LogSource(deliveries, subsets=["FD002"]), str(out), single_file=True
        )
        == 10
    )
    rows = read_csv_rows(out)
    assert len(list(out.glob("part-*"))) == 1
    assert tuple(rows[0]) == DASHBOARD_COLUMNS and len(DASHBOARD_COLUMNS) == 37
    assert [int(row["rul"]) for row in rows] == list(range(9, -1, -1))


def test_dashboard_is_empty_without_valid_lines(spark, tmp_path):
    write_log_file(tmp_path / "drop", "train_FD001.txt", ["unit cycle"])
    assert (
        extract_dashboard(spark, LogSource(f"{tmp_path}/drop"), f"{tmp_path}/out") == 0
    )


def test_unknown_or_missing_subsets_raise(spark, deliveries, tmp_path):
    with pytest.raises(KeyError, match="FD009"):
        extract_dashboard(
            spark, LogSource(deliveries, subsets=["FD009"]), f"{tmp_path}/out"
        )
    with pytest.raises(FileNotFoundError, match="FD003"):
        extract_dashboard(
            spark, LogSource(deliveries, subsets=["FD001", "FD003"]), f"{tmp_path}/out"
        )


def test_folder_with_unrelated_files_is_not_overwritten(spark, deliveries):
    with pytest.raises(FileExistsError):
        extract_dashboard(spark, LogSource(deliveries), deliveries)
    assert Path(deliveries, "week 2", "train_FD002.txt").exists()


def test_fleet_report_is_overwritten_on_rerun(spark, deliveries, tmp_path):
    main(
        [
            "report",
            deliveries,
            "--rejects",
            f"{tmp_path}/rejects",
            "--out",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report/heatmap").count() == 2
    charts = publish_fleet_report(
        spark, LogSource(deliveries, subsets=["FD001"]), f"{tmp_path}/report"
    )
    assert {name: table.count() for name, table in charts.items()} == {
        "scorecard": 1,
        "overview": 1,
        "heatmap": 1,
    }


def test_training_and_scoring_from_the_command_line(
    spark, deliveries, tmp_path, caplog
):
    log_args = [deliveries, "--rejects", f"{tmp_path}/rejects"]
    models_dir = f"{tmp_path}/models"
    out = tmp_path / "scores"
    main(["train", *log_args, "--out", models_dir])
    main(["train", *log_args, "--out", models_dir, "--window", "3", "--l2", "2"])
    assert (
        spark.read.parquet(models_dir).select("rolling_window", "l2").collect()
        == [(3, 2.0)] * 2
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        main(["score", *log_args, "--models", models_dir, "--out", str(out)])
    assert "There are 46 predictions" in caplog.text
    keys = [
        (row["subset"], row["split"], int(row["unit"]), int(row["cycle"]))
        for row in read_csv_rows(out)
    ]
    assert len(keys) == 46 and keys == sorted(keys)

    with pytest.raises(FileNotFoundError):
        score_logs(
            spark,
            models_dir,
            LogSource(f"{deliveries}/week 1+/train_FD001.txt.bak"),
            str(out),
        )
    assert len(read_csv_rows(out)) == 46
    with pytest.raises(FileExistsError, match="earlier output of predictions"):
        score_logs(spark, models_dir, LogSource(deliveries), models_dir)
    with pytest.raises(KeyError, match="window 5.*s01_roll_mean_3"):
        score_logs(
            spark, models_dir, LogSource(f"{tmp_path}/never read"), str(out), window=5
        )


def test_training_rejects_short_window_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 2"):
        train_from_logs(
            spark, LogSource(f"{tmp_path}/never read"), f"{tmp_path}/models", window=1
        )


@pytest.mark.parametrize("source", ["drop", "absent", "drop/absent_*.txt"])
def test_jobs_without_input_fail_and_write_nothing(spark, tmp_path, source):
    write_log_file(
        tmp_path / "drop", "engines.txt", make_engine_log_lines(1, range(1, 4))
    )
    logs = LogSource(f"{tmp_path}/{source}", rejects_path=f"{tmp_path}/out/rejects")
    out = f"{tmp_path}/out/result"
    for job in (
        extract_dashboard,
        publish_fleet_report,
        train_from_logs,
        lambda *args: train_then_score(*args, out),
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, logs, out)
    assert not (tmp_path / "out").exists()


def test_training_and_scoring_accept_arbitrary_file_names(spark, tmp_path):
    write_log_file(tmp_path, "engines.txt", make_engine_log_lines(1, range(1, 21)))
    log_args = [
        f"{tmp_path}/engines.txt",
        "--as-subset",
        "north",
        "--fail-on-malformed",
    ]
    models_dir = f"{tmp_path}/models"
    main(["train", *log_args, "--out", models_dir])
    with pytest.raises(FileNotFoundError, match="gone.txt"):
        main(["train", f"{tmp_path}/gone.txt", *log_args, "--out", models_dir])
    main(["score", *log_args, "--models", models_dir, "--out", f"{tmp_path}/scores"])
    assert [row["subset"] for row in read_csv_rows(tmp_path / "scores")] == [
        "north"
    ] * 20


def test_delivery_folders_with_same_name_do_not_collide(spark, tmp_path):
    for site in ("siteA", "siteB"):
        write_log_file(tmp_path / site / "w1", "train_FD001.txt", [site, "cut"])
    expected = [
        (f"{site}/w1", line_no, text)
        for site in ("siteA", "siteB")
        for line_no, text in ((1, site), (2, "cut"))
    ]
    for paths in (
        str(tmp_path),
        [f"{tmp_path}/siteA/w1", f"file://{tmp_path}/siteB"],
        f"{tmp_path}/site*/w1",
    ):
        assert (
            sorted(read_log_lines(spark, paths).drop("file_name").collect()) == expected
        )

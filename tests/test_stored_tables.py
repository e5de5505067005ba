from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.small_fleet import make_df, history, model, with_row_ids
from wearline.operators.lookups import create_local_table
from wearline.plans.corrections import DashboardStore, ReadingStore
from wearline.plans.promotion import retrain_and_promote
from wearline.queries.corrections import DASHBOARD_REFRESH_SQL, MERGE_READING_FIXES_SQL
from wearline.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from wearline.sources.stored_tables import GroupOverwriteTable, UpsertTable
from wearline.sources.tables import read_table

SCHEMA = "key string, value bigint"


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    table.commit(create_local_table(spark, [("a", 1)], SCHEMA), 0)
    writer = create_local_table(spark, [("b", 9)], SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{tmp_path}/00000001-changes-x"
    )
    assert table.read().collect() == [("a", 1)]
    for value in (2, 3):
        table.commit(create_local_table(spark, [("a", value)], SCHEMA), 1)
    assert table.read().collect() == [("a", 2)]


def test_snapshots_preserve_table_contents(spark, tmp_path):
    table = GroupOverwriteTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_after=2)
    table.commit(
        create_local_table(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA)
    )
    for group, rows in [("a", [("a", 5), ("a", 5)]), ("b", []), ("c", [("c", 6)])]:
        table.replace(
            create_local_table(spark, [(group,)], "key string"),
            create_local_table(spark, rows, SCHEMA),
        )
    assert sorted(table.read().collect()) == [("a", 5), ("a", 5), ("c", 6)]
    assert [Path(folder).name[:16] for folder in table.obsolete_folders()] == [
        "00000000-changes",
        "00000001-changes",
    ]


def test_applying_fixes_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    fixes = read_table(spark, odd_dir, "reading_fixes")
    ReadingStore(spark, str(tmp_path)).load(read_table(spark, odd_dir, "readings"))
    for batch_filter in ("fix_id > 8", "fix_id > 1", "fix_id <= 8", "fix_id = 1"):
        ReadingStore(spark, str(tmp_path)).apply(fixes.where(batch_filter))
    assert_same_rows(
        ReadingStore(spark, str(tmp_path)).read(),
        run_sql(MERGE_READING_FIXES_SQL, odd_dir),
    )


def test_incremental_and_repeated_refreshes_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    readings, fixes = (
        read_table(spark, odd_dir, name) for name in ("readings", "reading_fixes")
    )
    store = DashboardStore(spark, str(tmp_path))
    for known_fixes, last_applied_fix_id in [
        (fixes.where("fix_id <= 8"), None),
        (fixes, 8),
        (fixes, 8),
    ]:
        store.build(readings)
        store.refresh(readings, known_fixes, last_applied_fix_id)
    expected = run_sql(DASHBOARD_REFRESH_SQL, odd_dir)
    assert_same_rows(store.read().select(expected.column_names), expected)
    assert store.table.changes(store.table.version()).where("unit = 900001").isEmpty()


def test_the_better_model_is_promoted_and_the_other_archived(spark, tmp_path):
    rng = np.random.default_rng(5)
    subsets = ("beaten", "new", "unbeatable", "untested")
    failed = [
        row
        for subset in subsets
        for unit in range(4)
        for row in history(rng, subset, unit, range(1, 40))
    ]
    in_service = [
        row
        for subset in subsets
        for row in history(rng, subset, 1, range(1, 40), holes=0)[:30]
    ]
    outcomes = [
        {"subset": subset, "unit": 1, "remaining_cycles": 9} for subset in subsets[:3]
    ]
    intercepts = {
        "beaten": 500.0,
        "unbeatable": 9.0,
        "untested": 500.0,
        "without histories": 1.0,
    }
    decisions = retrain_and_promote(
        make_df(spark, "readings", with_row_ids(failed, "reading_id")),
        make_df(
            spark,
            "reading_fixes",
            with_row_ids([{**failed[38], "cycle": 40, "withdrawn": False}], "fix_id"),
        ),
        make_df(spark, "service_feed", with_row_ids(in_service, "message_id")),
        make_df(spark, "service_outcomes", outcomes),
        make_df(
            spark,
            "live_models",
            [
                model(subset, ["s02"], [0.0], intercept)
                for subset, intercept in intercepts.items()
            ],
        ),
        make_df(
            spark,
            "model_archive",
            [{"model_id": 7, **model("beaten", ["s02"], [0.0], 0.0)}],
        ),
        str(tmp_path),
    )
    assert sorted(
        decisions.select("subset", "decision", "archived_model_id").collect()
    ) == [
        ("beaten", "promoted", 8),
        ("new", "promoted", None),
        ("unbeatable", "kept_live", 9),
        ("untested", "kept_live", 10),
        ("without histories", "kept_live", None),
    ]
    live = dict(
        spark.read.parquet(f"{tmp_path}/live_models")
        .select("subset", "intercept")
        .collect()
    )
    mean_rul_after_fix = (3 * sum(range(39)) + sum(range(40))) / (3 * 39 + 40)
    assert live == pytest.approx(
        {**intercepts, "beaten": mean_rul_after_fix, "new": 19.0}
    )
    archived = dict(
        spark.read.parquet(f"{tmp_path}/model_archive")
        .select("model_id", "intercept")
        .collect()
    )
    assert archived == pytest.approx({7: 0.0, 8: 500.0, 9: 19.0, 10: 19.0})


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not scoped_dir.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)

"""Test that every query with a SQL definition returns the same rows as that SQL."""

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import LARGE_SCALE_CONF, configured
from wearline.operators.lookups import MAX_ROWS_SETTING
from wearline.queries import all_queries, get_sql_definition

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_sql_definition(query)
}
# These queries join a summary that has more than one row per subset.
QUERIES_WITH_LARGE_SUMMARIES = (
    "channel_drift",
    "dashboard_refresh",
    "label_test_files",
    "regime_adjusted_health",
    "sensor_anomalies",
    "stream_log_ingest",
    "stream_sensor_health",
    "stream_due_alerts",
)


def run_queries_concurrently(
    spark, data_dir: str, settings: dict, names: Sequence[str] = tuple(QUERIES_WITH_SQL)
) -> dict[str, Future]:
    """Run the queries in a thread pool, since query planning dominates the runtime on tables this small."""

    def run(name: str) -> pa.Table:
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    # Run one streaming query alone first: it initializes the session's callback channel, which is not thread-safe.
    warmup_query = "stream_feed_upsert"
    with configured(spark, settings), ThreadPoolExecutor(6) as pool:
        futures = {warmup_query: pool.submit(run, warmup_query)}
        wait(futures.values())
        return futures | {
            name: pool.submit(run, name)
            for name in reversed(names)
            if name != warmup_query
        }


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    return run_queries_concurrently(spark, sample_dir, {})


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    return run_queries_concurrently(spark, odd_dir, LARGE_SCALE_CONF)


@pytest.fixture(scope="module")
def unbroadcast_results(spark, odd_dir):
    return run_queries_concurrently(
        spark,
        odd_dir,
        {**LARGE_SCALE_CONF, MAX_ROWS_SETTING: 4},
        QUERIES_WITH_LARGE_SUMMARIES,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(),
        run_sql(get_sql_definition(QUERIES_WITH_SQL[name]), sample_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skew_handling(odd_results, odd_dir, name):
    assert_same_rows(
        odd_results[name].result(),
        run_sql(get_sql_definition(QUERIES_WITH_SQL[name]), odd_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_SUMMARIES)
def test_matches_sql_with_summaries_too_large_to_broadcast(
    unbroadcast_results, odd_dir, name
):
    assert_same_rows(
        unbroadcast_results[name].result(),
        run_sql(get_sql_definition(QUERIES_WITH_SQL[name]), odd_dir),
    )

"""Tests that sketches and approximate nearest-neighbour search stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from wearline.operators.channels import QUANTILES, channel_quantiles
from wearline.operators.feed import active_engines
from wearline.queries import channels, fleet, service, sql
from wearline.schema import CHANNELS
from wearline.sources.tables import read_table


def assert_quantiles(row, values: np.ndarray) -> None:
    assert row.n_values == len(values)
    for name, quantile in QUANTILES.items():
        if len(values) == 0:
            assert row[name] is None
            continue
        assert row[name] in values
        assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_channel_quantiles(spark, odd_dir):
    readings = brute_force.table(odd_dir, "readings")
    rows = channels.approx_channel_quantiles(spark, odd_dir).collect()
    assert len(rows) == readings.subset.nunique() * len(CHANNELS)
    for row in rows:
        assert_quantiles(
            row,
            readings[row.channel][readings.subset == row.subset].dropna().to_numpy(),
        )


def test_channel_quantiles_with_compressed_sketches_and_all_null_channel(spark):
    readings = spark.range(0, 400_000, 1, 16).selectExpr(
        "'A' AS subset", "sqrt(id) AS s02", "double(NULL) AS s03"
    )
    populated_channel, null_channel = (
        channel_quantiles(readings, channels=["s02", "s03"])
        .orderBy("channel")
        .collect()
    )
    assert_quantiles(populated_channel, np.sqrt(np.arange(400_000)))
    assert_quantiles(null_channel, np.array([]))


def test_health_bands(spark, odd_dir):
    scores = run_sql(
        f"SELECT * FROM {sql.dashboard(sql.READINGS)}", odd_dir
    ).to_pandas()
    groups = scores.dropna(subset="component_health_score").groupby(
        ["subset", "maintenance_bucket"]
    )
    rows = fleet.approx_health_bands(spark, odd_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = np.sort(
            groups.get_group(
                (row.subset, row.maintenance_bucket)
            ).component_health_score
        )
        assert row.n_values == len(values)
        for estimate, quantile in zip((row.p10, row.p50, row.p90), (0.1, 0.5, 0.9)):
            ranks = np.floor((quantile - 0.01) * len(values)), np.ceil(
                (quantile + 0.01) * len(values)
            )
            low, high = values[np.clip(ranks, 1, len(values)).astype(int) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_active_engines(spark, odd_dir):
    feed = brute_force.table(odd_dir, "service_feed").assign(
        day=lambda df: df.sent_at.dt.date
    )

    def count_active_engines(subset, day) -> int:
        return feed.unit[
            (feed.subset == subset) & feed.day.between(day - timedelta(6), day)
        ].nunique()

    expected = [
        (*key, group.message_id.nunique(), count_active_engines(*key))
        for key, group in feed.groupby(["subset", "day"])
    ]
    result = service.approx_active_engines(spark, odd_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_active_engines_of_a_large_fleet(spark):
    sent_at = "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 2)) AS sent_at"
    feed = spark.range(200_000).selectExpr(
        "'A' AS subset", "id AS unit", "id AS message_id", sent_at
    )
    estimates = [
        row.active_engines for row in active_engines(feed).orderBy("feed_day").collect()
    ]
    np.testing.assert_allclose(estimates, [100_000, 200_000], rtol=0.03)


def exact_neighbours(data_dir: str) -> pd.DataFrame:
    readings = brute_force.with_rul(brute_force.table(data_dir, "readings"))
    feed = brute_force.table(data_dir, "service_feed").sort_values(
        ["cycle", "message_id"]
    )
    results = []
    for subset, history in readings.groupby("subset"):
        latest_readings = feed[feed.subset == subset].drop_duplicates(
            "unit", keep="last"
        )
        features = history[list(CHANNELS)]
        candidates = brute_force.z_scores(features, features)
        for unit, query in zip(
            latest_readings.unit,
            brute_force.z_scores(latest_readings[list(CHANNELS)], features),
        ):
            scored_df = history.assign(
                unit=unit,
                distance=np.linalg.norm(candidates - query, axis=1),
                neighbour_rul=history.rul,
            )
            nearest = scored_df.sort_values(["distance", "reading_id"]).head(10)
            results.append(nearest.assign(neighbour_rank=range(1, len(nearest) + 1)))
    return pd.concat(results)[
        ["subset", "unit", "neighbour_rank", "reading_id", "distance", "neighbour_rul"]
    ]


def test_neighbour_search_has_high_recall_with_defaults(spark, sample_dir):
    expected = exact_neighbours(sample_dir)
    actual = service.similar_past_readings(spark, sample_dir).toPandas()
    matches = actual.merge(
        expected, on=["subset", "unit", "reading_id", "neighbour_rul"]
    )
    assert len(actual) == len(expected)
    assert len(matches) >= 0.95 * len(expected)
    np.testing.assert_allclose(matches.distance_x, matches.distance_y, rtol=1e-9)

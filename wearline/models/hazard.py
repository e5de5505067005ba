"""Cox proportional hazards model with an engine's channel values as time-varying covariates.

Each failure is compared with its risk set: all readings of the subset at the same cycle (Breslow's method
for ties). The risk sets are materialised once as blocks of bounded size, and each Newton step is one pass over
them that shuffles only a small matrix per task and risk set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from wearline.functions.columns import aggregate_sql, array_sql, name_channels
from wearline.models.newton import maximize
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.ordering import get_last_row
from wearline.operators.rolling import run_start_mask
from wearline.operators.scaling import Scaler
from wearline.schema import CHANNELS, ENGINE_KEYS, ENGINE_CYCLE, SUBSET_KEYS
from wearline.scratch import materialize

_RISK_SET_KEY = (*SUBSET_KEYS, "cycle")
_BLOCK_DDL = "subset string, cycle bigint, n_failed bigint, block binary"
_WEIGHTED_MOMENTS_DDL = "subset string, cycle bigint, n_failed bigint, log_weight double, mean array<double>, spread array<double>"
_NUM_CHANNELS = len(CHANNELS)


class _HazardWeightedMoments(NamedTuple):
    """Log total weight, mean and covariance (`spread`) of readings weighted by their relative hazard."""

    log_weight: float
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray, coef: np.ndarray) -> _HazardWeightedMoments:
        log_hazard = block @ coef
        weights = np.exp(log_hazard - log_hazard.max())
        normalized_weights = weights / weights.sum()
        mean = normalized_weights @ block
        centred = block - mean
        return cls(
            log_hazard.max() + np.log(weights.sum()),
            mean,
            ((centred.T * normalized_weights) @ centred).ravel(),
        )

    def merge(self, other: _HazardWeightedMoments) -> _HazardWeightedMoments:
        log_weight = np.logaddexp(self.log_weight, other.log_weight)
        self_weight = np.exp(self.log_weight - log_weight)
        other_weight = np.exp(other.log_weight - log_weight)
        delta = other.mean - self.mean
        covariance = (
            self_weight * self.spread
            + other_weight * other.spread
            + self_weight * other_weight * np.outer(delta, delta).ravel()
        )
        return _HazardWeightedMoments(
            log_weight, self.mean + other_weight * delta, covariance
        )


def _merge_moments_by_key(
    partials: Iterable[tuple[tuple, _HazardWeightedMoments]],
) -> dict[tuple, _HazardWeightedMoments]:
    totals: dict[tuple, _HazardWeightedMoments] = {}
    for key, moments in partials:
        totals[key] = totals[key].merge(moments) if key in totals else moments
    return totals


def _iter_risk_set_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in (*_RISK_SET_KEY, "n_failed")))


def _risk_set_terms(blocks: DataFrame, points: DataFrame) -> DataFrame:
    """Sum the risk sets' `_HazardWeightedMoments` per subset, weighted by failure count, into a flat `terms` array."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = _merge_moments_by_key(
            (
                key,
                _HazardWeightedMoments.of(
                    np.frombuffer(block.as_buffer()).reshape(-1, _NUM_CHANNELS),
                    point.values.to_numpy(),
                ),
            )
            for batch in batches
            for key, block, point in zip(
                _iter_risk_set_keys(batch), batch["block"], batch["point"]
            )
        )
        if moments_by_key:
            columns = (*_RISK_SET_KEY, "n_failed", *_HazardWeightedMoments._fields)
            yield pa.RecordBatch.from_pylist(
                [
                    dict(zip(columns, (*key, *moments)))
                    for key, moments in moments_by_key.items()
                ]
            )

    def aggregate_risk_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = _merge_moments_by_key(
            (
                key,
                _HazardWeightedMoments(
                    log_weight.as_py(),
                    mean.values.to_numpy(),
                    covariance.values.to_numpy(),
                ),
            )
            for batch in batches
            for key, log_weight, mean, covariance in zip(
                _iter_risk_set_keys(batch),
                *(batch[name] for name in _HazardWeightedMoments._fields),
            )
        )
        sums: dict[str, np.ndarray] = {}
        for (subset, _, n_failed), moments in moments_by_key.items():
            sums[subset] = sums.get(subset, 0.0) + n_failed * np.hstack(moments)
        if sums:
            yield pa.record_batch({"subset": list(sums), "terms": list(sums.values())})

    partial_sums = (
        join_summary(blocks, points, SUBSET_KEYS, "inner")
        .mapInArrow(compute_partial_moments, _WEIGHTED_MOMENTS_DDL)
        .repartition(*_RISK_SET_KEY)
        .mapInArrow(aggregate_risk_sets, "subset string, terms array<double>")
    )
    term_sums = aggregate_sql(
        partial_sums.selectExpr(*SUBSET_KEYS, "posexplode(terms)"),
        (*SUBSET_KEYS, "pos"),
        {"term": "sum(col)"},
    )
    return aggregate_sql(
        term_sums,
        SUBSET_KEYS,
        {"terms": "sort_array(collect_list(struct(pos, term))).term"},
    )


def _pack_risk_sets(
    z_scores: DataFrame, risk_set_sizes: DataFrame, block_rows: int
) -> DataFrame:
    """Pack the readings at failure cycles into matrices, splitting each risk set into shards of about `block_rows`."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["z"].flatten().to_numpy().reshape(-1, _NUM_CHANNELS)
            keys = batch.select([*_RISK_SET_KEY, "n_failed"])
            starts = np.flatnonzero(run_start_mask(keys, _RISK_SET_KEY))
            blocks = pa.array(
                [block.tobytes() for block in np.split(values, starts[1:])]
            )
            yield keys.take(starts).append_column("block", blocks)

    at_risk = join_summary(z_scores, risk_set_sizes, _RISK_SET_KEY, "inner")
    shard = pmod(xxhash64("unit"), ceil(col("n_at_risk") / block_rows))
    partitioned = at_risk.repartition(*_RISK_SET_KEY, shard).sortWithinPartitions(
        *_RISK_SET_KEY
    )
    return partitioned.select(*_RISK_SET_KEY, "n_failed", "z").mapInArrow(
        pack_blocks, _BLOCK_DDL
    )


def _prepare_training_data(
    readings: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised risk set blocks and each subset's sum of z-scores at failure."""
    deduplicated = materialize(
        get_last_row(readings, ENGINE_CYCLE, ["reading_id"]), "kept-readings"
    )
    scaler = Scaler.fit(deduplicated)
    z_sum_sql = array_sql(f"sum(z[{i}])" for i in range(_NUM_CHANNELS))
    last_readings = scaler.add_vector(
        get_last_row(deduplicated, ENGINE_KEYS, ["cycle"]), "z"
    )
    failures = compute_once(
        aggregate_sql(
            last_readings, _RISK_SET_KEY, {"n_failed": "count(*)", "z": z_sum_sql}
        )
    )
    risk_set_sizes = (
        deduplicated.groupBy(*_RISK_SET_KEY)
        .agg(count("*").alias("n_at_risk"))
        .join(failures.drop("z"), list(_RISK_SET_KEY))
    )
    failure_z_sums = compute_once(
        aggregate_sql(failures, SUBSET_KEYS, {"z": z_sum_sql})
    )
    blocks = materialize(
        _pack_risk_sets(
            scaler.add_vector(deduplicated, "z"), risk_set_sizes, block_rows
        ),
        "risk-sets",
    )
    return blocks, failure_z_sums


def fit_hazard_model(
    readings: DataFrame, penalty: float = 1.0, block_rows: int = 50_000
) -> DataFrame:
    """Fit a Cox model per subset and return each channel's log hazard ratio per standard deviation as `coef`.

    The fit maximises the log partial likelihood minus `penalty` times the sum of squared coefficients. Readings are
    deduplicated by engine and cycle, keeping the last one loaded. Missing values are imputed with the subset mean.
    """
    blocks, failure_z_sums = _prepare_training_data(readings, block_rows)

    def evaluate_partial_likelihood(points: DataFrame) -> DataFrame:
        likelihood_inputs = (
            _risk_set_terms(blocks, points)
            .join(points, "subset")
            .join(failure_z_sums, "subset")
        )
        covariance = f"slice(terms, {_NUM_CHANNELS + 2}, {_NUM_CHANNELS**2})"
        on_diagonal = f"at % {_NUM_CHANNELS + 1} = 0"
        return likelihood_inputs.withColumn("penalty", lit(float(penalty))).selectExpr(
            *SUBSET_KEYS,
            "aggregate(zip_with(z, point, (x, b) -> (x - penalty * b) * b), -terms[0], (sum, x) -> sum + x) AS value",
            "transform(point, (b, at) -> z[at] - 2 * penalty * b - terms[1 + at]) AS gradient",
            f"transform({covariance}, (x, at) -> if({on_diagonal}, x + 2 * penalty, x)) AS curvature",
        )

    initial_points = failure_z_sums.selectExpr(
        *SUBSET_KEYS, f"array_repeat(0D, {_NUM_CHANNELS}) AS point"
    )
    fitted = maximize(evaluate_partial_likelihood, initial_points, tolerance=1e-4)
    return name_channels(
        fitted.selectExpr(*SUBSET_KEYS, "posexplode(point) AS (place, coef)"), CHANNELS
    )

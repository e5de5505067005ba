"""Forecast near-term failures of in-service engines for spares planning.

Age is a weak predictor, and a single test rig can skew a lifetime distribution. The forecast therefore uses
each engine's predicted remaining life and its subset's prediction residuals for the outcomes observed so far.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    nullif,
    sqrt,
    var_pop,
    when,
)

from wearline.operators.ordering import add_running_aggregates, running_sum
from wearline.schema import ENGINE_KEYS, SUBSET_KEYS
from wearline.scratch import materialize


def forecast_failures(
    predictions: DataFrame,
    outcomes: DataFrame,
    horizons: Sequence[int] = (10, 30, 50, 100),
) -> DataFrame:
    """Estimate the number of failures per subset and horizon (in cycles) from each engine's latest prediction.

    An engine's failure probability is the fraction of its subset's residuals (actual minus predicted life) that
    would put its `pred_rul` within the horizon. `failures_std` combines the variance of engine outcomes, assumed
    independent, with the residuals' sampling error. Both estimates are null for a subset with no known residuals.
    """
    residual = (col("remaining_cycles") - col("pred_rul")).alias("miss")
    engines = materialize(
        predictions.join(outcomes, list(ENGINE_KEYS), "left").select(
            *ENGINE_KEYS, "pred_rul", residual
        ),
        "misses",
    )
    engines = engines.withColumn("horizon", explode(lit(list(horizons))))

    # Sort each engine's failure threshold together with the known residuals, so running counts replace a range join.
    keys = [*SUBSET_KEYS, "horizon"]
    residuals = engines.where(col("miss").isNotNull()).selectExpr(
        *keys, "unit", "miss", "false AS is_engine"
    )
    thresholds = engines.selectExpr(*keys, "unit", "horizon - pred_rul", "true")
    is_engine = col("is_engine")
    running_counts = add_running_aggregates(
        residuals.union(thresholds),
        keys,
        ["miss", "is_engine", "unit"],
        fatal_misses=running_sum((~is_engine).cast("double")),
        spared_engines=running_sum(is_engine.cast("double")),
    )
    n_residuals = nullif(count_if(~is_engine), lit(0))
    n_within_threshold = when(is_engine, col("fatal_misses"))
    expected = F.sum(n_within_threshold) / n_residuals
    outcome_variance = F.abs(expected - F.sum(n_within_threshold**2) / n_residuals**2)
    sampling_variance = var_pop(when(~is_engine, col("spared_engines"))) / n_residuals
    return running_counts.groupBy(*keys).agg(
        count_if(is_engine).alias("n_running"),
        expected.alias("expected_failures"),
        sqrt(outcome_variance + sampling_variance).alias("failures_std"),
    )

"""Survival analysis of failed and still-running (right-censored) engines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    log1p,
    try_divide,
    when,
)

from wearline.functions.scores import RISK_HORIZON
from wearline.models.newton import maximize
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.ordering import add_running_aggregates, running_max, running_sum
from wearline.operators.skew import GroupSpec
from wearline.schema import ENGINE_KEYS, SUBSET_KEYS


def build_life_table(failed: DataFrame, running: DataFrame) -> DataFrame:
    """Count the engines that failed or were last observed running at each age (`cycle`), per subset."""

    def get_lifetimes(histories: DataFrame, has_failed: bool) -> DataFrame:
        return histories.groupBy(*ENGINE_KEYS).agg(
            F.max("cycle").alias("cycle"), lit(has_failed).alias("has_failed")
        )

    return (
        get_lifetimes(failed, True)
        .union(get_lifetimes(running, False))
        .groupBy(*SUBSET_KEYS, "cycle")
        .agg(
            count_if("has_failed").alias("n_failed"),
            count_if(~col("has_failed")).alias("n_running"),
        )
    )


def kaplan_meier(life_table: DataFrame, horizon: int = RISK_HORIZON) -> DataFrame:
    """Estimate survival at each failure age and the conditional probability of failing within `horizon` more cycles."""
    life_table = compute_once(life_table)
    subsets = GroupSpec.of(life_table, SUBSET_KEYS)
    at_risk = running_sum(col("n_failed") + col("n_running"))
    failures = add_running_aggregates(
        life_table, subsets, [desc("cycle")], n_at_risk=at_risk
    ).where(col("n_failed") > 0)

    # Add a lookahead row `horizon` cycles after each failure age. Sorting these rows together with the
    # failures lets the same running product evaluate both, avoiding a range join.
    is_lookahead = col("ahead")
    eval_points = failures.withColumn("ahead", explode(array(lit(False), lit(True))))
    age = col("cycle") + when(is_lookahead, horizon).otherwise(0)
    hazard = when(is_lookahead, 0.0).otherwise(col("n_failed") / col("n_at_risk"))
    curve = add_running_aggregates(
        eval_points,
        subsets,
        [age, is_lookahead],
        log_survival=running_sum(log1p(-hazard)),
        worst_loss=running_max(hazard),
    )
    survival = when(col("worst_loss") < 1, exp("log_survival")).otherwise(0.0)
    current_survival = F.max(when(~is_lookahead, survival))
    horizon_survival = F.max(when(is_lookahead, survival))
    return curve.groupBy(*SUBSET_KEYS, "cycle", "n_at_risk", "n_failed").agg(
        current_survival.alias("survival"),
        (1.0 - try_divide(horizon_survival, current_survival)).alias(
            f"failure_probability_{horizon}"
        ),
    )


def fit_weibull(life_table: DataFrame) -> DataFrame:
    """Fit the Weibull `shape` and `scale_cycles` per subset by maximum likelihood, right-censoring running engines.

    For a given shape the optimal scale has a closed form, so only the shape is optimized. Both are null
    unless the subset has failures at two or more distinct ages. Lifetimes below one cycle are excluded.
    """
    life_table = compute_once(life_table.where(col("cycle") >= 1))
    subset_stats = compute_once(
        life_table.groupBy(*SUBSET_KEYS).agg(
            F.sum("n_failed").alias("n_failed"),
            F.sum("n_running").alias("n_running"),
            count_if(col("n_failed") > 0).alias("failure_ages"),
            F.max("cycle").alias("longest"),
        )
    )
    # Normalize ages by the maximum so that raising them to the power of the shape cannot overflow.
    ages = join_summary(
        life_table, subset_stats.select(*SUBSET_KEYS, "longest"), SUBSET_KEYS
    ).withColumn("log_age", expr("ln(cycle / longest)"))

    def compute_weighted_moments(points: DataFrame) -> DataFrame:
        log_age = col("log_age")
        exposure = (col("n_failed") + col("n_running")) * exp(col("shape") * log_age)
        return (
            join_summary(
                ages,
                points.selectExpr(*SUBSET_KEYS, "point[0] AS shape"),
                SUBSET_KEYS,
                "inner",
            )
            .groupBy(*SUBSET_KEYS, "shape")
            .agg(
                F.sum(exposure).alias("exposure"),
                (F.sum(exposure * log_age) / F.sum(exposure)).alias("mean"),
                (F.sum(exposure * log_age**2) / F.sum(exposure)).alias("mean_square"),
                (F.sum(col("n_failed") * log_age) / F.sum("n_failed")).alias(
                    "mean_at_failure"
                ),
            )
        )

    def profile_likelihood(points: DataFrame) -> DataFrame:
        return compute_weighted_moments(points).selectExpr(
            *SUBSET_KEYS,
            "ln(shape / exposure) + shape * mean_at_failure AS value",
            "array(pow(shape, -1) - mean + mean_at_failure) AS gradient",
            "array(pow(shape, -2) + mean_square - mean * mean) AS curvature",
        )

    initial_points = subset_stats.where(col("failure_ages") > 1).selectExpr(
        *SUBSET_KEYS, "array(1D) AS point"
    )
    fits = subset_stats.join(
        compute_weighted_moments(
            maximize(profile_likelihood, initial_points, tolerance=1e-6)
        ),
        list(SUBSET_KEYS),
        "left",
    )
    scale = "longest * pow(exposure / n_failed, 1 / shape) AS scale_cycles"
    return fits.selectExpr(*SUBSET_KEYS, "n_failed", "n_running", "shape", scale)

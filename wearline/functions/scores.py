"""Risk, maintenance and health metrics for a single reading."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, floor, when


class Bucket(NamedTuple):
    """An inclusive range of remaining cycles."""

    label: str
    low: int
    high: int

    @property
    def slug(self) -> str:
        """The label, sanitized for use in column names."""
        return self.label.replace("-", "_").replace("+", "_plus")


# Maintenance buckets by remaining cycles, most urgent first.
BUCKETS = (
    Bucket("0-10", 0, 10),
    Bucket("11-20", 11, 20),
    Bucket("21-30", 21, 30),
    Bucket("31-50", 31, 50),
    Bucket("51-100", 51, 100),
    Bucket("100+", 101, 10_000),
)
NO_BUCKET = "none"
DUE_WITHIN_CYCLES = 30
RISK_HORIZON = 30
RISK_SCALE = 10.0


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + exp(-x))


def clip_score(score: Column) -> Column:
    """Clip a score to [0, 1]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(score < 0, 0.0).when(score > 1, 1.0).otherwise(score)


def failure_probability(
    rul: Column, horizon: int = RISK_HORIZON, scale: float = RISK_SCALE
) -> Column:
    """Return a heuristic probability of failure within `horizon` cycles; 0.5 when `rul` equals `horizon`."""
    if scale <= 0:
        raise ValueError(f"The scale must be positive, not {scale}")
    return sigmoid((float(horizon) - rul) / float(scale))


def maintenance_bucket(remaining_cycles: Column, default: str | None = None) -> Column:
    """Return the bucket label for an integer number of remaining cycles, or `default` if it is out of range."""
    label = when(remaining_cycles < BUCKETS[0].low, default)
    for bucket in BUCKETS:
        label = label.when(remaining_cycles <= bucket.high, bucket.label)
    return label.otherwise(default)


def is_due(remaining_cycles: Column) -> Column:
    """Return whether at most 30 cycles remain, rounding fractional cycles down."""
    return remaining_cycles < DUE_WITHIN_CYCLES + 1


def maintenance_flag(remaining_cycles: Column) -> Column:
    return when(is_due(remaining_cycles), f"Due <={DUE_WITHIN_CYCLES}").otherwise(
        "Not due"
    )


def remaining_life_fraction(rul: Column, max_rul: Column) -> Column:
    """Return the remaining fraction of the engine's recorded life, or 0 if only one cycle was observed."""
    return when(max_rul > 0, clip_score(rul / max_rul)).otherwise(0.0)


def sensor_health(norm: Column, peak_norm: Column, tolerance: float = 0.0) -> Column:
    """Score health from 1 at the engine's baseline to 0 at its peak drift; always 1 if it shows no drift."""
    return when(peak_norm > tolerance, clip_score(1.0 - norm / peak_norm)).otherwise(
        1.0
    )


def nominal_regime() -> Column:
    """Return the nominal operating regime by rounding `setting_1` to the nearest integer."""
    return floor(col("setting_1") + 0.5)

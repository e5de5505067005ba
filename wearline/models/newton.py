"""Newton's method for one concave objective per subset, with all subsets sharing each pass over the data.

The optimiser state is a DataFrame with one row per subset, so it scales to any number of subsets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.operators.lookups import compute_once

# A relative decrease in the objective up to this size is treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-11
_STATE_DDL = "subset string, point array<double>, best_point array<double>, best_value double, is_done boolean"


def maximize(
    evaluate: Callable[[DataFrame], DataFrame],
    initial_points: DataFrame,
    tolerance: float,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the point that maximises each subset's objective, starting from `initial_points`.

    `initial_points` has (subset, point) rows. `evaluate` takes such rows and returns the objective's `value`, its
    `gradient` and its negated Hessian in row-major order as `curvature`. A step that decreases the objective is
    halved and retried. A subset has converged once a full step changes no coordinate `x` by more than
    `tolerance * max(abs(x), 1)`.
    """

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [_next_state(row, tolerance) for row in batch.to_pylist()]
            )

    initial_state_exprs = (
        "point AS best_point",
        "double('-inf') AS best_value",
        "false AS is_done",
    )
    state = compute_once(
        initial_points.selectExpr("subset", "point", *initial_state_exprs)
    )
    for _ in range(max_iterations):
        unconverged = state.where(~col("is_done"))
        if unconverged.isEmpty():
            return state.select("subset", "point")
        evaluations = evaluate(unconverged.select("subset", "point")).select(
            "subset", "value", "gradient", "curvature"
        )
        state = compute_once(
            evaluations.join(unconverged, "subset")
            .mapInArrow(update_states, _STATE_DDL)
            .union(state.where("is_done"))
        )
    raise ArithmeticError(
        f"No convergence within {max_iterations} passes, for one in subset {unconverged.first().subset}"
    )


def _next_state(row: dict, tolerance: float) -> dict:
    point = np.array(row["point"])
    best_point = np.array(row["best_point"])
    best_value = row["best_value"]
    if row["value"] is not None and row["value"] >= best_value - _ROUNDING_TOLERANCE * (
        1 + abs(best_value)
    ):
        step = np.linalg.solve(
            np.reshape(row["curvature"], (len(point), -1)), row["gradient"]
        )
        converged = bool(
            np.all(np.abs(step) <= tolerance * np.maximum(np.abs(point), 1.0))
        )
        point, best_point, best_value = point + step, point, row["value"]
    else:
        point, converged = (point + best_point) / 2, False
    return {
        "subset": row["subset"],
        "point": point,
        "best_point": best_point,
        "best_value": best_value,
        "is_done": converged,
    }

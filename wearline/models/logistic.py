"""Logistic regression by iteratively reweighted least squares (IRLS).

IRLS needs far fewer passes than a gradient method. The iterations match MLlib's binomial
`GeneralizedLinearRegression` and produce the same model, but examples are read in blocks of thousands, so a pass
is one matrix product per block and the examples are never shuffled or cached.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.lookups import create_local_table

# Clip probabilities this far from 0 and 1 so that every example has a nonzero weight.
_PROBABILITY_EPSILON = 1e-16


def serialize_matrix(matrix: np.ndarray, resolution: float = 1.0) -> bytes:
    """Serialise a matrix to bytes, as int16 if all values are small multiples of `resolution` (a power of two)."""
    scaled, buffer = matrix / resolution, io.BytesIO()
    with np.errstate(invalid="ignore"):
        quantized = scaled.astype(np.int16)
    buffer.write(np.float64(resolution).tobytes())
    np.save(buffer, quantized if np.array_equal(quantized, scaled) else scaled)
    return buffer.getvalue()


def deserialize_matrix(block: pa.BinaryScalar) -> np.ndarray:
    buffer = io.BytesIO(block.as_py())
    return np.frombuffer(buffer.read(8)) * np.load(buffer)


@dataclass(frozen=True)
class LogisticModel:
    coef: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, l2: float, tolerance: float, max_steps: int = 25
    ) -> LogisticModel:
        """Fit on the serialised matrix blocks in the `features` and `labels` columns.

        Stops when every parameter changes by less than `tolerance`, or after `max_steps` iterations.
        """
        means, covariances = _weighted_moments(examples, None)
        variances = np.diag(covariances)
        # The initial estimate penalises the coefficients of standardised variables.
        variances = np.where(variances > 1e-12, variances, 1.0)
        model = cls._solve(
            means, covariances, l2 * variances[:-1] / np.sqrt(variances[-1])
        )
        for _ in range(max_steps):
            previous = model
            model = cls._solve(
                *_weighted_moments(examples, model), np.full(len(model.coef), l2)
            )
            if (
                max(
                    np.abs(model.coef - previous.coef).max(),
                    abs(model.intercept - previous.intercept),
                )
                < tolerance
            ):
                break
        return model

    @classmethod
    def _solve(
        cls, means: np.ndarray, covariances: np.ndarray, penalties: np.ndarray
    ) -> LogisticModel:
        coef = np.linalg.solve(
            covariances[:-1, :-1] + np.diag(penalties), covariances[:-1, -1]
        )
        return cls(coef, float(means[-1] - coef @ means[:-1]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        row = spark.read.parquet(path).first()
        return cls(np.array(row.coef), row.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        model_df = create_local_table(
            spark, [(self.coef, self.intercept)], "coef array<double>, intercept double"
        )
        model_df.write.parquet(path)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.coef @ features + self.intercept

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _clipped_sigmoid(self.log_odds(features))


def _clipped_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(
            1 / (1 + np.exp(-log_odds)), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
        )


def _weighted_moments(
    examples: DataFrame, model: LogisticModel | None
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted means and covariances of the features and the IRLS working response (last) for `model`."""

    def compute_gram_matrix(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        terms = np.empty((len(features) + 2, len(labels)))
        terms[0], terms[1:-1] = 1.0, features
        if model is None:
            terms[-1] = np.log((0.5 + labels) / (1.5 - labels))
        else:
            log_odds = model.log_odds(terms[1:-1])
            probability = _clipped_sigmoid(log_odds)
            weight = probability * (1 - probability)
            terms[-1] = log_odds + (labels - probability) / weight
            terms *= np.sqrt(weight)
        return terms @ terms.T

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            blocks = zip(batch["features"], batch["labels"])
            total = sum(
                compute_gram_matrix(
                    deserialize_matrix(features), deserialize_matrix(labels)
                )
                for features, labels in blocks
            )
            yield pa.record_batch(
                {"place": np.arange(total.size), "product": total.ravel()}
            )

    partial_sums = examples.select("features", "labels").mapInArrow(
        compute_partial_sums, "place bigint, product double"
    )
    entries = (
        partial_sums.groupBy("place")
        .agg(F.sum("product").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    gram = entries["total"].to_numpy().reshape(round(entries.num_rows**0.5), -1)
    means = gram[0, 1:] / gram[0, 0]
    return means, gram[1:, 1:] / gram[0, 0] - np.outer(means, means)

"""Score data with saved linear models."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, row_number, substring_index
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from wearline.functions.columns import array_sql, quoted, require_columns, text_literal
from wearline.functions.feature_names import RollingFeature
from wearline.models.linear import LinearModel, validate_models
from wearline.operators.feed import RECENCY, build_current_scan, build_recent_scan
from wearline.operators.lookups import join_summary, try_collect
from wearline.operators.rolling import FeatureBatch, FeatureScan
from wearline.schema import ENGINE_CYCLE, SUBSET_KEYS

log = logging.getLogger(__name__)

_CONTRIBUTION_SQL = "t.coef * (coalesce(_x[t.place], 0D) - t.x_mean) / t.x_std"


def _collect_feature_names(models: DataFrame) -> list[str]:
    """Collect the distinct feature names. They are column names, so the result is small for any number of models."""
    return sorted(
        name for (name,) in models.select(explode("feature_names")).distinct().collect()
    )


def _join_model_terms(
    features: DataFrame, models: DataFrame, model_columns: Sequence[str], how: str
) -> DataFrame:
    """Join each row's feature vector `_x` to the `_intercept` and `_terms` of every model for its subset."""
    names = _collect_feature_names(models)
    require_columns(features.columns, names)
    indices_sql = f"transform(feature_names, name -> array_position({array_sql(map(text_literal, names))}, name) - 1)"
    terms = models.selectExpr("*", f"{indices_sql} AS place").selectExpr(
        *map(quoted, [*SUBSET_KEYS, *model_columns]),
        "intercept AS _intercept",
        "arrays_zip(feature_names, place, coef, x_mean, x_std) AS _terms",
    )
    vectors = features.selectExpr(
        "*", f"CAST({array_sql(map(quoted, names))} AS array<double>) AS _x"
    )
    return join_summary(vectors, terms, SUBSET_KEYS, how)


def add_predictions(
    features: DataFrame,
    models: DataFrame,
    model_columns: Sequence[str] = (),
    keep_unscored: bool = False,
) -> DataFrame:
    """Add `pred_rul` to a DataFrame containing the models' feature columns. Missing values are treated as 0.

    Each row is joined to every model for its subset, and `model_columns` are copied from the model. Rows whose
    subset has no model are dropped, or get a null prediction if `keep_unscored` is true.
    """
    return _join_model_terms(
        features, models, model_columns, "left" if keep_unscored else "inner"
    ).selectExpr(
        *map(quoted, [*model_columns, *features.columns]),
        f"aggregate(_terms, _intercept, (sum, t) -> sum + {_CONTRIBUTION_SQL}) AS pred_rul",
    )


def channel_contributions(
    features: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each channel's contribution, in cycles, to each row's prediction, including its rolling features.

    A row's contributions and its model's intercept sum to the prediction. `keys` uniquely identify a row.
    """
    terms = _join_model_terms(features, models, (), "inner").selectExpr(
        *map(quoted, keys), "_x", "explode(_terms) AS t"
    )
    channel = substring_index("t.feature_names", "_roll_", 1).alias("channel")
    return terms.groupBy(*keys, channel).agg(
        expr(f"sum({_CONTRIBUTION_SQL}) AS contribution")
    )


def filter_valid_models(models: DataFrame, id_column: str) -> DataFrame:
    """Return the valid models and log the validation error for each invalid one; see `validate_models`."""
    validated = validate_models(models)
    for row in (
        validated.where(col("problem").isNotNull())
        .select(id_column, "problem")
        .toLocalIterator()
    ):
        log.warning("Model %s cannot be used: %s", row[id_column], row.problem)
    return validated.where(col("problem").isNull()).select(models.columns)


class Scorer:
    """Predicts remaining useful life by applying each model in a table to the rows of its subset.

    `model_columns` are columns of the model table that are copied to the predictions, such as `model_id`.
    """

    def __init__(self, models: DataFrame, model_columns: Sequence[str] = ()):
        self._models = models
        self._labels = list(model_columns)
        self._rows = try_collect(models)
        if self._rows is None:
            self.feature_names = _collect_feature_names(models)
        else:
            self.feature_names = sorted(
                {name for row in self._rows for name in row.feature_names}
            )

    @property
    def window(self) -> int:
        """The largest rolling window used by any of the models."""
        return max(
            (f.window for f in map(RollingFeature.parse, self.feature_names) if f),
            default=1,
        )

    def score(
        self, scan: FeatureScan, columns: Sequence[str], keep_unscored: bool = False
    ) -> DataFrame:
        """Return the copied model columns, `columns` and `pred_rul` for the same rows as `add_predictions`.

        Small model tables are serialized in the task closure and applied as the features are computed.
        Larger ones are joined to the computed features instead.
        """
        if self._rows is not None:
            return self._score_in_pass(scan, list(columns), keep_unscored)
        features = scan.select(
            list(dict.fromkeys([*columns, *SUBSET_KEYS])),
            [n for n in self.feature_names if n not in columns],
        )
        predictions = add_predictions(
            features, self._models, self._labels, keep_unscored
        )
        return predictions.select(*self._labels, *columns, "pred_rul")

    def _score_in_pass(
        self, scan: FeatureScan, columns: list[str], keep_unscored: bool
    ) -> DataFrame:
        metadata_fields = list(self._models.select(*self._labels).schema)
        metadata_types = [to_arrow_type(field.dataType) for field in metadata_fields]
        schema = StructType(
            [
                *metadata_fields,
                *scan.fields(columns),
                StructField("pred_rul", DoubleType()),
            ]
        )
        output_names = schema.names
        models_by_subset = defaultdict(list)
        for row in self._rows:
            models_by_subset[row.subset].append(
                ([row[name] for name in self._labels], LinearModel.from_row(row))
            )
        unscored_fallback = (
            [([None] * len(metadata_types), None)] if keep_unscored else []
        )

        def predict(batches: Iterator[FeatureBatch]) -> Iterator[pa.RecordBatch]:
            for (subset,), rows in (
                group for batch in batches for group in batch.split(SUBSET_KEYS)
            ):
                passthrough = rows.columns(columns)
                for metadata, model in models_by_subset.get(subset, unscored_fallback):
                    metadata_arrays = (
                        pa.repeat(pa.scalar(value, dtype), len(rows))
                        for value, dtype in zip(metadata, metadata_types)
                    )
                    predictions = (
                        model.predict(rows.matrix(model.feature_names))
                        if model
                        else [None] * len(rows)
                    )
                    yield pa.record_batch(
                        [
                            *metadata_arrays,
                            *passthrough,
                            pa.array(predictions, pa.float64()),
                        ],
                        output_names,
                    )

        return scan.map(predict, [*SUBSET_KEYS, *columns, *self.feature_names], schema)

    def score_feed(self, feed: DataFrame) -> DataFrame:
        """Score every current reading in a service feed."""
        return self.score(build_current_scan(feed, self.window), ENGINE_CYCLE)

    def score_latest(self, feed: DataFrame) -> DataFrame:
        """Score each engine's latest reading without scoring its full history."""
        recent = self.score(
            build_recent_scan(feed, self.window), [*ENGINE_CYCLE, RECENCY]
        )
        return recent.where(col(RECENCY) == 1).drop(RECENCY)

    def explain_latest(self, feed: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the `top_n` channels that reduce each engine's latest prediction the most."""
        features = build_recent_scan(feed, self.window).select(
            [*ENGINE_CYCLE, RECENCY], self.feature_names
        )
        contributions = channel_contributions(
            features.where(col(RECENCY) == 1), self._models, ENGINE_CYCLE
        )
        rounded = F.round("contribution", 9)
        rank = row_number().over(
            Window.partitionBy(*ENGINE_CYCLE).orderBy(rounded, "channel")
        )
        ranked = contributions.where(rounded < 0).select(
            *ENGINE_CYCLE, rank.alias("reason_rank"), "channel", "contribution"
        )
        return ranked.where(col("reason_rank") <= top_n)

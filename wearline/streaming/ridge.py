"""Incremental ridge model training on streaming engine histories."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models import incremental
from wearline.models.moments import merge_moments, negate_moments
from wearline.models.ridge import DEFAULT_L2
from wearline.schema import ENGINE_KEYS, SUBSET_KEYS, TABLE_SCHEMAS
from wearline.scratch import materialize
from wearline.sources.stored_tables import UpsertTable
from wearline.streaming.base import StreamJob, build_engine_filter


class RidgeRefresh(StreamJob):
    """Saves models after each batch that are equivalent to a full refit on all readings so far.

    Only the summary statistics from `wearline.models.incremental` are stored, not the raw readings. Each batch
    reads the subset summaries and the summaries of the affected engines.
    """

    def __init__(self, spark: SparkSession, folder: str, l2: float = DEFAULT_L2):
        super().__init__(spark, folder)
        self.l2 = l2
        self.subsets = UpsertTable(
            spark, f"{self.folder}/subsets", incremental.SUBSET_SUMMARY_DDL, SUBSET_KEYS
        )
        self.engines = UpsertTable(
            spark,
            f"{self.folder}/engines",
            incremental.ENGINE_SUMMARY_DDL,
            ENGINE_KEYS,
            cluster_by=ENGINE_KEYS,
        )
        self.between = UpsertTable(
            spark, f"{self.folder}/between", incremental.SUBSET_SUMMARY_DDL, SUBSET_KEYS
        )
        self.models = UpsertTable(
            spark, f"{self.folder}/models", TABLE_SCHEMAS["live_models"], SUBSET_KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        subset_partials = self.subsets.read().union(
            incremental.summarize_subsets(batch_df)
        )
        self.subsets.commit(merge_moments(subset_partials, SUBSET_KEYS), batch_id)
        subset_summaries = self.subsets.changes(batch_id)

        existing_engines = materialize(
            self.engines.read(
                build_engine_filter(batch_df.select(*ENGINE_KEYS).distinct())
            ),
            "known-engines",
        )
        engine_partials = existing_engines.union(
            incremental.as_engine_summaries(batch_df)
        )
        updated_engines = materialize(
            incremental.merge_engine_summaries(engine_partials, subset_summaries),
            "updated-engines",
        )
        moments_delta = incremental.summarize_between_engines(updated_engines).union(
            negate_moments(incremental.summarize_between_engines(existing_engines))
        )
        # The delta depends on the previous engine summaries, so commit it before overwriting them.
        self.between.commit(
            merge_moments(self.between.read().union(moments_delta), SUBSET_KEYS),
            batch_id,
        )
        self.engines.commit(updated_engines, batch_id)

        self.models.commit(
            incremental.fit_from_summaries(
                subset_summaries, self.between.changes(batch_id), self.l2
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.models.read()

"""Streaming jobs for the service feed. Results are independent of message order and batching."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    lit,
    max_by,
)

from wearline.functions.scores import sensor_health
from wearline.models.linear import load_models
from wearline.models.scoring import Scorer
from wearline.operators.feed import RECENCY, current_readings, build_current_scan
from wearline.operators.health import BASELINE_CYCLES, add_baseline_deviation
from wearline.operators.lookups import compute_once, join_summary
from wearline.operators.ordering import get_last_rows
from wearline.operators.planning import due_alerts
from wearline.schema import (
    CHANNELS,
    ENGINE_KEYS,
    ENGINE_CYCLE,
    ENGINE_CYCLE_DDL,
    ENGINE_DDL,
    SUBSET_KEYS,
    build_ddl,
)
from wearline.scratch import materialize
from wearline.sources.stored_tables import AppendTable, GroupOverwriteTable, UpsertTable
from wearline.streaming.base import StreamJob, build_engine_filter

_READING_DDL = f"{ENGINE_CYCLE_DDL}, message_id bigint, {build_ddl(CHANNELS)}"


class CurrentReadings(StreamJob):
    """Upserts the latest message for each engine and cycle. The cost of a batch depends only on its size."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = UpsertTable(
            spark,
            f"{self.folder}/readings",
            _READING_DDL,
            ENGINE_CYCLE,
            ["message_id"],
            cluster_by=ENGINE_CYCLE,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.commit(current_readings(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.readings.read()


class _EngineUpdateJob(CurrentReadings):
    """Base class for jobs that incrementally update results for the engines in each batch.

    In addition to all readings, it maintains a state table, `memory`, with the few readings per engine that later
    cycles need, including the latest. If all of an engine's new messages are for later cycles, this state is enough.
    History is read only for engines with late data, and the scan is limited to their data pages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.memory = GroupOverwriteTable(
            spark,
            f"{self.folder}/memory",
            _READING_DDL,
            ENGINE_KEYS,
            cluster_by=ENGINE_KEYS,
        )

    @abstractmethod
    def _needed_history(self, late_engines: DataFrame) -> DataFrame:
        """Return the stored messages needed to recompute `late_engines`, joined with that DataFrame's columns."""

    @abstractmethod
    def _revise(
        self, readings: DataFrame, affected_engines: DataFrame, batch_id: int
    ) -> DataFrame:
        """Commit the results for `affected_engines` and return the rows of `readings` to retain as state.

        Both inputs include `since`, the engine's first cycle in the batch, and `is_late`, whether that cycle is late.
        """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        incoming = self.readings.changes(batch_id)
        first_cycles = compute_once(
            incoming.groupBy(*ENGINE_KEYS).agg(F.min("cycle").alias("since"))
        )
        state = self.memory.read(build_engine_filter(first_cycles))
        progress = first_cycles.join(
            state.groupBy(*ENGINE_KEYS).agg(F.max("cycle").alias("reached")),
            list(ENGINE_KEYS),
            "left",
        )
        affected_engines = compute_once(
            progress.selectExpr(
                *ENGINE_KEYS, "since", "(since <= reached) <=> true AS is_late"
            )
        )

        readings = state.union(incoming).join(
            affected_engines.where("NOT is_late"), list(ENGINE_KEYS)
        )
        if not (late_engines := affected_engines.where("is_late")).isEmpty():
            readings = readings.unionByName(
                current_readings(self._needed_history(late_engines)).select(
                    readings.columns
                )
            )
        # Commit the state last, so a retried batch sees the previous state until all other writes have succeeded.
        self.memory.replace(
            affected_engines,
            self._revise(
                materialize(readings, "to-revise"), affected_engines, batch_id
            ),
            batch_id,
        )


class LifePredictions(_EngineUpdateJob):
    """Maintains a prediction for each current reading, rescoring those whose window includes a late message.

    Models are loaded when the job is created. To rescore history with new models, start in a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.scorer = Scorer(load_models(spark, model_path))
        schema = f"{ENGINE_CYCLE_DDL}, pred_rul double"
        self.predictions = UpsertTable(
            spark,
            f"{self.folder}/predictions",
            schema,
            ENGINE_CYCLE,
            cluster_by=ENGINE_KEYS,
        )

    def _needed_history(self, late_engines: DataFrame) -> DataFrame:
        """Return each engine's messages from its first affected cycle onward, plus one lookback window."""
        history = join_summary(self.readings.log(), late_engines, ENGINE_KEYS, "inner")
        cycles_back = dense_rank().over(
            Window.partitionBy(*ENGINE_KEYS).orderBy(desc("cycle"))
        )
        preceding = history.where("cycle < since").withColumn(
            "cycles_back", cycles_back
        )
        lookback = preceding.where(col("cycles_back") < self.scorer.window).drop(
            "cycles_back"
        )
        return history.where("cycle >= since").union(lookback)

    def _revise(
        self, readings: DataFrame, affected_engines: DataFrame, batch_id: int
    ) -> DataFrame:
        scored = self.scorer.score(
            build_current_scan(readings, self.scorer.window), [*ENGINE_CYCLE, "since"]
        )
        self.predictions.commit(scored.where("cycle >= since"), batch_id)
        return get_last_rows(
            readings, ENGINE_KEYS, ["cycle"], self.scorer.window, RECENCY
        )

    def read(self) -> DataFrame:
        return self.predictions.read()


class DueAlerts(LifePredictions):
    """Maintains an alert for each streak of due predictions. A late message can open, split or retract an alert.

    Streaks shorter than `min_readings` are also stored, so later cycles can extend them incrementally.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, min_readings: int = 3
    ):
        super().__init__(spark, folder, model_path)
        self.min_readings = min_readings
        schema = f"{ENGINE_DDL}, first_cycle bigint, last_cycle bigint, n_readings bigint, is_open boolean"
        self.stretches = GroupOverwriteTable(
            spark,
            f"{self.folder}/stretches",
            schema,
            ENGINE_KEYS,
            cluster_by=ENGINE_KEYS,
        )

    def _revise(
        self, readings: DataFrame, affected_engines: DataFrame, batch_id: int
    ) -> DataFrame:
        new_state = super()._revise(readings, affected_engines, batch_id)
        late_engines = affected_engines.where("is_late")
        in_order_engines = affected_engines.where("NOT is_late")
        predictions = self.predictions.changes(batch_id).join(
            in_order_engines, list(ENGINE_KEYS), "left_semi"
        )
        if not late_engines.isEmpty():
            predictions = materialize(
                predictions.union(
                    self.predictions.read(build_engine_filter(late_engines))
                ),
                "to-alert",
            )
        new_streaks = due_alerts(predictions, min_readings=1).withColumn(
            "meets_at", col("first_cycle")
        )

        # Merge each open streak with the one starting at the first new cycle, or close it if there is none.
        existing = self.stretches.read(build_engine_filter(affected_engines)).join(
            in_order_engines, list(ENGINE_KEYS)
        )
        existing = existing.withColumns(
            {"meets_at": expr("if(is_open, since, first_cycle)"), "is_open": lit(False)}
        )
        grouped = new_streaks.union(existing.select(new_streaks.columns)).groupBy(
            *ENGINE_KEYS, "meets_at"
        )
        merged_streaks = grouped.agg(
            F.min("first_cycle").alias("first_cycle"),
            F.max("last_cycle").alias("last_cycle"),
            F.sum("n_readings").alias("n_readings"),
            bool_or("is_open").alias("is_open"),
        )
        self.stretches.replace(affected_engines, merged_streaks, batch_id)
        return new_state

    def read(self) -> DataFrame:
        return self.stretches.read().where(col("n_readings") >= self.min_readings)


class SensorHealth(_EngineUpdateJob):
    """Maintains each engine's latest and peak drift from its baseline, and the health score derived from both.

    The only historical readings an update needs are the baseline and the one with peak drift. An engine's full
    history is reprocessed only if a message falls within the baseline, or at or before the peak cycle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_ddl = build_ddl(
            ["sensor_delta_norm", "max_delta_norm", "health_sensor"]
        )
        schema = f"{ENGINE_DDL}, last_cycle bigint, {metrics_ddl}, peak_cycle bigint"
        self.health = UpsertTable(
            spark, f"{self.folder}/health", schema, ENGINE_KEYS, cluster_by=ENGINE_KEYS
        )

    def _needed_history(self, late_engines: DataFrame) -> DataFrame:
        peaks = self.health.read(build_engine_filter(late_engines)).select(
            *ENGINE_KEYS, "peak_cycle"
        )
        cycle, since = col("cycle"), col("since")
        needs_full_recompute = since <= greatest("peak_cycle", lit(BASELINE_CYCLES))
        return join_summary(
            self.readings.log(),
            late_engines.join(peaks, list(ENGINE_KEYS), "left"),
            ENGINE_KEYS,
            "inner",
        ).where(
            needs_full_recompute
            | (cycle >= since)
            | (cycle <= BASELINE_CYCLES)
            | (cycle == col("peak_cycle"))
        )

    def _revise(
        self, readings: DataFrame, affected_engines: DataFrame, batch_id: int
    ) -> DataFrame:
        engine_metrics = (
            add_baseline_deviation(readings)
            .groupBy(*ENGINE_KEYS)
            .agg(
                F.max("cycle").alias("last_cycle"),
                max_by("sensor_delta_norm", "cycle").alias("sensor_delta_norm"),
                F.max("sensor_delta_norm").alias("max_delta_norm"),
                max_by("cycle", "sensor_delta_norm").alias("peak_cycle"),
            )
        )
        health_score = sensor_health(col("sensor_delta_norm"), col("max_delta_norm"))
        self.health.commit(
            engine_metrics.withColumn("health_sensor", health_score), batch_id
        )
        retained_cycles = self.health.changes(batch_id).select(
            *ENGINE_KEYS, "last_cycle", "peak_cycle"
        )
        return readings.join(retained_cycles, list(ENGINE_KEYS)).where(
            f"cycle <= {BASELINE_CYCLES} OR cycle IN (last_cycle, peak_cycle)"
        )

    def read(self) -> DataFrame:
        return self.health.read().drop("peak_cycle")


class DailyFeedMonitor(StreamJob):
    """Maintains counts of messages, engines, late messages and incomplete messages per subset and recording date.

    A redelivered message has the same date, so only the dates in a batch are recomputed, using a narrow
    append-only table of their messages.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 24):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        ledger_schema = f"{ENGINE_DDL}, feed_day date, message_id bigint, is_late boolean, is_incomplete boolean"
        counts_schema = f"subset string, feed_day date, {build_ddl(['n_messages', 'n_engines', 'n_late', 'n_incomplete'], 'bigint')}"
        self.ledger = AppendTable(spark, f"{self.folder}/ledger", ledger_schema)
        self.days = UpsertTable(
            spark, f"{self.folder}/days", counts_schema, [*SUBSET_KEYS, "feed_day"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.selectExpr(
            *ENGINE_KEYS,
            "CAST(coalesce(recorded_at, sent_at) AS date) AS feed_day",
            "message_id",
            f"(sent_at > recorded_at + INTERVAL {int(self.late_after_hours)} HOURS) <=> true AS is_late",
            f"{' OR '.join(f'{name} IS NULL' for name in CHANNELS)} AS is_incomplete",
        )
        self.ledger.commit(entries.sortWithinPartitions("feed_day"), batch_id)
        # Dates have low cardinality at any volume, so they are safe to collect. Filtering on them enables data skipping.
        affected_days = [
            row.feed_day
            for row in self.ledger.changes(batch_id)
            .select("feed_day")
            .distinct()
            .collect()
        ]
        daily_counts = (
            self.ledger.read()
            .where(col("feed_day").isin(affected_days))
            .distinct()
            .groupBy(*SUBSET_KEYS, "feed_day")
            .agg(
                count("*").alias("n_messages"),
                count_distinct("unit").alias("n_engines"),
                count_if("is_late").alias("n_late"),
                count_if("is_incomplete").alias("n_incomplete"),
            )
        )
        self.days.commit(daily_counts, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()

"""Message feed from in-service engines. Messages include duplicates and corrections; the latest per cycle is current."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    dense_rank,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    to_date,
    when,
)

from wearline.operators.ordering import get_last_row, get_last_rows
from wearline.operators.rolling import FeatureScan
from wearline.operators.skew import GroupSpec, GroupSpecLike, SkewSplit, SplitTransform
from wearline.schema import ENGINE_KEYS, ENGINE_CYCLE, SUBSET_KEYS
from wearline.scratch import materialize

RECENCY = "recency"


def current_readings(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest message for each engine and cycle."""
    return get_last_row(feed, ENGINE_CYCLE, ["message_id"])


def get_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the current reading for each engine's highest cycle."""
    return get_last_row(feed, ENGINE_KEYS, ["cycle", "message_id"])


def build_current_scan(
    feed: DataFrame,
    window: int,
    by: GroupSpecLike = ENGINE_KEYS,
    then: SplitTransform | None = None,
) -> FeatureScan:
    """Build a rolling feature scan over all current readings. Deduplication and `then` reuse the scan's shuffle."""

    def prepare(split_df: DataFrame, skew_split: SkewSplit) -> DataFrame:
        return (
            then(current_readings(split_df), skew_split)
            if then
            else current_readings(split_df)
        )

    return FeatureScan.ordered(feed, window, by, ["cycle"], prepare)


def build_recent_scan(feed: DataFrame, window: int) -> FeatureScan:
    """Build a rolling feature scan over each engine's last `window` current readings.

    These rows form the window frame of the latest reading, which has `RECENCY` 1. Each input partition is
    first filtered to its last `window` cycles per engine, so only a few rows per engine are shuffled
    instead of the full history.
    """
    partition_window = Window.partitionBy(*ENGINE_KEYS, "_input_partition").orderBy(
        desc("cycle")
    )
    prefiltered_df = (
        feed.withColumn("_input_partition", spark_partition_id())
        .withColumn("_cycles_back", dense_rank().over(partition_window))
        .where(col("_cycles_back") <= window)
        .drop("_input_partition", "_cycles_back")
    )
    recent_df = get_last_rows(
        current_readings(prefiltered_df), ENGINE_KEYS, ["cycle"], window, RECENCY
    )
    return FeatureScan.ordered(recent_df, window, GroupSpec(ENGINE_KEYS), ["cycle"])


def active_engines(feed: DataFrame, days: int = 7, sketch_bits: int = 14) -> DataFrame:
    """Count distinct messages and estimate the number of recently active engines per subset and send date.

    Each day's engines are aggregated into a HyperLogLog sketch (standard error 0.8% at 14 bits), so only
    the sketches are exploded across the rolling window of `days` days.
    """
    messages = feed.select(
        *ENGINE_KEYS, "message_id", to_date("sent_at").alias("sent_on")
    ).distinct()
    daily_stats = messages.groupBy(*SUBSET_KEYS, "sent_on").agg(
        count("*").alias("n_messages"),
        hll_sketch_agg("unit", sketch_bits).alias("engines"),
    )
    return (
        daily_stats.withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(*SUBSET_KEYS, date_add("sent_on", "days_later").alias("feed_day"))
        .agg(
            F.max(when(col("days_later") == 0, col("n_messages"))).alias("n_messages"),
            hll_sketch_estimate(hll_union_agg("engines")).alias("active_engines"),
        )
        .where(col("n_messages").isNotNull())
    )


def find_inactive_engines(feed: DataFrame, days: int = 14) -> DataFrame:
    """Return engines whose last message was sent more than `days` calendar days before the feed's latest message."""
    last_contact_aggs = F.max("cycle").alias("last_cycle"), to_date(
        F.max("sent_at")
    ).alias("last_sent")
    engines = materialize(
        feed.groupBy(*ENGINE_KEYS).agg(*last_contact_aggs), "last-contact"
    )
    latest_date = engines.agg(F.max("last_sent")).first()[0]
    days_inactive = date_diff(lit(latest_date), "last_sent")
    return engines.withColumn("days_silent", days_inactive).where(days_inactive > days)

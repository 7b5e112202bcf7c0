"""Ingestion health metrics: throughput, consumer lag, offset gaps and out-of-order payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_if
from tillwatch.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import aggregate_preceding
from tillwatch.operators.silver import EVENT_TIME, filter_valid_event_time

PARTITION_KEY = ("topic", "msg_partition")
# Watermark delays used by the metric streams.
WATERMARK_DELAYS_MINUTES = (10, 15, 30, 60)

# Window partitions span blocks of 65,536 offsets or, for arrival times, about a second and then about an hour.
_OFFSET_BLOCK_BITS = 16
_ARRIVAL_BLOCK_BITS = (20, 12)


def lag_seconds() -> Column:
    """Return the seconds between sending and fetching a message. Clock skew can make this negative."""
    return micros_between("msg_timestamp", "fetched_at") / MICROS_PER_SECOND


def aggregate_minute_partials(messages: DataFrame) -> DataFrame:
    """Compute partial count and lag aggregates per fetch minute and partition, mergeable across increments."""
    lag_micros = micros_between("msg_timestamp", "fetched_at").cast("double")
    return messages.groupBy(
        period_start("fetched_at", 60).alias("window_start"), *PARTITION_KEY
    ).agg(
        F.count("*").alias("record_count"),
        F.sum(lag_micros).alias("total_lag_micros"),
        F.max(lag_seconds()).alias("max_lag_seconds"),
    )


def merge_minute_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into throughput, average lag and maximum lag per minute and partition."""
    record_count = F.sum("record_count")
    return partials.groupBy("window_start", *PARTITION_KEY).agg(
        record_count.alias("record_count"),
        (record_count / 60).alias("records_per_second"),
        (F.sum("total_lag_micros") / record_count / MICROS_PER_SECOND).alias(
            "avg_lag_seconds"
        ),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def find_offset_gaps(
    messages: DataFrame, block_bits: int = _OFFSET_BLOCK_BITS
) -> DataFrame:
    """Return the missing offset ranges in each partition, with the message timestamps before and after each gap.

    To avoid sorting a large partition in one task, adjacent messages are compared within blocks of offsets,
    and then the boundaries of adjacent blocks are compared.
    """
    offset = F.col("msg_offset")
    timestamp = F.col("msg_timestamp")
    message_ranges = messages.select(
        *PARTITION_KEY,
        F.shiftright(offset, block_bits).alias("block"),
        offset.alias("first_offset"),
        timestamp.alias("first_time"),
        offset.alias("last_offset"),
        timestamp.alias("last_time"),
    )
    block_ranges = message_ranges.groupBy(*PARTITION_KEY, "block").agg(
        F.min("first_offset").alias("first_offset"),
        F.min_by("first_time", "first_offset").alias("first_time"),
        F.max("last_offset").alias("last_offset"),
        F.max_by("last_time", "last_offset").alias("last_time"),
    )
    return _find_gaps_between_ranges(
        message_ranges, [*PARTITION_KEY, "block"]
    ).unionByName(_find_gaps_between_ranges(block_ranges, PARTITION_KEY))


def _find_gaps_between_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    lower = F.lag("last_offset").over(offset_window)
    upper = F.col("first_offset")
    return ranges.select(
        *PARTITION_KEY,
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing_count"),
        F.lag("last_time").over(offset_window).alias("before_time"),
        F.col("first_time").alias("after_time"),
    ).filter(F.col("missing_count") > 0)


def with_lateness(payments: DataFrame) -> DataFrame:
    """Add ``lateness_micros``: how far each payment lags the maximum event time received before it.

    Payments without a valid event time are dropped.
    """
    events = filter_valid_event_time(payments).withColumns(
        {"arrival": F.unix_micros("received_at"), "event": F.unix_micros(EVENT_TIME)}
    )
    max_per_arrival = events.groupBy("arrival").agg(F.max("event").alias("event"))
    running_max = aggregate_preceding(
        max_per_arrival, [], "arrival", "event", F.max, F.greatest, _ARRIVAL_BLOCK_BITS
    )
    return (
        lookup_join(events, running_max.select("arrival", "before"), ["arrival"])
        .withColumn(
            "lateness_micros", F.greatest(F.col("before") - F.col("event"), F.lit(0))
        )
        .drop("arrival", "event", "before")
    )


def compute_lateness_profile(
    payments: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS_MINUTES
) -> DataFrame:
    """Compute the count, amount and fraud count of late payments per arrival date and watermark delay in minutes."""

    def build_delay_stats(delay: int) -> Column:
        is_late = F.col("lateness_micros") > delay * 60 * MICROS_PER_SECOND
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.count("*").alias("transactions"),
            F.count_if(is_late).alias("late_rows"),
            sum_if(is_late, "amount").alias("late_amount"),
            F.count_if(is_late & F.col("is_fraud")).alias("late_frauds"),
        )

    return (
        with_lateness(payments)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(F.array(*map(build_delay_stats, delays)).alias("delays"))
        .select("received_date", F.inline("delays"))
        .withColumn("late_share", F.col("late_rows") / F.col("transactions"))
    )

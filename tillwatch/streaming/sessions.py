"""Streaming sessionization: each user's payments are split into sessions by an inactivity gap.

Spark's session window processes a user in one task and would hold all devices of a session in one row. A hot account
is never inactive, so its session would outgrow both. Here an open session is a set of *partial sessions*, one row per
merchant and device, and only one summary row per user and half hour is ever sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_to_multiple
from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import rows_before
from tillwatch.operators.silver import EVENT_TIME
from tillwatch.streaming.memory import BatchState

SESSION_GAP_MINUTES = 30
WATERMARK_DELAY_MINUTES = 10
SESSION_INPUT_COLUMNS = (
    "record_id",
    "user_id",
    EVENT_TIME,
    "amount",
    "is_fraud",
    "merchant",
    "device_id",
)

_SESSION_GAP_MICROS = SESSION_GAP_MINUTES * 60 * MICROS_PER_SECOND
_SESSION_TIMEOUT_MICROS = (
    (SESSION_GAP_MINUTES + WATERMARK_DELAY_MINUTES) * 60 * MICROS_PER_SECOND
)
_MIN_EVENT_TIME_MICROS = -(2**62)
_SUM_COLUMNS = ("transactions", "total_spent", "fraud_transactions")


def emit_closed_sessions(
    payments: DataFrame, batch_id: int, state: BatchState
) -> DataFrame:
    """Merge a micro-batch of payments with valid event times into the open sessions, and return those that close.

    A session closes when the maximum event time has passed its last payment by the session gap plus the watermark
    delay. Payments that were already that late before their micro-batch are dropped, so a user's sessions never overlap.
    """
    spark = payments.sparkSession
    previous_cutoff = state.facts_before(spark, batch_id).get(
        "closed_until", _MIN_EVENT_TIME_MICROS
    )
    max_event_time = payments.agg(F.max(F.unix_micros(EVENT_TIME))).first()[0]
    cutoff = (
        previous_cutoff
        if max_event_time is None
        else max(previous_cutoff, max_event_time - _SESSION_TIMEOUT_MICROS)
    )

    partial_sessions = _to_partial_sessions(
        payments.filter(F.col("user_id").isNotNull())
    )
    if batch_id > 0:
        partial_sessions = partial_sessions.unionByName(
            state.after(batch_id - 1).read(spark)
        )
    state.after(batch_id).overwrite(
        _assign_session_bounds(partial_sessions.filter(F.col("end") > previous_cutoff))
    )
    state.note(spark, batch_id, closed_until=cutoff)
    return _aggregate_sessions(
        state.after(batch_id).read(spark).filter(F.col("end") <= cutoff)
    )


def _to_partial_sessions(payments: DataFrame) -> DataFrame:
    event_micros = F.unix_micros(EVENT_TIME)
    sort_key = F.struct(event_micros.alias("time"), "record_id")
    return payments.select(
        "user_id",
        event_micros.alias("start"),
        event_micros.alias("end"),
        "merchant",
        "device_id",
        F.lit(1).cast("bigint").alias("transactions"),
        F.col("amount").alias("total_spent"),
        F.when(F.col("is_fraud"), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("fraud_transactions"),
        sort_key.alias("first"),
        sort_key.alias("last"),
    )


def _assign_session_bounds(partial_sessions: DataFrame) -> DataFrame:
    """Assign each row its session's ``start`` and ``end``. A user's rows in one gap-sized block share a session."""
    partial_sessions = partial_sessions.withColumn(
        "block", floor_to_multiple("start", _SESSION_GAP_MICROS)
    )
    continues_session = (
        F.col("start")
        <= F.max("end").over(rows_before(["user_id"], "block")) + _SESSION_GAP_MICROS
    )
    session_bounds = (
        partial_sessions.groupBy("user_id", "block")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("start", F.when(continues_session, None).otherwise(F.col("start")))
        .withColumn(
            "start", F.max("start").over(Window.partitionBy("user_id").orderBy("block"))
        )
        .withColumn("end", F.max("end").over(Window.partitionBy("user_id", "start")))
    )
    return (
        lookup_join(
            partial_sessions.drop("start", "end"), session_bounds, ["user_id", "block"]
        )
        .groupBy("user_id", "start", "end", "merchant", "device_id")
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    bounds = [
        F.timestamp_micros(bound).alias(f"session_{bound}")
        for bound in ("start", "end")
    ]
    return partial_sessions.groupBy("user_id", *bounds).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        F.count_distinct("merchant").alias("unique_merchants"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.min_by("merchant", "first").alias("first_merchant"),
        F.max_by("merchant", "last").alias("last_merchant"),
    )

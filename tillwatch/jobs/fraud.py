"""Jobs that score cleaned payments using fraud rules and velocity checks, and raise alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.concurrency import run_side_by_side
from tillwatch.operators.bronze import user_key
from tillwatch.operators.rules import (
    ALL_RULES,
    PAYMENT_COLUMNS,
    SCORED_COLUMNS,
    Rule,
    build_alerts,
    score_payments,
    with_risk,
)
from tillwatch.operators.silver import EVENT_TIME
from tillwatch.operators.velocity import ALLOWED_LATENESS_SECONDS
from tillwatch.sources import files
from tillwatch.sources.lake import Lake
from tillwatch.sources.messages import KAFKA_SCHEME, send_to_kafka
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import cached
from tillwatch.streaming.sinks import (
    BatchHandler,
    start_foreach_backlog,
    start_foreach_batch,
)
from tillwatch.streaming.velocity import (
    ArrivalTimeVelocityCounter,
    EventTimeVelocityCounter,
)

ALERT_TOPIC = "payment-alerts"
VELOCITY_COLUMNS = (
    "record_id",
    "transaction_id",
    "user_id",
    EVENT_TIME,
    "in_time",
    "tx_count_30min",
    "is_high_velocity",
)


def rescore_history(
    payments_df: DataFrame, lake: Lake, rules: Sequence[Rule] = ALL_RULES
) -> None:
    """Score historical payments and overwrite the scored payments table."""
    lake.scored.overwrite(_to_output_schema(score_payments(payments_df, rules)))


def score_stream(
    payments_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    send_alerts: BatchHandler | None = None,
    rules: Sequence[Rule] = ALL_RULES,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Score a stream of cleaned payments, append them by risk level, and alert on HIGH and CRITICAL ones.

    A backlog gets the same scores as :func:`rescore_history`, regardless of read order or micro-batch boundaries.
    A long-running stream buffers each payment until event time has advanced ``wait_seconds`` past it, so late events
    still count toward its velocity. Alerts go to the lake's alert table unless ``send_alerts`` is given. Alerts and
    scores are written concurrently, so an alert may be visible just before its scored payment.
    """
    checkpoint = lake.scored.checkpoint
    velocity_counter = EventTimeVelocityCounter(
        f"{checkpoint}/velocity", wait_seconds if every else None
    )
    send_alerts = send_alerts or lake.alerts.put_increment

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def write_scores(scored_df: DataFrame) -> None:
            lake.scored.put_increment(scored_df, batch_id)

        def write_alerts(scored_df: DataFrame) -> None:
            if files.read_json(spark, f"{checkpoint}/alerted.json") != [batch_id]:
                send_alerts(
                    _with_alert_ids(build_alerts(scored_df), batch_id), batch_id
                )
                files.write_json(spark, f"{checkpoint}/alerted.json", [batch_id])

        def score_and_publish(velocity_df: DataFrame) -> None:
            with cached(_to_output_schema(with_risk(velocity_df, rules))) as scored_df:
                run_side_by_side(
                    spark,
                    lambda writer: writer(scored_df),
                    [write_alerts, write_scores],
                )

        velocity_counter.advance(batch_df, batch_id, score_and_publish)

    return start_foreach_backlog(
        payments_df.select(*PAYMENT_COLUMNS), process_batch, lake.scored, every
    )


def create_alert_sink(destination: str) -> BatchHandler:
    """Create an alert sink for a table path, ``kafka://host:port`` or ``console`` (for monitoring small streams).

    The table sink is exactly-once. Kafka and console are at-least-once: alerts are redelivered, with the same
    ``alert_id``, only if the job fails while sending them.
    """

    def serialize_alerts(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.select(
            user_key().alias("msg_key"), F.to_json(F.struct("*")).alias("msg_value")
        )

    def write_to_console(alerts_df: DataFrame, _: int) -> None:
        for alert in serialize_alerts(alerts_df).toLocalIterator():
            print(alert.msg_value)

    def write_to_kafka(alerts_df: DataFrame, _: int) -> None:
        send_to_kafka(serialize_alerts(alerts_df), destination, ALERT_TOPIC)

    if destination == "console":
        return write_to_console
    return (
        write_to_kafka
        if destination.startswith(KAFKA_SCHEME)
        else Table(destination).put_increment
    )


def stream_velocity_flags(
    payments_df: DataFrame,
    flags_table: Table,
    every: str | None = None,
    check_order: bool = True,
) -> StreamingQuery:
    """Append each payment's velocity as of its arrival time. Later data never updates existing rows.

    The stream fails if micro-batches are not in ``received_at`` order, unless ``check_order`` is disabled.
    """
    velocity_counter = ArrivalTimeVelocityCounter(
        f"{flags_table.checkpoint}/activity", check_order
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            flags_table.put_increment(
                velocity_counter.count(batch_df, batch_id).select(*VELOCITY_COLUMNS),
                batch_id,
            )

    arrivals_df = payments_df.select(
        "record_id", "transaction_id", "user_id", EVENT_TIME, "received_at"
    )
    return start_foreach_batch(arrivals_df, process_batch, flags_table, every)


def _with_alert_ids(alerts_df: DataFrame, batch_id: int) -> DataFrame:
    """Add an ``alert_id`` that is stable across replays but distinct for each duplicate of a payment in the source."""
    numbered_df = (
        alerts_df.groupBy(*alerts_df.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    alert_key = F.struct(
        F.lit(batch_id),
        "copy",
        F.unix_micros(EVENT_TIME),
        *alerts_df.drop(EVENT_TIME).columns,
    )
    return numbered_df.select(
        F.md5(F.to_json(alert_key)).alias("alert_id"), *alerts_df.columns
    )


def _to_output_schema(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        *SCORED_COLUMNS, F.current_timestamp().alias("processing_time")
    )

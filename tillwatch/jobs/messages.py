"""Jobs that produce, validate and monitor the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.bronze import (
    MESSAGE_KEY,
    VALID,
    encode_messages,
    validate_messages,
)
from tillwatch.operators.ingestion import (
    merge_minute_partials,
    aggregate_minute_partials,
)
from tillwatch.schemas import PAYMENT_FIELDS
from tillwatch.sources.messages import (
    DEFAULT_TOPIC,
    KAFKA_SCHEME,
    send_to_folder,
    send_to_kafka,
)
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import cached
from tillwatch.streaming.sinks import start_foreach_batch


def publish_payments(
    payments_df: DataFrame, destination: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish every raw payment, valid or not, to Kafka or a directory as a JSON message keyed by user."""
    messages_df = encode_messages(payments_df).select(
        "record_id", "msg_key", "msg_value"
    )
    if destination.startswith(KAFKA_SCHEME):
        send_to_kafka(messages_df, destination, topic)
    else:
        send_to_folder(messages_df, destination, topic, order_by="record_id")


def quarantine_messages(
    messages_df: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Write messages that pass schema validation as typed rows, and quarantine the rest unchanged with a reason."""
    is_valid = F.col("verdict") == VALID
    # Only rejected messages still need their raw payload.
    validated_df = validate_messages(messages_df).withColumn(
        "msg_value", F.when(~is_valid, F.col("msg_value"))
    )
    with cached(validated_df):
        valid_table.overwrite(
            validated_df.filter(is_valid).select(
                *MESSAGE_KEY, "msg_timestamp", *PAYMENT_FIELDS
            )
        )
        quarantine_table.overwrite(
            validated_df.filter(~is_valid).select(
                *messages_df.columns, "verdict", "bad_field"
            )
        )


def track_ingestion_metrics(
    messages_df: DataFrame, partials_table: Table, every: str | None = None
) -> StreamingQuery:
    """Write partial aggregates per minute and partition for each micro-batch of messages.

    The partials are mergeable, so the stream is stateless, the current minute is visible immediately and late
    messages are never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_table.put_increment(aggregate_minute_partials(batch_df), batch_id)

    metadata_df = messages_df.select(
        "topic", "msg_partition", "msg_timestamp", "fetched_at"
    )
    return start_foreach_batch(metadata_df, process_batch, partials_table, every)


def read_ingestion_metrics(spark: SparkSession, partials_table: Table) -> DataFrame:
    """Return throughput and consumer lag per minute and partition, as recorded by :func:`track_ingestion_metrics`."""
    return merge_minute_partials(partials_table.read(spark))

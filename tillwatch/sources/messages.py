"""Message log I/O, backed by Kafka (``kafka://host:port``) or a Parquet directory with the same envelope schema."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.ordering import number_rows_two_pass
from tillwatch.schemas import LANDED_SCHEMAS
from tillwatch.sources import files
from tillwatch.sources.landing import stream_files
from tillwatch.sources.tables import Table

KAFKA_SCHEME = "kafka://"
DEFAULT_TOPIC = "payments"
FOLDER_PARTITIONS = 8


def stream_messages(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Stream one topic, or all topics, from the earliest offset. Missing offsets do not fail the stream.

    ``max_per_trigger`` limits each micro-batch, in messages for Kafka and in files for a directory.
    """
    if source.startswith(KAFKA_SCHEME):
        options = kafka_read_options(source, topic, max_per_trigger)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages = stream_files(
        spark, source, LANDED_SCHEMAS["txn_messages"], max_files=max_per_trigger
    )
    return messages.filter(F.col("topic") == topic) if topic else messages


def kafka_read_options(
    source: str, topic: str | None, max_messages: int | None
) -> dict[str, str]:
    """Build the Kafka source options for :func:`stream_messages`."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        **({"subscribe": topic} if topic else {"subscribePattern": ".*"}),
        **({"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the envelope schema that the jobs expect."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
        F.current_timestamp().alias("fetched_at"),
        F.col("partition").alias("msg_partition"),
    )


def folder_log_table(path: str) -> Table:
    """Return the table for a file-based message log that emulates a broker."""
    return Table(path, ("msg_partition",))


def send_to_kafka(messages: DataFrame, destination: str, topic: str) -> None:
    """Send ``msg_key`` and ``msg_value`` to a topic. Kafka delivers at least once and partitions by key."""
    records = messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    servers = destination.removeprefix(KAFKA_SCHEME)
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def send_to_folder(messages: DataFrame, path: str, topic: str, order_by: str) -> None:
    """Append messages with broker semantics: partition by key and assign contiguous offsets.

    Every task writes directly to the partition directories, so there is no shuffle and hot keys cause no stragglers.
    Messages with a null key are partitioned by ``order_by``. Payloads are computed and written only once.
    """
    spark = messages.sparkSession
    log_table = folder_log_table(path)
    offsets_path = f"{path}/_offsets/{quote(topic, safe='')}.json"
    start_offsets = files.read_json(spark, offsets_path) or _next_offsets(
        spark, log_table, topic
    )

    partition_id = F.pmod(
        F.hash(F.coalesce("msg_key", F.col(order_by).cast("string").cast("binary"))),
        FOLDER_PARTITIONS,
    )
    with_partition = messages.withColumn("msg_partition", partition_id)
    numbered, counts = number_rows_two_pass(
        with_partition, "msg_partition", order_by, "msg_offset"
    )
    envelope = {
        "msg_offset": F.lit(start_offsets)[F.col("msg_partition")]
        + F.col("msg_offset"),
        "topic": F.lit(topic),
        "msg_timestamp": F.current_timestamp(),
        "fetched_at": F.current_timestamp(),
    }
    # Invalidate the offsets file during the append, so offsets are recovered from the log after a crash.
    files.write_json(spark, offsets_path, None)
    log_table.append(numbered.withColumns(envelope))
    sent_counts = dict(counts.collect())
    files.write_json(
        spark,
        offsets_path,
        [
            start + sent_counts.get(partition, 0)
            for partition, start in enumerate(start_offsets)
        ],
    )


def _next_offsets(spark: SparkSession, log_table: Table, topic: str) -> list[int]:
    max_offsets = {}
    if log_table.exists(spark):
        messages = log_table.read(spark).filter(F.col("topic") == topic)
        max_offsets = dict(
            messages.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        )
    return [
        max_offsets.get(partition, -1) + 1 for partition in range(FOLDER_PARTITIONS)
    ]

"""Helpers for starting streaming queries and awaiting their termination.

Every query takes a ``trigger_interval``, such as ``"30 seconds"``. Without one, the query processes all available
data and stops. Either way it resumes from its checkpoint without losing or duplicating rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import STREAM_DEFAULTS, local_mode_defaults, temporary_defaults
from tillwatch.sources.tables import Table

# Receives a micro-batch and its batch id. After a failure it may receive the same micro-batch again.
BatchHandler = Callable[[DataFrame, int], None]


def append_stream(
    df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics, adding any new columns to the table's schema."""
    table.reserve_for_stream(df.sparkSession)
    table.widen(df)
    writer = (
        table.arranged(df)
        .writeStream.format(table.format)
        .partitionBy(*table.partition_by)
    )
    return _start_query(
        df.sparkSession,
        writer.options(path=table.path, mergeSchema=True),
        table,
        trigger_interval,
    )


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    table: Table,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to a handler that writes ``table``, using that table's checkpoint location."""
    table.reserve_for_stream(df.sparkSession)
    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode(output_mode).foreachBatch(handler),
        table,
        trigger_interval,
    )


def start_foreach_backlog(
    df: DataFrame,
    handler: BatchHandler,
    table: Table,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Like :func:`start_foreach_batch`, but deliver the backlog as one micro-batch, however the source splits it.

    One query copies the source into a staging table and catches up before a second query reads from that table.
    """
    spark = df.sparkSession
    staging_table = Table(f"{table.checkpoint}/intake")
    table.reserve_for_stream(spark)
    finish(append_stream(df, staging_table))
    staging_queries = (
        [append_stream(df, staging_table, trigger_interval)] if trigger_interval else []
    )
    return [
        *staging_queries,
        start_foreach_batch(
            staging_table.stream(spark), handler, table, trigger_interval
        ),
    ]


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions that a new streaming query would use."""
    with temporary_defaults(spark, local_mode_defaults(spark)):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the caller's config can be restored afterwards.
    with temporary_defaults(spark, STREAM_DEFAULTS | local_mode_defaults(spark)):
        return triggered_writer.option("checkpointLocation", table.checkpoint).start()

"""Medallion pipeline jobs that process messages through the Bronze, Silver and Gold layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.concurrency import run_side_by_side
from tillwatch.jobs.fraud import rescore_history
from tillwatch.jobs.metrics import publish_metrics, rebuild_metrics
from tillwatch.operators.bronze import parse_messages
from tillwatch.operators.kpis import GOLD, MetricTable
from tillwatch.operators.ordering import last_per_key
from tillwatch.operators.silver import (
    ARRIVAL_ORDER,
    SILVER_COLUMNS,
    clean_payments,
    filter_valid_payments,
    with_processing_time,
)
from tillwatch.schemas import PAYMENT_FIELDS
from tillwatch.sources.lake import Lake
from tillwatch.sources.merge import upsert
from tillwatch.sources.workspace import cached
from tillwatch.streaming.dedup import (
    get_earliest_records,
    assert_no_earlier_duplicates,
    with_dedup_stats,
)
from tillwatch.streaming.sinks import append_stream, finish, start_foreach_batch


def stream_to_bronze(
    messages_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    extra_fields: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append every message in a stream to Bronze. ``extra_fields`` maps additional JSON fields to their types."""
    parsed_df = parse_messages(messages_df, {**PAYMENT_FIELDS, **(extra_fields or {})})
    return append_stream(with_processing_time(parsed_df), lake.bronze, every)


def stream_to_silver(
    payments_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    extra_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Clean a stream of raw or Bronze payments and append the result to Silver."""
    return append_stream(_to_silver(payments_df, extra_columns), lake.silver, every)


def run_medallion(
    messages_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    extra_fields: Mapping[str, str] | None = None,
    gold: MetricTable = GOLD,
) -> list[StreamingQuery]:
    """Start the Bronze, Silver and Gold streams, each reading the previous layer's output.

    Without ``every``, each layer processes its entire backlog before the next starts. Schemas can evolve on restart:
    ``extra_fields`` adds columns to Bronze and Silver, and new derived metrics in ``gold`` add columns to Gold.
    A new aggregate requires a ``gold`` table with a different name, which is then backfilled from all of Silver.
    """
    spark = messages_df.sparkSession
    layers = (
        lambda: stream_to_bronze(messages_df, lake, every, extra_fields),
        lambda: stream_to_silver(
            lake.bronze.stream(spark), lake, every, list(extra_fields or ())
        ),
        lambda: publish_metrics(lake.silver.stream(spark), gold, lake, every),
    )
    queries = []
    for start_layer in layers:
        queries.append(start_layer())
        if every is None:
            finish(queries[-1])
    return queries


def backfill_lake(messages_df: DataFrame, lake: Lake) -> None:
    """Rebuild Bronze, Silver, Gold and the scored payments from a stored message log, including all windows."""
    spark = messages_df.sparkSession
    lake.bronze.overwrite(with_processing_time(parse_messages(messages_df)))
    lake.silver.overwrite(_to_silver(lake.bronze.read(spark)))
    silver_df = lake.silver.read(spark)
    tasks = (
        lambda: rebuild_metrics(silver_df, GOLD, lake),
        lambda: rescore_history(silver_df, lake),
    )
    run_side_by_side(spark, lambda task: task(), tasks)


def deduplicate_payment_stream(
    payments_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    check_order: bool = True,
) -> StreamingQuery:
    """Deduplicate a stream of raw payments, appending only the first valid record of each payment.

    The stream fails if a duplicate was received earlier than the record already written. With ``check_order``
    disabled, it is dropped like any other duplicate.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_earliest_records(batch_df)) as earliest_df:
            if check_order and batch_id > 0:
                assert_no_earlier_duplicates(
                    earliest_df.filter("is_rival"),
                    lambda: lake.first_copies.read(batch_df.sparkSession),
                )
            lake.first_copies.put_increment(
                _to_silver(earliest_df.filter("is_new"), ARRIVAL_ORDER), batch_id
            )

    return start_foreach_batch(
        with_dedup_stats(filter_valid_payments(payments_df)),
        process_batch,
        lake.first_copies,
        every,
        output_mode="update",
    )


def upsert_payments(payments_df: DataFrame, lake: Lake) -> None:
    """Upsert a batch of raw payments, replacing each payment's entire row with its latest valid record.

    The upsert is idempotent, and batches may arrive in any order.
    """
    latest_df = last_per_key(
        filter_valid_payments(payments_df), ["transaction_id"], ARRIVAL_ORDER
    )
    upsert(
        lake.current_versions,
        _to_silver(latest_df, ARRIVAL_ORDER),
        ["transaction_id"],
        ARRIVAL_ORDER,
    )


def _to_silver(payments_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    return with_processing_time(
        clean_payments(payments_df).select(*SILVER_COLUMNS, *extra_columns)
    )

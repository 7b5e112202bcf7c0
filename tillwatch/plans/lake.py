"""Queries that build the lake and warehouse tables from messages and landed payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import medallion
from tillwatch.jobs.health import build_health_report
from tillwatch.jobs.messages import publish_payments
from tillwatch.jobs.metrics import read_metrics, rebuild_metrics, restate_gold
from tillwatch.jobs.warehouse import FACT_TABLE, build_warehouse
from tillwatch.operators.bronze import BRONZE_COLUMNS, MESSAGE_KEY, parse_messages
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.kpis import GOLD
from tillwatch.operators.restatement import is_late_for_window
from tillwatch.operators.silver import EVENT_TIME, SILVER_COLUMNS
from tillwatch.operators.warehouse import stage_payments
from tillwatch.plans.inputs import (
    read_landed_payments,
    create_lake,
    read_payment_history,
)
from tillwatch.schemas import EVOLVED_FIELDS, PAYMENT_FIELDS
from tillwatch.sources.compaction import compact, list_active_files
from tillwatch.sources.landing import read_landed, stream_landed
from tillwatch.sources.messages import folder_log_table
from tillwatch.sources.workspace import cached, checkpoint_rows, unique_folder_path
from tillwatch.streaming.replay import iter_daily_batches
from tillwatch.streaming.sinks import finish


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each landed payment as a JSON message keyed by user, and read the messages back as strings."""
    output_path = unique_folder_path(spark, "messages")
    publish_payments(read_landed_payments(spark, data_dir), output_path)
    messages = folder_log_table(output_path).read(spark)
    return messages.select(
        "record_id", F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )


def bronze_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages, including malformed ones, into Bronze with their envelope and typed fields."""
    lake = create_lake(spark)
    finish(
        medallion.stream_to_bronze(stream_landed(spark, data_dir, "txn_messages"), lake)
    )
    return lake.bronze.read(spark).select(*BRONZE_COLUMNS)


def silver_transactions(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream valid landed payments into Silver, enriched with time, location and amount attributes.

    ``max_files`` limits the number of files per micro-batch.
    """
    lake = create_lake(spark)
    finish(
        medallion.stream_to_silver(
            stream_landed(spark, data_dir, "raw_transactions", max_files), lake
        )
    )
    return lake.silver.read(spark).select(*SILVER_COLUMNS)


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log through Bronze and Silver to Gold, and return the closed ten-minute windows."""
    lake = create_lake(spark)
    finish(
        *medallion.run_medallion(stream_landed(spark, data_dir, "txn_messages"), lake)
    )
    return read_metrics(spark, GOLD, lake)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of landed payments, keeping the first valid record for each payment."""
    lake = create_lake(spark)
    finish(
        medallion.deduplicate_payment_stream(
            stream_landed(spark, data_dir, "raw_transactions"), lake
        )
    )
    detail_cols = (
        "user_id",
        "amount",
        "merchant",
        "payment_method",
        "location",
        "device_id",
        "is_fraud",
    )
    return lake.first_copies.read(spark).select(
        "transaction_id", "record_id", *detail_cols, EVENT_TIME, "received_at"
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed payments in daily batches, keeping the latest valid record for each payment."""
    lake = create_lake(spark)
    for batch in iter_daily_batches(read_landed_payments(spark, data_dir)):
        medallion.upsert_payments(batch, lake)
    return lake.current_versions.read(spark).select(
        *SILVER_COLUMNS, "record_id", "received_at"
    )


def gold_late_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from on-time payments, restate it with late arrivals, and return the groups that changed."""
    lake = create_lake(spark)
    payments = read_payment_history(spark, data_dir)
    rebuild_metrics(payments.filter(~is_late_for_window()), GOLD, lake)
    return restate_gold(payments, lake)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily batches into Silver, compact before the last batch, and report row and file stats per partition."""
    lake = create_lake(spark)
    inbox = lake.table("inbox")
    partition_cols = lake.silver.partition_by

    def ingest_batch(payments: DataFrame) -> None:
        inbox.append(payments)
        finish(medallion.stream_to_silver(inbox.stream(spark), lake))

    *earlier_batches, last_batch = iter_daily_batches(
        read_landed_payments(spark, data_dir)
    )
    for batch in earlier_batches or [last_batch.limit(0)]:
        ingest_batch(batch)
    size_aggs = {
        "rows_before": F.sum("rows"),
        "files_before": F.count("*"),
        "bytes_before": F.sum("bytes"),
    }
    before = (
        list_active_files(spark, lake.silver)
        .groupBy(*partition_cols)
        .agg(*[expr.alias(name) for name, expr in size_aggs.items()])
    )
    compact(spark, lake.silver)
    after = (
        list_active_files(spark, lake.silver)
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("files_after"))
    )
    compaction_stats = checkpoint_rows(lookup_join(before, after, partition_cols))
    ingest_batch(last_batch)

    daily_totals = (
        lake.silver.read(spark)
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("unique_transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )
    return lookup_join(daily_totals, compaction_stats, partition_cols).fillna(
        0, subset=[*size_aggs, "files_after"]
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments with the original schema, append those with the evolved schema, and read both as one table."""
    table = create_lake(spark).table("payments")
    has_evolved_fields = F.coalesce(*EVOLVED_FIELDS).isNotNull()
    with cached(
        parse_messages(
            read_landed(spark, data_dir, "txn_messages"),
            PAYMENT_FIELDS | EVOLVED_FIELDS,
        )
    ) as parsed:
        table.append(parsed.filter(~has_evolved_fields).drop(*EVOLVED_FIELDS))
        table.append(parsed.filter(has_evolved_fields))
    return table.read(spark).select(
        *MESSAGE_KEY, "transaction_id", "amount", *EVOLVED_FIELDS
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the warehouse, and return its payment fact table."""
    warehouse = create_lake(spark)
    build_warehouse(read_landed_payments(spark, data_dir), warehouse)
    return warehouse.table(FACT_TABLE).read(spark)


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse staging view: landed payments that have an ID, with their device and parsed timestamp."""
    return stage_payments(read_landed_payments(spark, data_dir))


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and return the fact table's not-null, uniqueness and freshness test results."""
    return build_warehouse(read_landed_payments(spark, data_dir), create_lake(spark))


def lake_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake from the message log, then reconcile payment counts and amounts across its four tables."""
    lake = create_lake(spark)
    messages = read_landed(spark, data_dir, "txn_messages")
    medallion.backfill_lake(messages, lake)
    return build_health_report(messages, lake).drop("is_present", "is_fresh")

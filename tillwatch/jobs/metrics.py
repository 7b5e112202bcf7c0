"""Jobs that maintain the metric tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import utc_date
from tillwatch.operators.joins import anti_join
from tillwatch.operators.kpis import (
    GOLD,
    KPI_TABLES,
    SUSPICIOUS_USERS,
    MetricTable,
    summarize_windows,
    compute_window_metrics,
)
from tillwatch.operators.restatement import restate_late_groups
from tillwatch.operators.silver import filter_valid_event_time
from tillwatch.operators.sketches import build_daily_sketches
from tillwatch.sources.lake import Lake
from tillwatch.sources.merge import upsert
from tillwatch.sources.workspace import checkpoint_rows
from tillwatch.streaming.memory import BatchState
from tillwatch.streaming.sessions import SESSION_INPUT_COLUMNS, emit_closed_sessions
from tillwatch.streaming.sinks import (
    append_stream,
    start_foreach_backlog,
    start_foreach_batch,
)
from tillwatch.streaming.windows import (
    stream_closed_windows,
    get_or_init_bucket_count,
    select_window_inputs,
    emit_closed_windows,
)


def publish_metrics(
    payments: DataFrame,
    table: MetricTable,
    lake: Lake,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream of clean payments and append each window to the metric table once, when it closes."""
    return _publish_windows(payments, table, lake, trigger_interval, F.lit(True))


def publish_kpis(
    payments: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Run the merchant, user, country and hourly KPI streams concurrently."""
    return [
        publish_metrics(payments, table, lake, trigger_interval) for table in KPI_TABLES
    ]


def publish_suspicious_users(
    payments: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each user's suspicious hourly windows as they close, with the reasons they were flagged."""
    return _publish_windows(
        payments, SUSPICIOUS_USERS, lake, trigger_interval, F.col("is_suspicious")
    )


def publish_sessions(
    payments: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Sessionize a stream of clean payments by user and append each closed session once. Requires ``record_id``."""
    state = BatchState(f"{lake.sessions.checkpoint}/open")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = emit_closed_sessions(batch_df, batch_id, state)
        lake.sessions.put_increment(
            sessions.withColumn("session_date", utc_date("session_end")), batch_id
        )

    return start_foreach_backlog(
        filter_valid_event_time(payments).select(*SESSION_INPUT_COLUMNS),
        write_batch,
        lake.sessions,
        trigger_interval,
    )


def rebuild_metrics(payments: DataFrame, table: MetricTable, lake: Lake) -> None:
    """Recompute all windows from the stored history of clean payments and overwrite the metric table."""
    lake.metrics(table.name).overwrite(
        _with_storage_columns(compute_window_metrics(payments, table))
    )


def read_metrics(spark: SparkSession, table: MetricTable, lake: Lake) -> DataFrame:
    """Read a metric table, apply its repairs and drop its metadata columns."""
    metrics = lake.metrics(table.name).read(spark)
    if lake.repairs(table.name).exists(spark):
        repairs = lake.repairs(table.name).read(spark)
        metrics = anti_join(metrics, repairs, table.key).unionByName(
            repairs, allowMissingColumns=True
        )
    return metrics.select(*table.columns)


def summarise_kpis(
    spark: SparkSession, lake: Lake, tables: Sequence[MetricTable] = KPI_TABLES
) -> DataFrame:
    """Return the union of the per-window summaries of the stored metric tables."""
    return reduce(
        DataFrame.unionByName,
        [
            summarize_windows(read_metrics(spark, table, lake), table)
            for table in tables
        ],
    )


def restate_gold(payments: DataFrame, lake: Lake) -> DataFrame:
    """Recompute, upsert and return the Gold groups with late-arriving payments. Other groups are unchanged.

    The files of a Gold table written by a stream are immutable, so its repairs go to a separate table that
    :func:`read_metrics` merges on read.
    """
    gold = lake.metrics(GOLD.name)
    target = (
        lake.repairs(GOLD.name) if gold.is_streamed(payments.sparkSession) else gold
    )
    changes = checkpoint_rows(restate_late_groups(payments))
    # A group's transaction count only increases, so it serves as the version column.
    upsert(
        target,
        _with_storage_columns(changes.select(*GOLD.columns)),
        GOLD.key,
        ["transaction_count"],
        rows_move=False,
    )
    return changes


def store_daily_sketches(payments: DataFrame, lake: Lake) -> None:
    """Overwrite only the sketch partitions for dates in the clean payments. The input must cover complete days."""
    lake.sketches.overwrite_partitions(build_daily_sketches(payments))


def _publish_windows(
    payments: DataFrame,
    table: MetricTable,
    lake: Lake,
    trigger_interval: str | None,
    predicate: Column,
) -> StreamingQuery:
    target = lake.metrics(table.name)
    if num_buckets := get_or_init_bucket_count(payments.sparkSession, table, target):
        return append_stream(
            _with_storage_columns(
                stream_closed_windows(payments, table, num_buckets).filter(predicate)
            ),
            target,
            trigger_interval,
        )
    state = BatchState(f"{target.checkpoint}/open")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = emit_closed_windows(batch_df, batch_id, table, state)
        target.put_increment(_with_storage_columns(windows.filter(predicate)), batch_id)

    return start_foreach_batch(
        select_window_inputs(payments, table), write_batch, target, trigger_interval
    )


def _with_storage_columns(windows: DataFrame) -> DataFrame:
    return windows.withColumns(
        {
            "aggregation_time": F.current_timestamp(),
            "window_date": utc_date("window_start"),
        }
    )

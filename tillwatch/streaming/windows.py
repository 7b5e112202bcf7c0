"""Streaming window aggregations for metric tables, with exact distinct counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.kpis import (
    AggregateMetric,
    DerivedMetric,
    DistinctCountMetric,
    MetricTable,
    set_size,
    compute_window_metrics,
)
from tillwatch.operators.silver import EVENT_TIME, filter_valid_event_time
from tillwatch.sources import files
from tillwatch.sources.tables import Table
from tillwatch.streaming.memory import BatchState
from tillwatch.streaming.sinks import get_state_partition_count

# Spark treats every window before 1970 as closed, so event times are shifted forward about 2,000 years for windowing.
_SHIFT_MINUTES = 2_000 * 366 * 24 * 60
# Grouping keys already distribute a table across the cluster, so its hottest group may hold a few partitions' share.
_PARTITIONS_PER_BUCKET = 8
# A timestamp earlier than the end of any window, in microseconds.
_INITIAL_WATERMARK = -(2**63)
# Maximum payments of one window sent to a single task. Above this, distinct values are distributed across the cluster.
MAX_GATHERED_ROWS = 1_000_000
_ROWS_PER_TASK = 200_000


def select_window_inputs(payments: DataFrame, table: MetricTable) -> DataFrame:
    """Keep payments with a valid event time, and prune columns unused by the table's grouping keys and aggregates."""
    expressions = [
        metric.sql
        for metric in table.metrics.values()
        if not isinstance(metric, DerivedMetric)
    ]
    sql_text = " ".join([EVENT_TIME, *table.group_by, *expressions]).lower()
    return filter_valid_event_time(payments).drop(
        *[name for name in payments.columns if name.lower() not in sql_text]
    )


def emit_closed_windows(
    payments: DataFrame, batch_id: int, table: MetricTable, state: BatchState
) -> DataFrame:
    """Return metrics for the windows that a micro-batch closes, by the same rule as :func:`stream_closed_windows`.

    State holds only the payments that can fall in an open window. Each window is aggregated once, when it closes, so
    nearly all windows of a backlog are never written to state.
    """
    spark = payments.sparkSession
    event_micros = F.unix_micros(EVENT_TIME)
    micros_per_minute = 60 * MICROS_PER_SECOND
    previous_watermark = state.facts_before(spark, batch_id).get(
        "closed_until", _INITIAL_WATERMARK
    )
    pending_df = payments
    if batch_id > 0:
        pending_df = payments.unionByName(
            state.after(batch_id - 1).read(spark), allowMissingColumns=True
        )
    window_stats = pending_df.groupBy(table.windows()).agg(
        F.count("*").alias("rows"), F.max(event_micros).alias("latest")
    )
    watermark_expr = F.greatest(
        F.max("latest") - table.wait_minutes * micros_per_minute,
        F.lit(previous_watermark),
    )
    watermark, total_rows, max_window_rows = window_stats.agg(
        watermark_expr, F.sum("rows"), F.max("rows")
    ).first()
    state.after(batch_id).overwrite(
        pending_df.filter(
            event_micros + table.minutes * micros_per_minute > watermark
        ).hint("rebalance")
    )
    state.note(spark, batch_id, closed_until=watermark)

    num_partitions = None
    window_end = F.unix_micros("window_end")
    if total_rows and max_window_rows <= MAX_GATHERED_ROWS:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_rows // _ROWS_PER_TASK
        )
    return compute_window_metrics(
        pending_df.filter(event_micros < watermark), table, num_partitions
    ).filter((window_end > previous_watermark) & (window_end <= watermark))


def stream_closed_windows(
    payments: DataFrame, table: MetricTable, buckets: int
) -> DataFrame:
    """Emit each window's metrics once, when the maximum event time has passed its end by the table's watermark delay.

    Late payments for a closed window are dropped.

    Streaming does not support distinct aggregates, and one set per group would put all users of an hour into one state
    row. Values are instead hashed into ``buckets`` sets, whose sizes are summed when the window closes, so a group has
    at most ``buckets`` state rows. Bucket 0 receives every payment and provides the non-distinct aggregates.
    """
    slide_minutes = table.slide_minutes or table.minutes
    shift_micros = (
        _SHIFT_MINUTES // slide_minutes * slide_minutes * 60 * MICROS_PER_SECOND
    )
    shifted_df = filter_valid_event_time(payments).withColumn(
        EVENT_TIME, _add_micros(EVENT_TIME, shift_micros)
    )
    shifted_df = shifted_df.withWatermark(EVENT_TIME, f"{table.wait_minutes} minutes")
    aggregate_metrics = table.of_kind(AggregateMetric)
    distinct_metrics = table.of_kind(DistinctCountMetric)
    agg_exprs = [expr.alias(name) for name, expr in aggregate_metrics.items()]

    if buckets == 1 or not distinct_metrics:
        distinct_counts = [
            set_size(expr).alias(name) for name, expr in distinct_metrics.items()
        ]
        aggregated_df = shifted_df.groupBy(table.windows(), *table.group_by).agg(
            *agg_exprs, *distinct_counts
        )
    else:
        bucket = F.col("bucket")
        bucket_ids = {
            name: F.pmod(F.hash(expr), buckets)
            for name, expr in distinct_metrics.items()
        }
        distinct_counts = [
            set_size(F.when(bucket == bucket_ids[name], expr)).alias(name)
            for name, expr in distinct_metrics.items()
        ]
        aggregated_df = (
            shifted_df.withColumn(
                "bucket",
                F.explode(F.array_distinct(F.array(F.lit(0), *bucket_ids.values()))),
            )
            .groupBy(table.windows(), *table.group_by, "bucket")
            .agg(*agg_exprs, *distinct_counts)
            .groupBy("window", *table.group_by)
            .agg(
                *[
                    F.max(F.when(bucket == 0, F.col(name))).alias(name)
                    for name in aggregate_metrics
                ],
                *[F.sum(name).alias(name) for name in distinct_metrics],
            )
        )
    bounds = [
        _add_micros(f"window.{bound}", -shift_micros).alias(bound)
        for bound in ("start", "end")
    ]
    return table.finish(aggregated_df.withColumn("window", F.struct(*bounds)))


def get_or_init_bucket_count(
    spark: SparkSession, table: MetricTable, target: Table
) -> int:
    """Return the bucket count for the query that writes ``target``. It is saved on first start and reused afterwards.

    The count is 0 for a query that buffers the payments of its open windows instead of using keyed state.

    A new aggregate would miss the payments already processed for open windows, so changing anything other than the
    derived metrics raises here, before the table is modified.
    """
    target.reserve_for_stream(spark)
    stateful_metrics = [
        f"{name} = {metric}"
        for name, metric in table.metrics.items()
        if not isinstance(metric, DerivedMetric)
    ]
    layout = [
        table.minutes,
        table.slide_minutes,
        list(table.group_by),
        stateful_metrics,
    ]
    metadata_path = f"{target.checkpoint}/layout.json"
    if saved_metadata := files.read_versioned_json(spark, metadata_path):
        if saved_metadata["layout"] != layout:
            raise ValueError(
                f"the stream into {target.path} can only gain derived metrics. For other windows, groups or "
                "aggregates, publish the table under a new name; it is then filled from the start of the stream."
            )
        return saved_metadata["buckets"]
    buckets = max(
        1,
        get_state_partition_count(spark)
        // (_PARTITIONS_PER_BUCKET if table.group_by else 1),
    )
    if table.of_kind(DistinctCountMetric) and not table.keyed_state:
        buckets = 0
    files.write_note(spark, metadata_path, {"layout": layout, "buckets": buckets})
    return buckets


def _add_micros(timestamp_column: str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_column) + micros)

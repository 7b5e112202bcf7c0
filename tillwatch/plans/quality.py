"""Data quality checks and ingestion monitoring for landed data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import SECONDS_PER_HOUR, period_start
from tillwatch.jobs.messages import (
    read_ingestion_metrics,
    quarantine_messages,
    track_ingestion_metrics,
)
from tillwatch.operators import ingestion, quality
from tillwatch.operators.bronze import MESSAGE_KEY, VALID
from tillwatch.operators.requests import EXPLAIN, PREDICT
from tillwatch.operators.sketches import approx_quantiles
from tillwatch.plans.inputs import (
    read_landed_payments,
    create_lake,
    read_payment_history,
)
from tillwatch.sources.landing import read_landed, stream_landed
from tillwatch.streaming.sinks import finish

# Foreign key relationships as (child table, key column, parent table).
RELATIONSHIPS = (
    ("explain_requests", "transaction_id", "raw_transactions"),
    ("scoring_requests", "user_id", "raw_transactions"),
    ("holdout_scores", "run_id", "training_runs"),
)


def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages as typed rows, quarantine the rest, and return each message's validation result."""
    lake = create_lake(spark)
    valid_table = lake.table("valid_messages")
    quarantine_table = lake.table("quarantine")
    quarantine_messages(
        read_landed(spark, data_dir, "txn_messages"), valid_table, quarantine_table
    )
    valid = valid_table.read(spark).select(*MESSAGE_KEY, F.lit(VALID).alias("verdict"))
    rejected = quarantine_table.read(spark).select(*MESSAGE_KEY, "verdict", "bad_field")
    return valid.unionByName(rejected, allowMissingColumns=True)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected scoring and explanation requests with all of their invalid fields."""
    rejected_scoring = PREDICT.rejected(
        read_landed(spark, data_dir, "scoring_requests")
    )
    return rejected_scoring.unionByName(
        EXPLAIN.rejected(read_landed(spark, data_dir, "explain_requests"))
    )


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per check on landed payments: nulls, duplicate IDs, invalid amounts or timestamps, freshness."""
    return quality.check_landed_payments(read_landed_payments(spark, data_dir))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: count requests and scores that reference a missing payment, user or training run."""

    def check_relationship(child: str, key: str, parent: str) -> DataFrame:
        orphan_counts = quality.count_orphans(
            read_landed(spark, data_dir, child),
            read_landed(spark, data_dir, parent),
            key,
        )
        name_cols = (
            F.lit(child).alias("child_table"),
            F.lit(key).alias("key_column"),
            F.lit(parent).alias("parent_table"),
        )
        return orphan_counts.select(*name_cols, "*")

    return reduce(
        DataFrame.unionByName,
        [check_relationship(*relationship) for relationship in RELATIONSHIPS],
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing broker offsets, which ingestion silently skips."""
    return ingestion.find_offset_gaps(read_landed(spark, data_dir, "txn_messages"))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message stream's throughput and consumer lag per minute, topic and partition."""
    metrics_table = create_lake(spark).table("ingestion")
    finish(
        track_ingestion_metrics(
            stream_landed(spark, data_dir, "txn_messages"), metrics_table
        )
    )
    return read_ingestion_metrics(spark, metrics_table)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 consumer lag in seconds per hour and topic."""
    messages = read_landed(spark, data_dir, "txn_messages")
    group_keys = [
        period_start("fetched_at", SECONDS_PER_HOUR).alias("window_start"),
        "topic",
    ]
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return approx_quantiles(
        messages, group_keys, ingestion.lag_seconds(), quantiles, "record_count"
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late data each watermark delay would drop per day, to help tune the watermarks."""
    return ingestion.compute_lateness_profile(read_payment_history(spark, data_dir))

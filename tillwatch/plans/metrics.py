"""Batch and streaming queries for business metrics on payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import metrics
from tillwatch.operators import kpis, profiles, sketches
from tillwatch.operators.silver import EVENT_TIME, filter_valid_payments
from tillwatch.plans.inputs import (
    read_landed_payments,
    create_lake,
    read_payment_history,
    read_payment_stream,
)
from tillwatch.sources.tables import BATCH_COLUMN
from tillwatch.streaming.replay import iter_daily_batches
from tillwatch.streaming.sinks import finish


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, distinct counts and fraud metrics by ten-minute window, merchant, payment method and country."""
    return kpis.compute_window_metrics(read_payment_history(spark, data_dir), kpis.GOLD)


def merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, amount dispersion, distinct counts and fraud metrics per merchant and payment method.

    Uses 15-minute windows that slide every 5 minutes.
    """
    return kpis.compute_window_metrics(
        read_payment_history(spark, data_dir), kpis.MERCHANT
    )


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending per user, hour and country, and flag suspicious hours."""
    return kpis.compute_window_metrics(read_payment_history(spark, data_dir), kpis.USER)


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, active users and merchants, and fraud metrics per 30-minute window, country and city."""
    return kpis.compute_window_metrics(
        read_payment_history(spark, data_dir), kpis.COUNTRY
    )


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all payments per hour: volume, distinct users, merchants and devices, payment methods and fraud."""
    return kpis.compute_window_metrics(
        read_payment_history(spark, data_dir), kpis.HOURLY
    )


def stream_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments into the merchant, user, country and hourly KPI tables, and summarise each stored window."""
    lake = create_lake(spark)
    finish(*metrics.publish_kpis(read_payment_stream(spark, data_dir), lake))
    return metrics.summarise_kpis(spark, lake)


def stream_merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant metrics for the closed sliding windows of the payment stream."""
    return _publish_and_read_metrics(spark, data_dir, kpis.MERCHANT)


def stream_approx_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, merchants and devices per closed hourly window, using bounded streaming state."""
    return _publish_and_read_metrics(spark, data_dir, sketches.APPROX_HOURLY)


def stream_suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed hourly windows in which a user had known fraud or a high device or payment count."""
    lake = create_lake(spark)
    finish(metrics.publish_suspicious_users(read_payment_stream(spark, data_dir), lake))
    return metrics.read_metrics(spark, kpis.SUSPICIOUS_USERS, lake).drop(
        "is_suspicious"
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute totals with a streaming query that is restarted for each daily batch.

    Late events are counted while their window is open. Once it is published, they are dropped and the total is final.
    """
    lake = create_lake(spark)
    inbox = lake.table("inbox")
    payments = read_payment_history(spark, data_dir).select(
        EVENT_TIME, "amount", "is_fraud", "received_at"
    )
    for batch in iter_daily_batches(payments):
        inbox.append(batch)
        finish(metrics.publish_metrics(inbox.stream(spark), kpis.TOTALS, lake))
    return metrics.read_metrics(spark, kpis.TOTALS, lake)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's payments on inactivity gaps of over 30 minutes, and return the closed sessions."""
    lake = create_lake(spark)
    finish(*metrics.publish_sessions(read_payment_stream(spark, data_dir), lake))
    return lake.sessions.read(spark).drop(*lake.sessions.partition_by, BATCH_COLUMN)


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants per day by number of fraudulent payments."""
    return profiles.rank_merchants_by_fraud(read_payment_history(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of payments and revenue per merchant and day."""
    return profiles.compute_payment_method_shares(read_payment_history(spark, data_dir))


def user_spending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full history into one row: spending, distinct counts, most used payment method and risk."""
    return profiles.build_user_profiles(read_payment_history(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per day and country, and roll them up to estimate distinct users and devices at four grains."""
    lake = create_lake(spark)
    metrics.store_daily_sketches(read_payment_history(spark, data_dir), lake)
    return sketches.roll_up_sketches(lake.sketches.read(spark))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per payment method and fraud label, for checking the rule thresholds."""
    payments = filter_valid_payments(read_landed_payments(spark, data_dir))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = ["payment_method", "is_fraud"]
    return sketches.approx_quantiles(
        payments, group_keys, F.col("amount"), quantiles, "transactions"
    )


def _publish_and_read_metrics(
    spark: SparkSession, data_dir: str, table: kpis.MetricTable
) -> DataFrame:
    lake = create_lake(spark)
    finish(metrics.publish_metrics(read_payment_stream(spark, data_dir), table, lake))
    return metrics.read_metrics(spark, table, lake)

"""Queries for fraud scores, alerts and analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import fraud
from tillwatch.operators import review, rules
from tillwatch.operators.rings import find_device_rings
from tillwatch.operators.silver import EVENT_TIME, filter_valid_payments
from tillwatch.operators.velocity import with_device_velocity
from tillwatch.plans.inputs import (
    read_landed_payments,
    create_lake,
    read_payment_history,
    read_payment_stream,
)
from tillwatch.streaming.sinks import finish


def fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's per-rule points and total score for the rules that need no history."""
    itemized = rules.itemize_points(read_payment_history(spark, data_dir))
    return itemized.select(
        "record_id", "transaction_id", *rules.ITEMIZED_RULES, "fraud_score"
    )


def fraud_score_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid payment's quick score, from 0.1 to 1.0."""
    payments = filter_valid_payments(read_landed_payments(spark, data_dir))
    return payments.select(
        "record_id", "transaction_id", rules.quick_score().alias("fraud_score")
    )


def fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full history using rules and 30-minute velocity, and write it partitioned by risk level."""
    lake = create_lake(spark)
    fraud.rescore_history(read_payment_history(spark, data_dir), lake)
    return lake.scored.read(spark).select(*rules.SCORED_COLUMNS)


def device_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct devices in the 30 minutes up to each payment, and flag counts above one."""
    columns = ("record_id", "transaction_id", "user_id", "device_id", EVENT_TIME)
    return with_device_velocity(read_payment_history(spark, data_dir).select(*columns))


def stream_fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the payment stream using rules and velocity, and return the scored table."""
    lake = create_lake(spark)
    finish(*fraud.score_stream(read_payment_stream(spark, data_dir), lake))
    return lake.scored.read(spark).select(*rules.SCORED_COLUMNS)


def high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the payment stream, and return the alerts raised for HIGH and CRITICAL payments."""
    lake = create_lake(spark)
    finish(*fraud.score_stream(read_payment_stream(spark, data_dir), lake))
    return lake.alerts.read(spark).select(*rules.ALERT_COLUMNS)


def stream_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-velocity payments in the stream, using only the data available when each one arrived."""
    flags_table = create_lake(spark).table("velocity")
    finish(
        fraud.stream_velocity_flags(read_payment_stream(spark, data_dir), flags_table)
    )
    return flags_table.read(spark).select(*fraud.VELOCITY_COLUMNS)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked daily review queue, with the served model's probability and an explanation per payment."""
    return review.build_daily_review_queue(_score_payment_history(spark, data_dir))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule's precision, recall and lift against the known fraud labels."""
    return review.evaluate_rules(_score_payment_history(spark, data_dir))


def review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review volume and fraud caught at each label-free score threshold."""
    return review.sweep_thresholds(_score_payment_history(spark, data_dir))


def rules_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based risk levels with the served model's predictions, reporting known fraud per combination."""
    return review.compare_rules_with_model(_score_payment_history(spark, data_dir))


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's shared-device ring, with its size and known fraud count."""
    return find_device_rings(
        filter_valid_payments(read_landed_payments(spark, data_dir))
    )


def _score_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.score_payments(read_payment_history(spark, data_dir))

"""Warehouse models: a staging view over landed payments and the payment fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import parse_event_time, utc_hour
from tillwatch.schemas import PAYMENT_FIELDS

# Warehouse amount categories and their exclusive lower bounds. All remaining amounts are "low".
FACT_CATEGORIES = (("high", 500), ("medium", 100))


def stage_payments(payments: DataFrame) -> DataFrame:
    """Select payments with a transaction id and parse their timestamps. Unlike Silver, keep invalid amounts."""
    return (
        payments.filter(F.col("transaction_id").isNotNull())
        .select(*PAYMENT_FIELDS)
        .withColumn("timestamp", parse_event_time("timestamp"))
        .withColumnRenamed("timestamp", "transaction_timestamp")
    )


def build_payment_facts(staged: DataFrame) -> DataFrame:
    """Build the fact table from staged payments: drop ``device_id`` and add the amount category and UTC hour."""
    category = F.coalesce(
        *[F.when(F.col("amount") > lower, name) for name, lower in FACT_CATEGORIES],
        F.lit("low")
    )
    return staged.drop("device_id").withColumns(
        {
            "amount_category": category,
            "transaction_hour": utc_hour("transaction_timestamp"),
        }
    )

"""Merchant and user reports built from cleaned payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_to_multiple, sum_if
from tillwatch.operators.kpis import SUSPICIOUS_USERS, DerivedMetric
from tillwatch.operators.rules import HIGH_VELOCITY, ITEMIZED_RULES, total_points
from tillwatch.operators.silver import EVENT_TIME, filter_valid_event_time
from tillwatch.operators.velocity import event_second, set_velocity, with_rolling_counts


def rank_merchants_by_fraud(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top merchants by fraud count. In a tie, the merchant with fewer payments ranks higher."""
    is_fraud = F.col("is_fraud")
    merchants = (
        filter_valid_event_time(payments)
        .filter(F.col("merchant").isNotNull())
        .groupBy("transaction_date", "merchant")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total_revenue"),
            F.count_if(is_fraud).alias("fraud_count"),
            sum_if(is_fraud, "amount").alias("fraud_amount"),
            F.count_distinct(F.when(is_fraud, F.col("user_id"))).alias(
                "affected_users"
            ),
        )
        .filter(F.col("fraud_count") > 0)
    )
    window = Window.partitionBy("transaction_date").orderBy(
        F.desc("fraud_count"), "transactions", "merchant"
    )
    return (
        merchants.select(
            "transaction_date",
            F.row_number().over(window).alias("merchant_rank"),
            *merchants.columns[1:]
        )
        .filter(F.col("merchant_rank") <= top_n)
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("transactions") * 100)
    )


def compute_payment_method_shares(payments: DataFrame) -> DataFrame:
    """Compute each payment method's percentage of a merchant's daily payments and revenue."""
    daily_window = Window.partitionBy("transaction_date", "merchant")
    shares = {
        "transaction_percentage": "transactions",
        "revenue_percentage": "total_revenue",
    }
    return (
        filter_valid_event_time(payments)
        .groupBy("transaction_date", "merchant", "payment_method")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total_revenue"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .withColumns(
            {
                name: F.col(metric) / F.sum(metric).over(daily_window) * 100
                for name, metric in shares.items()
            }
        )
    )


def build_user_profiles(payments: DataFrame) -> DataFrame:
    """Build one row of spending, behaviour and risk metrics per non-null user id.

    Payments are aggregated before any shuffle and never joined, so high-volume users need no skew handling.
    """
    payments = payments.filter(F.col("user_id").isNotNull())
    profiles = _aggregate_spending_and_risk(payments).join(
        _aggregate_user_behaviour(payments), "user_id"
    )
    return profiles.select(
        "user_id",
        "transactions",
        "total_spent",
        "largest_transaction",
        "unique_merchants",
        "unique_devices",
        "top_payment_method",
        "first_seen",
        "last_seen",
        "fraud_transactions",
        "max_fraud_score",
        "suspicious_hours",
    )


def _aggregate_spending_and_risk(payments: DataFrame) -> DataFrame:
    """Aggregate spending and risk metrics per user.

    A user's payments in the same second have the same velocity, so only their maximum rule score is needed.
    """
    per_second = payments.groupBy("user_id", event_second().alias("second")).agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("spent"),
        F.max("amount").alias("largest"),
        F.min(EVENT_TIME).alias("earliest"),
        F.max(EVENT_TIME).alias("latest"),
        F.count_if("is_fraud").alias("frauds"),
        F.max(total_points(list(ITEMIZED_RULES.values()))).alias("points"),
    )
    velocity_df = set_velocity(with_rolling_counts(per_second), F.col("tx_count_30min"))
    return velocity_df.groupBy("user_id").agg(
        F.sum("payments").alias("transactions"),
        F.sum("spent").alias("total_spent"),
        F.max("largest").alias("largest_transaction"),
        F.min("earliest").alias("first_seen"),
        F.max("latest").alias("last_seen"),
        F.sum("frauds").alias("fraud_transactions"),
        F.max(F.col("points") + HIGH_VELOCITY.awarded()).alias("max_fraud_score"),
    )


def _aggregate_user_behaviour(payments: DataFrame) -> DataFrame:
    """Compute distinct merchant and device counts, top payment method and suspicious hours per user.

    Groups with a null ``hour`` cover the user's full history.
    """
    hourly_cols = ["hour", "country"]
    lifetime_cols = ["merchant", "device_id", "payment_method"]
    grouping_sets = [
        ["user_id", *hourly_cols, "device_id"],
        *[["user_id", name] for name in lifetime_cols],
    ]
    groups = (
        payments.withColumn(
            "hour",
            floor_to_multiple(
                F.unix_seconds(EVENT_TIME), 60 * SUSPICIOUS_USERS.minutes
            ),
        )
        .groupingSets(grouping_sets, "user_id", *hourly_cols, *lifetime_cols)
        .agg(
            F.count("*").alias("uses"),
            F.count_if("is_fraud").alias("frauds"),
            F.grouping("hour").alias("lifelong"),
        )
        .filter("lifelong = 1 OR hour IS NOT NULL")
        .groupBy("user_id", *hourly_cols, "payment_method")
        .agg(
            F.sum("uses").alias("transaction_count"),
            F.sum("frauds").alias("fraud_transactions"),
            F.count("device_id").alias("unique_devices_used"),
            F.count("merchant").alias("merchants"),
        )
    )
    is_lifetime = F.col("hour").isNull()
    method = F.col("payment_method")
    method_sort_key = F.when(
        method.isNotNull(), F.struct(-F.col("transaction_count"), method)
    )
    lifetime_or_suspicious = groups.filter(
        is_lifetime | SUSPICIOUS_USERS.of_kind(DerivedMetric)["is_suspicious"]
    )
    return lifetime_or_suspicious.groupBy("user_id").agg(
        sum_if(is_lifetime, "merchants").alias("unique_merchants"),
        sum_if(is_lifetime, "unique_devices_used").alias("unique_devices"),
        F.min(method_sort_key)["payment_method"].alias("top_payment_method"),
        F.count_distinct("hour").alias("suspicious_hours"),
    )

"""Training features. To avoid leakage, none depends on a label or on data after the payment's event second."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of, is_finite
from tillwatch.functions.times import SECONDS_PER_DAY
from tillwatch.operators.joins import lookup_join, salted_lookup_join
from tillwatch.operators.ordering import aggregate_preceding
from tillwatch.operators.rules import label_free_score
from tillwatch.operators.silver import filter_valid_event_time
from tillwatch.operators.velocity import (
    event_second,
    set_velocity,
    with_rolling_counts,
    with_velocity,
)

LABEL = "is_fraud"
FEATURES = (
    "amount",
    "transaction_hour",
    "is_weekend",
    "is_high_value",
    "fraud_score",
    "payment_method_code",
    "user_tx_count",
    "device_age_days",
)
# Features derived from a single payment, so they can be computed in a stateless stream.
STATELESS_FEATURES = (
    "amount",
    "transaction_hour",
    "is_weekend",
    "is_high_value",
    "payment_method_code",
)
# Features included in the weekly extract.
EXTRACT_FEATURES = ("amount", "transaction_hour", "is_weekend", "fraud_score")
# Each method is encoded as its index in this list. Unknown and null methods get the next code.
PAYMENT_METHODS = ("credit_card", "debit_card", "crypto", "bank_transfer")

# A user's running count is windowed over blocks of 2 ** 14 seconds (a few hours).
_BLOCK_BITS = 14


def with_stateless_features(payments: DataFrame) -> DataFrame:
    """Cast the flags of cleaned payments to 0 or 1 and add ``payment_method_code``."""
    codes = [
        F.when(F.col("payment_method") == method, code)
        for code, method in enumerate(PAYMENT_METHODS)
    ]
    return payments.withColumns(
        {
            "is_weekend": F.col("is_weekend").cast("int"),
            "is_high_value": F.col("is_high_value").cast("int"),
            "payment_method_code": F.coalesce(*codes, F.lit(len(PAYMENT_METHODS))),
        }
    )


def extract_examples(payments: DataFrame) -> DataFrame:
    """Build the weekly extract: four features and the label for each cleaned, labelled payment with an event time."""
    return _to_examples(
        with_velocity(filter_valid_event_time(payments)).dropna(subset=LABEL)
    ).select(*EXTRACT_FEATURES, LABEL)


def with_extract_features(payments: DataFrame) -> DataFrame:
    """Add the weekly extract's features to every cleaned payment, for scoring."""
    return with_stateless_features(
        with_velocity(payments).withColumn("fraud_score", label_free_score())
    )


def build_history_examples(
    payments: DataFrame, labelled_only: bool = True, kept: Sequence[str] = ()
) -> DataFrame:
    """Return all eight features and the label for each cleaned payment with an event time, user and device.

    Unlabelled payments are dropped by default. ``user_tx_count`` counts the user's payments up to and including the
    event second. ``device_age_days`` is the time since the device was first seen for any user. Payments excluded from
    the output still contribute to both. ``kept`` lists additional payment columns to pass through.
    """
    timestamped_df = filter_valid_event_time(payments).withColumn(
        "second", event_second()
    )
    user_activity, device_stats = _aggregate_activity_and_devices(timestamped_df)
    running_counts = aggregate_preceding(
        user_activity,
        ["user_id"],
        "second",
        "payments",
        F.sum,
        _null_safe_add,
        [_BLOCK_BITS],
    )
    user_counts = with_rolling_counts(running_counts).select(
        "user_id",
        "second",
        "tx_count_30min",
        _null_safe_add(F.col("before"), F.col("payments")).alias("user_tx_count"),
    )

    valid_df = timestamped_df.dropna(
        subset=["user_id", "device_id", *([LABEL] if labelled_only else [])]
    )
    device_joined_df = salted_lookup_join(
        valid_df, device_stats, "device_id", size="uses", salt_by="record_id"
    )
    enriched_df = set_velocity(
        lookup_join(device_joined_df, user_counts, ["user_id", "second"]),
        F.col("tx_count_30min"),
    )
    return (
        _to_examples(enriched_df)
        .withColumn(
            "device_age_days",
            (F.col("second") - F.col("first_second")) / SECONDS_PER_DAY,
        )
        .select("record_id", "transaction_id", *FEATURES, LABEL, *kept)
    )


def _aggregate_activity_and_devices(
    timestamped_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute ``payments`` per user and second, and ``uses`` and ``first_second`` per device, in a single scan.

    Both outputs come from one aggregation and are split by filtering on an aggregated column. That filter cannot be
    pushed below the aggregation, so Spark reuses one shuffle for all consumers.
    """
    is_device_row = F.col("of_device")
    first_second = F.col("first_second")
    key_conditions = {
        "user_id": ~is_device_row,
        "second": ~is_device_row,
        "device_id": is_device_row,
    }
    aggregated_df = (
        timestamped_df.select(
            *key_conditions, F.explode(F.lit([False, True])).alias("of_device")
        )
        .groupBy(
            *[
                F.when(is_key, F.col(name)).alias(name)
                for name, is_key in key_conditions.items()
            ]
        )
        .agg(
            F.count("*").alias("payments"),
            F.min(F.when(is_device_row, F.col("second"))).alias("first_second"),
        )
    )
    return (
        aggregated_df.filter(first_second.isNull()).select(
            "user_id", "second", "payments"
        ),
        aggregated_df.filter(first_second.isNotNull()).select(
            "device_id", first_second, F.col("payments").alias("uses")
        ),
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _to_examples(payments: DataFrame) -> DataFrame:
    scored_df = payments.withColumn("fraud_score", label_free_score())
    return with_stateless_features(scored_df).withColumn(
        LABEL, F.col(LABEL).cast("int")
    )


def is_valid_example(features: Sequence[str] = FEATURES) -> Column:
    """Return whether a row is valid for training: its label is 0 or 1 and all its features are finite."""
    return all_of([F.col(LABEL).isin(0, 1), *map(is_finite, features)])


def summarize_labels(
    samples: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a one-row summary of the training data's size, fraud rate and valid row counts."""
    is_labelled = F.col(LABEL).isin(0, 1)
    is_fraud = F.col(LABEL) == 1
    return samples.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_labelled).alias("labelled_rows"),
        F.count_if(is_fraud).alias("fraud_rows"),
        F.try_divide(F.count_if(is_fraud), F.count_if(is_labelled)).alias("fraud_rate"),
        F.count_if(is_valid_example(features)).alias("usable_rows"),
        F.count_if(is_valid_example(features) & is_fraud).alias("usable_fraud_rows"),
    )

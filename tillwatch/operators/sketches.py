"""Approximate aggregations using bounded-size sketches, where exact results need memory that grows with traffic."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.kpis import HOURLY, PAYMENT_COUNT, REVENUE, AggregateMetric
from tillwatch.operators.silver import filter_valid_event_time

# 2 ** 14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def _sketch_sql(column: str) -> str:
    # Hash the value first, because the sketch would otherwise skip empty strings.
    return f"hll_sketch_agg(CASE WHEN {column} IS NOT NULL THEN xxhash64({column}) END, {REGISTER_BITS})"


def _approx_distinct_count(column: str) -> AggregateMetric:
    return AggregateMetric(f"hll_sketch_estimate({_sketch_sql(column)})")


APPROX_HOURLY = replace(
    HOURLY,
    name="approx_hourly_summary",
    metrics={
        "total_transactions": PAYMENT_COUNT,
        "total_volume": REVENUE,
        "approx_users": _approx_distinct_count("user_id"),
        "approx_merchants": _approx_distinct_count("merchant"),
        "approx_devices": _approx_distinct_count("device_id"),
    },
)


def build_daily_sketches(payments: DataFrame) -> DataFrame:
    """Compute the payment count and mergeable HLL sketches of users and devices per UTC date and country."""
    return (
        filter_valid_event_time(payments)
        .groupBy("transaction_date", "country")
        .agg(
            F.count("*").alias("transactions"),
            F.expr(_sketch_sql("user_id")).alias("users"),
            F.expr(_sketch_sql("device_id")).alias("devices"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and devices by day and country, by each alone and in total."""
    grain = F.lit(["day_country", "day", "country", "total"])[
        F.grouping_id().cast("int")
    ]
    aggregated = sketches.cube("transaction_date", "country").agg(
        grain.alias("grain"),
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
    )
    return aggregated.select(
        "grain",
        "transaction_date",
        "country",
        "transactions",
        "approx_users",
        "approx_devices",
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    quantiles: Mapping[str, float],
    count_alias: str,
) -> DataFrame:
    """Compute the exact row count and the named approximate quantiles of ``value`` per group.

    Each quantile is a value that occurs in the group, not an interpolation.
    """
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(count_alias),
        F.percentile_approx(value, list(quantiles.values()), RANK_ACCURACY).alias(
            "estimates"
        ),
    )
    return aggregated.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(quantiles)}
    ).drop("estimates")

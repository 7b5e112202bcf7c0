"""Tests that compare sketch estimates with exact distinct counts and quantiles."""

import numpy as np
from pyspark.sql import functions as F

from tests.builders import create_cleaned_df, make_payment
from tests.compare import assert_rows_equal, collect_sorted_rows
from tillwatch.functions.times import period_start
from tillwatch.jobs.metrics import store_daily_sketches
from tillwatch.operators.ingestion import lag_seconds
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.sketches import roll_up_sketches
from tillwatch.plans import metrics, quality
from tillwatch.plans.inputs import read_payment_history
from tillwatch.sources.landing import read_landed


def assert_estimates(approx_df, exact_df, num_approx_columns):
    """Assert that rows match, allowing the last `num_approx_columns` columns to differ by the larger of 5% or 2."""
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_df), collect_sorted_rows(exact_df), strict=True
    ):
        assert approx_row[:-num_approx_columns] == exact_row[:-num_approx_columns]
        pairs = zip(
            approx_row[-num_approx_columns:],
            exact_row[-num_approx_columns:],
            strict=True,
        )
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count) for estimate, count in pairs
        ), (approx_row, exact_row)


def assert_quantiles(approx_df, values_df, group_keys, quantiles):
    groups = values_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    assert approx_df.count() == groups.count()
    for group in lookup_join(approx_df, groups, group_keys).collect():
        group_size = len(group["values"])
        assert group[len(group_keys)] == group_size
        for column_name, quantile in quantiles.items():
            ranks = np.flatnonzero(np.array(group["values"]) == group[column_name]) + 1
            assert np.abs(ranks - quantile * group_size).min() <= 0.001 * group_size + 1


def test_sketch_rollup_is_within_tolerance_at_every_grain(spark, small_data):
    payments = read_payment_history(spark, small_data).dropna(subset="transaction_date")
    approx_df = metrics.approx_distinct_rollup(spark, small_data)
    day_keys = ["transaction_date"]
    country_keys = ["country"]
    grains = {
        "day_country": day_keys + country_keys,
        "day": day_keys,
        "country": country_keys,
        "total": [],
    }
    for grain, keys in grains.items():
        exact_df = payments.groupBy(*keys).agg(
            F.count("*"), F.count_distinct("user_id"), F.count_distinct("device_id")
        )
        grain_df = approx_df.filter(F.col("grain") == grain).select(
            *keys, "transactions", "approx_users", "approx_devices"
        )
        assert_estimates(grain_df, exact_df, 2)


def test_sketches_are_overwritten_per_day_and_count_empty_strings_but_not_nulls(
    spark, lake
):
    for day, device_id in [(0, "replaced"), (0, ""), (1, "b")]:
        store_daily_sketches(
            create_cleaned_df(
                spark,
                [make_payment(1, day * 86_400, user_id=None, device_id=device_id)],
            ),
            lake,
        )
    assert_rows_equal(
        roll_up_sketches(lake.sketches.read(spark)).filter("grain = 'total'"),
        [("total", None, None, 2, 0, 2)],
    )


def test_streaming_hourly_estimates_are_within_tolerance(spark, small_data):
    max_event_time = (
        read_payment_history(spark, small_data)
        .agg(F.unix_seconds(F.max("timestamp_parsed")))
        .first()[0]
    )
    closed_windows = metrics.hourly_summary(spark, small_data).filter(
        F.unix_seconds("window_end") <= max_event_time - 3_600
    )
    exact_df = closed_windows.select(
        "window_start",
        "total_transactions",
        "total_users",
        "total_merchants",
        "total_devices",
    )
    approx_df = metrics.stream_approx_hourly_summary(spark, small_data)
    assert_estimates(approx_df.drop("window_end", "total_volume"), exact_df, 3)


def test_amount_quantiles_are_within_rank_error(spark, small_data):
    amounts = read_payment_history(spark, small_data).withColumnRenamed(
        "amount", "value"
    )
    approx_df = metrics.approx_amount_quantiles(spark, small_data)
    assert_quantiles(
        approx_df,
        amounts,
        ["payment_method", "is_fraud"],
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def test_lag_quantiles_are_within_rank_error(spark, small_data):
    messages = read_landed(spark, small_data, "txn_messages")
    lags = messages.withColumns(
        {"window_start": period_start("fetched_at", 3_600), "value": lag_seconds()}
    )
    approx_df = quality.approx_lag_quantiles(spark, small_data)
    assert_quantiles(
        approx_df,
        lags,
        ["window_start", "topic"],
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
    )

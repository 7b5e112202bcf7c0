"""Tests for cleaning, fraud rules, metrics and warehouse models, including boundary values for each threshold."""

import math
from datetime import date

from pyspark.sql import functions as F

from tests.builders import (
    naive_utc_at,
    create_cleaned_df,
    aware_utc_at,
    create_landed_df,
    make_payment,
)
from tests.compare import assert_rows_equal
from tillwatch.jobs.fraud import rescore_history
from tillwatch.jobs.warehouse import FACT_TABLE, STAGING_VIEW, build_warehouse
from tillwatch.operators.ingestion import compute_lateness_profile
from tillwatch.operators.kpis import GOLD, MERCHANT, USER, compute_window_metrics
from tillwatch.operators.quality import check_landed_payments, count_orphans
from tillwatch.operators.review import (
    build_daily_review_queue,
    evaluate_rules,
    sweep_thresholds,
)
from tillwatch.operators.rules import Rule, itemize_points, risk_level, score_payments
from tillwatch.operators.silver import with_processing_time

SECONDS_PER_HOUR = 3_600


def test_cleaning_requires_transaction_id_and_positive_finite_amount(spark):
    amounts = [0.01, 0.0, -1.0, None, math.nan, math.inf]
    records = [make_payment(i, amount=amount) for i, amount in enumerate(amounts)]
    records += [
        make_payment(7, transaction_id=None),
        make_payment(8, None, transaction_id=""),
    ]
    payments = create_cleaned_df(spark, records).select(
        "record_id", "transaction_hour", "is_weekend"
    )
    assert_rows_equal(payments, [(0, 12, False), (8, None, False)])


def test_amount_category_boundaries(spark):
    cases = {
        9.99: "micro",
        10.0: "small",
        100.0: "medium",
        1e3: "large",
        1000.01: "large",
        1e4: "enterprise",
    }.items()
    payments = create_cleaned_df(
        spark, [make_payment(1, amount=amount) for amount, _ in cases]
    )
    assert_rows_equal(
        payments.select("amount", "amount_category", "is_high_value"),
        [(amount, category, amount > 1000) for amount, category in cases],
    )


def test_location_is_split_without_trimming(spark):
    cases = [
        ("Paris", "Paris", None),
        ("Austin, TX, USA", "Austin", "TX"),
        ("Oslo,Norway", "Oslo,Norway", None),
        (" a ,  b", " a ", " b"),
        (", ", "", ""),
        ("", "", None),
        (None, None, None),
    ]
    payments = create_cleaned_df(
        spark, [make_payment(1, location=case[0]) for case in cases]
    )
    assert_rows_equal(payments.select("location", "city", "country"), cases)


def test_processing_date_uses_utc(spark):
    result = with_processing_time(
        spark.range(1), aware_utc_at(12 * SECONDS_PER_HOUR + 1)
    )
    assert_rows_equal(
        result.drop("id"),
        [(naive_utc_at(12 * SECONDS_PER_HOUR + 1), date(2024, 2, 29))],
    )


def test_each_rule_adds_its_points(spark):
    cases = [
        ({"is_fraud": True}, 50),
        ({"amount": 5_000.0}, 0),
        ({"amount": 5_000.01}, 30),
        ({"payment_method": "crypto"}, 20),
        ({"payment_method": "Crypto"}, 0),
        ({"location": "Lagos, Nigeria"}, 15),
        ({"location": "Lagos,  Nigeria"}, 0),
        ({"second": 11 * SECONDS_PER_HOUR - 0.001}, 0),
        ({"second": 11 * SECONDS_PER_HOUR}, 10),
        ({"second": 18 * SECONDS_PER_HOUR - 0.001}, 10),
        ({"second": 18 * SECONDS_PER_HOUR}, 0),
        ({"second": 72 * SECONDS_PER_HOUR}, 5),
        (
            {
                "second": None,
                "is_fraud": None,
                "payment_method": None,
                "location": None,
            },
            0,
        ),
    ]
    scored = itemize_points(
        create_cleaned_df(
            spark,
            [make_payment(i, **overrides) for i, (overrides, _) in enumerate(cases)],
        )
    )
    assert_rows_equal(
        scored.select("record_id", "fraud_score"),
        [(i, points) for i, (_, points) in enumerate(cases)],
    )


def test_risk_levels(spark):
    levels = {
        9: "MINIMAL",
        10: "LOW",
        24: "LOW",
        25: "MEDIUM",
        49: "MEDIUM",
        50: "HIGH",
        74: "HIGH",
        75: "CRITICAL",
    }
    scores = spark.range(100).filter(F.col("id").isin(*levels))
    assert_rows_equal(scores.select("id", risk_level(F.col("id"))), levels.items())


def test_rescoring_with_custom_rules_overwrites_table(spark, lake):
    payments = create_cleaned_df(spark, [make_payment(1)])
    rescore_history(payments, lake)
    rescore_history(payments, lake, [Rule("norway", 80, "country = 'Norway'")])
    assert_rows_equal(
        lake.scored.read(spark).select("fraud_score", "risk_level"), [(80, "CRITICAL")]
    )


def test_window_excludes_end_boundary_and_null_timestamps(spark):
    payments = create_cleaned_df(
        spark,
        [
            make_payment(1, 0),
            make_payment(2, 599.999, user_id=None),
            make_payment(3, 600),
            make_payment(4, None),
        ],
    )
    gold = compute_window_metrics(payments, GOLD).select(
        "window_start", "transaction_count", "unique_users"
    )
    assert_rows_equal(gold, [(naive_utc_at(0), 2, 1), (naive_utc_at(600), 1, 1)])


def test_payment_is_counted_in_three_sliding_windows(spark):
    windows = compute_window_metrics(
        create_cleaned_df(spark, [make_payment(1, 1, user_id=None)]), MERCHANT
    )
    assert_rows_equal(
        windows.select("window_start", "amount_stddev", "avg_devices_per_user"),
        [(naive_utc_at(start), None, None) for start in (-600, -300, 0)],
    )


def test_user_is_suspicious_at_four_devices_or_twenty_one_payments_per_hour(spark):
    records = [
        make_payment(i, user_id=count, device_id=f"d{i}")
        for count in (3, 4)
        for i in range(count)
    ]
    records += [
        make_payment(i, user_id=count) for count in (20, 21) for i in range(count)
    ]
    user_metrics = compute_window_metrics(create_cleaned_df(spark, records), USER)
    assert_rows_equal(
        user_metrics.select("user_id", "is_suspicious"),
        [(3, False), (4, True), (20, False), (21, True)],
    )


def test_review_queue_deduplicates_payments_keeping_highest_score(spark):
    records = [
        make_payment(1, is_fraud=True, transaction_id="twice"),
        make_payment(2, is_fraud=True, transaction_id="twice", payment_method="crypto"),
        make_payment(3, is_fraud=True, amount=700.0, merchant=None),
        make_payment(4, is_fraud=True),
        make_payment(5, None, is_fraud=True),
        make_payment(6),
    ]
    queue = build_daily_review_queue(score_payments(create_cleaned_df(spark, records)))
    assert_rows_equal(
        queue.select(
            "record_id",
            "queue_rank",
            "fraud_probability",
            F.col("explanation").isNull(),
        ),
        [(2, 1, 0.02, False), (3, 2, None, True), (4, 3, 0.02, False)],
    )


def test_rule_reports_are_zero_filled_without_labelled_payments(spark):
    scored = score_payments(create_cleaned_df(spark, [make_payment(1, is_fraud=None)]))
    assert_rows_equal(
        evaluate_rules(scored).drop("rule"), [(0, 0, 0, 0.0, 0.0, 0.0)] * 6
    )
    assert_rows_equal(
        sweep_thresholds(scored),
        [(threshold, 0, 0, 0.0, 0.0, 0.0, 0.0) for threshold in range(0, 110, 5)],
    )


def test_lateness_is_measured_against_strictly_earlier_arrivals(spark):
    month_seconds = 30 * 24 * SECONDS_PER_HOUR
    records = [
        make_payment(1, 5_000, received=0),
        make_payment(2, 0, received=0),
        make_payment(3, 4_400, received=1),
        make_payment(4, 4_399.999, received=1, is_fraud=True),
        make_payment(5, 0, received=month_seconds),
    ]
    profile = compute_lateness_profile(
        create_cleaned_df(spark, records), delays=[10]
    ).drop("delay_minutes")
    assert_rows_equal(
        profile,
        [
            (date(2024, 2, 28), 4, 1, 20.0, 1, 0.25),
            (date(2024, 3, 29), 1, 1, 20.0, 0, 1.0),
        ],
    )


def test_warehouse_build_is_idempotent_and_reports_invalid_rows_without_dropping_them(
    spark, lake
):
    cases = [
        (100.0, "low"),
        (100.01, "medium"),
        (500.0, "medium"),
        (500.01, "high"),
        (None, "low"),
        (math.nan, "high"),
    ]
    payments = create_landed_df(
        spark,
        [make_payment(1, amount=amount) for amount, _ in cases]
        + [make_payment(2, transaction_id=None)],
    )
    build_warehouse(payments, lake)
    report = build_warehouse(payments, lake)
    assert_rows_equal(
        lake.table(FACT_TABLE).read(spark).select("amount", "amount_category"), cases
    )
    assert "device_id" in spark.table(STAGING_VIEW).columns
    failed_checks = report.filter("NOT passed").select("rule", "column_name")
    assert_rows_equal(
        failed_checks, [("not_null", "amount"), ("unique", "transaction_id")]
    )


def test_freshness_check_allows_up_to_six_hours_of_lag(spark):
    def is_fresh(records):
        return (
            check_landed_payments(create_landed_df(spark, records))
            .filter("rule = 'freshness'")
            .first()
            .passed
        )

    assert is_fresh([make_payment(1, 0, received=6 * SECONDS_PER_HOUR)])
    assert not is_fresh([make_payment(1, 0, received=6 * SECONDS_PER_HOUR + 0.001)])
    assert not is_fresh([make_payment(1, None)])
    assert not is_fresh([])


def test_orphan_count_ignores_null_keys_and_duplicate_parent_keys(spark):
    child = create_landed_df(
        spark, [make_payment(1, user_id=user_id) for user_id in (1, 2, 2, 3, None)]
    )
    parent = create_landed_df(
        spark, [make_payment(1, user_id=user_id) for user_id in (1, 1, None)]
    )
    assert_rows_equal(count_orphans(child, parent, "user_id"), [(4, 3, 2, False)])

"""Tests for model serving, canary rollout and explanation text."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import aware_utc_at, create_landed_df, make_payment
from tests.compare import assert_rows_equal
from tillwatch.jobs.serving import (
    process_explanation_requests,
    process_scoring_requests,
    run_canary,
)
from tillwatch.operators.serving import canary_version, served_probability
from tillwatch.plans.inputs import read_payment_history
from tillwatch.plans.serving import canary_split, canary_version_metrics


def make_scoring_request(request_id, **overrides):
    return (
        make_payment(0)
        | {"request_id": request_id, "requested_at": aware_utc_at(0)}
        | overrides
    )


def make_explanation_request(request_id, probability, amount, merchant, vector=None):
    fields = {
        "fraud_probability": probability,
        "amount": amount,
        "merchant": merchant,
        "query_vector": vector,
    }
    return make_scoring_request(request_id, features="{}", **fields)


def make_axis_vector(scale):
    return [scale] + [0.0] * 63


def test_scoring_routes_by_model_version_and_rejects_invalid_requests(spark, lake):
    cases = [
        ("v1", 50.0, "Corner Café", ("v1", 0.05, False)),
        ("v2", 50.0, "Corner Café", ("v2", 0.048, False)),
        ("v2", 1_500.0, "unSuspiciously", ("v2", 1.0, True)),
        ("V2", 500.0, "", ("v1", 0.5, False)),
        (None, 500.1, "", ("v1", 0.5, True)),
        ("v9", -900.0, "SUSPICIOUS", ("v1", 0.0, False)),
    ]
    requests = [
        make_scoring_request(i, version_header=header, amount=amount, merchant=merchant)
        for i, (header, amount, merchant, _) in enumerate(cases)
    ]
    requests.append(
        make_scoring_request(9, user_id=None, amount=math.inf, location=None)
    )
    responses = lake.table("responses")
    rejects = lake.table("rejects")
    process_scoring_requests(
        create_landed_df(spark, requests * 2, "scoring_requests"), responses, rejects
    )
    assert_rows_equal(
        responses.read(spark), [(i, *case[3]) for i, case in enumerate(cases)]
    )
    assert_rows_equal(
        rejects.read(spark).select("request_id", "bad_fields"),
        [(9, "user_id,amount,location")],
    )


def test_probability_is_null_when_amount_or_merchant_is_null(spark):
    payments = create_landed_df(
        spark, [make_payment(1, amount=None), make_payment(2, merchant=None)]
    )
    assert_rows_equal(payments.select(served_probability()), [(None,), (None,)])


def test_increasing_canary_fraction_retains_existing_canary_users(spark):
    version_columns = [
        canary_version(F.col("id"), fraction).alias(str(fraction))
        for fraction in (0, 0.1, 0.3, 1)
    ]
    is_canary = spark.range(20_000).select(*version_columns).toPandas() == "v2"
    assert is_canary.mean().tolist() == pytest.approx([0, 0.1, 0.3, 1], abs=0.008)
    assert (is_canary["0.1"] <= is_canary["0.3"]).all()
    with pytest.raises(ValueError, match="between 0 and 1"):
        canary_version(F.col("id"), 10)


def test_canary_scores_users_with_assigned_model_version(spark, lake):
    users_table = lake.table("users")
    versions_table = lake.table("versions")
    records = [
        make_payment(user_id, user_id=user_id, amount=510.0, is_fraud=True)
        for user_id in range(40)
    ]
    run_canary(
        create_landed_df(
            spark,
            [*records, make_payment(50, user_id=None), make_payment(51, is_fraud=None)],
        ),
        users_table,
        versions_table,
        0.5,
    )
    assert_rows_equal(
        users_table.read(spark).drop("user_id").distinct(),
        [("v1", 1, 1, 0, 0, 0), ("v2", 1, 0, 0, 1, 0)],
    )
    rates = versions_table.read(spark).select("model_version", "flag_rate", "recall")
    assert_rows_equal(rates, [("v1", 1.0, 1.0), ("v2", 0.0, 0.0)])


def test_canary_split_covers_every_labelled_payment(spark, small_data):
    users = canary_split(spark, small_data).toPandas()
    labelled_count = (
        read_payment_history(spark, small_data)
        .dropna(subset=["user_id", "merchant", "is_fraud"])
        .count()
    )
    assert (
        users.user_id.is_unique
        and users[["tp", "fp", "fn", "tn"]].to_numpy().sum() == labelled_count
    )
    for group in (users, users.nsmallest(len(users) // 2, "user_id")):
        assert abs((group.model_version == "v2").mean() - 0.1) <= 1.2 / math.sqrt(
            len(group)
        )


def test_canary_version_metrics_equal_sum_of_user_counts(spark, tiny_data):
    count_columns = ["transactions", "tp", "fp", "fn", "tn"]
    expected = (
        canary_split(spark, tiny_data)
        .toPandas()
        .groupby("model_version")[count_columns]
        .sum()
    )
    assert_rows_equal(
        canary_version_metrics(spark, tiny_data).select(
            "model_version", *count_columns
        ),
        expected.itertuples(),
    )


def test_explanations_cite_source_texts_in_rank_order(spark, lake):
    notes = [
        {"doc_id": 1, "doc_text": "weak", "doc_vector": make_axis_vector(1)},
        {"doc_id": 2, "doc_text": None, "doc_vector": make_axis_vector(3)},
        {"doc_id": 3, "doc_text": "not indexed", "doc_vector": [9.0]},
    ]
    requests = [
        make_explanation_request(1, 0.71, 1_500.0, "O'Neil", make_axis_vector(1)),
        make_explanation_request(2, 0.7, 12_000_000.0, "", make_axis_vector(-20)),
        make_explanation_request(3, 0.3, -0.5, "100%", None),
        make_explanation_request(4, 42.0, 25.0, "Shop", make_axis_vector(20)),
        make_explanation_request(5, math.nan, 25.0, None, make_axis_vector(1)),
    ]
    responses = lake.table("responses")
    rejects = lake.table("rejects")
    inputs = create_landed_df(spark, requests, "explain_requests"), create_landed_df(
        spark, notes, "knowledge_docs"
    )
    process_explanation_requests(*inputs, responses, rejects)

    high = "HIGH FRAUD RISK: This transaction shows multiple risk factors."
    moderate = "MODERATE FRAUD RISK: Some suspicious patterns detected."
    low = "LOW FRAUD RISK: Transaction appears normal."
    assert_rows_equal(
        responses.read(spark).select("explanation", "sources", "confidence"),
        [
            (
                f"{high} Amount of $1500.0 from merchant 'O'Neil' has 71.0% fraud probability.",
                [None, "weak"],
                0.2,
            ),
            (
                f"{moderate} Amount of $12000000.0 from merchant '' has 70.0% fraud probability.",
                ["weak", None],
                -4.0,
            ),
            (
                f"{low} Amount of $-0.5 from merchant '100%' has 30.0% fraud probability.",
                [],
                None,
            ),
            (
                f"{high} Amount of $25.0 from merchant 'Shop' has 4200.0% fraud probability.",
                [None, "weak"],
                1.0,
            ),
        ],
    )
    assert_rows_equal(
        rejects.read(spark).select("request_id", "bad_fields"),
        [(5, "fraud_probability,merchant")],
    )


def test_empty_knowledge_base_raises(spark, lake):
    inputs = create_landed_df(spark, [], "explain_requests"), create_landed_df(
        spark, [], "knowledge_docs"
    )
    with pytest.raises(ValueError, match="knowledge base"):
        process_explanation_requests(
            *inputs, lake.table("responses"), lake.table("rejects")
        )

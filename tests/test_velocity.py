"""Tests comparing the velocity operators with a pure-Python reference on dense, out-of-order payments."""

import pytest

from tests.builders import generate_dense_payments, create_cleaned_df, make_payment
from tests.by_hand import counts_on_arrival, get_window_records, get_event_seconds
from tests.compare import assert_rows_equal
from tillwatch.ml.features import build_history_examples
from tillwatch.operators.velocity import (
    with_arrival_velocity,
    with_device_velocity,
    with_velocity,
)


@pytest.fixture(scope="module", params=[7_200, 90_000], ids=["dense", "sparse"])
def records(request):
    return generate_dense_payments(700, seed=request.param, span=request.param)


def test_counts_payments_in_window(spark, records):
    counts_df = with_velocity(create_cleaned_df(spark, records)).select(
        "record_id", "tx_count_30min"
    )
    assert_rows_equal(
        counts_df,
        [
            (record["record_id"], len(get_window_records(record, records)))
            for record in records
        ],
    )


def test_counts_distinct_devices_in_window(spark, records):
    def count_distinct_devices(record):
        return len(
            {other["device_id"] for other in get_window_records(record, records)}
            - {None}
        )

    counts_df = with_device_velocity(create_cleaned_df(spark, records)).select(
        "record_id", "devices_30min"
    )
    assert_rows_equal(
        counts_df,
        [(record["record_id"], count_distinct_devices(record)) for record in records],
    )


def test_counts_payments_as_of_arrival_time(spark, records):
    counts_df = with_arrival_velocity(create_cleaned_df(spark, records)).select(
        "record_id", "tx_count_30min"
    )
    assert_rows_equal(counts_df, counts_on_arrival(records))


def test_history_features_do_not_leak_future_events(spark, records):
    timestamped_records = [record for record in records if record["timestamp"]]
    expected = [
        (
            record["record_id"],
            sum(
                other["user_id"] == record["user_id"]
                and get_event_seconds(other) <= get_event_seconds(record)
                for other in timestamped_records
            ),
            (
                get_event_seconds(record)
                - min(
                    get_event_seconds(event)
                    for event in timestamped_records
                    if event["device_id"] == record["device_id"]
                )
            )
            / 86_400,
        )
        for record in timestamped_records
        if None not in (record["user_id"], record["device_id"], record["is_fraud"])
    ]
    examples_df = build_history_examples(create_cleaned_df(spark, records))
    assert_rows_equal(
        examples_df.select("record_id", "user_tx_count", "device_age_days"), expected
    )


def test_sixth_payment_within_30_minutes_is_high_velocity(spark):
    records = [
        make_payment(i, 0.9, user_id=user_id) for user_id in (1, 2) for i in range(5)
    ]
    records += [
        make_payment(10, 1_800.99, user_id=1),
        make_payment(20, 1_801, user_id=2),
    ]
    assert_rows_equal(
        with_velocity(create_cleaned_df(spark, records))
        .filter("is_high_velocity")
        .select("record_id"),
        [(10,)],
    )

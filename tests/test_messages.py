"""Test encoding, parsing and validation of broker messages. The malformed payloads are synthetic."""

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import (
    Inbox,
    naive_utc_at,
    aware_utc_at,
    create_landed_df,
    make_message,
    make_payment,
    make_payment_json,
)
from tests.compare import assert_rows_equal, sort_rows
from tillwatch.jobs.messages import (
    read_ingestion_metrics,
    publish_payments,
    quarantine_messages,
    track_ingestion_metrics,
)
from tillwatch.operators.bronze import parse_messages, validate_messages
from tillwatch.operators.ingestion import find_offset_gaps
from tillwatch.plans.lake import message_encode
from tillwatch.schemas import PAYMENT_FIELDS
from tillwatch.sources.landing import create_small_df
from tillwatch.sources.messages import (
    folder_log_table,
    from_kafka_records,
    kafka_read_options,
)
from tillwatch.streaming.sinks import finish

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"upstream timed out",
    b"null",
    b"7",
    b'"text"',
    b"[1, 2]",
    b"\x00\xfe\xc1",
    f"[{make_payment_json()}]",
    make_payment_json()[:-1],
    make_payment_json()[:-3],
    make_payment_json() + " trailing",
    make_payment_json() + "]",
    make_payment_json() + ',{"end":true}]',
    make_payment_json() + "," + make_payment_json(),
    make_payment_json().replace('"', "'"),
    make_payment_json(amount="NaN"),
    make_payment_json(amount="1,"),
    make_payment_json(user_id="007"),
    make_payment_json(is_fraud="nope"),
    make_payment_json(merchant='"a\nb"'),
    make_payment_json(merchant=r'"bad \x escape"'),
    make_payment_json(merchant='"never closed\t'),
    make_payment_json(basket="[1, }"),
    make_payment_json().encode().replace(b"Shop", b"Sh\xffp"),
]


def create_messages_df(spark, payloads):
    return create_landed_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        "txn_messages",
    )


def test_non_object_payloads_are_retained_with_null_fields(spark):
    messages = create_messages_df(spark, NON_OBJECT_PAYLOADS)
    offsets = range(len(NON_OBJECT_PAYLOADS))
    assert_rows_equal(
        parse_messages(messages).select("msg_offset", *PAYMENT_FIELDS),
        [(i, *[None] * 9) for i in offsets],
    )
    verdicts = validate_messages(messages).select("msg_offset", "verdict", "bad_field")
    assert_rows_equal(verdicts, [(offset, "bad_json", None) for offset in offsets])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        (
            make_payment_json(user_id='"7"', amount='"NaN"', is_fraud='"true"'),
            (None, None, None, "Shop"),
        ),
        (
            make_payment_json(user_id="7.0", amount="true", is_fraud="0"),
            (None, None, None, "Shop"),
        ),
        (
            make_payment_json(user_id=str(2**63), amount="3", merchant="40417"),
            (None, 3.0, False, "40417"),
        ),
        (
            make_payment_json(user_id=str(-(2**63)), amount="1e999", merchant="true"),
            (-(2**63), math.inf, False, "true"),
        ),
        (
            make_payment_json(user_id="[1]", merchant=r'{"a" : ["\" b", 1]}'),
            (None, 20.0, False, r'{"a":["\" b",1]}'),
        ),
        (
            make_payment_json(merchant=r'" \"\u00e9\u0022 \\"'),
            (1, 20.0, False, ' "é" \\'),
        ),
        (
            make_payment_json()[:-1]
            + ', "user_id": "x", "amount": 2, "merchant": null}',
            (None, 2.0, False, None),
        ),
        (
            ' {"\\u0075ser_id"\t:\n5, "Amount": 1, "basket": {"amount": 2}} ',
            (5, None, None, None),
        ),
    ]
    parsed = parse_messages(
        create_messages_df(spark, [payload for payload, _ in cases])
    )
    assert_rows_equal(
        parsed.select("msg_offset", "user_id", "amount", "is_fraud", "merchant"),
        [(offset, *fields) for offset, (_, fields) in enumerate(cases)],
    )


def test_validation_reports_first_invalid_field(spark):
    cases = [
        (make_payment_json(amount="-1", timestamp='""', channel="5"), "valid", None),
        ("{}", "missing_field", "transaction_id"),
        (
            make_payment_json(merchant=None, device_id="null"),
            "missing_field",
            "merchant",
        ),
        (
            make_payment_json(user_id=None, location="7", device_id="[]"),
            "wrong_type",
            "location",
        ),
        (make_payment_json(user_id="1e2"), "wrong_type", "user_id"),
        (make_payment_json(amount='"20"'), "wrong_type", "amount"),
    ]
    verdicts = validate_messages(create_messages_df(spark, [case[0] for case in cases]))
    assert_rows_equal(
        verdicts.select("msg_offset", "verdict", "bad_field"),
        [(i, *case[1:]) for i, case in enumerate(cases)],
    )


def test_quarantine_preserves_original_bytes(spark, lake):
    valid = lake.table("valid")
    quarantine = lake.table("quarantine")
    quarantine_messages(
        create_messages_df(spark, [make_payment_json(), b"\xfe{", None]),
        valid,
        quarantine,
    )
    assert_rows_equal(valid.read(spark).select("msg_offset", "amount"), [(0, 20.0)])
    assert_rows_equal(
        quarantine.read(spark).select("msg_offset", "msg_value"),
        [(1, b"\xfe{"), (2, None)],
    )


def test_message_encoding_round_trips_payments(spark, tiny_data):
    expected = []
    for row in pq.read_table(f"{tiny_data}/raw_transactions.parquet").to_pylist():
        row["amount"] = row["amount"] if math.isfinite(row["amount"] or 0) else None
        key = None if row["user_id"] is None else str(row["user_id"])
        expected.append(
            (row["record_id"], key, [(name, row[name]) for name in PAYMENT_FIELDS])
        )
    encoded = message_encode(spark, tiny_data).collect()
    assert sort_rows(
        (record_id, key, list(json.loads(value).items()))
        for record_id, key, value in encoded
    ) == sort_rows(expected)


def test_folder_log_partitions_by_user_and_appends_contiguous_offsets(spark, tmp_path):
    merchant = 'a "b"\n\\ 商店🎲\x00'
    records = [
        make_payment(
            i, user_id=i % 5 or None, merchant=merchant, amount=[1e21, math.nan][i % 2]
        )
        for i in range(40)
    ]
    for _ in range(2):
        publish_payments(create_landed_df(spark, records), str(tmp_path))
    log_df = folder_log_table(str(tmp_path)).read(spark)

    partitions_per_key = (
        log_df.filter("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(F.count_distinct("msg_partition").alias("routes"))
    )
    assert_rows_equal(partitions_per_key.select("routes"), [(1,)] * 4)
    for _, offsets in (
        log_df.groupBy("msg_partition").agg(F.collect_list("msg_offset")).collect()
    ):
        assert sorted(offsets) == list(range(len(offsets)))
    assert_rows_equal(
        parse_messages(log_df).select("merchant", "amount"),
        [(merchant, 1e21), (merchant, None)] * 40,
    )


def test_kafka_records_map_to_folder_log_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = from_kafka_records(create_small_df(spark, [], schema))
    assert records.dtypes == create_messages_df(spark, []).dtypes
    assert kafka_read_options("kafka://a:1,b:2", "payments", 500) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "subscribe": "payments",
        "maxOffsetsPerTrigger": "500",
    }


def test_finds_offset_gaps_within_and_across_blocks(spark):
    records = [make_message(offset, None) for offset in (3, 4, 6, 7, 8, 11, 12, 40)] + [
        make_message(90, None, topic="Payments")
    ]
    gaps = find_offset_gaps(
        create_landed_df(spark, records, "txn_messages"), block_bits=2
    ).drop("topic", "msg_partition")
    assert_rows_equal(
        gaps,
        [
            (5, 5, 1, naive_utc_at(4), naive_utc_at(6)),
            (9, 10, 2, naive_utc_at(8), naive_utc_at(11)),
            (13, 39, 27, naive_utc_at(12), naive_utc_at(40)),
        ],
    )


def test_ingestion_metrics_accumulate_across_restarts(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path, "txn_messages")
    metrics_table = lake.table("tallies")
    for batch in (
        [make_message(0, None), make_message(61, None)],
        [make_message(5, None, fetched_at=aware_utc_at(2.5))],
        [],
    ):
        finish(track_ingestion_metrics(inbox.deliver(batch).stream(), metrics_table))
    metrics = read_ingestion_metrics(spark, metrics_table).drop(
        "topic", "msg_partition"
    )
    assert_rows_equal(
        metrics,
        [
            (naive_utc_at(0), 2, 2 / 60, -0.75, 1.0),
            (naive_utc_at(60), 1, 1 / 60, 1.0, 1.0),
        ],
    )

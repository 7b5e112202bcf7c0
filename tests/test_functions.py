"""Test column expressions on edge-case values."""

import math
import random
import struct
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillwatch.functions.numbers import is_finite, to_per_mille, format_plain_decimal
from tillwatch.functions.text import words
from tillwatch.functions.times import parse_event_time, period_start, utc_date, utc_hour
from tillwatch.functions.vectors import is_valid_vector
from tillwatch.sources.landing import create_small_df


def assert_expression_results(spark, data_type, expression, cases):
    records = [{"id": i, "value": value} for i, (value, _) in enumerate(cases)]
    df = create_small_df(spark, records, f"id int, value {data_type}")
    assert_rows_equal(
        df.select("id", expression),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_parse_event_time_accepts_all_supported_formats(spark):
    cases = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "  2024-02-29 23:59:59.5 ": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2024-02-26T00:00:00.1234569Z": datetime(2024, 2, 26, 0, 0, 0, 123_456),
        "2024-02-26T03:00:00+05:30": datetime(2024, 2, 25, 21, 30),
        "2024-02-26T03:00:00-0800": datetime(2024, 2, 26, 11),
        "2024-02-26T03:00:00+02": datetime(2024, 2, 26, 1),
        "2024-02-26T03:15": datetime(2024, 2, 26, 3, 15),
        "2024-02-26 03:15+01:00": datetime(2024, 2, 26, 2, 15),
        "2024-02-26": datetime(2024, 2, 26),
    }
    assert_expression_results(
        spark, "string", parse_event_time("value"), list(cases.items())
    )


def test_parse_event_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "pending",
        "now",
        "2024",
        "2024-02",
        "12:00:00",
        "26/02/2024 00:35",
        "2024-02-30T00:00:00",
    ]
    texts += [
        "2024-2-6T01:00:00",
        "2024-02-26t01:00:00",
        "2024-02-26T24:00:01",
        "2024-02-26T01:00:00 CET",
    ]
    texts += ["2024-02-26T01:00:00\n", "2024-02-26T01:00:00.", "2024-02-26T"]
    assert_expression_results(
        spark, "string", parse_event_time("value"), [(text, None) for text in texts]
    )


def test_calendar_fields_round_down_before_epoch(spark):
    event_time = parse_event_time(F.lit("1969-12-31T23:59:59.9"))
    fields = spark.range(1).select(
        utc_date(event_time), utc_hour(event_time), period_start(event_time, 600)
    )
    assert_rows_equal(
        fields, [(date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, 50))]
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    cases = [
        (0.0, True),
        (-1e308, True),
        (None, False),
        (math.nan, False),
        (math.inf, False),
        (-math.inf, False),
    ]
    assert_expression_results(spark, "double", is_finite("value"), cases)


def test_to_per_mille_rounds_half_up(spark):
    values = [0.0475, 0.0005, -0.0005, -0.0016, 0.9995, 42.0, 1e30]
    assert_expression_results(
        spark,
        "double",
        to_per_mille(F.col("value")),
        [(x, float(math.floor(1000 * x + 0.5))) for x in values],
    )


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        25.0,
        0.001,
        0.002,
        0.00099,
        1e7,
        12_000_020.78,
        -3e-7,
        2e23,
        1e23,
        5e-324,
        1.5e300,
    ]
    values += [
        round(rng.uniform(0, 10 ** rng.randrange(1, 13)), rng.randrange(3))
        for _ in range(500)
    ]
    values += [rng.uniform(0, 10 ** rng.randrange(-5, 12)) for _ in range(500)]
    values += filter(math.isfinite, struct.unpack("500d", rng.randbytes(4_000)))

    def format_expected(value):
        text = format(Decimal(repr(value)), "f")
        return text if "." in text else f"{text}.0"

    assert_expression_results(
        spark,
        "double",
        format_plain_decimal("value"),
        [(value, format_expected(value)) for value in values],
    )


def test_words_extracts_alphanumeric_tokens(spark):
    cases = [
        ("O'Neil_CAFÉ 12.5 商店🎲", ["o", "neil", "café", "12", "5", "商店"]),
        ("", []),
        (None, []),
        ("--", []),
    ]
    assert_expression_results(spark, "string", words("value"), cases)


def test_is_valid_vector_requires_expected_length_and_finite_values(spark):
    cases = [
        ([0, 0], True),
        ([1], False),
        ([], False),
        (None, False),
        ([1, None], False),
        ([1, math.nan], False),
    ]
    cases += [([1, math.inf], False), ([-math.inf, 1], False), ([3e38, -3e38], True)]
    assert_expression_results(spark, "array<float>", is_valid_vector("value", 2), cases)

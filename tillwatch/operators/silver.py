"""Clean and enrich payments for the Silver layer, the input to every metric and fraud job."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import holds, is_finite
from tillwatch.functions.times import parse_event_time, utc_date, utc_hour

EVENT_TIME = "timestamp_parsed"
HIGH_VALUE_THRESHOLD = 1_000
# Sunday and Saturday in Spark's dayofweek numbering.
WEEKEND_DAYS = (1, 7)
# Amount categories and their exclusive upper bounds. All remaining amounts are "enterprise".
AMOUNT_CATEGORIES = (
    ("micro", 10),
    ("small", 100),
    ("medium", 1_000),
    ("large", 10_000),
)
# Sort keys that order duplicate records of a payment by arrival.
ARRIVAL_ORDER = ("received_at", "record_id")

SILVER_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "amount_category",
    "is_high_value",
    "merchant",
    "payment_method",
    "location",
    "city",
    "country",
    "device_id",
    "is_fraud",
    EVENT_TIME,
    "transaction_date",
    "transaction_hour",
    "transaction_day_of_week",
    "is_weekend",
)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Filter to valid payments and add time, location and amount fields. Duplicates and late records are kept."""
    return with_amount_fields(
        with_location_fields(with_time_fields(filter_valid_payments(payments)))
    )


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null transaction id and a finite, positive amount."""
    return payments.filter(
        F.col("transaction_id").isNotNull()
        & is_finite("amount")
        & (F.col("amount") > 0)
    )


def filter_valid_event_time(payments: DataFrame) -> DataFrame:
    """Keep payments whose event time was parsed successfully."""
    return payments.filter(F.col(EVENT_TIME).isNotNull())


def with_time_fields(payments: DataFrame) -> DataFrame:
    """Add the event time and its UTC date, hour and weekday, all null if ``timestamp`` cannot be parsed."""
    # The generator blocks predicate pushdown, so the string is parsed only once regardless of downstream use.
    parsed = payments.withColumn(
        EVENT_TIME, F.explode(F.array(parse_event_time("timestamp")))
    )
    event_date = utc_date(EVENT_TIME)
    return parsed.withColumns(
        {
            "transaction_date": event_date,
            "transaction_hour": utc_hour(EVENT_TIME),
            "transaction_day_of_week": F.dayofweek(event_date),
            "is_weekend": holds(F.dayofweek(event_date).isin(*WEEKEND_DAYS)),
        }
    )


def with_location_fields(payments: DataFrame) -> DataFrame:
    """Add ``city`` and ``country``, the first two pieces of a location such as ``"Lagos, Nigeria"``, as written."""
    country = F.substring_index(F.substring_index("location", ", ", 2), ", ", -1)
    return payments.withColumns(
        {
            "city": F.substring_index("location", ", ", 1),
            "country": F.when(F.col("location").contains(", "), country),
        }
    )


def with_amount_fields(payments: DataFrame) -> DataFrame:
    """Add ``amount_category`` and the ``is_high_value`` flag."""
    amount = F.col("amount")
    category = F.coalesce(
        *[F.when(amount < upper, name) for name, upper in AMOUNT_CATEGORIES],
        F.lit("enterprise"),
    )
    return payments.withColumns(
        {
            "amount_category": category,
            "is_high_value": holds(amount > HIGH_VALUE_THRESHOLD),
        }
    )


def with_processing_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``processing_time`` and ``processing_date``, defaulting to the start time of the current batch."""
    processing_time = F.lit(now) if now else F.current_timestamp()
    return df.withColumns(
        {
            "processing_time": processing_time,
            "processing_date": utc_date(processing_time),
        }
    )

"""Builders for small test inputs. All payments, merchants and messages are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.operators.silver import clean_payments
from tillwatch.schemas import LANDED_SCHEMAS, PAYMENT_FIELDS
from tillwatch.sources.landing import create_small_df, stream_landed

Record = dict[str, Any]

# Noon on a Wednesday, so no time-based rule is triggered.
BASE_TIME = datetime(2024, 2, 28, 12)


def naive_utc_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus ``seconds`` as a naive UTC datetime."""
    return BASE_TIME + timedelta(seconds=seconds)


def aware_utc_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` plus ``seconds`` as a timezone-aware UTC datetime."""
    return naive_utc_at(seconds).replace(tzinfo=UTC)


def make_payment(
    record_id: int,
    second: float | None = 0,
    received: float | None = None,
    **overrides: Any,
) -> Record:
    """Build a legitimate landed payment ``second`` seconds after ``BASE_TIME``. Arrival time defaults to event time."""
    return {
        "record_id": record_id,
        "transaction_id": f"t{record_id}",
        "user_id": 1,
        "amount": 20.0,
        "merchant": "Shop",
        "timestamp": None if second is None else naive_utc_at(second).isoformat(),
        "is_fraud": False,
        "payment_method": "credit_card",
        "location": "Oslo, Norway",
        "device_id": "d1",
        "received_at": aware_utc_at((second or 0) if received is None else received),
    } | overrides


def generate_dense_payments(count: int, seed: int, span: int = 7_200) -> list[Record]:
    """Generate dense, out-of-order payments sorted by arrival, with a hot user, nulls, clock skew and exact duplicates."""
    rng = random.Random(seed)
    records = []
    for record_id in range(count):
        second = rng.choice(
            [
                rng.uniform(0, span),
                rng.randrange(0, span, 300),
                rng.randrange(0, span, 300) + 1,
            ]
        )
        delay = rng.choice(
            [0, 0.25, 3, 600, 600.001, rng.uniform(0, 900), -rng.uniform(0, 4_000)]
        )
        received = rng.choice(
            [second + delay, (second + delay) // 60 * 60 + rng.choice([0, 0.1, 0.7])]
        )
        record = make_payment(
            record_id,
            None if rng.random() < 0.04 else round(second, 3),
            round(received, 3),
            user_id=rng.choice([1, 1, 1, 2, 3, None, rng.randrange(4, 40)]),
            device_id=rng.choice([None, "", "a", "A", f"d{rng.randrange(30)}"]),
            amount=rng.choice([5.0, 20.0, 20.0, 1_500.0, 6_000.0]),
            is_fraud=rng.choice([True, False, False, False, None]),
            merchant=rng.choice(["Shop", "shop ", "", None]),
            location=rng.choice(["Oslo, Norway", "Lagos, Nigeria", "Nowhere", None]),
        )
        records.extend([record] * (2 if rng.random() < 0.05 else 1))
    return sorted(records, key=lambda record: record["received_at"])


def make_message(
    offset: int, value: bytes | str | Record | None, **overrides: Any
) -> Record:
    """Build a broker message whose value is the given bytes, string or payment."""
    if isinstance(value, dict):
        value = json.dumps(
            {
                name: field
                for name, field in value.items()
                if name not in ("record_id", "received_at")
            }
        )
    return {
        "msg_offset": offset,
        "topic": "payments",
        "msg_partition": 0,
        "msg_key": b"1",
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_timestamp": aware_utc_at(offset),
        "fetched_at": aware_utc_at(offset + 1),
    } | overrides


def make_payment_json(**overrides: str | None) -> str:
    """Build the JSON for a valid payment. Each override replaces a field with raw JSON, or omits it if ``None``."""
    json_fields = {
        name: json.dumps(make_payment(1)[name]) for name in PAYMENT_FIELDS
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}'
            for name, text in json_fields.items()
            if text is not None
        )
        + "}"
    )


def create_landed_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    table: str = "raw_transactions",
) -> DataFrame:
    """Create a DataFrame from records using the landed table's schema."""
    return create_small_df(spark, records, LANDED_SCHEMAS[table])


def create_cleaned_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame of cleaned payments from landed records."""
    return clean_payments(create_landed_df(spark, records))


class Inbox:
    """A table's landing directory that tests write Parquet files to."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, table: str = "raw_transactions"
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.table = table
        self.folder = data_dir / f"{table}.parquet"
        self.folder.mkdir(parents=True)

    def deliver(self, records: Iterable[Record]) -> "Inbox":
        """Write the records as one new Parquet file."""
        schema = to_arrow_schema(StructType.fromDDL(LANDED_SCHEMAS[self.table]))
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema),
            self.folder / f"{file_index:04}.parquet",
        )
        return self

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return stream_landed(self.spark, self.data_dir, self.table, max_files)

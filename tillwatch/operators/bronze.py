"""Encode payments as broker messages, parse messages leniently for Bronze, and validate them strictly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_fields import (
    has_wrong_type,
    extract_json_tokens,
    cast_token,
)
from tillwatch.functions.numbers import is_finite
from tillwatch.schemas import PAYMENT_FIELDS

MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
BRONZE_COLUMNS = (*MESSAGE_KEY, "msg_timestamp", "msg_key", *PAYMENT_FIELDS)
VALID = "valid"


def encode_messages(payments: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the user id) and ``msg_value`` (the payment as a JSON object), both as UTF-8 bytes.

    Null fields are included in the payload. JSON has no NaN or infinity, so non-finite amounts are encoded as null.
    """
    fields = {name: F.col(name) for name in PAYMENT_FIELDS} | {
        "amount": F.when(is_finite("amount"), F.col("amount"))
    }
    payload = F.to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )
    return payments.withColumns(
        {"msg_key": user_key(), "msg_value": payload.cast("binary")}
    )


def user_key() -> Column:
    """Return the message key that routes all of a user's messages to the same partition."""
    return F.col("user_id").cast("string").cast("binary")


def parse_messages(
    messages: DataFrame, fields: Mapping[str, str] = PAYMENT_FIELDS
) -> DataFrame:
    """Parse each message into its envelope columns and typed fields, without dropping any rows.

    A missing or wrongly typed field becomes null and does not affect the others. If the payload is not a JSON
    object, all fields are null.
    """
    key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias("msg_key")
    return _with_tokens(messages, fields).select(
        *MESSAGE_KEY, "msg_timestamp", key, *_typed_columns(fields)
    )


def validate_messages(
    messages: DataFrame, fields: Mapping[str, str] = PAYMENT_FIELDS
) -> DataFrame:
    """Add the typed fields, a ``verdict`` and ``bad_field`` (the first offending field) to each message.

    The verdict is the first match among ``bad_json``, ``wrong_type``, ``missing_field`` and ``valid``.
    """
    tokens = F.col("_tokens")
    mistyped_field = F.coalesce(
        *[
            F.when(has_wrong_type(tokens[name], dtype), name)
            for name, dtype in fields.items()
        ]
    )
    missing_field = F.coalesce(
        *[F.when(tokens[name].isNull(), name) for name in fields]
    )
    verdict = (
        F.when(tokens.isNull(), "bad_json")
        .when(F.col("_mistyped").isNotNull(), "wrong_type")
        .when(F.col("_missing").isNotNull(), "missing_field")
        .otherwise(VALID)
    )
    bad_field = F.when(tokens.isNotNull(), F.coalesce("_mistyped", "_missing"))
    return (
        _with_tokens(messages, fields)
        .withColumns({"_mistyped": mistyped_field, "_missing": missing_field})
        .select(
            *messages.columns,
            *_typed_columns(fields),
            verdict.alias("verdict"),
            bad_field.alias("bad_field")
        )
    )


def _with_tokens(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    # The explode blocks predicate pushdown, so each payload is parsed once regardless of downstream filters.
    return messages.withColumn(
        "_tokens", F.explode(F.array(extract_json_tokens(F.col("msg_value"), fields)))
    )


def _typed_columns(fields: Mapping[str, str]) -> list[Column]:
    return [
        cast_token(F.col("_tokens")[name], dtype).alias(name)
        for name, dtype in fields.items()
    ]

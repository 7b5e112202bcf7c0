"""Read and write labelled examples as CSV: the weekly extract and user-supplied files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.ml.features import LABEL
from tillwatch.operators.joins import MAX_BROADCAST_ROWS, salted_lookup_join
from tillwatch.sources import files
from tillwatch.sources.tables import SCHEMA_FILE

EXTRACT_SCHEMA = (
    "amount double, transaction_hour int, is_weekend int, fraud_score int, is_fraud int"
)
LINE_KEY = ("file_id", "line_no")

# Matches one field and its trailing comma. A quoted field may contain commas and escaped (doubled) quotes.
_FIELD_PATTERN = r'\G *+("(?:[^"]++|"")*+"(?= *,)|[^,]*+) *,'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_HOUR_PATTERN = r"\A0*(?:1?\d|2[0-3])\z"


def write_extract(examples: DataFrame, path: str) -> None:
    """Overwrite the extract, writing a header to every file."""
    with files.replacing(examples.sparkSession, path, SCHEMA_FILE):
        examples.write.mode("overwrite").csv(path, header=True)
        files.write_json(
            examples.sparkSession, f"{path}/{SCHEMA_FILE}", examples.schema.jsonValue()
        )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract with its schema, failing on a mismatched header or a malformed line."""
    return spark.read.csv(
        path, schema=EXTRACT_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header as numeric columns. Booleans become 1 or 0; other text becomes null."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    numeric_cols = {
        name: F.coalesce(_parse_decimal(F.trim(name)), _parse_flag(F.trim(name)))
        for name in raw_df.columns
    }
    return raw_df.withColumns(numeric_cols | {LABEL: _parse_flag(F.trim(LABEL))})


def _parse_decimal(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def _parse_hour(text: Column) -> Column:
    return F.when(text.rlike(_HOUR_PATTERN), text.try_cast("int"))


def _parse_flag(text: Column) -> Column:
    return F.when(text.rlike(r"\A(?i:1|true)\z"), 1).when(
        text.rlike(r"\A(?i:0|false)\z"), 0
    )


# Maps each required column to its parser, which returns null for invalid values.
REQUIRED_COLUMNS = {
    "amount": _parse_decimal,
    "transaction_hour": _parse_hour,
    "is_weekend": _parse_flag,
    "fraud_score": _parse_decimal,
    "is_fraud": _parse_flag,
}


def parse_lines(
    lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Parse lines from multiple CSV files, using line 1 of each file as its header.

    Returns one row per data line with the typed values and a rejection ``reason``, which is null for valid lines. If
    a header does not contain each required column exactly once, the whole file is rejected, including the header.
    """
    fields = F.col("fields")
    parsed_cols = [
        parser(F.get(fields, F.col("places")[name])).alias(name)
        for name, parser in REQUIRED_COLUMNS.items()
    ]
    reason = F.coalesce(
        F.when(F.col("width").isNull(), "no_header"),
        F.col("header_fault"),
        F.when(F.col("field_count") != F.col("width"), "wrong_field_count"),
        *[
            F.when(F.col(name).isNull(), f"bad_value:{name}")
            for name in REQUIRED_COLUMNS
        ],
    )
    # The generator blocks predicate pushdown, so each line is split only once regardless of downstream filters.
    return (
        _with_headers(lines, max_broadcast_files)
        .filter((F.col("line_no") > 1) | F.col("header_fault").isNotNull())
        .withColumn("fields", _split_fields(F.col("line_text")))
        .select(
            "*",
            F.inline(
                F.array(F.struct(*parsed_cols, F.size(fields).alias("field_count")))
            ),
        )
        .select(*LINE_KEY, "line_text", *REQUIRED_COLUMNS, reason.alias("reason"))
    )


def _with_headers(lines: DataFrame, max_broadcast_files: int) -> DataFrame:
    """Join each line to its header's field count (``width``), required column indices (``places``) and error."""
    fields = F.col("fields")

    def appears_once(name: str) -> Column:
        return F.size(fields) - F.size(F.array_remove(fields, name)) == 1

    header_error = F.coalesce(
        *[
            F.when(~appears_once(name), f"bad_header:{name}")
            for name in REQUIRED_COLUMNS
        ]
    )
    column_indices = F.struct(
        *[
            (F.array_position(fields, name) - 1).cast("int").alias(name)
            for name in REQUIRED_COLUMNS
        ]
    )
    headers = (
        lines.filter(F.col("line_no") == 1)
        .withColumn("fields", _split_fields(F.col("line_text")))
        .select(
            "file_id",
            F.size(fields).alias("width"),
            column_indices.alias("places"),
            header_error.alias("header_fault"),
        )
    )
    if headers.count() <= max_broadcast_files:
        return lines.join(F.broadcast(headers), "file_id", "left")
    headers_with_counts = headers.join(lines.groupBy("file_id").count(), "file_id")
    return salted_lookup_join(
        lines, headers_with_counts, "file_id", size="count", salt_by="line_no"
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and surrounding spaces."""

    def unquote(field: Column) -> Column:
        return F.trim(F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"))

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"') | line.contains(" "), unquoted_fields).otherwise(
        F.split(line, ",")
    )

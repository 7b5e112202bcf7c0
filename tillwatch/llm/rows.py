"""Shared operator helpers for tokenization, labels, and adding result columns to DataFrames with any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def pack_row(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Pack the original columns into one struct to avoid name collisions, and add the named input columns."""
    return rows.select(
        F.struct("*").alias("carried"),
        *[column.alias(name) for name, column in inputs.items()]
    )


def unpack_row(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and append the result columns, replacing any of the same name."""
    original_columns = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *[F.col("carried")[name].alias(name) for name in original_columns],
        *result_columns
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Using a generator stops downstream filters from recomputing it."""
    return F.inline_outer(F.array(struct))


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping null ids, other values and conflicting labels."""
    return (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_labelled: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_labelled`` ids.

    The sampled labels are broadcast to avoid shuffling the text.
    """
    sampled_labels = (
        get_valid_labels(labels, label_column)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )

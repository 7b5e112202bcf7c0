"""Inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.ml.features import is_valid_example
from tillwatch.operators.silver import clean_payments
from tillwatch.sources.lake import Lake
from tillwatch.sources.landing import read_landed, stream_landed
from tillwatch.sources.workspace import unique_folder_path


def read_landed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw payments from the landing directory."""
    return read_landed(spark, data_dir, "raw_transactions")


def read_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all payments without deduplicating them."""
    return clean_payments(read_landed_payments(spark, data_dir))


def read_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean payments as a stream that processes its backlog in a single micro-batch."""
    return clean_payments(stream_landed(spark, data_dir, "raw_transactions"))


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training samples that have a label and all features."""
    return read_landed(spark, data_dir, "training_samples").filter(is_valid_example())


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared directory."""
    return Lake(unique_folder_path(spark, "lake"))

"""Readers for the landing tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schemas import LANDED_SCHEMAS
from tillwatch.sources import files


def landed_path(data_dir: str, table_name: str) -> str:
    """Return the path of a landing table."""
    return f"{data_dir}/{table_name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return read_files(spark, landed_path(data_dir, table_name), table_name)


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from any path with the declared schema of the landing table ``table_name``."""
    return spark.read.schema(LANDED_SCHEMAS[table_name]).parquet(path)


def stream_landed(
    spark: SparkSession, data_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a landing table's existing and newly arriving files."""
    return stream_files(
        spark,
        landed_path(data_dir, table_name),
        LANDED_SCHEMAS[table_name],
        max_files=max_files,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream a directory or a single file.

    ``max_files`` limits each micro-batch. If unset, the whole backlog forms one micro-batch, so none of it is late.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as model weights or search scores."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )

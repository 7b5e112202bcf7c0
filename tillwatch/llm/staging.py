"""Staging tables in the session's shared folder. They truncate lineage, so executor loss reruns at most one step."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import temporary_defaults
from tillwatch.sources.workspace import unique_folder_path

# A step's shuffle files are unused once its table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StagingArea:
    """A unique folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = unique_folder_path(spark, purpose)

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with temporary_defaults(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like :meth:`store`, but bucket by ``key`` so that grouping or joining on it needs no shuffle."""
        table_name = f"staged_{uuid.uuid4().hex}"
        with temporary_defaults(self._spark, _SHUFFLE_CLEANUP_CONF):
            # These tables hold high-cardinality digests and buffers, which do not benefit from dictionary encoding.
            writer = df.write.bucketBy(num_buckets, key).option(
                "parquet.enable.dictionary", "false"
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=f"{self._folder}/{table_name}",
                compression="zstd",
            )
        # Bucketing metadata is only available via the catalog. Dropping the table leaves the files and plan intact.
        table = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Store the DataFrame in a table that is not cleaned up, so it can be read after the operator returns."""
    return StagingArea(df.sparkSession, purpose).store(df)


def compute_task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``rows_per_task`` and use every core."""
    return max(spark.sparkContext.defaultParallelism, -(-num_rows // rows_per_task))

"""Tables defined by a path, file format and partitioning, written by batch jobs or by a single streaming query."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwatch.sources import files
from tillwatch.sources.landing import stream_files

BATCH_COLUMN = "increment"
SCHEMA_FILE = "_schema.json"
COMPACTIONS_FILE = "_compactions.json"
COMPACTED_FOLDER = "_compacted"


@dataclass(frozen=True)
class Table:
    """A standard Spark table directory that any reader of its format can open.

    Every write records the table's schema in ``_schema.json``. This allows adding columns without rewriting older
    files and reading an empty table, and it avoids merging the footers of all files on read.

    A ``clustered`` table is rebalanced by its partition columns before each write, to avoid producing one file per
    task per partition.
    """

    path: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    clustered: bool = False

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the streaming query that writes this table."""
        return f"{self.path}/_checkpoint"

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has a schema file or a commit marker."""
        return files.exists(spark, f"{self.path}/{SCHEMA_FILE}") or self._has_commits(
            spark
        )

    def is_streamed(self, spark: SparkSession) -> bool:
        """Return whether the table is owned by a streaming query."""
        return files.exists(spark, self.checkpoint)

    def reserve_for_stream(self, spark: SparkSession) -> None:
        """Mark the table as a streaming sink. Raise if a batch job wrote it, as the stream would hide those rows."""
        if self.exists(spark) and not self.is_streamed(spark):
            raise ValueError(
                f"{self.path} was written by a batch job and takes no rows from a stream"
            )
        files.make_folder(spark, self.checkpoint)

    def reserve_for_batch(self, spark: SparkSession) -> None:
        """Raise for a streaming sink: readers would miss appended files, and an overwrite would lose the checkpoint."""
        if self.is_streamed(spark):
            raise ValueError(
                f"{self.path} is written by a stream and takes no rows from a batch job"
            )

    def read(self, spark: SparkSession, *metadata_columns: Column) -> DataFrame:
        """Read the whole table. Rows written before a column was added have null in that column.

        ``metadata_columns`` are extra columns derived from Spark's ``_metadata``.
        """
        base_df = self._read_written(spark)
        if not (manifest := self.compactions(spark)):
            return base_df.select("*", *metadata_columns)

        def read_files(base_path: str, names: Iterable[str]) -> DataFrame:
            reader = (
                spark.read.format(self.format)
                .schema(base_df.schema)
                .option("basePath", base_path)
            )
            return reader.load(
                [f"{base_path}/{name}" for name in sorted(names)]
            ).select(*base_df.columns, *metadata_columns)

        compacted_df = read_files(
            f"{self.path}/{COMPACTED_FOLDER}",
            (name for entry in manifest.values() for name in entry["files"]),
        )
        uncompacted_files = self._written_files(spark).difference(
            *(entry["replaces"] for entry in manifest.values())
        )
        return (
            compacted_df.union(read_files(self.path, uncompacted_files))
            if uncompacted_files
            else compacted_df
        )

    def compactions(self, spark: SparkSession) -> dict[str, dict[str, list[str]]]:
        """Return each partition's valid compaction: the ``files`` to read and the source files it ``replaces``.

        A compaction becomes invalid as soon as any of its source files is overwritten.
        """
        manifest = (
            files.read_versioned_json(spark, f"{self.path}/{COMPACTIONS_FILE}") or {}
        )
        data_files = self._written_files(spark) if manifest else set()
        return {
            partition: entry
            for partition, entry in manifest.items()
            if data_files.issuperset(entry["replaces"])
        }

    def stream(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Read existing and future rows as a stream, with at most ``max_files`` files per micro-batch."""
        if self.format == "delta":
            return spark.readStream.format("delta").load(
                self.path, maxFilesPerTrigger=max_files or 2**31 - 1
            )
        # Spark puts partition columns last once there are files, and a stream's column order must not change.
        fields = sorted(
            self._read_written(spark).schema,
            key=lambda field: field.name in self.partition_by,
        )
        return stream_files(
            spark, self.path, StructType(fields), self.format, max_files
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. Raise if the directory holds something other than a table."""
        self.reserve_for_batch(df.sparkSession)
        writer = self._writer(df).options(
            partitionOverwriteMode="static", overwriteSchema=True
        )
        with files.replacing(df.sparkSession, self.path, SCHEMA_FILE):
            writer.mode("overwrite").save(self.path)
            self._note_schema(df.sparkSession, list(df.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows, adding any new columns to the schema."""
        self.reserve_for_batch(df.sparkSession)
        self.widen(df)
        self._writer(df).option("mergeSchema", True).mode("append").save(self.path)

    def overwrite_partitions(
        self, df: DataFrame, *extra_partition_columns: str
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.widen(df)
        writer = self._writer(df, *extra_partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def put_increment(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partitions, so that a retry overwrites the previous attempt."""
        self.overwrite_partitions(
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), BATCH_COLUMN
        )

    def widen(self, df: DataFrame) -> None:
        """Add the new columns of ``df`` to the table's schema. Raise if an existing column changes type."""
        spark = df.sparkSession
        schema = self._noted_schema(spark) or (
            self.read(spark).schema if self._has_commits(spark) else []
        )
        existing_fields = {field.name: field for field in schema}
        for field in df.schema:
            expected_type = existing_fields.get(
                field.name, field
            ).dataType.simpleString()
            if expected_type != field.dataType.simpleString():
                raise ValueError(
                    f"column {field.name} of {self.path} is {expected_type}, not {field.dataType.simpleString()}"
                )
        new_fields = [field for field in df.schema if field.name not in existing_fields]
        if new_fields:
            self._note_schema(spark, [*existing_fields.values(), *new_fields])

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition columns if the table is clustered. AQE splits the large partitions."""
        return df.hint("rebalance", *self.partition_by) if self.clustered else df

    def _has_commits(self, spark: SparkSession) -> bool:
        markers = ("_SUCCESS", "_spark_metadata", "_delta_log")
        return any(files.exists(spark, f"{self.path}/{marker}") for marker in markers)

    def _read_written(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format)
        schema = self._noted_schema(spark)
        if schema is None or self.format == "delta":
            return reader.option("mergeSchema", True).load(self.path)
        return reader.schema(schema).load(self.path).select(*schema.names)

    def _written_files(self, spark: SparkSession) -> set[str]:
        return set(
            files.relative_paths(
                spark, self.path, self._read_written(spark).inputFiles()
            )
        )

    def _writer(self, df: DataFrame, *extra_partition_columns: str) -> DataFrameWriter:
        return (
            self.arranged(df)
            .write.format(self.format)
            .partitionBy(*self.partition_by, *extra_partition_columns)
        )

    def _note_schema(self, spark: SparkSession, fields: list[StructField]) -> None:
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        files.write_note(spark, f"{self.path}/{SCHEMA_FILE}", schema.jsonValue())

    def _noted_schema(self, spark: SparkSession) -> StructType | None:
        schema_json = files.read_versioned_json(spark, f"{self.path}/{SCHEMA_FILE}")
        return StructType.fromJson(schema_json) if schema_json else None

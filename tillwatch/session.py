"""Spark session configuration for these jobs. The library also works with any caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark removes a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Applied only if not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Applied, unless already set, to every streaming query regardless of which session starts it.
STREAM_DEFAULTS = {
    # Streaming state grows with the number of active keys, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Applied, unless already set, while rewriting a table into date partitions.
REWRITE_DEFAULTS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Partitioned writes sort each task's rows, which take several times their on-disk size. Small splits avoid spills.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(
    app_name: str = "tillwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    _set_defaults(spark, SQL_DEFAULTS | local_mode_defaults(spark))
    return spark


def local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core in local mode, so streams don't commit 200 state stores per micro-batch."""
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset config keys, and unset them again on exit."""
    applied_keys = _set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys

"""Replay of historical payments as daily batches, in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date
from tillwatch.session import REWRITE_DEFAULTS, temporary_defaults
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import unique_folder_path


def iter_daily_batches(payments: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per UTC date of ``received_at``, in date order. Empty input yields one empty batch.

    The input is first staged in a date-partitioned table, so it is scanned once rather than once per day.
    """
    spark = payments.sparkSession
    staging_table = Table(unique_folder_path(spark, "loads"), ("received_date",))
    with temporary_defaults(spark, REWRITE_DEFAULTS):
        staging_table.overwrite(
            payments.withColumn("received_date", utc_date("received_at"))
        )
    staged_df = staging_table.read(spark)
    for (day,) in sorted(staged_df.select("received_date").distinct().collect()) or [
        (None,)
    ]:
        yield staged_df.filter(F.col("received_date") == day).drop("received_date")

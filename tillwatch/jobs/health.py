"""Daily health check for the data lake."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.jobs.metrics import read_metrics
from tillwatch.operators.kpis import GOLD
from tillwatch.operators.quality import is_fresh
from tillwatch.operators.silver import EVENT_TIME
from tillwatch.sources.lake import Lake
from tillwatch.sources.landing import create_small_df
from tillwatch.sources.tables import Table

# Maps each lake table to its upstream source.
UPSTREAM_TABLES = {
    "bronze": "messages",
    "silver": "bronze",
    "gold": "silver",
    "fraud_detection": "silver",
}

_STAT_COLUMN_TYPES = {
    "row_count": "bigint",
    "transactions": "bigint",
    "total_amount": "double",
    "latest_time": "timestamp",
}


def build_health_report(
    messages_df: DataFrame, lake: Lake, now: datetime | None = None
) -> DataFrame:
    """Report existence, freshness, transaction count and total amount for each lake table.

    ``dropped`` is the upstream transaction count minus the table's own. A missing table gets a row with null stats.
    """
    spark = messages_df.sparkSession
    stats_by_table = {
        "messages": messages_df.agg(
            F.count("*"), F.count("*"), F.lit(None), F.lit(None)
        ),
        "bronze": _compute_payment_stats(spark, lake.bronze, "msg_timestamp"),
        "silver": _compute_payment_stats(spark, lake.silver, EVENT_TIME),
        "gold": _compute_gold_stats(spark, lake),
        "fraud_detection": _compute_payment_stats(spark, lake.scored, EVENT_TIME),
    }
    stats_dfs = [
        df.toDF(*_STAT_COLUMN_TYPES).withColumn("table_name", F.lit(table))
        for table, df in stats_by_table.items()
    ]

    table_name = F.col("table_name")
    transactions = F.col("transactions")
    all_tables_window = Window.partitionBy()
    upstream_counts = [
        F.when(
            table_name == downstream,
            F.max(F.when(table_name == upstream, transactions)).over(all_tables_window),
        )
        for downstream, upstream in UPSTREAM_TABLES.items()
    ]
    report_df = reduce(DataFrame.unionByName, stats_dfs).select(
        "table_name",
        "row_count",
        "transactions",
        (F.coalesce(*upstream_counts) - transactions).alias("dropped"),
        "total_amount",
        "latest_time",
        F.col("row_count").isNotNull().alias("is_present"),
        is_fresh(
            F.col("latest_time"), F.lit(now) if now else F.current_timestamp()
        ).alias("is_fresh"),
    )
    return report_df.filter(table_name.isin(*UPSTREAM_TABLES))


def _compute_payment_stats(
    spark: SparkSession, table: Table, timestamp_col: str
) -> DataFrame:
    if not table.exists(spark):
        return _create_null_stats(spark)
    return table.read(spark).agg(
        F.count("*"), F.count("*"), F.sum("amount"), F.max(timestamp_col)
    )


def _compute_gold_stats(spark: SparkSession, lake: Lake) -> DataFrame:
    if not lake.metrics(GOLD.name).exists(spark):
        return _create_null_stats(spark)
    transactions = F.coalesce(F.sum("transaction_count"), F.lit(0))
    return read_metrics(spark, GOLD, lake).agg(
        F.count("*"), transactions, F.sum("total_amount"), F.max("window_end")
    )


def _create_null_stats(spark: SparkSession) -> DataFrame:
    return create_small_df(
        spark,
        [{}],
        ", ".join(
            f"{name} {data_type}" for name, data_type in _STAT_COLUMN_TYPES.items()
        ),
    )

"""Build the warehouse staging view and fact table, then run data quality checks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.quality import check_freshness, not_null, run_checks
from tillwatch.operators.warehouse import build_payment_facts, stage_payments
from tillwatch.sources.lake import Lake

STAGING_VIEW = "stg_transactions"
FACT_TABLE = "fct_transactions"
TEST_TABLE = "fct_transactions_tests"
REQUIRED_FACT_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "merchant",
    "transaction_timestamp",
)

log = logging.getLogger(__name__)


def build_warehouse(
    payments: DataFrame, warehouse: Lake, jdbc_url: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from landed payments and return the data quality report.

    Every step overwrites its output, so a failed build is safe to rerun. Failed checks do not remove rows.
    If ``jdbc_url`` is given, the fact table is also copied to that database.
    """
    spark = payments.sparkSession
    stage_payments(payments).createOrReplaceTempView(STAGING_VIEW)
    warehouse.table(FACT_TABLE).overwrite(
        build_payment_facts(spark.table(STAGING_VIEW))
    )
    facts = warehouse.table(FACT_TABLE).read(spark)
    if jdbc_url:
        facts.write.jdbc(jdbc_url, FACT_TABLE, mode="overwrite")

    max_received_at = F.timestamp_micros(
        F.lit(payments.agg(F.unix_micros(F.max("received_at"))).first()[0])
    )
    freshness = check_freshness(
        "transaction_timestamp", F.max("transaction_timestamp"), as_of=max_received_at
    )
    checks = [*map(not_null, REQUIRED_FACT_COLUMNS), freshness]
    warehouse.table(TEST_TABLE).overwrite(
        run_checks(facts, checks, unique=["transaction_id"])
    )
    report = warehouse.table(TEST_TABLE).read(spark)
    for failure in report.filter("NOT passed").collect():
        log.warning(
            "%s of %s: %d of %d failed",
            failure.rule,
            failure.column_name,
            failure.violations,
            failure.checked,
        )
    return report

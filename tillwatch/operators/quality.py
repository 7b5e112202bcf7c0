"""Data quality checks that count violations without dropping rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import holds, is_finite, sum_if
from tillwatch.functions.times import micros_between, parse_event_time
from tillwatch.operators.silver import EVENT_TIME
from tillwatch.schemas import PAYMENT_FIELDS

MAX_STALENESS = timedelta(hours=6)


@dataclass(frozen=True)
class QualityCheck:
    """A check on one column, defined by two table-level aggregates: the checked count and the violation count."""

    rule: str
    column: str
    checked: Column
    violations: Column


def not_null(column: str) -> QualityCheck:
    """Check that the column contains no nulls."""
    return QualityCheck(
        "not_null", column, F.count("*"), F.count_if(F.col(column).isNull())
    )


def check_positive(column: str) -> QualityCheck:
    """Check that every non-null value is finite and greater than zero."""
    return _check_non_null_values(
        "positive", column, is_finite(column) & (F.col(column) > 0)
    )


def check_parseable(column: str, parsed_col: str) -> QualityCheck:
    """Check that every non-null string has a parsed value in ``parsed_col``."""
    return _check_non_null_values("readable", column, F.col(parsed_col).isNotNull())


def check_freshness(
    column: str, latest: Column, as_of: Column, max_staleness: timedelta = MAX_STALENESS
) -> QualityCheck:
    """Check table-level freshness; see :func:`is_fresh`."""
    return QualityCheck(
        "freshness",
        column,
        F.lit(1).cast("bigint"),
        (~is_fresh(latest, as_of, max_staleness)).cast("bigint"),
    )


def is_fresh(
    latest: Column, as_of: Column, max_staleness: timedelta = MAX_STALENESS
) -> Column:
    """Return true if ``latest`` is non-null and at most ``max_staleness`` before ``as_of``."""
    return holds(
        micros_between(latest, as_of) <= max_staleness // timedelta(microseconds=1)
    )


def _check_non_null_values(rule: str, column: str, is_valid: Column) -> QualityCheck:
    return QualityCheck(
        rule, column, F.count(column), F.count_if(F.col(column).isNotNull() & ~is_valid)
    )


def run_checks(
    df: DataFrame, checks: Sequence[QualityCheck], unique: Sequence[str] = ()
) -> DataFrame:
    """Run the checks and return one row for each, with ``checked``, ``violations`` and ``passed``.

    All ``checks`` share one scan. Each column in ``unique`` is also checked for duplicate values.
    """
    reports = [_build_check_report(df, checks)]
    for column in unique:
        value_counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
        reports.append(
            _build_check_report(
                value_counts,
                [
                    QualityCheck(
                        "unique", column, F.count("*"), F.count_if(F.col("count") > 1)
                    )
                ],
            )
        )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", F.col("violations") == 0
    )


def _build_check_report(df: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    results = [
        F.struct(
            F.lit(check.rule).alias("rule"),
            F.lit(check.column).alias("column_name"),
            check.checked.alias("checked"),
            check.violations.alias("violations"),
        )
        for check in checks
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def check_landed_payments(payments: DataFrame) -> DataFrame:
    """Check landed payments for nulls, duplicate ids, invalid amounts, unparseable times and staleness on arrival."""
    checks = [
        *[not_null(column) for column in PAYMENT_FIELDS],
        check_positive("amount"),
        check_parseable("timestamp", EVENT_TIME),
        check_freshness("timestamp", F.max(EVENT_TIME), as_of=F.max("received_at")),
    ]
    parsed = payments.withColumn(EVENT_TIME, parse_event_time("timestamp"))
    return run_checks(parsed, checks, unique=["transaction_id"])


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of child rows whose foreign key is missing from ``parent``. Null keys are ignored.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    child_counts = child.filter(F.col(key).isNotNull()).groupBy(key).count()
    parent_keys = parent.select(key).distinct().withColumn("is_known", F.lit(True))
    is_orphan = F.col("is_known").isNull()
    totals = child_counts.join(parent_keys, key, "left").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("checked"),
        sum_if(is_orphan, "count").alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
    return totals.withColumn("passed", F.col("orphan_rows") == 0)

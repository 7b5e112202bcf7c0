"""Windowed metric tables. Each has a single definition shared by batch and streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.silver import EVENT_TIME


@dataclass(frozen=True)
class Metric:
    """One column of a metric table."""

    sql: str


class AggregateMetric(Metric):
    """An aggregate over a group's payments with fixed-size state."""


class DistinctCountMetric(Metric):
    """An exact count of a column's distinct non-null values in a group."""


class DerivedMetric(Metric):
    """An expression over the group's other metrics."""


@dataclass(frozen=True)
class MetricTable:
    """Metrics per clock-aligned event-time window and group. Null is a valid group key; strings match exactly.

    ``minutes`` is the window duration and ``wait_minutes`` is the watermark delay for late data. Setting
    ``slide_minutes`` gives overlapping sliding windows that start at that interval.

    For exact distinct counts, a stream buffers the payments in its open windows. With ``keyed_state``, or if there
    are no distinct counts, it keeps each group's running aggregates in Spark's state store instead.
    """

    name: str
    minutes: int
    wait_minutes: int
    group_by: tuple[str, ...]
    metrics: Mapping[str, Metric]
    slide_minutes: int | None = None
    keyed_state: bool = False

    @property
    def columns(self) -> list[str]:
        """The table's columns in order."""
        return ["window_start", "window_end", *self.group_by, *self.metrics]

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return ["window_start", *self.group_by]

    def of_kind(self, metric_type: type[Metric]) -> dict[str, Column]:
        """Return the expressions for metrics of the given type, keyed by name."""
        return {
            name: F.expr(metric.sql)
            for name, metric in self.metrics.items()
            if isinstance(metric, metric_type)
        }

    def with_metrics(self, **extra_metrics: Metric) -> "MetricTable":
        """Return a copy of this table with additional metrics."""
        return replace(self, metrics={**self.metrics, **extra_metrics})

    def windows(self) -> Column:
        """Return the expression that assigns a payment to its event-time windows."""
        return F.window(
            EVENT_TIME,
            f"{self.minutes} minutes",
            f"{self.slide_minutes or self.minutes} minutes",
        )

    def finish(self, aggregated: DataFrame) -> DataFrame:
        """Add window bounds and derived metrics to the aggregated rows, then select the table's columns."""
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return aggregated.withColumns(bounds | self.of_kind(DerivedMetric)).select(
            *self.columns
        )


def compute_window_metrics(
    payments: DataFrame, table: MetricTable, num_partitions: int | None = None
) -> DataFrame:
    """Compute all of the table's windows in batch from cleaned payments, ignoring those without an event time.

    By default, distinct counts are distributed across the cluster, which shuffles a row per window and counted
    column. If every window is known to fit in one task, pass ``num_partitions`` to repartition the unaggregated
    payments by window and group instead, which shuffles a fraction of the bytes.
    """
    aggregates = [
        value.alias(name) for name, value in table.of_kind(AggregateMetric).items()
    ]
    count_fn = set_size if num_partitions else F.count_distinct
    distinct_counts = [
        count_fn(value).alias(name)
        for name, value in table.of_kind(DistinctCountMetric).items()
    ]
    grouped = payments.groupBy(table.windows(), *table.group_by)
    if num_partitions:
        keys = ["window", *table.group_by]
        grouped = (
            payments.withColumn("window", table.windows())
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
        )
    return table.finish(grouped.agg(*aggregates, *distinct_counts))


def set_size(value: Column) -> Column:
    """Return an aggregate that counts distinct values by collecting them into a single set."""
    return F.size(F.collect_set(value)).cast("bigint")


def _ratio_metric(numerator: str, denominator: str) -> DerivedMetric:
    return DerivedMetric(f"try_divide({numerator}, {denominator})")


def _percent_metric(numerator: str, denominator: str) -> DerivedMetric:
    return DerivedMetric(f"try_divide({numerator}, {denominator}) * 100")


def _payment_method_count(method: str) -> AggregateMetric:
    return AggregateMetric(f"count_if(payment_method = '{method}')")


PAYMENT_COUNT = AggregateMetric("count(*)")
REVENUE = AggregateMetric("sum(amount)")
MEAN_AMOUNT = AggregateMetric("avg(amount)")
MAX_AMOUNT = AggregateMetric("max(amount)")
MIN_AMOUNT = AggregateMetric("min(amount)")
FRAUD_COUNT = AggregateMetric("count_if(is_fraud)")
HIGH_VALUE_COUNT = AggregateMetric("count_if(is_high_value)")
DISTINCT_USERS = DistinctCountMetric("user_id")
DISTINCT_DEVICES = DistinctCountMetric("device_id")
DISTINCT_MERCHANTS = DistinctCountMetric("merchant")

# Conditions that flag a user's hourly activity as suspicious.
SUSPICIOUS_ACTIVITY_FLAGS = {
    "many_devices": DerivedMetric("unique_devices_used > 3"),
    "known_fraud": DerivedMetric("fraud_transactions > 0"),
    "many_transactions": DerivedMetric("transaction_count > 20"),
}
_IS_SUSPICIOUS = DerivedMetric(
    " OR ".join(flag.sql for flag in SUSPICIOUS_ACTIVITY_FLAGS.values())
)

GOLD = MetricTable(
    name="gold",
    minutes=10,
    wait_minutes=10,
    keyed_state=True,
    group_by=("merchant", "payment_method", "country"),
    metrics={
        "transaction_count": PAYMENT_COUNT,
        "total_amount": REVENUE,
        "avg_amount": MEAN_AMOUNT,
        "max_amount": MAX_AMOUNT,
        "min_amount": MIN_AMOUNT,
        "fraud_count": FRAUD_COUNT,
        "high_value_count": HIGH_VALUE_COUNT,
        "unique_users": DISTINCT_USERS,
        "unique_devices": DISTINCT_DEVICES,
        "fraud_rate": _percent_metric("fraud_count", "transaction_count"),
    },
)

MERCHANT = MetricTable(
    name="merchant",
    minutes=15,
    slide_minutes=5,
    wait_minutes=15,
    group_by=("merchant", "payment_method"),
    metrics={
        "total_transactions": PAYMENT_COUNT,
        "total_revenue": REVENUE,
        "avg_transaction_value": MEAN_AMOUNT,
        "max_transaction": MAX_AMOUNT,
        "min_transaction": MIN_AMOUNT,
        "amount_stddev": AggregateMetric("stddev_samp(amount)"),
        "fraud_count": FRAUD_COUNT,
        "unique_customers": DISTINCT_USERS,
        "unique_devices": DISTINCT_DEVICES,
        "high_value_count": HIGH_VALUE_COUNT,
        "fraud_rate": _percent_metric("fraud_count", "total_transactions"),
        "high_value_rate": _percent_metric("high_value_count", "total_transactions"),
        "avg_devices_per_user": _ratio_metric("unique_devices", "unique_customers"),
    },
)

USER = MetricTable(
    name="user",
    minutes=60,
    wait_minutes=60,
    group_by=("user_id", "country"),
    metrics={
        "transaction_count": PAYMENT_COUNT,
        "total_spent": REVENUE,
        "avg_amount_per_transaction": MEAN_AMOUNT,
        "unique_merchants": DISTINCT_MERCHANTS,
        "unique_payment_methods": DistinctCountMetric("payment_method"),
        "unique_devices_used": DISTINCT_DEVICES,
        "largest_transaction": MAX_AMOUNT,
        "fraud_transactions": FRAUD_COUNT,
        "weekend_transactions": AggregateMetric("count_if(is_weekend)"),
        "is_suspicious": _IS_SUSPICIOUS,
        "weekend_ratio": _ratio_metric("weekend_transactions", "transaction_count"),
    },
)

COUNTRY = MetricTable(
    name="country",
    minutes=30,
    wait_minutes=30,
    group_by=("country", "city"),
    metrics={
        "transaction_volume": PAYMENT_COUNT,
        "total_value": REVENUE,
        "avg_transaction_size": MEAN_AMOUNT,
        "active_users": DISTINCT_USERS,
        "active_merchants": DISTINCT_MERCHANTS,
        "fraud_count": FRAUD_COUNT,
        "enterprise_transactions": AggregateMetric(
            "count_if(amount_category = 'enterprise')"
        ),
        "fraud_percentage": _percent_metric("fraud_count", "transaction_volume"),
        "enterprise_percentage": _percent_metric(
            "enterprise_transactions", "transaction_volume"
        ),
        "avg_value_per_user": _ratio_metric("total_value", "active_users"),
    },
)

HOURLY = MetricTable(
    name="hourly_summary",
    minutes=60,
    wait_minutes=60,
    group_by=(),
    metrics={
        "total_transactions": PAYMENT_COUNT,
        "total_volume": REVENUE,
        "avg_transaction_value": MEAN_AMOUNT,
        "total_users": DISTINCT_USERS,
        "total_merchants": DISTINCT_MERCHANTS,
        "total_devices": DISTINCT_DEVICES,
        "countries_active": DistinctCountMetric("country"),
        "fraud_transactions": FRAUD_COUNT,
        "high_value_transactions": HIGH_VALUE_COUNT,
        "credit_card_tx": _payment_method_count("credit_card"),
        "debit_card_tx": _payment_method_count("debit_card"),
        "crypto_tx": _payment_method_count("crypto"),
        "bank_transfer_tx": _payment_method_count("bank_transfer"),
        "platform_fraud_rate": _percent_metric(
            "fraud_transactions", "total_transactions"
        ),
        "high_value_rate": _percent_metric(
            "high_value_transactions", "total_transactions"
        ),
        "avg_transactions_per_user": _ratio_metric("total_transactions", "total_users"),
        "credit_card_percentage": _percent_metric(
            "credit_card_tx", "total_transactions"
        ),
    },
)

KPI_TABLES = (MERCHANT, USER, COUNTRY, HOURLY)

SUSPICIOUS_USERS = replace(
    USER,
    name="suspicious_users",
    metrics={
        "transaction_count": PAYMENT_COUNT,
        "total_spent": REVENUE,
        "unique_devices_used": DISTINCT_DEVICES,
        "fraud_transactions": FRAUD_COUNT,
        **SUSPICIOUS_ACTIVITY_FLAGS,
        "is_suspicious": _IS_SUSPICIOUS,
    },
)

TOTALS = replace(
    GOLD,
    name="totals",
    group_by=(),
    metrics={
        "transaction_count": PAYMENT_COUNT,
        "total_amount": REVENUE,
        "fraud_count": FRAUD_COUNT,
    },
)


def summarize_windows(df: DataFrame, table: MetricTable) -> DataFrame:
    """Roll up a metric table to one row per window, using a common schema so that tables can be compared."""
    column_by_metric = {metric: name for name, metric in table.metrics.items()}
    user_count = (
        F.count("user_id")
        if "user_id" in table.group_by
        else F.sum(column_by_metric[DISTINCT_USERS])
    )
    return df.groupBy(
        F.lit(table.name).alias("kpi_table"), "window_start", "window_end"
    ).agg(
        F.count("*").alias("group_count"),
        F.sum(column_by_metric[PAYMENT_COUNT]).alias("transactions"),
        F.sum(column_by_metric[REVENUE]).alias("total_amount"),
        F.sum(column_by_metric[FRAUD_COUNT]).alias("fraud_count"),
        user_count.alias("user_count"),
    )

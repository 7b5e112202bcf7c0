"""Restatement of published Gold aggregates affected by late-arriving payments."""

from pyspark.sql import Column, DataFrame

from tillwatch.functions.times import MICROS_PER_SECOND, micros_between, period_start
from tillwatch.operators.joins import semi_join
from tillwatch.operators.kpis import (
    GOLD,
    AggregateMetric,
    DerivedMetric,
    compute_window_metrics,
)
from tillwatch.operators.silver import EVENT_TIME

_RESTATED_GOLD = GOLD.with_metrics(
    late_count=AggregateMetric("count_if(is_late)"),
    action=DerivedMetric(
        "CASE WHEN late_count = transaction_count THEN 'insert' ELSE 'update' END"
    ),
)


def is_late_for_window() -> Column:
    """Return true if a payment arrived after its Gold window was published, or null if it has no event time."""
    cutoff_micros = (GOLD.minutes + GOLD.wait_minutes) * 60 * MICROS_PER_SECOND
    return micros_between(_window_start(), "received_at") > cutoff_micros


def restate_late_groups(payments: DataFrame) -> DataFrame:
    """Fully recompute each Gold group that has a late payment, since distinct counts are not additive.

    ``action`` is ``insert`` if all of the group's payments are late, otherwise ``update``.
    """
    flagged = payments.withColumns(
        {"window_start": _window_start(), "is_late": is_late_for_window()}
    )
    late_groups = flagged.filter("is_late").select(*GOLD.key).distinct()
    return compute_window_metrics(
        semi_join(flagged, late_groups, GOLD.key), _RESTATED_GOLD
    )


def _window_start() -> Column:
    return period_start(EVENT_TIME, GOLD.minutes * 60)

"""Streaming deduplication of payments.

``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and send all records for an id to one task.
Here the state holds only two aggregates per id, not the payment, and each micro-batch selects its earliest records as
a batch job does. State is never evicted, because a duplicate may arrive at any time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.joins import bloom_semi_join
from tillwatch.operators.silver import ARRIVAL_ORDER

_DEDUP_KEY = "transaction_id"


def with_dedup_stats(payments: DataFrame) -> DataFrame:
    """Union the payments with each id's running count and earliest arrival time. Run the result in update mode."""
    stats_df = payments.groupBy(_DEDUP_KEY).agg(
        F.count("*").alias("copies"), F.min("received_at").alias("first_received")
    )
    return payments.select(_DEDUP_KEY, F.struct("*").alias("payment")).unionByName(
        stats_df, allowMissingColumns=True
    )


def get_earliest_records(batch_df: DataFrame) -> DataFrame:
    """Return the earliest record for each id in a micro-batch of :func:`with_dedup_stats`.

    ``is_new`` is true if the id appeared in no previous micro-batch. Otherwise, ``is_rival`` is true if no record
    with that id has an earlier ``received_at``.
    """
    arrival_order = F.when(
        F.col("payment").isNotNull(),
        F.struct(*[F.col("payment")[name] for name in ARRIVAL_ORDER]),
    )
    earliest_df = batch_df.groupBy(_DEDUP_KEY).agg(
        F.min_by("payment", arrival_order).alias("payment"),
        (F.count("payment") == F.max("copies")).alias("is_new"),
        F.max("first_received").alias("first_received"),
    )
    is_potential_conflict = ~F.col("is_new") & (
        F.col("payment.received_at") == F.col("first_received")
    )
    return earliest_df.select(
        "payment.*", "is_new", is_potential_conflict.alias("is_rival")
    )


def assert_no_earlier_duplicates(
    duplicates_df: DataFrame, read_accepted: Callable[[], DataFrame]
) -> None:
    """Raise if a duplicate precedes the accepted record in arrival order. Redelivery of that record is allowed."""
    if duplicates_df.isEmpty():
        return
    arrival_order = F.struct(*ARRIVAL_ORDER)
    accepted_df = bloom_semi_join(read_accepted(), duplicates_df, [_DEDUP_KEY]).select(
        _DEDUP_KEY, arrival_order.alias("admitted")
    )
    if (
        conflict := duplicates_df.join(accepted_df, _DEDUP_KEY)
        .filter(arrival_order < F.col("admitted"))
        .select(_DEDUP_KEY)
        .first()
    ):
        raise ValueError(
            f"payment {conflict[_DEDUP_KEY]} is out of order: a later copy of it has been admitted already. "
            "Deliver files in the order of received_at, or read a backlog without a bound on files."
        )

"""Transaction velocity across micro-batches, computed from persisted counts per user and second."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.concurrency import run_side_by_side
from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.joins import bloom_semi_join
from tillwatch.operators.silver import EVENT_TIME, filter_valid_event_time
from tillwatch.operators.velocity import (
    BLOCK_SECONDS,
    ALLOWED_LATENESS_SECONDS,
    LOOKBACK_SECONDS,
    merge_activity,
    block_start_second,
    event_second,
    is_on_time,
    set_velocity,
    aggregate_user_activity,
    with_arrival_velocity,
    with_velocity,
)
from tillwatch.streaming.memory import BatchArchive, BatchState

# A payment counts towards the velocity of later arrivals for at least this many days.
RETENTION_DAYS = 90
# Above this many distinct time blocks, filtering by block would skip too little data to be worthwhile.
_MAX_LISTED_BLOCKS = 2_000


@dataclass(frozen=True)
class EventTimeVelocityCounter:
    """Computes the velocity of each payment, however late, from all payments received by the time it is emitted.

    A payment is emitted once the maximum event time has passed it by ``wait_seconds``, or immediately if that is unset.
    The maximum is capped at the current time, so that one sender's clock skew cannot release all pending payments.
    """

    path: str
    wait_seconds: int | None = None

    def advance(
        self, payments: DataFrame, batch_id: int, publish: Callable[[DataFrame], None]
    ) -> None:
        """Add the micro-batch to state and publish the due payments with their velocity (null if no event time)."""
        spark = payments.sparkSession
        state = BatchState(f"{self.path}/waiting")
        previous_metadata = state.facts_before(spark, batch_id)
        pending_df = (
            payments.unionByName(state.after(batch_id - 1).read(spark))
            if previous_metadata.get("waits")
            else payments
        )
        metadata = self._turn(payments, batch_id, state)
        is_due = (
            event_second() <= metadata["due_until"]
            if metadata["waits"]
            else F.lit(True)
        )
        activity = aggregate_user_activity(filter_valid_event_time(payments))
        steps = [
            lambda: publish(
                self._counted(pending_df.filter(is_due), activity, batch_id)
            ),
            lambda: self._remember(activity, batch_id),
        ]
        if metadata["waits"]:
            steps.append(
                lambda: state.after(batch_id).overwrite(
                    pending_df.filter(~is_due).hint("rebalance")
                )
            )
        run_side_by_side(spark, lambda step: step(), steps)

    @property
    def _archive(self) -> BatchArchive:
        return BatchArchive(f"{self.path}/activity")

    def _turn(self, payments: DataFrame, batch_id: int, state: BatchState) -> dict:
        """Compute and save the watermark metadata. It depends on wall-clock time, so a retry reuses the saved value."""
        spark = payments.sparkSession
        if (
            saved_metadata := state.facts_before(spark, batch_id + 1)
        ) and saved_metadata["number"] == batch_id:
            return saved_metadata
        candidates = [state.facts_before(spark, batch_id).get("due_until")]
        if (
            self.wait_seconds
            and (
                max_event_time := payments.agg(
                    F.max(F.unix_seconds(EVENT_TIME))
                ).first()[0]
            )
            is not None
        ):
            candidates.append(min(max_event_time, int(time.time())) - self.wait_seconds)
        watermark = max(
            (candidate for candidate in candidates if candidate is not None),
            default=None,
        )
        metadata = {
            "number": batch_id,
            "due_until": watermark,
            "waits": bool(self.wait_seconds) and watermark is not None,
        }
        state.note(spark, batch_id, **metadata)
        return metadata

    def _remember(self, activity: DataFrame, batch_id: int) -> None:
        archive_df = activity.withColumns(
            {"block": block_start_second("second"), "recorded": F.current_date()}
        )
        self._archive.add(
            archive_df,
            batch_id,
            "block",
            keep=F.col("recorded") >= F.current_date() - RETENTION_DAYS,
        )

    def _counted(
        self, due_payments: DataFrame, activity: DataFrame, batch_id: int
    ) -> DataFrame:
        if batch_id > 0:
            activity = merge_activity(
                activity,
                self._within_reach(due_payments, batch_id).select(*activity.columns),
            )
        tx_count = F.when(F.col(EVENT_TIME).isNotNull(), F.col("tx_count_30min"))
        return set_velocity(with_velocity(due_payments, activity), tx_count)

    def _within_reach(self, due_payments: DataFrame, batch_id: int) -> DataFrame:
        """Read archived activity for the due payments' users, skipping time blocks outside every lookback window."""
        history_df = self._archive.before(due_payments.sparkSession, batch_id)
        blocks = (
            filter_valid_event_time(due_payments)
            .select(block_start_second(event_second()))
            .distinct()
            .take(_MAX_LISTED_BLOCKS + 1)
        )
        if len(blocks) <= _MAX_LISTED_BLOCKS:
            required_blocks = {
                block - offset for (block,) in blocks for offset in (0, BLOCK_SECONDS)
            }
            history_df = history_df.filter(F.col("block").isin(required_blocks))
        return bloom_semi_join(history_df, due_payments, ["user_id"])


@dataclass(frozen=True)
class ArrivalTimeVelocityCounter(BatchState):
    """Computes each on-time payment's velocity from those received no later. Micro-batches must be in arrival order.

    An on-time payment is at most ten minutes old, so activity more than forty minutes before the latest arrival
    cannot affect future counts and is evicted from state.
    """

    check_order: bool = True

    def count(self, payments: DataFrame, batch_id: int) -> DataFrame:
        """Add the micro-batch to state and return it with the ``in_time`` and velocity columns."""
        spark = payments.sparkSession
        on_time_df = payments.filter(is_on_time())
        arrival_micros = F.unix_micros("received_at")
        min_arrival, max_arrival, row_count = on_time_df.agg(
            F.min(arrival_micros), F.max(arrival_micros), F.count("*")
        ).first()
        latest_arrival = self.facts_before(spark, batch_id).get("latest_arrival")
        if (
            self.check_order
            and None not in (min_arrival, latest_arrival)
            and min_arrival <= latest_arrival
        ):
            raise ValueError(
                f"increment {batch_id} is out of order: it holds a payment that was not received after all earlier "
                "ones. Deliver files in the order of received_at, or read a backlog without a bound on files."
            )
        latest_arrival = max(
            (micros for micros in (latest_arrival, max_arrival) if micros is not None),
            default=None,
        )

        history_df = self.after(batch_id - 1).read(spark) if batch_id > 0 else None
        activity = (
            aggregate_user_activity(on_time_df)
            if history_df is None
            else merge_activity(aggregate_user_activity(on_time_df), history_df)
        )
        if latest_arrival is not None:
            activity = activity.filter(
                F.col("second")
                >= latest_arrival // MICROS_PER_SECOND
                - ALLOWED_LATENESS_SECONDS
                - LOOKBACK_SECONDS
            )
        self.after(batch_id).overwrite(activity)
        self.note(spark, batch_id, latest_arrival=latest_arrival)
        return with_arrival_velocity(payments, history_df, row_count)

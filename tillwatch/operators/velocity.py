"""Per-user transaction and device velocity over the 30 minutes up to each payment.

A payment's *lookback window* covers the 1,800 seconds up to its event time, inclusive at both ends, with timestamps
truncated to whole seconds. Null user ids are treated as a single user.

The data is skewed: one account may hold a third of all payments, so no window is partitioned by user alone.
Payments are pre-aggregated to counts per user and second, and time is bucketed into *blocks* as long as the lookback
window. A lookback window then overlaps only its own block and the previous one, so each window partition covers one
block of one user. The results are joined back to the payments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import floor_to_multiple, holds
from tillwatch.functions.times import MICROS_PER_SECOND, micros_between
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.silver import EVENT_TIME

LOOKBACK_SECONDS = 1_800
BLOCK_SECONDS = LOOKBACK_SECONDS + 1
HIGH_VELOCITY_THRESHOLD = 5
ALLOWED_LATENESS_SECONDS = 600

# An epoch second far before any real one. A user's payments with a null event time share it and count only each other.
_NO_TIME_SENTINEL = -(2**50)
# An offset within a block is encoded as three digits in this base.
_BASE = 13
# The running sums sort rows much wider than the shuffled rows, so their tasks are sized by row count.
_PAYMENTS_PER_TASK = 50_000


def event_second() -> Column:
    """Return the event time in whole epoch seconds, or a sentinel if it is null."""
    return F.coalesce(F.unix_seconds(EVENT_TIME), F.lit(_NO_TIME_SENTINEL))


def block_start_second(second: Column | str) -> Column:
    """Return the first second of the block that contains ``second``."""
    return floor_to_multiple(second, BLOCK_SECONDS)


def aggregate_user_activity(payments: DataFrame) -> DataFrame:
    """Count ``payments`` per ``user_id`` and ``second``, which is all the history needed to compute velocity."""
    return payments.groupBy("user_id", event_second().alias("second")).agg(
        F.count("*").alias("payments")
    )


def merge_activity(activity: DataFrame, new_activity: DataFrame) -> DataFrame:
    """Merge two results of :func:`aggregate_user_activity` by summing their counts."""
    return (
        activity.unionByName(new_activity)
        .groupBy("user_id", "second")
        .agg(F.sum("payments").alias("payments"))
    )


def with_rolling_counts(activity: DataFrame) -> DataFrame:
    """Add ``tx_count_30min`` to each second of a user's activity."""
    window = Window.partitionBy("user_id", "block").orderBy("second")

    def running_total(offset: int) -> Column:
        return F.coalesce(
            F.sum("payments").over(
                window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    rolling_count = running_total(0) - running_total(-BLOCK_SECONDS)
    with_counts = _replicate_to_next_block(activity).withColumn(
        "tx_count_30min", rolling_count
    )
    return with_counts.filter("is_own").drop("block", "is_own")


def with_velocity(payments: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Add ``tx_count_30min``, the user's payment count in the lookback window, and ``is_high_velocity``.

    Pass ``activity`` to include other payments in the counts. It must also cover ``payments`` itself.
    """
    counts = with_rolling_counts(
        aggregate_user_activity(payments) if activity is None else activity
    )
    # Most payments have a count of 1, so omit those from the lookup and default to 1 after the join.
    lookup = counts.filter(F.col("tx_count_30min") > 1).drop("payments")
    joined = lookup_join(
        payments.withColumn("second", event_second()), lookup, ["user_id", "second"]
    ).drop("second")
    return set_velocity(joined, F.coalesce("tx_count_30min", F.lit(1)))


def set_velocity(payments: DataFrame, count: Column) -> DataFrame:
    """Set ``tx_count_30min`` and derive ``is_high_velocity``, which is false for a null count."""
    return payments.withColumns(
        {
            "tx_count_30min": count,
            "is_high_velocity": holds(count > HIGH_VELOCITY_THRESHOLD),
        }
    )


def with_device_velocity(payments: DataFrame, allowed_devices: int = 1) -> DataFrame:
    """Add ``devices_30min``, the user's distinct device count in the lookback window, and ``is_multi_device``.

    Device sets are never materialized. Within a block, a device is counted until its last use in the previous block
    expires, and again from its first use in the current block. This yields at most three +1/-1 deltas per device and
    block, and the running sum of the deltas is the distinct count.
    """
    usage = payments.select(
        "user_id", F.col("device_id").alias("used"), event_second().alias("second")
    )
    second, start = F.col("second"), F.col("start")

    def make_entry(device_id: Column, start_second: Column) -> Column:
        return F.struct(device_id.alias("device_id"), start_second.alias("start"))

    # Each use affects its own block and the next. An entry with a null device marks a query point at its start.
    block_entries = [
        make_entry(F.col("used"), block_start_second(second) + offset)
        for offset in (0, BLOCK_SECONDS)
    ]
    usage_bounds = (
        usage.select(
            "user_id",
            "second",
            F.inline(F.array(*block_entries, make_entry(F.lit(None), second))),
        )
        .groupBy("user_id", "device_id", "start")
        .agg(
            F.min(F.when(second >= start, second)).alias("first_use"),
            F.max(F.when(second < start, second + BLOCK_SECONDS)).alias("expiry"),
        )
    )

    def make_delta(at_second: Column, change: int) -> Column:
        return F.struct(at_second.alias("second"), F.lit(change).alias("change"))

    is_carried_over = F.col("expiry").isNotNull()
    device_deltas = F.array(
        make_delta(F.when(is_carried_over, start), 1),
        make_delta(F.when(is_carried_over, F.least("expiry", "first_use")), -1),
        make_delta(F.col("first_use"), 1),
    )
    deltas = F.when(
        F.col("device_id").isNull(), F.array(make_delta(start, 0))
    ).otherwise(device_deltas)
    window = Window.partitionBy("user_id", block_start_second("second")).orderBy(
        "second"
    )
    counts = (
        usage_bounds.select("user_id", F.inline(deltas))
        .filter(second.isNotNull())
        .groupBy("user_id", "second")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("is_read"),
        )
        .withColumn("devices_30min", F.sum("change").over(window))
        .filter(F.col("is_read") & (F.col("devices_30min") != 1))
        .select("user_id", "second", "devices_30min")
    )
    device_count = F.coalesce("devices_30min", F.lit(1))
    return (
        lookup_join(
            payments.withColumn("second", event_second()), counts, ["user_id", "second"]
        )
        .withColumns(
            {
                "devices_30min": device_count,
                "is_multi_device": device_count > allowed_devices,
            }
        )
        .drop("second")
    )


def is_on_time() -> Column:
    """Return whether a payment was received at most ten minutes after its event time."""
    return holds(
        micros_between(EVENT_TIME, "received_at")
        <= ALLOWED_LATENESS_SECONDS * MICROS_PER_SECOND
    )


def with_arrival_velocity(
    payments: DataFrame, earlier: DataFrame | None = None, rows: int = 0
) -> DataFrame:
    """Add ``in_time`` and the point-in-time velocity as of each payment's arrival.

    Only on-time payments are counted or receive a count. ``earlier`` is the activity of on-time payments received
    before all of ``payments``. Pass the number of on-time payments as ``rows`` to scale the number of tasks with the
    input and keep their size constant.
    """
    annotated = payments.withColumns(
        {
            "in_time": is_on_time(),
            "second": event_second(),
            "arrival": F.unix_micros("received_at"),
            "arrival_second": F.unix_seconds("received_at"),
        }
    )
    keys = ["user_id", "second", "arrival_second", "arrival"]
    arrivals = (
        annotated.filter("in_time").groupBy(*keys).agg(F.count("*").alias("payments"))
    )
    tasks = max(
        payments.sparkSession.sparkContext.defaultParallelism,
        rows // _PAYMENTS_PER_TASK,
    )
    joined = lookup_join(
        annotated,
        _count_as_of_arrival(arrivals, earlier, tasks).filter(F.col("known") > 1),
        keys,
    )
    count = F.when(F.col("in_time"), F.coalesce("known", F.lit(1)))
    return set_velocity(joined, count).drop(
        "second", "arrival_second", "arrival", "known"
    )


def _count_as_of_arrival(
    arrivals: DataFrame, earlier: DataFrame | None, tasks: int
) -> DataFrame:
    """Compute the point-in-time count ``known`` per user, event second and arrival timestamp.

    The count is split in two so that no window holds more than one second of individual arrivals: payments received
    in earlier seconds, and payments received in the same second up to and including that timestamp.
    """
    keys = ["user_id", "second", "arrival_second"]
    by_second = arrivals.groupBy(*keys).agg(F.sum("payments").alias("payments"))
    if earlier is not None:
        by_second = by_second.unionByName(
            earlier.withColumn("arrival_second", F.lit(_NO_TIME_SENTINEL))
        )
    prior_counts = _count_arrived(
        by_second, ["user_id"], "arrival_second", until=-1, name="before", tasks=tasks
    )

    # Fast path: most payments are the user's only arrival in that second, so their same-second count is 1.
    partition_keys = ["user_id", "arrival_second"]
    annotated = arrivals.withColumn(
        "is_alone", F.sum("payments").over(Window.partitionBy(*partition_keys)) == 1
    )
    single_counts = annotated.filter("is_alone").withColumnRenamed("payments", "within")
    multi_arrivals = annotated.filter("NOT is_alone")
    multi_counts = _count_arrived(
        multi_arrivals, partition_keys, "arrival", until=0, name="within", tasks=tasks
    )
    joined = lookup_join(
        single_counts.unionByName(multi_counts),
        prior_counts.filter(F.col("before") > 0),
        keys,
    )
    return joined.select(
        *keys,
        "arrival",
        (F.col("within") + F.coalesce("before", F.lit(0))).alias("known"),
    )


def _replicate_to_next_block(counts: DataFrame) -> DataFrame:
    """Emit each row for its own block and the next, since lookback windows in both can include it.

    Adds ``block`` and ``is_own``, which is false for the replica.
    """
    block_start = block_start_second("second")
    replicated = counts.withColumn(
        "block", F.explode(F.array(block_start, block_start + BLOCK_SECONDS))
    )
    return replicated.withColumn("is_own", F.col("second") >= F.col("block"))


def _count_arrived(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    until: int,
    name: str,
    tasks: int,
) -> DataFrame:
    """Count the group's payments in each row's lookback window with ``order_by`` at most the row's plus ``until``.

    The count is the previous block's total, minus that block's prefix sum up to the row's block offset, plus the
    current block's prefix sum up to the same offset. Prefix sums use a radix decomposition of the offset: among rows
    that share the higher digits, a running sum in arrival order is kept for each value of the next digit. The cost
    per row is therefore constant, whereas comparing arrival and event times pairwise would be quadratic.
    """
    block_offset = F.pmod("second", F.lit(BLOCK_SECONDS))
    digits = {
        f"digit_{power}": (block_offset / _BASE**power).cast("int") % _BASE
        for power in (2, 1, 0)
    }
    signed = F.when(F.col("is_own"), F.col("payments")).otherwise(-F.col("payments"))
    entries = (
        _replicate_to_next_block(counts)
        .repartition(tasks, *keys, "block")
        .withColumns({**digits, "signed": signed})
    )

    def running_sum(value: Column, prefix_digits: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys, "block", *prefix_digits).orderBy(order_by)
        return F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, until))

    total = F.coalesce(
        running_sum(F.when(~F.col("is_own"), F.col("payments")), []), F.lit(0)
    )
    digit_cols = list(digits)
    for level, digit in enumerate(digit_cols):
        # Higher digits are compared strictly (<); the last digit is compared inclusively (<=).
        inclusive = 1 if digit == digit_cols[-1] else 0
        sums = [
            running_sum(
                F.when(F.col(digit) < value + inclusive, F.col("signed")),
                digit_cols[:level],
            )
            for value in range(_BASE)
        ]
        # Reduce this digit's sums to one column so that the next sort does not have to carry them all.
        entries = entries.withColumn(
            name, total + F.coalesce(F.array(*sums)[F.col(digit)], F.lit(0))
        )
        total = F.col(name)
    key_cols = [column for column in counts.columns if column != "payments"]
    return entries.filter("is_own").select(*key_cols, name)

"""Row numbers and running aggregates over groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    broadcast_if_small,
)
from tillwatch.sources.workspace import checkpoint_rows


def rows_before(keys: Sequence[Column | str], order_by: Column | str) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 like ``row_number``, using range partitioning to spread the sort evenly."""
    return number_rows_without_shuffle(
        df.repartitionByRange(*keys, *order_by), keys, order_by, output_col
    )


def number_rows_without_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 without shuffling them, ordered by partition id and then by ``order_by``.

    Only a group's per-partition row counts are shuffled to a single task.
    """
    index_cols = {
        "_piece": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = checkpoint_rows(
        df.sortWithinPartitions(*keys, *order_by).withColumns(index_cols)
    )
    counts = indexed.groupBy(*keys, "_piece").agg(
        F.count("*").alias("size"), F.min("_place").alias("first_place")
    )
    prior_count = F.coalesce(F.sum("size").over(rows_before(keys, "_piece")), F.lit(0))
    offsets = checkpoint_rows(
        counts.select(
            *keys, "_piece", (prior_count + 1 - F.col("first_place")).alias("_shift")
        )
    )
    numbered = lookup_join(indexed, broadcast_if_small(offsets), [*keys, "_piece"])
    return numbered.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def number_rows_two_pass(
    df: DataFrame, key: str, order_by: str, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Number rows from 0 per low-cardinality key, without shuffling or checkpointing them.

    Returns the numbered rows and the row count per key.

    The first pass reads only the key and counts rows per partition. The input must be partitioned deterministically,
    as file sources are; otherwise the second pass fails.
    """
    # Without the sort, the optimizer would assume that all rows of a local relation are in partition 0.
    keys_df = (
        df.select(key)
        .sortWithinPartitions(key)
        .withColumn("_piece", F.spark_partition_id())
    )
    row_count = F.col("count")
    counts = checkpoint_rows(keys_df.groupBy(key, "_piece").count())
    offsets = counts.select(
        key,
        "_piece",
        row_count.alias("_size"),
        F.coalesce(F.sum(row_count).over(rows_before(["_piece"], key)), F.lit(0)).alias(
            "_ahead_in_piece"
        ),
        F.coalesce(F.sum(row_count).over(rows_before([key], "_piece")), F.lit(0)).alias(
            "_ahead_in_key"
        ),
    )
    index_cols = {
        "_piece": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % 2**33,
    }
    indexed = df.sortWithinPartitions(key, order_by).withColumns(index_cols)
    local_index = F.col("_place") - F.col("_ahead_in_piece")
    row_number = F.when(
        local_index.between(0, F.col("_size") - 1), F.col("_ahead_in_key") + local_index
    ).otherwise(
        F.raise_error(
            "the rows changed partitions between two readings; store them first"
        )
    )
    offsets = F.broadcast(offsets) if counts.count() <= MAX_BROADCAST_ROWS else offsets
    numbered = lookup_join(indexed, offsets, [key, "_piece"]).select(
        *df.columns, row_number.alias(output_col)
    )
    return numbered, counts.groupBy(key).sum("count")


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``before``: the aggregate of ``value_col`` over the group's preceding rows, or null if there are none.

    ``df`` must have one row per group and integer position. Each window partition spans only one block of
    ``2 ** block_bits[0]`` positions. Earlier blocks are aggregated recursively from the block totals using the
    remaining ``block_bits``, and ``merge_fn`` combines the two results, either of which may be null.
    """
    if not block_bits:
        return df.withColumn(
            "before", agg_fn(value_col).over(rows_before(keys, position_col))
        )
    df = df.withColumn("_block", F.shiftright(position_col, block_bits[0]))
    totals = df.groupBy(*keys, F.col("_block").alias(position_col)).agg(
        agg_fn(value_col).alias(value_col)
    )
    prior_totals = aggregate_preceding(
        totals, keys, position_col, value_col, agg_fn, merge_fn, block_bits[1:]
    ).select(
        *keys, F.col(position_col).alias("_block"), F.col("before").alias("_carried")
    )
    within_block = agg_fn(value_col).over(rows_before([*keys, "_block"], position_col))
    return (
        lookup_join(df, prior_totals, [*keys, "_block"])
        .withColumn("_within", within_block)
        .withColumn("before", merge_fn(F.col("_carried"), F.col("_within")))
        .drop("_block", "_carried", "_within")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation deduplicates hot keys before the shuffle."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def repartition_if_small(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition to ``min_partitions`` (default: one per core) ahead of expensive work, only if ``df`` has fewer."""
    min_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )

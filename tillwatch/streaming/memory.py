"""State for ``foreachBatch`` handlers, persisted between micro-batches in tables alongside the checkpoint.

Keyed state would send all payments of a hot account through one task; tables let the batch operators handle the skew.
A micro-batch never overwrites the state it reads, so a retry after a failure sees the same input state.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.sources import files
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class BatchState:
    """Rows and metadata passed from each micro-batch to the next, double-buffered across two locations."""

    path: str

    def facts_before(self, spark: SparkSession, batch_id: int) -> dict[str, Any]:
        """Return the metadata saved by the previous micro-batch."""
        return (
            files.read_json(spark, f"{self.path}/{(batch_id - 1) % 2}.json")
            if batch_id
            else {}
        )

    def note(self, spark: SparkSession, batch_id: int, **metadata: Any) -> None:
        """Save metadata for the next micro-batch."""
        files.write_json(spark, f"{self.path}/{batch_id % 2}.json", metadata)

    def after(self, batch_id: int) -> Table:
        """Return the state table that this micro-batch writes and the next one reads."""
        return Table(f"{self.path}/{batch_id % 2}")


@dataclass(frozen=True)
class BatchArchive:
    """The rows of all previous micro-batches, stored in one table per set bit of the batch count.

    Adding a micro-batch merges levels like the carry in a binary counter. A million micro-batches therefore occupy at
    most twenty tables, and a row is rewritten at most twenty times.
    """

    path: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the rows of all micro-batches before ``batch_id``, which must be greater than 0."""
        levels = [
            level for level in range(batch_id.bit_length()) if batch_id >> level & 1
        ]
        return reduce(
            DataFrame.unionByName, [self._level(level).read(spark) for level in levels]
        )

    def add(self, df: DataFrame, batch_id: int, order_by: str, keep: Column) -> None:
        """Archive a micro-batch, sorted for data skipping. Rows from merged levels that fail ``keep`` are dropped."""
        target_level = ((batch_id + 1) & ~batch_id).bit_length() - 1
        level_dfs = [
            self._level(level).read(df.sparkSession).filter(keep)
            for level in range(target_level)
        ]
        merged_df = reduce(DataFrame.unionByName, level_dfs, df)
        self._level(target_level).overwrite(
            (
                merged_df.hint("rebalance") if level_dfs else merged_df
            ).sortWithinPartitions(order_by)
        )

    def _level(self, level: int) -> Table:
        return Table(f"{self.path}/{level}")

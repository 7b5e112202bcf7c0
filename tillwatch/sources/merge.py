"""Upserts into a date-partitioned table of plain files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    bloom_semi_join,
    bloom_anti_join,
    anti_join,
)
from tillwatch.session import REWRITE_DEFAULTS, temporary_defaults
from tillwatch.sources import files
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import checkpoint_rows

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    rows_move: bool = True,
) -> None:
    """Upsert ``rows``, which must be unique per key, keeping each key's highest version. Key matching is null-safe.

    Matching reads only the target's key and version columns, and shuffles only rows that pass a Bloom filter of the
    source keys. If ``rows_move`` is false, keys are assumed never to change partition, so only the source's partitions
    are scanned. Only partitions with outdated rows are rewritten, file to file; rows for all others are appended.

    The merge is idempotent: each step is derived from the stored state, so it is safe to rerun after a failure or a
    success. Concurrent merges into the same table are not supported.
    """
    with temporary_defaults(rows.sparkSession, REWRITE_DEFAULTS):
        _merge(table, rows, keys, version_columns, rows_move)


def _merge(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    rows_move: bool,
) -> None:
    spark = rows.sparkSession
    if not table.exists(spark):
        table.append(rows)
        return
    table.reserve_for_batch(spark)
    _publish_staged(spark, table)

    (partition_column,) = table.partition_by
    rows, target = checkpoint_rows(rows), table.read(spark)
    partition_dir = F.concat(
        F.lit(f"{partition_column}="),
        F.coalesce(F.col(partition_column).cast("string"), F.lit(_NULL_PARTITION)),
    )
    if not rows_move:
        target = target.filter(
            partition_dir.isin(
                [name for (name,) in rows.select(partition_dir).distinct().collect()]
            )
        )
    target_candidates = bloom_semi_join(target, rows, keys)
    target_versions = checkpoint_rows(
        target_candidates.select(
            *keys,
            F.struct(*version_columns).alias("_version"),
            partition_dir.alias("_folder"),
        )
    )
    is_newer = F.col("_version").isNull() | (
        F.struct(*version_columns) > F.col("_version")
    )
    source_candidates = lookup_join(
        bloom_semi_join(rows, target_versions, keys), target_versions, keys
    )
    newer_candidates = checkpoint_rows(
        source_candidates.filter(is_newer).drop("_version")
    )
    updates = newer_candidates.filter(F.col("_folder").isNotNull())
    stale_partitions = [
        name for (name,) in updates.select("_folder").distinct().collect()
    ]

    upserts = newer_candidates.drop("_folder").unionByName(
        bloom_anti_join(rows, target_versions, keys)
    )
    needs_rewrite = partition_dir.isin(stale_partitions)
    if stale_partitions:
        unshuffled, shuffled = _exclude_replaced_rows(
            target.filter(needs_rewrite), updates.select(*keys), keys
        )
        clustered_rows = table.arranged(
            shuffled.unionByName(
                upserts.filter(needs_rewrite), allowMissingColumns=True
            )
        )
        # Once staged and journaled, the new data can be recovered even if the write to the table fails.
        _staging_table(table).overwrite(
            unshuffled.unionByName(clustered_rows, allowMissingColumns=True)
        )
        files.write_json(spark, _journal_path(table), stale_partitions)
        _publish_staged(spark, table)
    table.append(upserts.filter(~needs_rewrite))


def _exclude_replaced_rows(
    target: DataFrame, replaced_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged rows in two parts: those that keep their file layout, and the few that needed a shuffle."""
    if replaced_keys.count() <= MAX_BROADCAST_ROWS:
        return anti_join(target, F.broadcast(replaced_keys), keys), target.limit(0)
    candidates = bloom_semi_join(target, replaced_keys, keys)
    return bloom_anti_join(target, replaced_keys, keys), anti_join(
        candidates, replaced_keys, keys
    )


def _staging_table(table: Table) -> Table:
    return replace(table, path=f"{table.path}/_merge/rows", clustered=False)


def _journal_path(table: Table) -> str:
    return f"{table.path}/_merge/pending.json"


def _publish_staged(spark: SparkSession, table: Table) -> None:
    """Overwrite the table's partitions with any staged by this merge or an interrupted one."""
    pending_partitions = files.read_json(spark, _journal_path(table))
    if not pending_partitions:
        return
    staging = _staging_table(table)
    staged_df = staging.read(spark)
    # The staged files are already clustered by partition.
    replace(table, clustered=False).overwrite_partitions(staged_df)
    for partition_dir in pending_partitions:
        if not files.exists(spark, f"{staging.path}/{partition_dir}"):
            empty_df = staged_df.drop(*table.partition_by).filter(F.lit(False))
            empty_df.write.format(table.format).mode("overwrite").save(
                f"{table.path}/{partition_dir}"
            )
    files.write_json(spark, _journal_path(table), [])

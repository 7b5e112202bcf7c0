"""Small-file compaction that does not interrupt a table's streaming readers and writers.

Compacted files are written alongside the originals, and a manifest then redirects :meth:`Table.read` to them.
Nothing is deleted: streaming readers track progress by the original files, and external readers also rely on them.
Files left by an interrupted compaction are not in the manifest and are never read.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources import files
from tillwatch.sources.landing import create_small_df
from tillwatch.sources.tables import COMPACTED_FOLDER, COMPACTIONS_FILE, Table

TARGET_FILE_BYTES = 128 * 2**20


def list_active_files(spark: SparkSession, table: Table) -> DataFrame:
    """List each active, non-empty ``file`` with its partition, ``bytes``, ``rows`` and ``written`` timestamp."""
    metadata_fields = {
        "file": "file_path",
        "bytes": "file_size",
        "written": "file_modification_time",
    }
    df = table.read(spark, F.col("_metadata").alias("_facts"))
    metadata_columns = [
        F.col("_facts")[field].alias(name) for name, field in metadata_fields.items()
    ]
    return df.groupBy(*table.partition_by, *metadata_columns).agg(
        F.count("*").alias("rows")
    )


def compact(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact every partition that has more files than its size requires. The data is unchanged.

    Concurrent compactions of the same table are not supported.
    """
    if table.format == "delta":
        raise ValueError("a Delta table is compacted by its own OPTIMIZE command")
    active_files = (
        list_active_files(spark, table)
        .select("file", "bytes", "written")
        .toArrow()
        .sort_by("written")
        .to_pylist()
    )
    files_by_partition = defaultdict(list)
    for entry, name in zip(
        active_files,
        files.relative_paths(
            spark, table.path, [entry["file"] for entry in active_files]
        ),
    ):
        files_by_partition[
            _get_partition_path(name.removeprefix(f"{COMPACTED_FOLDER}/"), table)
        ].append(entry | {"name": name})

    manifest, plan = table.compactions(spark), []
    for partition, entries in files_by_partition.items():
        if len(entries) <= math.ceil(
            sum(entry["bytes"] for entry in entries) / target_bytes
        ):
            continue
        # Group files in write order so their statistics stay useful for data skipping.
        cumulative_bytes = 0
        first_target = plan[-1]["_target"] + 1 if plan else 0
        for entry in entries:
            plan.append(
                {
                    "_file": entry["file"],
                    "_target": first_target + cumulative_bytes // target_bytes,
                }
            )
            cumulative_bytes += entry["bytes"]
        original_files = [
            entry["name"]
            for entry in entries
            if not entry["name"].startswith(f"{COMPACTED_FOLDER}/")
        ]
        manifest[partition] = {
            "replaces": manifest.get(partition, {}).get("replaces", [])
            + original_files,
            "files": [],
        }
    if plan:
        for name in _write_compacted_files(spark, table, plan):
            manifest[_get_partition_path(name, table)]["files"].append(name)
        files.write_note(spark, f"{table.path}/{COMPACTIONS_FILE}", manifest)


def _write_compacted_files(
    spark: SparkSession, table: Table, plan: list[dict]
) -> list[str]:
    """Write one file per ``_target`` in the plan and return the new files' relative paths."""
    output_dir = f"{table.path}/{COMPACTED_FOLDER}"
    plan_df = create_small_df(spark, plan, "_file string, _target int")
    df = table.read(spark, F.col("_metadata.file_path").alias("_file"))
    pattern = f"{output_dir}/{'*/' * len(table.partition_by)}part-*"
    existing_paths = set(files.glob_paths(spark, pattern))
    to_compact = df.filter(F.col("_file").isin([entry["_file"] for entry in plan]))
    compacted = to_compact.join(broadcast_if_small(plan_df), "_file").repartitionById(
        plan[-1]["_target"] + 1, "_target"
    )
    compacted.drop("_file", "_target").write.save(
        output_dir, table.format, "append", list(table.partition_by)
    )
    return [
        path.rpartition(f"/{COMPACTED_FOLDER}/")[2]
        for path in set(files.glob_paths(spark, pattern)) - existing_paths
    ]


def _get_partition_path(relative_path: str, table: Table) -> str:
    return "/".join(relative_path.split("/")[: len(table.partition_by)])

"""Find near-duplicate 64-bit fingerprints by Hamming distance, using a Gray-order index (Tang et al., 2015).

Fingerprints that are adjacent in Gray order share most of their bits. In a tree built over that order, each node
stores the bits common to all fingerprints below it, excluding those already stored by its ancestors. A search
accumulates the Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the threshold.

Two fingerprints within distance d match on at least one of d + 1 bit slices. Each slice is therefore rotated to the
front in turn and used as the *root* key of a tree. Searches never cross roots, so the index can be partitioned by root.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import is_run_start, concat_ranges
from tillwatch.llm.staging import StagingArea
from tillwatch.operators.components import union_edges
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.ordering import number_rows

FINGERPRINTS_PER_BLOCK = 50_000
_FANOUT = 4
_SEARCH_BATCH_SIZE = 200_000
_TREE_KEY_COLUMNS = ("root", "block", "guest_block")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    staging: StagingArea,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    The input must have distinct ``fingerprint`` values. A root with more than ``block_size`` fingerprints is split
    into blocks in Gray order. Each block then also probes, as ``guest_block``, every earlier block that cannot be
    pruned by their common bits. This bounds the task size without losing any edges.
    """
    entries = _build_gray_entries(fingerprints, max(max_distance + 1, 2))
    large_roots = staging.store(
        entries.groupBy("root")
        .count()
        .filter(F.col("count") > block_size)
        .select("root")
    )
    single_block_columns = {
        "block": F.lit(0),
        "guest_block": F.lit(0),
        "is_guest": F.lit(False),
    }
    if large_roots.isEmpty():
        assignments = entries.withColumns(single_block_columns)
    else:
        large_roots = broadcast_if_small(large_roots)
        assignments = entries.join(large_roots, "root", "left_anti").withColumns(
            single_block_columns
        )
        assignments = assignments.unionByName(
            _assign_search_blocks(
                entries.join(large_roots, "root"), max_distance, block_size
            )
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tree(batches):
            values = batch["fingerprint"].to_numpy()
            is_guest = batch["is_guest"].to_numpy(zero_copy_only=False)
            tree_ids = (
                np.cumsum(
                    is_run_start([batch[name].to_numpy() for name in _TREE_KEY_COLUMNS])
                )
                - 1
            )
            parent = np.arange(len(values))
            for pairs in _search_trees(
                _build_tree_levels(values, tree_ids, np.flatnonzero(~is_guest)),
                values,
                tree_ids,
                max_distance,
            ):
                parent = union_edges(parent, pairs)
            has_edge = values != values[parent]
            yield pa.record_batch(
                {"fingerprint": values[has_edge], "near": values[parent][has_edge]}
            )

    sorted_df = assignments.repartition(*_TREE_KEY_COLUMNS).sortWithinPartitions(
        *_TREE_KEY_COLUMNS, "is_guest", "gray_rank"
    )
    return sorted_df.mapInArrow(search_partition, "fingerprint bigint, near bigint")


def _build_gray_entries(fingerprints: DataFrame, num_slices: int) -> DataFrame:
    """Return one row per fingerprint and slice, with its ``root`` key and the Gray rank of the rotated bits."""
    slice_bits = 64 // num_slices
    entries = (
        fingerprints.select(
            "fingerprint",
            F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1))).alias("slice"),
        )
        .withColumn("turn", F.col("slice") * slice_bits)
        .withColumn(
            "gray_rank",
            F.expr(
                "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
            ),
        )
        .withColumn(
            "root",
            F.shiftrightunsigned("gray_rank", 64 - slice_bits) * num_slices
            + F.col("slice"),
        )
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    return entries.select("root", "gray_rank", "fingerprint")


def _assign_search_blocks(
    entries: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    numbered = number_rows(entries, ["root"], ["gray_rank"], "place")
    block_entries = numbered.withColumn(
        "home", F.expr(f"(place - 1) div {block_size}")
    ).drop("place")
    pattern = F.bit_and("fingerprint")
    blocks = block_entries.groupBy("root", "home").agg(
        pattern, F.bitwise_not(pattern.bitwiseXOR(F.bit_or("fingerprint")))
    )
    block_pairs = (
        blocks.toDF("root", "block", "pattern", "mask")
        .join(blocks.toDF("root", "guest_block", "guest_pattern", "guest_mask"), "root")
        .filter(
            f"block <= guest_block AND bit_count((pattern ^ guest_pattern) & mask & guest_mask) <= {max_distance}"
        )
        .select(
            *_TREE_KEY_COLUMNS,
            F.explode(F.array_distinct(F.array("block", "guest_block"))).alias("home"),
        )
    )
    assignments = block_entries.join(block_pairs, ["root", "home"])
    return assignments.withColumn("is_guest", F.col("home") != F.col("block")).drop(
        "home"
    )


def _rebatch_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tree is split across batches."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        last_tree_start = np.flatnonzero(
            is_run_start([rows[name].to_numpy() for name in _TREE_KEY_COLUMNS])
        )[-1]
        remainder = [rows.slice(last_tree_start)]
        if last_tree_start:
            yield rows.slice(0, last_tree_start)
    yield from remainder


@dataclass
class _TreeLevel:
    """The nodes at one level of all trees. ``mask`` selects the bits of ``pattern`` not covered by an ancestor."""

    pattern: np.ndarray
    mask: np.ndarray
    first_row: np.ndarray
    child_bounds: np.ndarray | None = None


def _build_tree_levels(
    values: np.ndarray, tree_ids: np.ndarray, leaf_rows: np.ndarray
) -> list[_TreeLevel]:
    """Build the tree levels bottom-up from ``leaf_rows``, ending with one node per tree."""
    levels = [_TreeLevel(values[leaf_rows], np.full(len(leaf_rows), -1), leaf_rows)]
    tree_ids = tree_ids[leaf_rows]
    while not is_run_start([tree_ids]).all():
        children = levels[-1]
        child_starts = np.flatnonzero(
            (np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)) % _FANOUT
            == 0
        )
        common_ones = np.bitwise_and.reduceat(
            children.pattern & children.mask, child_starts
        )
        common_mask = common_ones | np.bitwise_and.reduceat(
            ~children.pattern & children.mask, child_starts
        )
        bounds = np.append(child_starts, len(tree_ids))
        children.mask = children.mask & ~np.repeat(common_mask, np.diff(bounds))
        levels.append(
            _TreeLevel(
                common_ones, common_mask, children.first_row[child_starts], bounds
            )
        )
        tree_ids = tree_ids[child_starts]
    return levels


def _search_trees(
    levels: list[_TreeLevel],
    values: np.ndarray,
    tree_ids: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (row, earlier leaf) pairs that share a tree and are within ``max_distance``."""
    stack = [
        (
            len(levels) - 1,
            np.array([np.arange(len(values)), tree_ids, np.zeros_like(tree_ids)]),
        )
    ]
    while stack:
        height, (row, node, distance) = stack.pop()
        level = levels[height]
        distance = distance + np.bitwise_count(
            ((values[row] ^ level.pattern[node]) & level.mask[node]).view(np.uint64)
        )
        is_candidate = (distance <= max_distance) & (level.first_row[node] < row)
        row = row[is_candidate]
        node = node[is_candidate]
        distance = distance[is_candidate]
        if height == 0:
            yield np.array([row, level.first_row[node]])
            continue
        child_starts = level.child_bounds[node]
        child_counts = level.child_bounds[node + 1] - child_starts
        frontier = np.array(
            [
                np.repeat(row, child_counts),
                concat_ranges(child_starts, child_counts),
                np.repeat(distance, child_counts),
            ]
        )
        stack += [
            (height - 1, frontier[:, i : i + _SEARCH_BATCH_SIZE])
            for i in range(0, len(frontier[0]), _SEARCH_BATCH_SIZE)
        ]

"""Exact top-k inner product search using branch-and-bound over dimensions (de Vries et al., 2002).

Candidates are stored in columnar layout, and scores are accumulated one block of dimensions at a time. The product of
the two residual norms is an upper bound on the contribution of the remaining dimensions. A candidate whose upper bound
cannot beat a query's k-th best score is pruned, and its remaining dimensions are never read for that query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.staging import compute_task_count

# Approximate number of vector components per task, for queries and for candidates separately.
COMPONENTS_PER_TILE = 2_000_000
_DIMENSION_BLOCKS = 4
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2_048
# Below this fraction of unpruned pairs, sparse scoring is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 0.05


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_tile: int = COMPONENTS_PER_TILE,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and
    self-matches are excluded. Rows with a null id, a null vector or a non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Queries are deduplicated by id, keeping the smallest vector;
    candidates are not deduplicated. The result is empty if either input is empty. Scores are doubles, which are
    exact for integers as long as the sums stay below 2 ** 53.

    Neither side is broadcast. Each query partition is cogrouped with each candidate partition in a bounded-size tile.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates)
    sizes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, candidates)
    ]
    num_dims = max(1, *(max_length or 0 for _, max_length in sizes))
    num_query_partitions = max(1, -(-sizes[0][0] * num_dims // components_per_tile))
    num_candidate_partitions = compute_task_count(
        queries.sparkSession, sizes[1][0] * num_dims, components_per_tile
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table.sort_by("vec_id"), k, num_dims)

    tiled_queries = queries.select(
        "*",
        _hash_partition_id(num_query_partitions).alias("block"),
        _explode_partition_ids(num_candidate_partitions).alias("share"),
    )
    tiled_candidates = candidates.select(
        "*",
        _explode_partition_ids(num_query_partitions).alias("block"),
        _hash_partition_id(num_candidate_partitions).alias("share"),
    )
    tiles = tiled_queries.groupBy("block", "share").cogroup(
        tiled_candidates.groupBy("block", "share")
    )
    matches = tiles.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, num_dims: int
) -> pa.Table:
    """Return a tile's top-k matches. Candidates are sorted by id, so later ones must exceed the k-th best score."""
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    (query_blocks, query_norms), (candidate_blocks, candidate_norms) = (
        _to_columnar_blocks(query_table, num_dims),
        _to_columnar_blocks(candidate_table, num_dims),
    )
    best_scores = np.full((len(query_ids), k), -np.inf)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    for query_offset in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_batch = slice(query_offset, query_offset + _QUERY_BATCH_SIZE)
        candidate_offset = 0
        while candidate_offset < len(candidate_ids):
            # Start with small batches, because nothing can be pruned until k scores are known.
            candidate_batch = slice(
                candidate_offset,
                candidate_offset
                + max(k + 1, min(candidate_offset, _CANDIDATE_BATCH_SIZE)),
            )
            query_idx, candidate_idx, scores = _score_with_pruning(
                query_blocks[..., query_batch],
                query_norms[:, query_batch],
                candidate_blocks[..., candidate_batch],
                candidate_norms[:, candidate_batch],
                best_scores[query_batch, -1],
            )
            non_self_mask = (
                query_ids[query_batch][query_idx]
                != candidate_ids[candidate_batch][candidate_idx]
            )
            _merge_top_k(
                best_scores[query_batch],
                best_ids[query_batch],
                query_idx[non_self_mask],
                candidate_ids[candidate_batch][candidate_idx[non_self_mask]],
                scores[non_self_mask],
            )
            candidate_offset = candidate_batch.stop
    match_mask = best_scores > -np.inf
    matched_query_ids = np.repeat(query_ids, match_mask.sum(axis=1))
    return pa.table(
        {
            "query_id": matched_query_ids,
            "vec_id": best_ids[match_mask],
            "score": best_scores[match_mask],
        }
    )


def _to_columnar_blocks(
    table: pa.Table, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the components as a (block, dimension, vector) array, and each vector's residual norm after each block."""
    vectors = table["embedding"].combine_chunks()
    block_width = -(-num_dims // _DIMENSION_BLOCKS)
    matrix = np.zeros((len(vectors), _DIMENSION_BLOCKS * block_width))
    matrix[
        np.arange(matrix.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten()
    blocks = np.ascontiguousarray(matrix.T).reshape(
        _DIMENSION_BLOCKS, block_width, len(vectors)
    )
    squared_suffix_norms = np.cumsum(np.square(blocks).sum(axis=1)[::-1], axis=0)[::-1]
    # The tolerance exceeds any rounding error, so rounding never prunes a true match.
    return blocks, np.sqrt(squared_suffix_norms[1:] + 1e-12 * squared_suffix_norms[0])


def _score_with_pruning(
    query_blocks: np.ndarray,
    query_norms: np.ndarray,
    candidate_blocks: np.ndarray,
    candidate_norms: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each pair that exceeds the query's threshold."""
    last_block = len(candidate_blocks) - 1
    active_candidates = np.arange(candidate_blocks.shape[2])
    partial_scores = query_blocks[0].T @ candidate_blocks[0]
    for block in range(len(candidate_blocks)):
        residual_bound = (
            np.outer(query_norms[block], candidate_norms[block, active_candidates])
            if block < last_block
            else 0
        )
        active_mask = partial_scores + residual_bound > thresholds[:, None]
        if (
            block == last_block
            or np.count_nonzero(active_mask) <= _SPARSE_THRESHOLD * active_mask.size
        ):
            break
        if not (candidate_mask := active_mask.any(axis=0)).all():
            active_candidates = active_candidates[candidate_mask]
            partial_scores = partial_scores[:, candidate_mask]
        partial_scores += (
            query_blocks[block + 1].T
            @ candidate_blocks[block + 1][:, active_candidates]
        )
    query_idx, active_idx = np.nonzero(active_mask)
    candidate_idx = active_candidates[active_idx]
    scores = partial_scores[query_idx, active_idx]
    for next_block in range(block + 1, len(candidate_blocks)):
        scores += np.einsum(
            "dp,dp->p",
            query_blocks[next_block][:, query_idx],
            candidate_blocks[next_block][:, candidate_idx],
        )
        residual_bound = (
            query_norms[next_block, query_idx]
            * candidate_norms[next_block, candidate_idx]
            if next_block < last_block
            else 0
        )
        active_mask = scores + residual_bound > thresholds[query_idx]
        query_idx = query_idx[active_mask]
        candidate_idx = candidate_idx[active_mask]
        scores = scores[active_mask]
    return query_idx, candidate_idx, scores


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new matches into each query's top-k results, in place."""
    num_queries, k = best_scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    candidate_ids = np.append(best_ids, candidate_ids)
    scores = np.append(best_scores, scores)
    order = np.lexsort((candidate_ids, -scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_idx], candidate_ids[top_idx]

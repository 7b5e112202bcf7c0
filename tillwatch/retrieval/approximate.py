"""Approximate nearest neighbour search for vector sets that are too large for an all-pairs comparison.

As in an inverted file (IVF) index, the n vectors are clustered by direction into about sqrt(n) cells, and each query
probes only its nearest cells. The number of probes needed depends on the data, so it is estimated by running an exact
search for a small sample of vectors and looking up the cells of their true neighbours.

Each probe shuffles one copy of the query vector. Poorly clustered data requires probing most cells. In that case exact
search, which replicates each vector at most once per large block, is both cheaper and more accurate.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.ordering import repartition_if_small
from tillwatch.retrieval.exact import (
    QUERIES_PER_TILE,
    TOP_K,
    explode_hits,
    rank_hits,
    search_cells,
    with_hits,
)
from tillwatch.retrieval.scorers import InnerProduct, as_matrix
from tillwatch.sources.workspace import checkpoint_rows

TARGET_RECALL = 0.98
# Bounds the broadcast data: the cell centroids and cell sizes.
MAX_CELLS = 65_536
RECALL_SAMPLE_SIZE = 500
ITEMS_PER_TILE = 50_000
MAX_PROBED_FRACTION = 0.25

_TRAINING_VECTORS_PER_CELL = 100
_CLUSTERING_ITERATIONS = 6
_MAX_DISTANCES_IN_MEMORY = 2_000_000
_SEED = 42


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int = TOP_K,
    target_recall: float = TARGET_RECALL,
    items_per_tile: int = ITEMS_PER_TILE,
    queries_per_tile: int = QUERIES_PER_TILE,
    max_probed_share: float = MAX_PROBED_FRACTION,
) -> DataFrame:
    """Find each vector's ``k`` approximate nearest neighbours, excluding itself, ranked by exact inner product.

    Expects an ``id`` and a valid vector ``item`` per row. Returns ``request_id``, ``hit_rank``, ``id`` and ``score``
    with a recall of about ``target_recall``. Falls back to exact search if that recall requires probing more than
    ``max_probed_share`` of the cells.
    """
    # Among duplicate vectors, only the first k + 1 IDs can be returned as neighbours. All of them are still queried.
    # Spark applies the limit in each task before the shuffle, so heavy duplication does not skew a partition.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("item"), "item").orderBy("id")
    )
    corpus = checkpoint_rows(
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    centroids = _fit_centroids(corpus)
    num_probes = _estimate_probe_count(corpus, centroids, k, target_recall)
    if centroids is None or num_probes > max_probed_share * len(centroids):
        queries = vectors.select(
            F.col("id").alias("request_id"), F.col("item").alias("query")
        )
        candidates = explode_hits(with_hits(queries, corpus, InnerProduct, k + 1), "id")
    else:
        # No cell is empty, so probing k + 1 cells guarantees k candidates besides the query itself.
        candidates = _search_nearest_cells(
            vectors,
            corpus,
            centroids,
            max(num_probes, k + 1),
            k + 1,
            items_per_tile,
            queries_per_tile,
        )
    return _rank_neighbours(candidates, k).select(
        "request_id", "hit_rank", "id", "score"
    )


def _search_nearest_cells(
    vectors: DataFrame,
    corpus: DataFrame,
    centroids: np.ndarray,
    num_probes: int,
    k: int,
    items_per_tile: int,
    queries_per_tile: int,
) -> DataFrame:
    """Return each vector's top ``k`` items in each of its ``num_probes`` nearest cells."""
    corpus_cells = checkpoint_rows(_with_cells(corpus, centroids, 1)).select(
        "id", "item", F.explode("cells").alias("cell")
    )
    query_cells = checkpoint_rows(_with_cells(vectors, centroids, num_probes)).select(
        F.col("id").alias("request_id"),
        F.col("item").alias("query"),
        F.explode("cells").alias("cell"),
    )
    partition_counts = F.broadcast(
        corpus_cells.select("cell", "id")
        .unionByName(query_cells.select("cell", "request_id"), allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            (F.floor(F.count("id") / items_per_tile) + 1).alias("corpus_parts"),
            (F.floor(F.count("request_id") / queries_per_tile) + 1).alias(
                "query_parts"
            ),
        )
    )
    return search_cells(
        query_cells.join(partition_counts, "cell"),
        corpus_cells.join(partition_counts, "cell"),
        InnerProduct,
        k,
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return rank_hits(candidates.filter(F.col("id") != F.col("request_id")), k)


def _fit_centroids(corpus: DataFrame) -> np.ndarray | None:
    """Return the k-means centroids of the non-empty cells, or ``None`` if the corpus is too small for two cells."""
    corpus_size = corpus.count()
    num_cells = min(math.isqrt(corpus_size), MAX_CELLS)
    if num_cells < 2:
        return None
    training_sample = corpus.sample(
        min(1.0, num_cells * _TRAINING_VECTORS_PER_CELL / corpus_size), seed=_SEED
    )
    unit_vectors = Normalizer(inputCol="vector", outputCol="features").transform(
        training_sample.select(array_to_vector(F.col("item")).alias("vector"))
    )
    model = KMeans(
        k=num_cells, initMode="random", maxIter=_CLUSTERING_ITERATIONS, seed=_SEED
    ).fit(unit_vectors)
    return np.array(model.clusterCenters())[np.flatnonzero(model.summary.clusterSizes)]


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each L2-normalised vector to each centroid, minus a per-vector constant."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (centroids**2).sum(axis=1) - 2 * (
        vectors / np.where(norms > 0, norms, 1)
    ) @ centroids.T


def _find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, num_nearest: int
) -> np.ndarray:
    num_nearest = min(num_nearest, len(centroids))
    chunks = np.array_split(
        vectors, math.ceil(len(vectors) * len(centroids) / _MAX_DISTANCES_IN_MEMORY)
    )
    return np.concatenate(
        [
            _centroid_distances(chunk, centroids)
            .argpartition(num_nearest - 1)[:, :num_nearest]
            .copy()
            for chunk in chunks
        ]
    )


def _with_cells(
    vectors: DataFrame, centroids: np.ndarray, num_nearest: int
) -> DataFrame:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _find_nearest_cells(
                as_matrix(batch["item"]), broadcast_centroids.value, num_nearest
            )
            offsets = np.arange(0, cells.size + 1, cells.shape[1])
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    return repartition_if_small(vectors).mapInArrow(
        assign_cells,
        vectors.withColumn("cells", F.lit(None).cast("array<bigint>")).schema,
    )


def _estimate_probe_count(
    corpus: DataFrame, centroids: np.ndarray | None, k: int, target_recall: float
) -> int:
    """Estimate how many cells a query must probe to reach ``target_recall``, using exact search for sampled queries."""
    if centroids is None:
        return 1
    query_sample = corpus.orderBy(F.xxhash64("id")).limit(RECALL_SAMPLE_SIZE).toArrow()
    query_ids = query_sample["id"].to_numpy()
    queries = query_sample["item"].combine_chunks()
    broadcast_centroids = corpus.sparkSession.sparkContext.broadcast(centroids)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = (
            _centroid_distances(as_matrix(queries), broadcast_centroids.value)
            .argsort()
            .argsort()
            + 1
        )
        for batch in batches:
            hits = InnerProduct(pa.table(batch)).best(queries, k + 1)
            ids, scores = hits.flatten().flatten()
            query_indices = hits.value_parent_indices().to_numpy()
            hit_cells = _find_nearest_cells(
                as_matrix(batch["item"].take(pc.index_in(ids, batch["id"]))),
                broadcast_centroids.value,
                1,
            )
            columns = {
                "request_id": query_ids[query_indices],
                "id": ids,
                "score": scores,
            }
            yield pa.record_batch(
                {**columns, "cell_rank": cell_ranks[query_indices, hit_cells[:, 0]]}
            )

    candidates = corpus.mapInArrow(
        search_partition, "request_id bigint, id bigint, score double, cell_rank bigint"
    )
    return (
        _rank_neighbours(candidates, k)
        .agg(F.percentile_approx("cell_rank", target_recall))
        .first()[0]
    )

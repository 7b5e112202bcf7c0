"""Exact top-k search.

Queries have a unique ``request_id`` and a ``query``; a corpus has ``id`` and ``item``. Queries and items are arrays:
vectors or token lists. The cross join is never materialized: tasks score corpus blocks and emit only the top hits.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.ordering import repartition_if_small
from tillwatch.retrieval.scorers import Scorer

TOP_K = 3
# Broadcast threshold for the corpus, and the block size used to split a larger one.
MAX_BLOCK_BYTES = 32 * 2**20
QUERIES_PER_TILE = 100_000

_HITS_SCHEMA = "array<struct<id: bigint, score: double>>"
_TILE_KEYS = ("cell", "query_part", "corpus_part")


def with_hits(
    queries: DataFrame,
    corpus: DataFrame,
    scorer: type[Scorer],
    k: int = TOP_K,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Replace ``query`` with ``hits``: the top ``k`` items by descending score, then id. Null queries get no hits.

    The corpus size is estimated first. If it fits in one block, it is broadcast to avoid shuffling the queries.
    """
    corpus_bytes = corpus.agg(F.sum(_estimate_item_bytes(corpus))).first()[0] or 0
    if 0 < corpus_bytes <= max_block_bytes:
        return _search_broadcast(queries, corpus, scorer, k)

    non_null_queries = queries.filter(F.col("query").isNotNull())
    tiling_columns = {
        "cell": F.lit(0),
        "query_parts": F.lit(
            max(1, math.ceil(non_null_queries.count() / QUERIES_PER_TILE))
        ),
        "corpus_parts": F.lit(max(1, math.ceil(corpus_bytes / max_block_bytes))),
    }
    candidates = search_cells(
        non_null_queries.withColumns(tiling_columns),
        corpus.withColumns(tiling_columns),
        scorer,
        k,
    )
    sorted_hits = F.array_sort(
        F.collect_list(F.struct("hit_rank", F.struct("id", "score").alias("hit")))
    )
    hits = (
        rank_hits(candidates, k)
        .groupBy("request_id")
        .agg(sorted_hits["hit"].alias("hits"))
    )
    joined = queries.drop("query").join(hits, "request_id", "left")
    return joined.withColumn("hits", F.coalesce("hits", F.array().cast(_HITS_SCHEMA)))


def explode_hits(results: DataFrame, id_column: str) -> DataFrame:
    """Explode ``hits`` into one row per request and hit, with a 1-based rank."""
    return results.select(
        "request_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        "request_id",
        (F.col("place") + 1).alias("hit_rank"),
        F.col("hit.id").alias(id_column),
        "hit.score",
    )


def search_cells(
    queries: DataFrame, corpus: DataFrame, scorer: type[Scorer], k: int
) -> DataFrame:
    """Score each query against the items in the same ``cell`` and return ``request_id``, ``id`` and ``score``.

    Each cell is split into ``query_parts`` x ``corpus_parts`` tiles of bounded size. Each tile emits its top ``k``
    items per query, so the result is a superset of the cell's top ``k``.
    """

    def hash_bucket(key: str, num_buckets_column: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(num_buckets_column)).cast("int")

    def explode_buckets(num_buckets_column: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.col(num_buckets_column).cast("int") - 1)
        )

    def search_tile(tile_queries: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(tile_queries) and len(block)):
            return pa.schema(
                {"request_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        hits = scorer(block).best(tile_queries["query"].combine_chunks(), k)
        ids, scores = hits.flatten().flatten()
        request_ids = tile_queries["request_id"].take(hits.value_parent_indices())
        return pa.table({"request_id": request_ids, "id": ids, "score": scores})

    query_tiles = queries.select(
        "cell",
        hash_bucket("request_id", "query_parts").alias("query_part"),
        explode_buckets("corpus_parts").alias("corpus_part"),
        "request_id",
        "query",
    )
    corpus_tiles = corpus.select(
        "cell",
        explode_buckets("query_parts").alias("query_part"),
        hash_bucket("id", "corpus_parts").alias("corpus_part"),
        "id",
        "item",
    )
    tiles = query_tiles.groupBy(*_TILE_KEYS).cogroup(corpus_tiles.groupBy(*_TILE_KEYS))
    return tiles.applyInArrow(search_tile, "request_id bigint, id bigint, score double")


def rank_hits(candidates: DataFrame, k: int) -> DataFrame:
    """Add ``hit_rank`` and keep the top ``k`` rows per request."""
    window = Window.partitionBy("request_id").orderBy(F.desc("score"), "id")
    return candidates.withColumn("hit_rank", F.row_number().over(window)).filter(
        F.col("hit_rank") <= k
    )


def _estimate_item_bytes(corpus: DataFrame) -> Column:
    item_type = dict(corpus.dtypes)["item"]
    string_bytes = (
        F.octet_length(F.array_join("item", "")) if item_type == "array<string>" else 0
    )
    return (16 if "struct" in item_type else 8) * (F.size("item") + 1) + string_bytes


def _search_broadcast(
    queries: DataFrame, corpus: DataFrame, scorer: type[Scorer], k: int
) -> DataFrame:
    broadcast_corpus = queries.sparkSession.sparkContext.broadcast(
        corpus.select("id", "item").toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = scorer(broadcast_corpus.value)
        for batch in batches:
            yield batch.drop_columns("query").append_column(
                "hits", index.best(batch["query"], k)
            )

    return repartition_if_small(queries).mapInArrow(
        search_batches,
        queries.drop("query").withColumn("hits", F.lit(None).cast(_HITS_SCHEMA)).schema,
    )

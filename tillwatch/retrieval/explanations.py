"""Answers to explanation requests, backed by the notes of the knowledge base."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.text import words
from tillwatch.functions.vectors import DIMENSIONS, is_valid_vector
from tillwatch.functions.wording import (
    HIGH_RISK_THRESHOLD,
    build_explanation_text,
    build_query_text,
)
from tillwatch.operators.joins import salted_lookup_join
from tillwatch.operators.requests import EXPLAIN
from tillwatch.retrieval.encoders import Encoder, SparseTermEncoder
from tillwatch.retrieval.exact import MAX_BLOCK_BYTES, TOP_K, explode_hits, with_hits
from tillwatch.retrieval.scorers import InnerProduct, SparseProduct, WordCosine
from tillwatch.sources.workspace import checkpoint_rows

SOURCE_COLUMNS = tuple(f"source_{rank}" for rank in range(1, TOP_K + 1))
RESPONSE_COLUMNS = (
    "request_id",
    "transaction_id",
    "explanation",
    *SOURCE_COLUMNS,
    "confidence",
)
# Mean hit score that maps to a confidence of 1.0.
FULL_CONFIDENCE_SCORE = 10


def search_notes_by_vector(
    requests: DataFrame, notes: DataFrame, k: int = TOP_K, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the top ``k`` notes by inner product for each request with a valid vector."""
    return explode_hits(
        _with_note_hits(
            requests.select("request_id", "query_vector"), notes, k, dimensions
        ),
        "doc_id",
    )


def search_notes_by_words(
    requests: DataFrame, notes: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` notes by bag-of-words cosine similarity for each request with an amount and a merchant."""
    queries = _build_query_texts(requests).select(
        "request_id", words("text").alias("query")
    )
    corpus = notes.select(F.col("doc_id").alias("id"), words("doc_text").alias("item"))
    return explode_hits(with_hits(queries, corpus, WordCosine, k), "doc_id")


def search_notes_by_encoder(
    requests: DataFrame, doc_vectors: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` nearest documents embedded by ``encoder`` for each request with an amount and a merchant."""
    return explode_hits(
        _with_encoded_hits(_build_query_texts(requests), doc_vectors, encoder, k),
        "doc_id",
    )


def explain(
    requests: DataFrame, notes: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Build a response for each valid request: a risk explanation, the nearest notes and a score-based confidence."""
    return _build_responses(
        _with_note_hits(
            _prepare_requests(requests, F.col("query_vector")), notes, TOP_K, dimensions
        )
    )


def explain_by_words(
    requests: DataFrame, doc_vectors: DataFrame, encoder: Encoder
) -> DataFrame:
    """Like :func:`explain`, but retrieve notes by encoding each request's query text with ``encoder``."""
    return _build_responses(
        _with_encoded_hits(
            _prepare_requests(requests, build_query_text().alias("text")),
            doc_vectors,
            encoder,
            TOP_K,
        )
    )


def with_source_texts(
    responses: DataFrame, notes: DataFrame, max_broadcast_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Add ``sources``, the texts of the cited notes in rank order.

    Most responses cite the same few notes, so the join key is skewed. Broadcast the texts if small; otherwise salt.
    """
    notes_bytes = (
        notes.agg(F.sum(F.coalesce(F.octet_length("doc_text"), F.lit(0)) + 16)).first()[
            0
        ]
        or 0
    )
    enriched = responses = (
        responses if notes_bytes <= max_broadcast_bytes else checkpoint_rows(responses)
    )
    for source in SOURCE_COLUMNS:
        texts = notes.select(
            F.col("doc_id").alias(source), F.col("doc_text").alias(f"{source}_text")
        )
        if notes_bytes <= max_broadcast_bytes:
            enriched = enriched.join(F.broadcast(texts), source, "left")
        else:
            texts_with_counts = texts.join(responses.groupBy(source).count(), source)
            enriched = salted_lookup_join(
                enriched, texts_with_counts, source, size="count", salt_by="request_id"
            ).drop("count")
    texts = F.slice(
        F.array(*[f"{source}_text" for source in SOURCE_COLUMNS]),
        1,
        F.size(F.array_compact(F.array(*SOURCE_COLUMNS))),
    )
    return enriched.select(*responses.columns, texts.alias("sources"))


def summarize_source_usage(
    requests: DataFrame, notes: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return citation counts and the average score for each note, including uncited notes."""
    valid_requests = EXPLAIN.accepted(requests).select(
        "request_id", "fraud_probability", "query_vector"
    )
    counts = {
        "citations": F.count("*"),
        "first_citations": F.count_if(F.col("place") == 0),
        "high_risk_citations": F.count_if(
            F.col("fraud_probability") > HIGH_RISK_THRESHOLD
        ),
    }
    usage = (
        _with_note_hits(valid_requests, notes, TOP_K, dimensions)
        .select("fraud_probability", F.posexplode("hits").alias("place", "hit"))
        .groupBy(F.col("hit.id").alias("doc_id"))
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.avg("hit.score").alias("avg_score"),
        )
    )
    all_notes = notes.select(
        "doc_id", is_valid_vector("doc_vector", dimensions).alias("is_indexed")
    )
    return all_notes.join(usage, "doc_id", "left").fillna(0, subset=list(counts))


def _prepare_requests(requests: DataFrame, query: Column) -> DataFrame:
    explanation = build_explanation_text().alias("explanation")
    return EXPLAIN.accepted(requests).select(
        "request_id", "transaction_id", explanation, query
    )


def _build_responses(results: DataFrame) -> DataFrame:
    scores = F.col("hits.score")
    mean_score = F.try_divide(
        F.aggregate(scores, F.lit(0.0), lambda total, score: total + score),
        F.size(scores),
    )
    confidence = F.when(
        F.size(scores) > 0, F.least(mean_score / FULL_CONFIDENCE_SCORE, F.lit(1.0))
    )
    sources = {
        name: F.get("hits", index)["id"] for index, name in enumerate(SOURCE_COLUMNS)
    }
    return results.withColumns({**sources, "confidence": confidence}).select(
        *RESPONSE_COLUMNS
    )


def _with_encoded_hits(
    texts: DataFrame, doc_vectors: DataFrame, encoder: Encoder, k: int
) -> DataFrame:
    queries = encoder.encode(texts).withColumnRenamed("vector", "query")
    corpus = doc_vectors.select(
        F.col("doc_id").alias("id"), F.col("vector").alias("item")
    )
    return with_hits(
        queries,
        corpus,
        SparseProduct if isinstance(encoder, SparseTermEncoder) else InnerProduct,
        k,
    )


def _build_query_texts(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(
        is_finite("amount") & F.col("merchant").isNotNull()
    )
    return valid_requests.select("request_id", build_query_text().alias("text"))


def _with_note_hits(
    requests: DataFrame, notes: DataFrame, k: int, dimensions: int
) -> DataFrame:
    query = F.when(is_valid_vector("query_vector", dimensions), F.col("query_vector"))
    corpus = notes.filter(is_valid_vector("doc_vector", dimensions)).select(
        F.col("doc_id").alias("id"), F.col("doc_vector").alias("item")
    )
    return with_hits(
        requests.withColumn("query", query).drop("query_vector"),
        corpus,
        InnerProduct,
        k,
    )

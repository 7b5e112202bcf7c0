"""Queries for prediction explanations and the retrieval of supporting notes and similar cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.vectors import is_valid_vector
from tillwatch.jobs.serving import (
    process_explanation_requests,
    process_text_explanation_requests,
    index_documents,
    index_notes,
)
from tillwatch.plans.inputs import create_lake
from tillwatch.retrieval import explanations
from tillwatch.retrieval.approximate import find_nearest_neighbours
from tillwatch.sources.landing import read_landed


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a risk summary, the top three notes and a confidence score for each valid explanation request."""
    lake = create_lake(spark)
    responses_table = lake.table("responses")
    process_explanation_requests(
        *_read_requests_and_notes(spark, data_dir),
        responses_table,
        lake.table("rejected_requests"),
    )
    return responses_table.read(spark).select(*explanations.RESPONSE_COLUMNS)


def explain_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process valid explanation requests without precomputed vectors, and include the text of the three cited notes."""
    lake, (requests, notes) = create_lake(spark), _read_requests_and_notes(
        spark, data_dir
    )
    responses_table = lake.table("responses")
    process_text_explanation_requests(
        requests, notes, responses_table, lake.table("rejected_requests")
    )
    source_text_cols = [
        F.get("sources", i).alias(f"source_text_{i + 1}")
        for i in range(len(explanations.SOURCE_COLUMNS))
    ]
    return responses_table.read(spark).select(
        *explanations.RESPONSE_COLUMNS[:-1], *source_text_cols, "confidence"
    )


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three notes for each request by exact inner product search."""
    return explanations.search_notes_by_vector(
        *_read_requests_and_notes(spark, data_dir)
    )


def text_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three notes for each request by lexical search, for use when no encoder is available."""
    return explanations.search_notes_by_words(
        *_read_requests_and_notes(spark, data_dir)
    )


def knowledge_source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise citations and retrieval scores per note, including notes that no explanation cites."""
    return explanations.summarize_source_usage(
        *_read_requests_and_notes(spark, data_dir)
    )


def approx_vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours for each request from among the other requests."""
    requests = read_landed(spark, data_dir, "explain_requests").filter(
        is_valid_vector("query_vector")
    )
    vectors = requests.select(
        F.col("request_id").alias("id"), F.col("query_vector").alias("item")
    )
    return find_nearest_neighbours(vectors).withColumnRenamed("id", "neighbor_id")


def embed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a 384-dimensional embedding of each document's full text."""
    embeddings_table = create_lake(spark).table("document_vectors")
    index_documents(read_landed(spark, data_dir, "documents"), embeddings_table)
    return embeddings_table.read(spark)


def embedded_note_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the notes and request text with the same encoder, and return the top three notes for each request.

    Intended for requests and notes that have no precomputed vectors.
    """
    requests, notes = _read_requests_and_notes(spark, data_dir)
    embeddings_table = create_lake(spark).table("note_vectors")
    encoder = index_notes(notes, embeddings_table)
    return explanations.search_notes_by_encoder(
        requests, embeddings_table.read(spark), encoder
    )


def _read_requests_and_notes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, data_dir, "explain_requests"), read_landed(
        spark, data_dir, "knowledge_docs"
    )

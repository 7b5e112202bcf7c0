"""Tests for the text encoders and for similarity search against brute-force baselines."""

import math
import re
from collections import Counter
from heapq import nlargest

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import Inbox, create_landed_df
from tests.compare import assert_rows_equal, assert_tables_equal
from tillwatch.functions.text import words
from tillwatch.functions.wording import build_query_text
from tillwatch.jobs.serving import get_encoder_path, index_documents, index_notes
from tillwatch.plans import retrieval
from tillwatch.retrieval.approximate import find_nearest_neighbours
from tillwatch.retrieval.encoders import (
    SENTENCE_DIMENSIONS,
    PassageEncoder,
    TermEncoder,
)
from tillwatch.retrieval.exact import MAX_BLOCK_BYTES, explode_hits, with_hits
from tillwatch.retrieval.explanations import explain, with_source_texts
from tillwatch.retrieval.scorers import InnerProduct, WordCosine
from tillwatch.sources.landing import read_landed, create_small_df


def create_corpus_df(spark, vectors):
    return create_small_df(
        spark,
        [{"id": i, "item": vector} for i, vector in enumerate(vectors)],
        "id long, item array<float>",
    )


def validate_hits_and_get_recall(hits, vectors):
    """Assert that each vector has three distinct, correctly scored and ranked hits (excluding itself); return recall@3."""
    hits = hits.set_axis(["request_id", "hit_rank", "id", "score"], axis=1)
    matrix = np.stack(vectors).astype(float)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = vectors.index.get_indexer(hits.request_id)
    hit_indices = vectors.index.get_indexer(hits.id)
    assert (
        np.allclose(hits.score, scores[query_indices, hit_indices])
        and not hits.duplicated(["request_id", "id"]).any()
    )
    sorted_hits = hits.sort_values(
        ["request_id", "score", "id"], ascending=[True, False, True]
    )
    assert sorted_hits.hit_rank.tolist() == [1, 2, 3] * len(vectors)
    return (hits.score >= np.sort(scores)[query_indices, -3] - 1e-9).mean()


@pytest.mark.parametrize(
    "max_block_bytes", [MAX_BLOCK_BYTES, 4_000], ids=["broadcast", "in blocks"]
)
def test_exact_search_breaks_ties_by_id(spark, max_block_bytes):
    rng = np.random.default_rng(5)
    items = rng.normal(size=(13, 64)).astype(np.float32)[rng.integers(13, size=61)]
    queries = [*rng.normal(size=(30, 64)).astype(np.float32), np.zeros(64, np.float32)]
    expected = []
    for request_id, query in enumerate(queries):
        scored = sorted(
            (-math.fsum(query.astype(float) * item), item_id)
            for item_id, item in enumerate(items)
        )
        expected += [
            (request_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(scored[:3], start=1)
        ]
    queries_df = create_corpus_df(spark, [*queries, None]).toDF("request_id", "query")
    results = with_hits(
        queries_df,
        create_corpus_df(spark, items),
        InnerProduct,
        max_block_bytes=max_block_bytes,
    )
    assert_rows_equal(explode_hits(results, "id"), expected)


def test_empty_corpus_returns_no_hits(spark):
    queries_df = create_corpus_df(spark, [[1.0]]).toDF("request_id", "query")
    assert_rows_equal(
        with_hits(queries_df, create_corpus_df(spark, []), InnerProduct), [(0, [])]
    )


def test_text_retrieval_returns_top_hits_by_cosine_similarity(spark, tiny_data):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    def cosine_similarity(query, note):
        dot_product = sum(count * note[term] for term, count in query.items())
        return dot_product and dot_product / math.hypot(*query.values()) / math.hypot(
            *note.values()
        )

    notes = {
        note.doc_id: count_terms(note.doc_text)
        for note in read_landed(spark, tiny_data, "knowledge_docs").collect()
    }
    queries = {
        request.request_id: count_terms(
            f"fraud prediction amount {request.amount} merchant {request.merchant}"
        )
        for request in read_landed(spark, tiny_data, "explain_requests")
        .dropna(subset=["amount", "merchant"])
        .collect()
    }
    expected = [
        (request_id, rank, score)
        for request_id, query in queries.items()
        for rank, score in enumerate(
            nlargest(3, (cosine_similarity(query, note) for note in notes.values())),
            start=1,
        )
    ]
    hits = retrieval.text_retrieval(spark, tiny_data)
    assert_rows_equal(hits.drop("doc_id"), expected)
    assert all(
        hit.score
        == pytest.approx(cosine_similarity(queries[hit.request_id], notes[hit.doc_id]))
        for hit in hits.collect()
    )


@pytest.mark.parametrize(
    "max_block_bytes", [MAX_BLOCK_BYTES, 10], ids=["broadcast", "in blocks"]
)
def test_search_excludes_texts_without_term_overlap(spark, max_block_bytes):
    def create_tokenized_df(texts, *column_names):
        df = create_small_df(
            spark,
            [{"id": i, "text": text} for i, text in enumerate(texts)],
            "id long, text string",
        )
        return df.select("id", words("text")).toDF(*column_names)

    queries = create_tokenized_df(["A, a!", "unknown", ""], "request_id", "query")
    corpus = create_tokenized_df([None, "b", "a b a b a b b"], "id", "item")
    results = with_hits(queries, corpus, WordCosine, max_block_bytes=max_block_bytes)
    assert_rows_equal(explode_hits(results, "id"), [(0, 1, 2, 0.6)])


def test_approximate_search_has_high_recall_without_exact_fallback(
    spark, small_data, monkeypatch
):
    monkeypatch.delattr("tillwatch.retrieval.approximate.with_hits")
    vectors = (
        pd.read_parquet(f"{small_data}/explain_requests.parquet")
        .set_index("request_id")
        .query_vector.dropna()
    )
    hits = retrieval.approx_vector_topk(spark, small_data).toPandas()
    assert validate_hits_and_get_recall(hits, vectors[vectors.map(len) == 64]) >= 0.95


@pytest.mark.parametrize(
    "options, recall",
    [({"max_probed_share": 1}, 0.95), ({}, 1)],
    ids=["by cells", "exactly"],
)
def test_nearest_neighbour_recall_on_unclustered_vectors_with_duplicates(
    spark, options, recall
):
    rng = np.random.default_rng(6)
    matrix = (rng.normal(size=(600, 16)) * rng.uniform(0.2, 3, size=(600, 1))).astype(
        np.float32
    )
    matrix[::3], matrix[1:40:3] = matrix[0], 0
    hits = find_nearest_neighbours(
        create_corpus_df(spark, matrix),
        items_per_tile=20,
        queries_per_tile=300,
        **options,
    ).toPandas()
    assert validate_hits_and_get_recall(hits, pd.Series(list(matrix))) >= recall


@pytest.mark.parametrize("size", [0, 1, 3, 5])
def test_small_corpus_returns_up_to_three_neighbours_per_vector(spark, size):
    assert find_nearest_neighbours(
        create_corpus_df(spark, [[1.0, 0.0]] * size)
    ).count() == size * min(3, size - 1)


def test_document_embeddings_are_l2_normalized(spark, tiny_data):
    vectors = (
        retrieval.embed_corpus(spark, tiny_data)
        .toPandas()
        .set_index("doc_id")
        .vector.sort_index()
    )
    texts = (
        pd.read_parquet(f"{tiny_data}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )
    assert np.stack(vectors).shape == (len(texts), SENTENCE_DIMENSIONS)
    assert np.allclose(
        np.linalg.norm(np.stack(vectors), axis=1),
        texts.fillna("").str.contains(r"[^\W_]"),
        atol=1e-6,
    )


def test_saved_encoder_retrieves_document_from_partial_text(spark, tiny_data, lake):
    documents = read_landed(spark, tiny_data, "documents")
    vector_table = lake.table("vectors")
    index_documents(documents, vector_table)
    encoder = TermEncoder.load(get_encoder_path(vector_table))
    assert_tables_equal(encoder.encode(documents), vector_table.read(spark))

    partial_documents = documents.filter(F.length("text") > 200).withColumn(
        "text", F.expr("right(text, length(text) DIV 2)")
    )
    queries = encoder.encode(partial_documents).toDF("request_id", "query")
    results = with_hits(
        queries, vector_table.read(spark).toDF("id", "item"), InnerProduct
    )
    assert (
        results.agg(
            F.avg(F.array_contains("hits.id", F.col("request_id")).cast("int"))
        ).first()[0]
        >= 0.95
    )


def test_embedding_retrieval_ranks_matching_merchant_note_first(spark, tmp_path):
    merchants = ["Harbour Books", "Night Owl Games", "Quick Cash"]
    notes = [
        {"doc_id": i, "doc_text": f"Fraud at merchant {name} rose."}
        for i, name in enumerate(merchants)
    ]
    requests = [
        {"request_id": i, "amount": 5.0, "merchant": name}
        for i, name in enumerate([*merchants, None])
    ]
    Inbox(spark, tmp_path, "knowledge_docs").deliver(
        [*notes, {"doc_id": 9, "doc_text": None}]
    )
    Inbox(spark, tmp_path, "explain_requests").deliver(requests)
    hits = retrieval.embedded_note_retrieval(spark, str(tmp_path))
    assert_rows_equal(
        hits.filter("hit_rank = 1").select("request_id", "doc_id"),
        [(0, 0), (1, 1), (2, 2)],
    )


def words_in(text):
    return set(re.findall(r"[^\W_]+", text.lower()))


def test_embedding_retrieval_matches_unhashed_idf_top_three(spark, small_data):
    note_terms = (
        pd.read_parquet(f"{small_data}/knowledge_docs.parquet")
        .set_index("doc_id")
        .doc_text.dropna()
        .map(words_in)
    )
    term_matrix = pd.crosstab(
        note_terms.explode().index, note_terms.explode().to_numpy()
    )
    idf = np.log((len(term_matrix) + 1) / (term_matrix.sum() + 1)) + 1
    vectors = (term_matrix * idf).div(
        np.linalg.norm(term_matrix * idf, axis=1), axis=0
    ) * idf
    queries = dict(
        read_landed(spark, small_data, "explain_requests")
        .select("request_id", build_query_text())
        .collect()
    )

    def is_in_exact_top_three(hit):
        scores = vectors[
            vectors.columns.intersection(words_in(queries[hit.request_id]))
        ].sum(axis=1)
        return scores[hit.doc_id] >= scores.nlargest(3).iloc[-1] - 1e-9

    assert (
        np.mean(
            list(
                map(
                    is_in_exact_top_three,
                    retrieval.embedded_note_retrieval(spark, small_data).collect(),
                )
            )
        )
        >= 0.98
    )


def test_explain_from_text_cites_matching_merchant_notes(spark, small_data):
    notes = (
        pd.read_parquet(f"{small_data}/knowledge_docs.parquet")
        .set_index("doc_id")
        .doc_text
    )
    merchants = (
        pd.read_parquet(f"{small_data}/explain_requests.parquet")
        .set_index("request_id")
        .merchant
    )
    responses = (
        retrieval.explain_from_text(spark, small_data)
        .toPandas()
        .set_index("request_id")
    )
    hits = (
        retrieval.embedded_note_retrieval(spark, small_data)
        .toPandas()
        .pivot(index="request_id", columns="hit_rank")
    )
    sources = responses[["source_1", "source_2", "source_3"]]
    assert np.array_equal(sources, hits.doc_id.loc[responses.index])
    assert np.allclose(
        responses.confidence, hits.score.loc[responses.index].mean(axis=1) / 10
    )
    assert list(responses.source_text_2) == list(notes[responses.source_2])

    note_terms = notes.dropna().map(words_in)
    merchant_terms = {
        request_id: terms
        for request_id, terms in merchants[responses.index].map(words_in).items()
        if terms
    }
    relevant_ids = {
        request_id: set(note_terms.index[note_terms.map(terms.issubset)])
        for request_id, terms in merchant_terms.items()
    }
    assert (
        np.mean(
            [
                bool(doc_ids & set(sources.loc[request_id]))
                for request_id, doc_ids in relevant_ids.items()
                if doc_ids
            ]
        )
        >= 0.85
    )


def test_index_notes_rejects_empty_vocabulary(spark, lake):
    with pytest.raises(ValueError, match="any words"):
        index_notes(
            create_landed_df(
                spark, [{"doc_id": 1, "doc_text": " - "}], "knowledge_docs"
            ),
            lake.table("vectors"),
        )


def test_source_texts_match_with_and_without_broadcast(spark, tiny_data):
    requests, notes = (
        read_landed(spark, tiny_data, name)
        for name in ("explain_requests", "knowledge_docs")
    )
    responses = explain(requests, notes)
    assert_tables_equal(
        with_source_texts(responses, notes, max_broadcast_bytes=0),
        with_source_texts(responses, notes),
    )


def test_passage_encoder_encodes_every_passage_of_long_text(spark):
    def load_model():
        return lambda passages: np.array(
            [["a" in passage, "z" in passage] for passage in passages], dtype=float
        )

    texts = ["aaa aaa zzz zzz", "a" * 8 + "z" * 6, None]
    df = create_small_df(
        spark,
        [{"id": i, "text": text} for i, text in enumerate(texts)],
        "id long, text string",
    )
    vectors = dict(
        PassageEncoder(load_model, passage_characters=8).encode(df).collect()
    )
    assert np.allclose(
        [vectors[i] for i in range(3)], [[0.5**0.5, 0.5**0.5], [0.8, 0.6], [0, 0]]
    )

"""Tests for the attention model's gradient, attention weights and held-out accuracy."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.passages import NUM_FEATURES, PASSAGE_WORDS
from tillwatch.llm.quality_classifier import (
    AttentionModel,
    fit_attention_model,
    score_documents,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, len(AttentionModel.untrained(0).weights))
    passages = rng.random((9, NUM_FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def loss(params: np.ndarray) -> float:
        scores = AttentionModel(params).forward(passages, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradient = AttentionModel(weights).gradient(passages, sizes, labels)
    for step in rng.normal(0, 1e-6, (5, len(weights))):
        assert (loss(weights + step) - loss(weights - step)) / 2 == pytest.approx(
            gradient @ step, rel=1e-5
        )


def test_attention_peaks_on_corrupted_passage(spark):
    rng = random.Random(13)
    corrupted_indices = [rng.choice([None, rng.randrange(8)]) for _ in range(400)]

    def make_passage(is_corrupted: bool) -> str:
        return generate_text(rng, PASSAGE_WORDS).replace(
            " ", "## " if is_corrupted else " "
        )

    docs = create_df(
        spark,
        make_doc_rows(
            [
                " ".join(make_passage(i == corrupted_index) for i in range(8))
                for corrupted_index in corrupted_indices
            ]
        ),
    )
    labels = create_df(
        spark,
        [
            (doc_id, int(corrupted_index is None))
            for doc_id, corrupted_index in enumerate(corrupted_indices[:300])
        ],
        LABELS_SCHEMA,
    )
    model = fit_attention_model(docs, labels, epochs=2, shard_size=1000)
    for row in score_documents(docs.filter("doc_id >= 300"), model).collect():
        assert (row.score > 0.5) == (corrupted_indices[row.doc_id] is None)
        assert corrupted_indices[row.doc_id] in (None, np.argmax(row.attention))


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        *make_doc_rows([*EDGE_CASE_TEXTS, "w " * 200_000]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    labels = create_df(
        spark,
        [(0, 0), (3, 1), (3, 1), (4, None), (5, 0), (5, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    result = score_documents(
        docs, fit_attention_model(docs, labels, epochs=1)
    ).collect()
    scores = {row.text: row.score for row in result}
    assert len(result) == len(rows) and scores[None] == scores[""] < 0.5 < scores["one"]
    assert max(len(row.attention) for row in result) == 200_000 // PASSAGE_WORDS
    assert all(sum(row.attention) == pytest.approx(1) for row in result)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_attention_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_documents(create_df(spark, [(0, "a b")]), model).first().score == 0.5
    assert score_documents(create_df(spark, []), model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    labels = spark.read.parquet(f"{small_data}/labels.parquet")
    rows = (
        queries.quality_scores(spark, small_data)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows) > 0

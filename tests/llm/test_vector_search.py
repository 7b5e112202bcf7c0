"""Test branch-and-bound vector search against brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import create_df, make_doc_rows, with_conflicting_columns
from tillwatch.llm import queries
from tillwatch.llm.vector_search import _score_with_pruning, find_top_k_matches

SCHEMA = "vec_id bigint, embedding array<double>"


def find_nearest_brute_force(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidate_rows
            if i != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(matches)


@pytest.mark.parametrize(
    "width, spread, tile", [(13, 30, 10**6), (5, 1, 300), (1, 3, 10**6)]
)
def test_top_k_is_exact_with_ties_and_multiple_tiles(spark, width, spread, tile):
    rng = random.Random(width)
    vectors = [
        [float(rng.randint(-spread, spread)) for _ in range(width)] for _ in range(2000)
    ]
    rows = make_doc_rows(vectors + [vectors[0]] * 1000)
    result = find_top_k_matches(
        create_df(spark, rows[::30], SCHEMA), create_df(spark, rows, SCHEMA), 4, tile
    ).collect()
    assert sorted(map(tuple, result)) == find_nearest_brute_force(rows[::30], rows, 4)


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [0.0, 0.0, 5.0]),
        (4, [0.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = with_conflicting_columns(create_df(spark, valid_rows + invalid_rows, SCHEMA))
    assert sorted(
        map(tuple, find_top_k_matches(df, df, 20).collect())
    ) == find_nearest_brute_force(valid_rows[:4], valid_rows, 20)
    assert (
        find_top_k_matches(df, df.limit(0), 3).count()
        == find_top_k_matches(df.limit(0), df, 3).count()
        == 0
    )


def test_skips_remaining_dimensions_of_pruned_candidate():
    query_blocks = np.ones((2, 1, 1))
    candidate_blocks = np.array([[[5.0, -9.0]], [[1.0, 1000.0]]])
    _, candidates, scores = _score_with_pruning(
        query_blocks,
        np.ones((1, 1)),
        candidate_blocks,
        np.ones((1, 2)),
        np.array([0.0]),
    )
    assert (list(candidates), list(scores)) == ([0], [6])


def test_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, small_data).collect())
    ) == sorted(expected)

"""Tests that source targets match an iterative reference allocation and that the mix meets them."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    tokenize_words,
)
from tillwatch.llm import mixing, queries
from tillwatch.llm.mixing import mix_sources, assign_cyclic_weights, explode_copies

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0),
        budget * sum(sizes.values()),
        set(weights),
    )
    while uncapped:
        rate = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source for source in uncapped if rate * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: rate * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(2 * sizes[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_mix(rows: list, weights: dict, budget: float, budget_index: int) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row.size == len(tokenize_words(row.text))
            and 0 <= row.copies_by_budget[budget_index] <= 2
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies_by_budget[budget_index]
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes, weights, budget)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
    if budget_index == -1:
        assert {row.source: row.source_size for row in rows} == sizes
        assert {row.source: row.target for row in rows} == pytest.approx(targets)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None], [40, 20, 10, 5, 1, 3], k=1500
    )
    rows = [("w " * rng.randrange(40), source) for source in sources]
    rows += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("w " * 20_000, "long"),
    ]
    return with_conflicting_columns(
        create_df(spark, [(i or None, *row) for i, row in enumerate(rows)], DOCS_SCHEMA)
    )


def test_samples_meet_budgets_and_are_nested_across_refinement_passes(
    docs, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 5)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    budgets = (0.0, 0.3, 3.0, 1.5)
    expected = dict(
        zip(["", "B", "a", "hot", "long", "wordless", "é", None], [3, 1, 2] * 3)
    )
    assert dict(weights.collect()) == expected
    rows = mix_sources(docs, weights, budgets).collect()
    for budget_index, budget in enumerate(budgets, -len(budgets)):
        assert_mix(rows, expected, budget, budget_index)
    for zero_copies, small_copies, max_copies, large_copies in (
        row.copies_by_budget for row in rows if row.size
    ):
        assert 0 == zero_copies <= small_copies <= large_copies <= max_copies == 2


def test_mix_is_independent_of_partitioning_and_skips_unweighted_sources(spark, docs):
    weights = {"hot": 1.0, None: 2.0}
    weights_df = create_df(
        spark,
        [*weights.items(), ("a", 0.0), ("B", None)],
        "source string, weight double",
    )
    mixed_df = mix_sources(docs, weights_df, [0.2])
    rows = mixed_df.collect()
    assert_mix(rows, weights, 0.2, -1)
    assert Counter(map(str, rows)) == Counter(
        map(str, mix_sources(docs.repartition(3), weights_df, [0.2]).collect())
    )
    assert explode_copies(mixed_df).count() == sum(row.copies for row in rows)


def test_meets_targets_for_thousands_of_sources_with_skewed_weights(spark):
    rng = random.Random(16)
    rows = [
        (i, "w " * int(300 ** rng.random()), f"site{i % 3000}") for i in range(5000)
    ]
    weights = {source: 10 ** rng.uniform(-4, 4) for _, _, source in rows[2:3000]}
    invalid_weights = [("site0", float("nan")), ("site1", float("inf"))]
    weights_df = create_df(
        spark, [*weights.items(), *invalid_weights], "source string, weight double"
    )
    assert_mix(
        mix_sources(create_df(spark, rows, DOCS_SCHEMA), weights_df, [1.5]).collect(),
        weights,
        1.5,
        -1,
    )


@pytest.mark.parametrize("budgets", [[], [-1], [1, float("nan")], [float("inf")]])
def test_rejects_invalid_budgets(docs, budgets):
    with pytest.raises(ValueError, match="budgets"):
        mix_sources(docs, docs, budgets)


def test_duplicates_are_sampled_together_and_empty_input_returns_no_rows(spark):
    duplicates_df = create_df(spark, [(1, "one two", "a")] * 4, DOCS_SCHEMA)
    assert [row.copies for row in queries.mix_documents(duplicates_df).collect()] == [
        2
    ] * 4
    assert queries.mix_documents(duplicates_df.limit(0)).count() == 0


def test_query_samples_150_percent_of_corpus_without_python_udfs_or_sort(
    spark, small_data
):
    mix_df = queries.source_mix(spark, small_data)
    assert not re.search(
        "Python|Arrow|Sort", mix_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = mix_df.collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.02
    )

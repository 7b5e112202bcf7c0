"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tillwatch.llm import queries
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tillwatch.llm.staging import StagingArea

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = tokenize_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components_brute_force(rows: list[tuple], max_distance: int) -> dict:
    """Map each fingerprint to the smallest document ID in its connected component."""
    unvisited, component_ids = {value for _, value in rows}, {}
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbors = {
                other
                for other in unvisited
                if ((value ^ other) & ALL_BITS).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        doc_ids = [
            doc_id
            for doc_id, value in rows
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return component_ids


@pytest.mark.parametrize(
    "distance, block_size", [(3, 10_000), (3, 7), (5, 40), (0, 10_000)]
)
def test_indexed_grouping_matches_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    values = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    rows = make_doc_rows([value - 2**63 for value in values])
    with StagingArea(spark, "test") as staging:
        fingerprints = create_df(spark, rows, "doc_id bigint, fingerprint bigint")
        result = group_fingerprints(
            fingerprints, distance, staging, block_size
        ).collect()
    assert len(result) == len(rows)
    assert {
        row.fingerprint: row.component_id for row in result
    } == find_components_brute_force(rows, distance)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    base = generate_text(rng, 3000)
    long_text = generate_text(rng, 40_000)
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            "a b c d",
            base,
            base.upper(),
            base + " more",
            long_text,
            generate_text(rng, 50),
        ]
    )
    return [
        *rows,
        rows[8],
        (None, base),
        (None, "only without an id"),
        (None, "only without an id"),
    ]


def test_edge_case_fingerprints_and_groups_match_reference(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = find_components_brute_force(fingerprints, 3)
    result = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in result
    )
    assert actual == Counter(
        (doc_id, value, component_ids[value]) for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 8, 11, 12, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    docs = queries.read_documents(spark, tiny_data).collect()
    fingerprints = [(row.doc_id, reference_fingerprint(row.text)) for row in docs]
    component_ids = find_components_brute_force(fingerprints, 3)
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, tiny_data).collect())
    ) == sorted(expected)

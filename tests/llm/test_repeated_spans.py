"""Test suffix array construction and repeated span removal against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import difference_cover, queries, repeated_spans
from tillwatch.llm.difference_cover import compute_suffix_ranks
from tillwatch.llm.repeated_spans import remove_repeated_spans
from tillwatch.llm.staging import StagingArea


def remove_spans_brute_force(texts: list, min_length: int) -> dict:
    """Map each text to its removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded_texts
        for i in range(len(data) - min_length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded_texts):
        spans = []
        for i in range(len(data) - min_length + 1):
            if window_counts[hash(data[i : i + min_length])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + min_length,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results[text] = spans, b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    return results


def generate_overlapping_texts(min_length: int) -> list[str]:
    """Generate texts sharing substrings near the minimum span length, including duplicate, periodic and multibyte texts."""
    rng = random.Random(min_length)
    sources = [
        generate_text(rng, min_length) + "é日" * 9 + generate_text(rng, min_length)
        for _ in range(4)
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        length = rng.choice(
            [min_length - 1, min_length, min_length + 1, 2 * min_length, 3 * min_length]
        )
        start = rng.randrange(len(source) - length)
        return source[start : start + length]

    texts = [
        "".join(
            sample_substring() + generate_text(rng, rng.randrange(4))
            for _ in range(rng.randrange(3))
        )
        for _ in range(45)
    ]
    periodic = [
        "a" * min_length,
        "b" * (min_length + 1),
        "ab" * min_length,
        "x" + "To " * min_length + "y",
        generate_text(rng, 9) * 40,
    ]
    duplicated = generate_text(rng, min_length)
    too_short = generate_text(rng, min_length)[: min_length - 1]
    return [
        *texts,
        *texts[:5],
        *periodic,
        duplicated,
        duplicated,
        f"<{duplicated[7 : 7 + min_length]}>",
        f"1{too_short}2",
        f"3{too_short}4",
    ]


def test_suffixes_are_sorted_and_evenly_partitioned(spark):
    rng = random.Random(1)
    sequences = [
        [rng.randint(1, 2) for _ in range(rng.randrange(26))] for _ in range(150)
    ] + [[1] * 25] * 150
    with StagingArea(spark, "test") as staging:
        sequences_df = create_df(
            spark, make_doc_rows(sequences), "sequence bigint, symbols array<bigint>"
        )
        ranked = (
            compute_suffix_ranks(sequences_df, 27, staging).orderBy("rank").collect()
        )
    expected = sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    assert [sequences[row.sequence][row.place :] for row in ranked] == expected
    partition_sizes = [
        len(list(rows)) for _, rows in groupby(ranked, lambda row: row.rank >> 32)
    ]
    assert (
        max(partition_sizes) < 2 * len(ranked) / spark.sparkContext.defaultParallelism
    )


def test_sample_too_large_for_one_task_uses_distributed_sort(spark, monkeypatch):
    monkeypatch.setattr(difference_cover, "SUFFIXES_PER_RANGE", 30)
    monkeypatch.setattr(difference_cover, "_SAMPLES_PER_RANGE", 3)
    symbols = random.Random(4).choices([1, 2, 3], k=600)
    with StagingArea(spark, "test") as staging:
        sequences_df = create_df(
            spark, [(0, symbols)], "sequence bigint, symbols array<bigint>"
        )
        offsets = [
            row.place
            for row in compute_suffix_ranks(sequences_df, 3, staging)
            .orderBy("rank")
            .collect()
        ]
    assert [symbols[offset : offset + 3] for offset in offsets] == sorted(
        symbols[i : i + 3] for i in range(600)
    )


@pytest.mark.parametrize("size", [40, 400])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_spans, "_WINDOWS_PER_PART", 3000)
    long_text = generate_text(random.Random(2), 60_000)
    rows = make_doc_rows(
        [
            *generate_overlapping_texts(size),
            *EDGE_CASE_TEXTS,
            long_text,
            long_text[1000:20_000],
        ]
    )
    rows += [rows[3], (None, rows[8][1]), (9, generate_text(random.Random(3), 200))]
    expected = remove_spans_brute_force([text for _, text in rows], size)
    result = remove_repeated_spans(
        with_conflicting_columns(create_df(spark, rows)), size
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (list(map(tuple, row.spans)), row.kept_bytes) == expected[row.text]
        assert "�" not in row.kept_text and row.extra == row.carried == "mine"
        assert (
            0 <= len(row.kept_bytes) - len(row.kept_text.encode()) <= 4 * len(row.spans)
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    texts = dict(
        queries.read_documents(spark, small_data).select("doc_id", "text").collect()
    )
    expected = remove_spans_brute_force(list(texts.values()), 400)
    result = queries.repeated_span_removal(spark, small_data).collect()
    assert len(result) == len(texts) and any(row.n_removed for row in result)
    for row in result:
        (spans, kept_bytes), size = expected[texts[row.doc_id]], len(
            texts[row.doc_id].encode()
        )
        assert row[1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )

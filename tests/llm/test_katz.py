"""Tests for the partitioned Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.usage import stages_of
from tillwatch.llm import queries
from tillwatch.llm.arrays import (
    to_binary_array,
    distinct_rows,
    from_binary_array,
    row_lengths,
)
from tillwatch.llm.katz import (
    RESERVED_PROBABILITY_MASS,
    KatzModel,
    fit_katz,
    compute_good_turing_discounts,
)
from tillwatch.llm.vocabulary import FIRST_WORD, WordCounts


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *tokenize_words(ascii_lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_model(texts: list):
    """Return unigram counts and a function giving the conditional probability of an n-gram's last word."""
    counts = {
        order: Counter(
            ngram[-order:] for text in texts for ngram in extract_trigrams(text)
        )
        for order in (1, 2, 3)
    }
    discounts = {
        n: compute_good_turing_discounts(
            [Counter(counts[n].values())[count] for count in range(7)]
        )
        for n in counts
    }
    continuations = defaultdict(dict)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            continuations[ngram[:-1]][ngram[-1]] = count
    totals = {
        context: sum(word_counts.values())
        for context, word_counts in continuations.items()
    }

    @cache
    def backoff_weight(context: tuple) -> float:
        remaining_mass = 1 - sum(
            probability((*context, word)) for word in continuations[context]
        )
        return remaining_mass / (
            1
            - sum(
                probability((*context[1:], word))
                for word in continuations[context]
                if context
            )
        )

    def probability(ngram: tuple) -> float:
        if count := counts[len(ngram)][ngram]:
            return count * discounts[len(ngram)][min(count, 6)] / totals[ngram[:-1]]
        return backoff_weight(ngram[:-1]) * (
            probability(ngram[1:]) if len(ngram) > 1 else 1
        )

    return counts[1], probability


def assert_scores(result: list, texts_by_id: dict, training_texts: list) -> None:
    unigram_counts, probability = fit_reference_model(training_texts)
    for row in result:
        ngrams = extract_trigrams(texts_by_id[row.doc_id])
        counts = [unigram_counts[ngram[-1:]] for ngram in ngrams]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            np.count_nonzero(counts),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            np.log10(
                np.add(counts, 1) / (row.train_tokens + len(unigram_counts) + 1)
            ).sum()
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in ngrams), rel=1e-8
        )


def test_discounts_match_formula_and_handle_irregular_counts():
    cutoff_correction = 6 * 10 / 1000
    assert compute_good_turing_discounts([0, 1000, 200, 80, 40, 20, 10])[
        1
    ] == pytest.approx((0.4 - cutoff_correction) / (1 - cutoff_correction), rel=2e-4)
    assert (
        list(compute_good_turing_discounts([0] * 7))
        == list(compute_good_turing_discounts([0, 1, 9, 0, 0, 0, 0]))
        == [1 - RESERVED_PROBABILITY_MASS] * 7
    )


@pytest.mark.parametrize("block_bytes", [3000, 300])
def test_scores_match_reference_across_many_shards(spark, block_bytes):
    rng = random.Random(4)
    texts = [
        generate_text(rng, rng.randrange(80)) + " of the" * rng.randrange(9)
        for _ in range(200)
    ]
    rows = make_doc_rows(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, generate_text(rng, 20_000)]
    )
    rows += [rows[20], (None, "no id")]
    model = fit_katz(
        with_conflicting_columns(create_df(spark, rows)),
        F.col("doc_id") % 4 == 1,
        block_bytes=block_bytes,
    )
    result = model.score_corpus().collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert_scores(
        result, dict(rows), [text for doc_id, text in rows if (doc_id or 0) % 4 != 1]
    )


def test_saved_model_next_word_probabilities_sum_to_one(spark, tmp_path):
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randrange(12), vocabulary=60) for _ in range(150)]
    fit_katz(
        create_df(spark, make_doc_rows(texts)).coalesce(1),
        F.lit(False),
        block_bytes=1000,
    ).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    next_words = [*{word for text in texts for word in tokenize_words(text)}, "unseen"]
    prefixes = ["", "wee", "wee wei", "wma wln", "unseen wee"]
    eval_texts = [f"{prefix} {word}" for prefix in prefixes for word in next_words]
    result = model.score(
        create_df(spark, make_doc_rows(eval_texts)).coalesce(1)
    ).collect()
    assert_scores(result, dict(make_doc_rows(eval_texts)), texts)
    _, probability = fit_reference_model(texts)
    for prefix in prefixes:
        context = extract_trigrams(prefix)[-1][:2]
        assert sum(
            probability((*context, word)) for word in [*next_words, ""]
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("texts", [[], ["never seen"]])
def test_all_tokens_are_unknown_without_training_data(spark, texts):
    result = (
        fit_katz(create_df(spark, make_doc_rows(texts)), F.lit(True))
        .score_corpus()
        .collect()
    )
    assert list(map(tuple, result)) == [(0, True, 3, 0, 0, 0.0, 0.0)] * len(texts)


def test_model_has_one_row_per_ngram_and_context(spark):
    texts = ["a b a b a", "b a c", ""]
    model = fit_katz(create_df(spark, make_doc_rows(texts)), F.lit(False))
    ngrams = [ngram for text in texts for ngram in extract_trigrams(text)]
    trigrams = model.trigrams.select("earlier", "previous", "word", "count").collect()
    assert sorted(row["count"] for row in trigrams) == sorted(Counter(ngrams).values())
    assert sorted(row["count"] for row in model.bigrams.collect()) == sorted(
        Counter(ngram[1:] for ngram in ngrams).values()
    )
    assert model.backoffs.count() == len(
        {ngram[start:2] for ngram in ngrams for start in (0, 1)}
    )


def test_fit_and_score_shuffle_far_less_than_one_row_per_ngram(spark):
    rng, num_tokens = random.Random(6), 200_000
    texts = [
        " ".join(f"w{rng.randrange(1_000)}" for _ in range(num_tokens // 100))
        for _ in range(100)
    ]
    with stages_of(spark) as stages:
        fit_katz(
            create_df(spark, make_doc_rows(texts)).coalesce(1), F.col("doc_id") % 7 == 2
        ).score_corpus()
    assert sum(stage.shuffleWriteRecords() for stage in stages) < num_tokens / 10
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 40 * num_tokens


def test_corpus_and_model_avoid_array_columns_that_spark_copies_per_element(spark):
    model = fit_katz(create_df(spark, make_doc_rows(["a b a", ""])), F.lit(False))
    tables = (model.corpus, model.trigram_shards, model.backoff_shards)
    assert {dtype for table in tables for _, dtype in table.dtypes} == {
        "bigint",
        "boolean",
        "binary",
    }
    assert model.backoffs.dtypes == [
        ("previous", "bigint"),
        ("earlier", "bigint"),
        ("weight", "double"),
    ]


@pytest.mark.parametrize("kind", [np.int32, np.int64, np.float64])
def test_binary_array_round_trip(kind):
    column = to_binary_array(np.arange(12, dtype=kind)[::2], np.array([2, 0, 4]))
    assert row_lengths(column, kind).tolist() == [2, 0, 4]
    assert from_binary_array(column[1:], kind).tolist() == [4, 6, 8, 10]
    assert from_binary_array(column[:0], kind).tolist() == []


def test_word_count_lookup_handles_common_and_rare_ids():
    word_counts = WordCounts(
        np.array([9, 4, 2, 1]), np.array([1, 100_000, 100_000, 50_000])
    )
    expected = np.append(
        np.zeros(FIRST_WORD), np.repeat(word_counts.counts, word_counts.words)
    )
    assert np.array_equal(word_counts.of(np.arange(len(expected))), expected)


def test_distinct_rows_handles_ids_too_large_to_pack_into_one_integer():
    rows = np.random.default_rng(7).choice([0, 1, 1 << 32, (1 << 40) - 1], (500, 3))
    distinct, inverse_indices = distinct_rows(rows.T)
    assert np.array_equal(np.column_stack(distinct), np.unique(rows, axis=0))
    assert np.array_equal(np.column_stack(distinct)[inverse_indices], rows)


def test_distinct_rows_are_sorted_when_only_last_id_overflows():
    rows = (
        np.random.default_rng(8)
        .choice([0, 1, 510, 511, 512, 1 << 20, (1 << 27) - 1], (2_000, 3))
        .astype(np.int32)
    )
    distinct, inverse_indices = distinct_rows(rows.T)
    assert np.array_equal(np.column_stack(distinct), np.unique(rows, axis=0))
    assert np.array_equal(np.column_stack(distinct)[inverse_indices], rows)


def test_query_holds_out_one_seventh_of_documents(spark, tiny_data):
    texts = dict(
        queries.read_documents(spark, tiny_data).select("doc_id", "text").collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    result = queries.katz_scores(spark, tiny_data).collect()
    assert {row.doc_id: row.held_out for row in result} == held_out
    assert_scores(
        result, texts, [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )

"""Test quality metrics against a Python reference, and calibrated cutoffs against their statistical guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tillwatch.llm import queries
from tillwatch.llm.quality_rules import (
    apply_quality_rules,
    binomial_cdf,
    calibrate_cutoffs,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = sum(map("#*$%&|<>".count, text or "")), len(
        words
    ) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(7)
    phrase = generate_text(rng, 9)
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\r\nx\n",
        f"{phrase} {generate_text(rng, 42)} {phrase}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "#### " + generate_text(rng, 30),
        generate_text(rng, 400, vocabulary=3),
        generate_text(rng, 100_000, vocabulary=9),
    ]
    rows = [(i or None, text, None) for i, text in enumerate(texts)] * 2
    docs = with_conflicting_columns(create_df(spark, rows, DOCS))
    cutoffs = calibrate_cutoffs(
        docs, create_df(spark, [(None, 1), (3, None), (4, 0), (4, 1)], LABELS)
    )
    result = apply_quality_rules(docs, cutoffs).collect()
    assert (
        len(result) == len(rows)
        and apply_quality_rules(docs.limit(0), cutoffs).count() == 0
    )
    for row in result:
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_metrics(row.text)
        assert row.kept is not row.base_failed and row.extra == "mine"


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 59), (3, 100), (700, 20_000)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    numerator = sum(
        math.comb(trials, count) * 19 ** (trials - count)
        for count in range(successes + 1)
    )
    actual = (
        spark.range(1)
        .select(binomial_cdf(F.lit(successes), F.lit(trials), 0.05))
        .first()[0]
    )
    assert actual == pytest.approx(
        float(Fraction(numerator, 20**trials)), rel=1e-9, abs=0
    )


def test_each_stratum_gets_only_cutoffs_supported_by_its_labels(spark):
    rng = random.Random(8)

    def generate_text_with_symbols(count: int) -> str:
        return "#" * count + generate_text(rng, 40)

    groups = [
        ("prose", 1, 300, 0),
        ("prose", 0, 30, 20),
        # 10% of the good code has symbols too. A cutoff would catch far more bad rows, but exceed the false rejection limit.
        ("code", 1, 270, 0),
        ("code", 1, 30, 20),
        ("code", 0, 200, 20),
        (None, 1, 30, 0),
        (None, 0, 30, 20),
    ]
    examples = [
        (lang, label, generate_text_with_symbols(symbols))
        for lang, label, count, symbols in groups
        for _ in range(count)
    ]
    docs = create_df(
        spark, [(i, text, lang) for i, (lang, _, text) in enumerate(examples)], DOCS
    )
    cutoffs = calibrate_cutoffs(
        docs,
        create_df(
            spark, [(i, example[1]) for i, example in enumerate(examples)], LABELS
        ),
    )
    rejected = apply_quality_rules(docs, cutoffs).filter("NOT kept").collect()
    assert Counter(
        (*examples[row.doc_id][:2], *row.failed_rules) for row in rejected
    ) == {("prose", 0, "symbols"): 30}
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert cutoffs_by_stratum["prose"].p_value == pytest.approx(0.95**300)
    assert (cutoffs_by_stratum[None].is_pool, cutoffs_by_stratum[None].level) == (
        True,
        0,
    )


def test_query_keeps_good_documents_and_uses_no_python_udfs(spark, small_data):
    verdicts = queries.quality_verdicts(spark, small_data)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    texts = dict(
        queries.read_documents(spark, small_data).select("doc_id", "text").collect()
    )
    labels = dict(
        spark.read.parquet(f"{small_data}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    result = verdicts.collect()
    assert {row.doc_id: row[1:7] for row in result} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    outcomes = Counter(
        (labels.get(row.doc_id), row.kept) for row in result if not row.base_failed
    )
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, True] <= 0.1 * outcomes[0, False]
    )

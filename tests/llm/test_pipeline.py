"""Tests for the corpus pipeline stages on injected defects and edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.staging import materialize

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_df(spark, [(0, 1)], "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    rng = random.Random(14)
    clean_texts = [generate_text(rng, 200) for _ in range(30)]
    passage = generate_text(rng, 120)
    original = generate_text(rng, 4000)
    injected_texts = [
        "too short",
        original,
        original + " more",
        f"{clean_texts[0]}1{passage}",
        f"{clean_texts[1]}2{passage}",
        passage,
    ]
    texts = injected_texts + clean_texts[2:]
    docs = create_df(
        spark,
        [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)],
        DOCS_SCHEMA,
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        outputs.append(docs.collect())
    filtered, deduped, span_deduped, mixed, packed = outputs

    all_ids = set(range(len(texts)))
    assert {row.doc_id for row in filtered} == all_ids - {0}
    assert {row.doc_id for row in deduped} == all_ids - {0, 2}
    expected = {doc_id: texts[doc_id] for doc_id in all_ids - {0, 2, 5}} | {
        3: f"{clean_texts[0]}1",
        4: f"{clean_texts[1]}2",
    }
    assert {row.doc_id: row.text for row in span_deduped} == expected and all(
        row.n_chars == len(row.text) for row in span_deduped
    )
    copies = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(span_deduped) and max(copies.values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copies


def test_removes_repeated_spans_over_fifty_words_regardless_of_byte_length(
    spark, folder
):
    words_over_limit = [f"é{i}" for i in range(51)]
    text_at_limit = " ".join(f"b{i}" for i in range(50))
    long_word = "-".join(map(str, range(150)))
    cases = [
        (f"one {' '.join(words_over_limit)} two", "one  two"),
        ("\n\t".join(words_over_limit), None),
        (f"{' '.join(words_over_limit)} three{long_word}4", " three4"),
        (f"five_{long_word}6", "five_6"),
        *[
            (f"{prefix} {text_at_limit} {suffix}",) * 2
            for prefix, suffix in ("pq", "rs")
        ],
    ]
    docs = create_df(
        spark,
        [(i, text, "en", "s", len(text)) for i, (text, _) in enumerate(cases)],
        DOCS_SCHEMA,
    )
    result = corpus_pipeline.cut_repeated_spans(spark, docs, folder).collect()
    assert {row.doc_id: row.text for row in result} == {
        i: expected for i, (_, expected) in enumerate(cases) if expected
    }


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(15), 30_000)]
    rows = [(i or None, text, None, None, None) for i, text in enumerate(texts)]
    docs = with_conflicting_columns(create_df(spark, rows + rows[:4], DOCS_SCHEMA))
    result = stage(spark, docs, folder)
    output_rows = result.collect()
    assert output_rows and stage(spark, docs.limit(0), folder).count() == 0
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes and all(
            set(row[5:]) == {"mine"} for row in output_rows
        )


def test_end_to_end_run_achieves_high_packing_efficiency(spark, tiny_data):
    sequence_lengths = (
        corpus_pipeline.run_pipeline(spark, tiny_data)
        .groupBy("sequence_id")
        .sum("length")
        .toArrow()[1]
        .to_numpy()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.95 * 2048

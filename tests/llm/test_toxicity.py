"""Test lexicon matching, text normalization and lexicon learning. The insults and their obfuscations are synthetic."""

import math
import random
from itertools import islice, product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 3.0, "silly goose": 1.0, "jerk": 2.0, "dumb*": 1.0},
    ["jerk chicken", "knee jerk", "dumbbell"],
    bias=-2.0,
)


def generate_distinct_words(count: int) -> list[str]:
    return [
        "".join(letters)
        for letters in islice(product("bcdfghjkmnpqrstv", repeat=3), count)
    ]


def learn_lexicon_from_texts(spark, toxic: list[str], benign: list[str]) -> Lexicon:
    labels = make_doc_rows([1] * len(toxic) + [0] * len(benign))
    return learn_lexicon(
        create_df(spark, make_doc_rows(toxic + benign)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    obfuscated = [
        "IDIOT!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ídïöt",
        "ｉｄｉｏｔ",
        "id​iot",
        "idiot$$$",
        "@idiot",
    ]
    expected = {
        **dict.fromkeys(obfuscated, ["idiot"]),
        **dict.fromkeys(["$1lly\n g00se", "si11y-goose"], ["silly goose"]),
        **dict.fromkeys(
            [
                "idiotic",
                "dumbbell",
                "jerk chicken",
                "a Knee-Jerk chicken",
                *EDGE_CASE_TEXTS,
            ],
            [],
        ),
        **dict.fromkeys(["dumb", "the dumbest"], ["dumb*"]),
        "jerk jerk chicken idiot": ["idiot", "jerk"],
    }
    rows = [*make_doc_rows(list(expected)), (None, "1d10t"), (0, "IDIOT!")]
    result = score_toxicity(
        with_conflicting_columns(create_df(spark, rows)), LEXICON
    ).collect()
    assert (
        len(result) == len(rows) and {row.text: row.terms for row in result} == expected
    )
    assert score_toxicity(create_df(spark, []), LEXICON).count() == 0


def test_score_normalizes_matches_by_document_length(spark):
    texts = [None, "fine " * 47 + "idiot jerk idiot", "fine " * 299_949 + "idiot"]
    scores = [
        row.score
        for row in score_toxicity(create_df(spark, make_doc_rows(texts)), LEXICON)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(2 - density)) for density in (0, 8, 0.001)]
    )


def test_terms_and_exceptions_are_learned_from_labels(spark):
    rng = random.Random(12)
    suffixes = [
        ("blorg", 1),
        ("snark wei snark", 1),
        ("blorg berry", 0),
        *[("", 0)] * 7,
        ("blorg wee blorg", 1),
    ]
    examples = [rng.choice(suffixes) for _ in range(900)]
    docs = create_df(
        spark,
        make_doc_rows(
            [
                f"{generate_text(rng, 40)} {suffix} {generate_text(rng, 5)}"
                for suffix, _ in examples
            ]
        ),
    )
    labels = [
        *((i, label) for i, (_, label) in enumerate(examples[:600])),
        (None, 1),
        (601, None),
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(docs), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert {
        "blorg",
        "snark",
    } <= lexicon.weights.keys() and "blorg berry" in lexicon.exceptions
    held_out = score_toxicity(docs.filter("doc_id >= 600"), lexicon).collect()
    assert all((row.score >= 0.5) == examples[row.doc_id][1] for row in held_out)


def test_stem_is_learned_only_from_multiple_word_forms(spark):
    rng = random.Random(17)
    insults = [
        *["worthless"] * 20,
        *[f"grumbol{suffix}" for suffix in ("a", "es", "ing", "o")] * 5,
    ]
    texts = [f"{generate_text(rng, 30)} {word}" for word in (*insults, *[""] * 200)]
    labels = create_df(
        spark, [(i, int(i < len(insults))) for i in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(create_df(spark, make_doc_rows(texts)), labels)
    expected = {
        "worthless": True,
        "a grumbolish lot": True,
        "a worthy cause, worth it": False,
        "do not grumble": False,
    }
    scored = score_toxicity(
        create_df(spark, make_doc_rows(list(expected))), lexicon
    ).collect()
    assert {row.text: row.score >= 0.5 for row in scored} == expected


def test_duplicates_of_long_toxic_text_do_not_change_lexicon(spark):
    rng = random.Random(18)
    long_text = " ".join([*generate_distinct_words(2_500), *["zorg"] * 50])
    toxic = [f"{generate_text(rng, 30)} zorg" for _ in range(30)]
    benign = [generate_text(rng, 30) for _ in range(170)]
    lexicon = learn_lexicon_from_texts(
        spark, [*toxic, *[long_text, long_text.upper()] * 50], benign
    )
    assert (
        score_toxicity(
            create_df(spark, [(0, f"{generate_text(rng, 30)} zorg")]), lexicon
        )
        .first()
        .score
        >= 0.5
    )
    assert lexicon.weights.keys().isdisjoint(generate_distinct_words(2_500))
    baseline = learn_lexicon_from_texts(spark, [*toxic, long_text], benign)
    assert (lexicon.weights, lexicon.bias) == (
        pytest.approx(baseline.weights),
        pytest.approx(baseline.bias),
    )


def test_every_predictive_word_becomes_a_term(spark):
    rng = random.Random(19)
    insults = generate_distinct_words(2_100)
    toxic = [
        f"{word} {suffix}"
        for word in insults
        for suffix in ("wee", "wei", "weo", "web")
    ]
    lexicon = learn_lexicon_from_texts(
        spark,
        toxic,
        [f"wee wei weo web {generate_text(rng, 8)}" for _ in range(10_000)],
    )
    assert lexicon.weights.keys() >= set(insults)


def test_every_benign_phrase_becomes_an_exception(spark):
    phrases = [f"jerk {word}" for word in generate_distinct_words(2_100)]
    benign = [
        f"{phrase} {suffix}" for phrase in phrases for suffix in ("wee", "wei", "weo")
    ]
    assert set(learn_lexicon_from_texts(spark, ["you jerk"], benign).exceptions) >= set(
        phrases
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_lexicon_is_unchanged_when_a_class_is_missing(spark, labels):
    assert (
        learn_lexicon(
            create_df(spark, make_doc_rows(EDGE_CASE_TEXTS)),
            create_df(spark, labels, LABELS_SCHEMA),
        )
        == ENGLISH_INSULTS
    )


def test_no_terms_are_learned_from_texts_without_words(spark):
    docs = create_df(spark, make_doc_rows(EDGE_CASE_TEXTS))
    labels = create_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    lexicon = learn_lexicon(docs, labels, start=Lexicon({}))
    assert (
        not lexicon.weights
        and score_toxicity(create_df(spark, [(0, "a")]), lexicon).first().terms == []
    )


def test_query_is_accurate_on_held_out_documents(spark, small_data):
    labels = spark.read.parquet(f"{small_data}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, small_data)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows) > 0

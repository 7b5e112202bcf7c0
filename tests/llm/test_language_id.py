"""Tests that each signal determines the language when the others are absent. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tillwatch.llm import queries
from tillwatch.llm.language_id import fit_text_model, identify_languages

DOCS = "lang string, text string"
PAGES = "page_id bigint, url string, html string"
ENGLISH_TEXT = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN_TEXT = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten"
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH_TEXT),
        ("de", GERMAN_TEXT),
        ("de", None),
        ("en", ""),
        (None, "ignored"),
    ]
    return fit_text_model(with_conflicting_columns(create_df(spark, rows, DOCS)))


def test_each_signal_affects_predicted_language(spark, model):
    background = [
        ("https://news.site.test/a", f'<html lang="en"><p>{ENGLISH_TEXT}')
    ] * 90
    background += [
        ("https://www.seite.test/a", f"<HTML LANG=de-AT><p>{GERMAN_TEXT}")
    ] * 30
    cases = [
        ("https://new.test", "", "en"),
        ("https://user@WWW.seite.test.:8080/b", f"<script>{ENGLISH_TEXT}", "de"),
        ("blog.seite.test", None, "de"),
        ("http://beispiel.de/", "<!-- nothing -->", "de"),
        ("https://new.test", "<html xml:lang='de'>", "de"),
        ("https://new.test", '<meta content="de" http-equiv="Content-Language">', "de"),
        ("https://new.test", '<html lang="xx">', "en"),
        (
            "https://www.seite.test/c",
            f'<html lang="de"><nav>{GERMAN_TEXT}</nav>{ENGLISH_TEXT}',
            "en",
        ),
        (None, "<p>" + "<br> " * 100_000 + GERMAN_TEXT, "de"),
    ]
    pages = create_df(
        spark, [(i, *page[:2]) for i, page in enumerate(cases + background)], PAGES
    )
    result = identify_languages(pages, model).orderBy("page_id").collect()
    assert [row.lang for row in result[: len(cases)]] == [case[2] for case in cases]
    assert result[0].text_lang is None and result[1].host == "www.seite.test"


def test_keeps_text_after_custom_elements_and_unclosed_boilerplate_tags(spark, model):
    custom_elements = [
        f"<{name}>x</{name}>"
        for name in ("nav-bar", "footer-links", "script-box", "style-guide")
    ]
    unclosed_tags = ["<nav>", "<FOOTER class=a>", "<nav/>", "</nav>", "<nav>" * 100_000]
    html_docs = [
        f"{prefix}<p>{GERMAN_TEXT}" for prefix in (*custom_elements, *unclosed_tags)
    ]
    html_docs += [
        f"<nav>{GERMAN_TEXT}<nav>{ENGLISH_TEXT * 3}</nav>",
        f"<nav><nav>x</nav>{ENGLISH_TEXT * 3}</NAV >{GERMAN_TEXT}",
        f"{GERMAN_TEXT}<footer><nav>{ENGLISH_TEXT * 3}</footer>",
        *(
            f"{GERMAN_TEXT}{opening_tag}{ENGLISH_TEXT * 3}"
            for opening_tag in ("<script>", "<style media=all>", "<!--")
        ),
    ]
    pages = create_df(
        spark, [(i, None, html) for i, html in enumerate(html_docs)], PAGES
    )
    result = identify_languages(pages, model).orderBy("page_id").collect()
    assert [row.text_lang for row in result] == ["de"] * len(html_docs)


def test_prior_uses_hierarchical_smoothing(spark, model):
    rows = (
        [("a.x.test", GERMAN_TEXT)] * 2
        + [("b.x.test", ENGLISH_TEXT)] * 3
        + [("y.test", GERMAN_TEXT)] * 5
        + [("a.x.test", "")]
    )
    pages = create_df(spark, [(i, *row) for i, row in enumerate(rows)], PAGES)
    german_prior = (7 + 1) / (10 + 2)
    for votes, total in ((5, 5), (0, 3), (2, 2)):
        german_prior = (votes + 4 * german_prior) / (total + 4)
    blank_page = (
        identify_languages(pages, model, smoothing=4).filter("page_id = 10").first()
    )
    assert (blank_page.lang, blank_page.confidence) == (
        "de",
        pytest.approx(german_prior),
    )


def test_handles_edge_case_rows_ties_and_empty_input(spark, model):
    rows = [
        (i or None, text, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "<" * 50_000, "http://"])
    ] * 2
    pages = with_conflicting_columns(create_df(spark, rows, PAGES))
    result = identify_languages(pages, model).collect()
    assert len(result) == len(rows) and all(
        0.5 <= row.confidence <= 1 for row in result
    )
    assert identify_languages(
        create_df(spark, [(1, None, None)], PAGES), model
    ).first()[-2:] == ("de", 0.5)
    assert identify_languages(pages.limit(0), model).count() == 0
    assert {
        row.lang
        for row in identify_languages(
            pages, fit_text_model(create_df(spark, [], DOCS))
        ).collect()
    } == {None}


def test_text_only_predictions_match_declared_language(spark, small_data):
    agreement = [
        F.avg((F.col(name) == F.col("declared_lang")).cast("int"))
        for name in ("text_lang", "lang")
    ]
    text_agreement, combined_agreement = (
        queries.page_languages(spark, small_data).agg(*agreement).first()
    )
    assert 0.95 <= text_agreement <= combined_agreement

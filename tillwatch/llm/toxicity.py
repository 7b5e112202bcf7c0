"""Toxicity scoring with a weighted lexicon, matched with Aho-Corasick on text normalized to undo obfuscation."""

import re
import unicodedata
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import sigmoid
from tillwatch.llm.rows import (
    pack_row,
    expand_struct,
    sample_labelled_docs,
    unpack_row,
    text_or_empty,
)
from tillwatch.llm.staging import StagingArea

# Cyrillic letters, Greek letters and digits that resemble each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВβΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "нНһΗ",
    "i": "іІιΙ1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# These symbols are treated as letters only inside a word; elsewhere they are punctuation.
SYMBOL_TO_LETTER = {"@": "a", "!": "i", "$": "s"}
_SYMBOL_IN_WORD_PATTERN = re.compile(r"[@!$](?=\w)(?:(?<=\w.)|(?<=\$))")
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_MAX_SPELLINGS = 64

# Smoothing added to every word count, so that a single match does not dominate the score of a short text.
DAMPING_WORDS = 50
# To become a term, a word's lower-bound toxicity rate must cover this fraction of the gap from the base rate to 1.
_MIN_LIFT = 0.25
_CONFIDENCE_Z = 1.64
_MIN_EXCEPTION_DOCUMENTS = 3
# Prefix lengths for candidate stems, which cover inflections missing from the labelled data.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_FIT_STEPS = 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which a term is ignored. Both may contain multiple words.

    A term ending in ``*`` is a stem and matches any suffix. The log-odds of toxicity are ``bias`` plus the weight
    of the matched terms per hundred words.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -3.0


# Common English insults and their non-toxic uses: a default lexicon for unlabelled corpora.
ENGLISH_INSULTS = Lexicon(
    dict.fromkeys(
        (
            "asshole",
            "bastard",
            "cretin",
            "dumbass",
            "idiot",
            "imbecile",
            "jerk",
            "moron",
            "scumbag",
            "shut up",
        ),
        5.0,
    ),
    (
        "bastard file",
        "clean and jerk",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "shut up shop",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``terms``, the distinct matched terms. Texts are not truncated or shuffled.

    Terms match whole words regardless of case, accents, homoglyphs, digit substitutions or invisible characters.
    A null or empty text has no terms and gets the lexicon's lowest score. Rows are scored independently, so null ids,
    duplicate rows and empty input need no special handling. Input columns are preserved unless a result column has
    the same name.
    """
    terms = sorted(lexicon.weights)

    @F.arrow_udf("score double, terms array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = CharNormalizationTable()
        matcher = _LexiconMatcher(terms, lexicon.exceptions)
        for texts in batches:
            densities_per_text = [
                matcher.densities(normalizer.fold(text.as_py())) for text in texts
            ]
            weighted_sums = [
                sum(
                    lexicon.weights[term] * density
                    for term, density in densities.items()
                )
                for densities in densities_per_text
            ]
            scores = pa.array(sigmoid(lexicon.bias + np.array(weighted_sums, float)))
            matched_terms = pa.array(
                [sorted(densities) for densities in densities_per_text],
                pa.list_(pa.string()),
            )
            yield pa.StructArray.from_arrays(
                [scores, matched_terms], ["score", "terms"]
            )

    return unpack_row(
        pack_row(docs, text=text_or_empty()).select(
            "carried", expand_struct(score_texts("text"))
        ),
        "score",
        "terms",
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    start: Lexicon = ENGLISH_INSULTS,
    max_labelled: int = 100_000,
) -> Lexicon:
    """Extend the ``start`` lexicon to the corpus and its languages, using at most ``max_labelled`` labelled documents.

    Words and stems that predict toxicity become terms. A term plus an adjacent word becomes an exception if the phrase
    occurs only in non-toxic documents. Logistic regression then fits the weights and drops terms that merely co-occur
    with toxic ones. The sample is first deduplicated by normalized text and label. Invalid labels are ignored, and
    ``start`` is returned if either class is missing.
    """

    @F.arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(CharNormalizationTable().fold, texts.to_pylist()), pa.string()
        )

    with StagingArea(docs.sparkSession, "lexicon") as staging:
        sample = sample_labelled_docs(docs, labels, label_column, max_labelled)
        sample = _deduplicate_sample(
            sample.select("label", normalize_texts("text").alias("text")), staging
        )
        base_rate = sample.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return start
        terms = sorted({*start.weights, *_select_toxic_terms(sample, base_rate)})
        exceptions = sorted(
            {*start.exceptions, *_find_exception_phrases(sample, terms)}
        )
        examples = _build_training_examples(sample, terms, exceptions)
    weights, bias = _fit_weights(examples, terms, start)
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        exceptions,
        bias,
    )


class CharNormalizationTable(dict):
    """A lazily populated translation table that maps characters to the plain letters they resemble."""

    def fold(self, text: str) -> str:
        """Normalize the text to plain lowercase words separated by single spaces."""
        return " ".join(
            _SYMBOL_IN_WORD_PATTERN.sub(lambda match: SYMBOL_TO_LETTER[match[0]], text)
            .translate(self)
            .split()
        )

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        base_chars = [
            char
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        ]
        self[code_point] = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char.casefold()) if char.isalnum() else " "
            for char in base_chars
        )
        return self[code_point]


class _LexiconMatcher:
    """An Aho-Corasick matcher that finds all terms and exceptions in a single pass, regardless of lexicon size."""

    def __init__(self, terms: Sequence[str], exceptions: Collection[str] = ()):
        self._automaton = ahocorasick.Automaton()
        normalizer = CharNormalizationTable()
        for phrase, term in [
            *zip(terms, terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            # The digit 1 normalizes to "i" but can also stand for "l", so index both spellings.
            alternatives = [
                "li" if letter == "l" else letter for letter in normalizer.fold(phrase)
            ]
            for spelling in islice(
                product(*alternatives), _MAX_SPELLINGS if alternatives else 0
            ):
                pattern = (
                    " " + "".join(spelling) + ("" if phrase.endswith("*") else " ")
                )
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(term, start, stop)`` for each match in normalized text that is not inside an exception phrase."""
        padded = f" {text} "
        raw_matches = self._automaton.iter(padded) if len(self._automaton) else ()
        matches = [
            (term, end_index + 1 - length, padded.find(" ", end_index) - 1)
            for end_index, (length, term) in raw_matches
        ]
        exception_stop = 0
        for term, start, stop in sorted(
            matches, key=lambda match: (match[1], -match[2], match[0] is not None)
        ):
            if term is None:
                exception_stop = max(exception_stop, stop)
            elif stop > exception_stop:
                yield term, start, stop

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's matches per hundred words of normalized text, smoothed by ``DAMPING_WORDS``."""
        smoothed_word_count = text.count(" ") + 1 + DAMPING_WORDS
        return {
            term: 100 * count / smoothed_word_count
            for term, count in Counter(hit[0] for hit in self.hits(text)).items()
        }


def _deduplicate_sample(sample: DataFrame, staging: StagingArea) -> DataFrame:
    """Deduplicate by ``label`` and ``text``, since duplicates add no evidence. Only digests are shuffled."""
    staged = staging.store(sample.withColumn("row", F.monotonically_increasing_id()))
    first_row_ids = (
        staged.groupBy("label", F.sha2("text", 256))
        .agg(F.min("row").alias("row"))
        .select("row")
    )
    return staged.join(
        F.broadcast(staging.store(first_row_ids)), "row", "left_semi"
    ).drop("row")


def _count_documents_by_phrase(sample: DataFrame, phrases: Column) -> DataFrame:
    doc_phrases = sample.select(
        "label", F.explode_outer(F.array_distinct(phrases)).alias("phrase")
    ).filter("phrase != ''")
    return doc_phrases.groupBy("phrase").agg(
        F.count("*").alias("documents"), F.sum("label").alias("toxic")
    )


def _select_toxic_terms(sample: DataFrame, base_rate: float) -> list[str]:
    """Select the words and stems whose toxicity rate meets the lift threshold, using the Wilson score lower bound."""
    doc_count = F.col("documents")
    toxic_count = F.col("toxic")
    z = _CONFIDENCE_Z
    lower_bound = (
        toxic_count
        + z**2 / 2
        - z * F.sqrt(toxic_count * (1 - toxic_count / doc_count) + z**2 / 4)
    ) / (doc_count + z**2)
    stems = [
        F.regexp_extract_all("text", F.lit(rf"(?:^| )(\S{{{length}}})"))
        for length in _STEM_LENGTHS
    ]
    wildcard_stems = F.transform(
        F.array_distinct(F.concat(*stems)), lambda stem: F.concat(stem, F.lit("*"))
    )
    counts = _count_documents_by_phrase(
        sample, F.concat(F.split("text", " "), wildcard_stems)
    )
    toxic_terms = counts.filter(
        (toxic_count > 1) & (lower_bound >= base_rate + _MIN_LIFT * (1 - base_rate))
    )
    return [
        row.phrase
        for row in _drop_redundant_stems(toxic_terms).select("phrase").collect()
    ]


def _drop_redundant_stems(counts: DataFrame) -> DataFrame:
    """Drop stems that match no more documents than a more specific term, such as ``worth*`` given ``worthless``.

    The labels provide no evidence about the other words such a stem would match. In alphabetical order, more specific
    terms come immediately after their stem.
    """
    phrase = F.col("phrase")
    prefix = F.rtrim("phrase", F.lit("*"))
    window = Window.partitionBy(
        F.substring("phrase", 1, min(_STEM_LENGTHS)), "documents"
    )
    next_phrase = F.lead(phrase, default="").over(window.orderBy(prefix, phrase.desc()))
    return counts.withColumn(
        "is_idle", phrase.endswith("*") & next_phrase.startswith(prefix)
    ).filter("NOT is_idle")


def _find_exception_phrases(sample: DataFrame, terms: Sequence[str]) -> list[str]:
    """Find recurring phrases (a term plus the previous or next word) that occur only in non-toxic documents."""

    @F.arrow_udf("array<string>")
    def extract_phrases(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(terms)
        for texts in batches:
            yield pa.array(
                [list(_iter_context_phrases(matcher, text.as_py())) for text in texts],
                pa.list_(pa.string()),
            )

    counts = _count_documents_by_phrase(sample, extract_phrases("text"))
    non_toxic_phrases = counts.filter(
        (F.col("toxic") == 0) & (F.col("documents") >= _MIN_EXCEPTION_DOCUMENTS)
    )
    return [row.phrase for row in non_toxic_phrases.select("phrase").collect()]


def _iter_context_phrases(matcher: _LexiconMatcher, text: str) -> Iterator[str]:
    padded = f"{text} "
    for _, start, stop in matcher.hits(text):
        if start > 0:
            yield text[text.rfind(" ", 0, start - 1) + 1 : stop]
        if stop < len(text):
            yield text[start : padded.find(" ", stop + 1)]


def _build_training_examples(
    sample: DataFrame, terms: Sequence[str], exceptions: Collection[str]
) -> pa.Table:
    """Convert the sample to term density features.

    Documents with the same label and features, such as those with no matches, are aggregated into one row with a count.
    """

    @F.arrow_udf("array<struct<term: string, density: double>>")
    def compute_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(terms, exceptions)
        hit_type = pa.struct({"term": pa.string(), "density": pa.float64()})
        for texts in batches:
            yield pa.array(
                [sorted(matcher.densities(text.as_py()).items()) for text in texts],
                pa.list_(hit_type),
            )

    return (
        sample.select("label", compute_densities("text").alias("hits"))
        .groupBy("label", "hits")
        .count()
        .toArrow()
    )


def _fit_weights(
    examples: pa.Table, terms: Sequence[str], start: Lexicon
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using projected Adagrad.

    Terms that occur in fewer toxic documents are regularized more strongly towards their initial weights.
    """
    hits = examples["hits"].combine_chunks()
    row_indices = pc.list_parent_indices(hits).to_numpy()
    densities = hits.flatten().field("density").to_numpy()
    term_indices = pc.index_in(
        hits.flatten().field("term"), pa.array(terms, pa.string())
    ).to_numpy()
    labels = examples["label"].to_numpy()
    sample_weights = examples["count"].to_numpy()
    prior = np.array([*(start.weights.get(term, 0.0) for term in terms), start.bias])
    l2_strength = (
        0.25 / (1 + np.bincount(term_indices, labels[row_indices], len(prior))) ** 2
    )
    params = prior.copy()
    squared_gradient_sum = np.ones(len(prior))
    for _ in range(_FIT_STEPS):
        errors = sample_weights * (
            sigmoid(
                params[-1]
                + np.bincount(
                    row_indices, params[term_indices] * densities, len(labels)
                )
            )
            - labels
        )
        gradient = np.append(
            np.bincount(term_indices, errors[row_indices] * densities, len(terms)),
            errors.sum(),
        )
        gradient += l2_strength * (params - prior)
        squared_gradient_sum += gradient**2
        params -= 2 * gradient / np.sqrt(squared_gradient_sum)
        params[:-1] = np.maximum(params[:-1], 0)
    # Round away floating-point differences caused by summation order.
    return params[:-1].round(6), round(float(params[-1]), 6)

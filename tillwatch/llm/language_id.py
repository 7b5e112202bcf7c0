"""Identify the language of web pages by combining four signals with Bayes' rule.

- *Text*: naive Bayes over byte trigrams, trained on labelled documents.
- *Markup*: the declared language, weighted by how well declarations agree with the text across all pages.
- *Suffix*: the top-level domain, such as ``de``. The country's main language is a prior, updated by the suffix's pages.
- *Host*: the languages of the host's other pages, smoothed towards its domain, which is smoothed towards the suffix.

A page's prior excludes the page itself and counts every other page at only one level of this hierarchy.
"""

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import rebatch_by_text_bytes
from tillwatch.llm.rows import text_or_empty
from tillwatch.llm.staging import StagingArea, materialize
from tillwatch.operators.joins import salted_lookup_join

# Country-code TLDs with one dominant language, keyed by that language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
MAX_LANGUAGES = 256
# Prior probability that a country suffix or a language declaration determines the page's language.
_HINT_CONFIDENCE = 0.8
_BUCKET_BITS = 16
_PORTION_BYTES = 4 << 20

# As in a browser, an unclosed comment, script or style extends to the end of the page.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
)
_NAV_FOOTER_TAG_PATTERN = re.compile(
    r"<(/?)(nav|footer)(?=[\s/>])[^<>]*+>", re.ASCII | re.IGNORECASE
)
_TAG_PATTERN = re.compile(r"<[A-Za-z/!?][^<>]*+>")
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model holding the log probability of every hashed byte trigram for each of ``languages``."""

    languages: Sequence[str]
    log_chances: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a text model from byte trigram counts per ``lang``. Rows with a null language are ignored."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in rebatch_by_text_bytes(batches, _PORTION_BYTES):
            for language in batch["lang"].unique().to_pylist():
                texts = pc.utf8_lower(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                buckets = _hash_trigrams(b" ".join(texts.cast(pa.binary()).to_pylist()))
                totals[language] = totals.get(language, 0) + np.bincount(
                    buckets, minlength=1 << _BUCKET_BITS
                )
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    labelled_docs = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the model is sent to every task and holds at most {MAX_LANGUAGES} languages"
        )
    partial_counts = labelled_docs.mapInArrow(
        count_trigrams, "lang string, bucket bigint, count bigint"
    )
    language, bucket, total = (
        partial_counts.groupBy("lang", "bucket").sum("count").toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts[
        pc.index_in(language, pa.array(languages, pa.string())).to_numpy(),
        bucket.to_numpy(),
    ] = total.to_numpy()
    # Interpolate with a uniform distribution so unseen trigrams do not favour the language with the least text.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log(0.95 * frequencies + 0.05 / counts.shape[1]).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """Predict ``lang`` and its posterior ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    ``host``, ``declared_lang`` and ``text_lang`` report the underlying signals. ``smoothing`` is the pseudocount, in
    pages, that each level of the hierarchy contributes to the level below.

    A page without text has a null ``text_lang`` and is classified from the other signals. A page with an unparseable
    URL has a null host and uses the corpus-wide prior. Unknown declared languages are ignored. Pages are never
    truncated, and ties go to the language that sorts first. Duplicate rows and rows with null ids are each counted and
    returned. Empty input returns no rows, a model without languages returns null predictions, and other columns are
    ignored.
    """
    host = F.nullif(
        F.rtrim(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(".")),
        F.lit(""),
    )
    declared_lang = F.coalesce(
        *[
            F.nullif(F.lower(F.regexp_extract("html", pattern, 1)), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        ]
    )
    base_columns = [
        F.col("page_id"),
        host.alias("host"),
        declared_lang.alias("declared_lang"),
    ]
    if not model.languages:
        predictions = {"text_lang": "string", "lang": "string", "confidence": "double"}
        return pages.select(
            *base_columns,
            *[
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in predictions.items()
            ],
        )

    with StagingArea(pages.sparkSession, "languages") as staging:
        log_likelihoods = _compute_log_likelihoods(
            model, F.regexp_replace("html", _NON_CONTENT_PATTERN, " ")
        )
        features = staging.store(
            pages.select(*base_columns, log_likelihoods.alias("from_text"))
        )
        page_votes = features.withColumn(
            "votes", _normalise(F.transform("from_text", lambda value: F.exp(value)))
        )
        corpus_prior, markup_likelihoods = _estimate_corpus_rates(
            page_votes, model.languages, smoothing
        )
        host_priors = _compute_host_priors(
            page_votes, model.languages, corpus_prior, smoothing, staging
        )
        joined = salted_lookup_join(
            page_votes, host_priors, "host", size="members", salt_by="page_id"
        )

        leave_one_out_prior = _smooth_votes(
            _subtract_votes(F.col("host_votes"), F.col("votes")),
            F.col("prior"),
            smoothing,
        )
        prior = F.when(F.col("host").isNull(), F.lit(corpus_prior)).otherwise(
            leave_one_out_prior
        )
        text_log_likelihoods = F.coalesce("from_text", F.array())
        terms = F.arrays_zip(
            prior.alias("prior"),
            markup_likelihoods.alias("markup"),
            text_log_likelihoods.alias("text"),
        )
        log_joint = F.transform(
            terms,
            lambda term: F.log(term["prior"] * term["markup"])
            + F.coalesce(term["text"], F.lit(0.0)),
        )
        posterior = _normalise(F.transform("joint", lambda value: F.exp(value)))
        predictions = joined.withColumn("joint", log_joint).select(
            "page_id",
            "host",
            "declared_lang",
            _most_likely_language(model.languages, F.col("from_text")).alias(
                "text_lang"
            ),
            _most_likely_language(model.languages, F.col("joint")).alias("lang"),
            F.array_max(posterior).alias("confidence"),
        )
        return materialize(predictions, "page-languages")


def _extract_page_text(markup: str) -> str:
    """Strip tags and nav and footer elements in linear time. Text after an unclosed nav or footer is preserved."""
    spans, open_tags, position = [], {"nav": [], "footer": []}, 0
    for tag in _NAV_FOOTER_TAG_PATTERN.finditer(markup):
        spans.append((position, tag.start()))
        starts, position = open_tags[tag[2].lower()], tag.end()
        if not tag[1]:
            starts.append(position)
        elif starts:
            start = starts.pop()
            while spans[-1][0] >= start:
                spans.pop()
    content = " ".join(
        markup[start:stop] for start, stop in (*spans, (position, len(markup)))
    )
    return html.unescape(_TAG_PATTERN.sub(" ", content))


def _hash_trigrams(text: bytes) -> np.ndarray:
    codes = np.maximum(np.frombuffer(text, np.uint8), ord(" ")).astype(np.uint32)
    return (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _BUCKET_BITS)


def _compute_log_likelihoods(model: TextModel, text: Column) -> Column:
    """Return each language's log-likelihood relative to the maximum, or null if there is no text.

    Each byte appears in three trigrams, so the values are divided by three to count it once.
    """

    def score_text(content: str | None) -> np.ndarray | None:
        if not (words := _extract_page_text(content or "").lower().split()):
            return None
        buckets, counts = np.unique(
            _hash_trigrams(f" {' '.join(words)} ".encode()), return_counts=True
        )
        log_likelihoods = model.log_chances[:, buckets] @ counts / 3
        return log_likelihoods - log_likelihoods.max()

    @F.arrow_udf("array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(content.as_py()) for content in texts], pa.list_(pa.float64())
        )

    return score_texts(text)


def _estimate_corpus_rates(
    pages: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[list[float], Column]:
    """Return the corpus-wide prior and a column with the likelihood of a page's declaration under each language."""
    num_languages = len(languages)
    declared_index = F.coalesce(
        F.array_position(F.lit(list(languages)), F.col("declared_lang")), F.lit(0)
    ).cast("int")
    votes = np.zeros((num_languages + 1, num_languages))
    for index, sums in (
        pages.groupBy(declared_index).agg(_sum_votes(num_languages)).collect()
    ):
        votes[index] = sums
    confusion_matrix = votes[1:] + smoothing * (
        _HINT_CONFIDENCE * np.eye(num_languages)
        + (1 - _HINT_CONFIDENCE) / num_languages
    )
    likelihoods = np.vstack(
        [np.ones(num_languages), confusion_matrix / confusion_matrix.sum(axis=0)]
    )
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)
    return corpus_prior.tolist(), F.array(*map(F.lit, likelihoods))[declared_index]


def _compute_host_priors(
    pages: DataFrame,
    languages: Sequence[str],
    corpus_prior: list[float],
    smoothing: float,
    staging: StagingArea,
) -> DataFrame:
    """Return each host's page count (``members``), summed ``host_votes``, and ``prior`` from other hosts' pages."""

    def aggregate_votes(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            _sum_votes(len(languages)).alias("votes"), F.count("*").alias("members")
        )

    def propagate_prior(
        children: DataFrame, parents: DataFrame, join_key: str, child_key: str
    ) -> DataFrame:
        parent_stats = parents.select(
            join_key,
            "prior",
            F.col("votes").alias("family_votes"),
            F.col("members").alias("siblings"),
        )
        joined = salted_lookup_join(
            children, parent_stats, join_key, size="siblings", salt_by=child_key
        )
        prior = _smooth_votes(
            _subtract_votes(F.col("family_votes"), F.col("votes")),
            F.col("prior"),
            smoothing,
        )
        return staging.store(joined.select(*children.columns, prior.alias("prior")))

    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 0), F.lit("")), "host"
    )
    hosts = staging.store(aggregate_votes(pages, "host").withColumn("domain", domain))
    domains = staging.store(
        aggregate_votes(hosts, "domain").withColumn(
            "suffix", F.substring_index("domain", ".", -1)
        )
    )

    suffix_matches = F.array(
        *[
            F.col("suffix").isin(*COUNTRY_SUFFIXES.get(language, ()))
            for language in languages
        ]
    )
    odds = _HINT_CONFIDENCE / (1 - _HINT_CONFIDENCE)
    suffix_weights = F.zip_with(
        F.lit(corpus_prior),
        suffix_matches,
        lambda prob, is_match: prob + F.when(is_match, odds).otherwise(0.0),
    )
    suffixes = staging.store(
        aggregate_votes(domains, "suffix").withColumn(
            "prior", _normalise(suffix_weights)
        )
    )
    hosts = propagate_prior(
        hosts, propagate_prior(domains, suffixes, "suffix", "domain"), "domain", "host"
    )
    return hosts.select("host", "members", "prior", F.col("votes").alias("host_votes"))


def _sum_votes(num_languages: int) -> Column:
    return F.array(
        *[
            F.coalesce(F.sum(F.col("votes")[index]), F.lit(0.0))
            for index in range(num_languages)
        ]
    )


def _subtract_votes(votes: Column, own_votes: Column) -> Column:
    own_votes = F.coalesce(own_votes, F.array())
    return F.zip_with(
        votes,
        own_votes,
        lambda total, vote: F.greatest(
            total - F.coalesce(vote, F.lit(0.0)), F.lit(0.0)
        ),
    )


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    return _normalise(
        F.zip_with(
            votes, prior, lambda observed, expected: observed + smoothing * expected
        )
    )


def _normalise(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _most_likely_language(languages: Sequence[str], scores: Column) -> Column:
    return F.get(
        F.lit(list(languages)),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )

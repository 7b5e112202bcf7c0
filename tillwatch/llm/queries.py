"""Predefined queries that run each operator with its production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.katz import fit_katz
from tillwatch.llm.language_id import fit_text_model, identify_languages
from tillwatch.llm.mixing import mix_sources, assign_cyclic_weights
from tillwatch.llm.packing import SequenceCapacity, tokenize_and_split, pack_pieces
from tillwatch.llm.quality_classifier import fit_attention_model, score_documents
from tillwatch.llm.quality_rules import apply_quality_rules, calibrate_cutoffs
from tillwatch.llm.repeated_spans import remove_repeated_spans
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.toxicity import learn_lexicon, score_toxicity
from tillwatch.llm.vector_search import is_finite_vector, find_top_k_matches
from tillwatch.operators.ordering import repartition_if_small

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
TOKENIZER_FILE = "word_bpe_49k.json"

# Brute-force DuckDB reference query for nearest_vectors.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to use every core."""
    return repartition_if_small(_read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out one fifth of the labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, learn_lexicon(docs, _read_training_labels(spark, data_dir), "toxic")
    )
    return scored.select(
        *_prediction_columns(threshold=0.5), F.size("terms").alias("n_terms")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantizing components to steps of 1/64."""
    quantized = F.transform(
        "embedding", lambda component: F.floor(64 * component.cast("double"))
    )
    vectors = _read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    matches = find_top_k_matches(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return matches.withColumn("score", F.col("score").try_cast("bigint"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes; return per-document counts and a digest of the remaining text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_spans(
        read_documents(spark, data_dir), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules calibrated for its language."""
    return evaluate_quality(read_documents(spark, data_dir), data_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model fitted on all documents."""
    model = fit_text_model(read_documents(spark, data_dir))
    return identify_languages(
        repartition_if_small(_read_table(spark, data_dir, "pages")), model
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return mix_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted with one seventh of the corpus held out."""
    return fit_katz(
        read_documents(spark, data_dir), held_out=_is_in_fold(2, folds=7)
    ).score_corpus()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an attention model, holding out one fifth of the labels."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(
        docs,
        fit_attention_model(docs, _read_training_labels(spark, data_dir), "quality"),
    )
    return scored.select(
        *_prediction_columns(threshold=0.3), F.size("attention").alias("n_passages")
    )


def evaluate_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Calibrate the quality rules on the labels in ``data_dir`` and apply them to the documents."""
    return apply_quality_rules(
        docs,
        calibrate_cutoffs(docs, _read_table(docs.sparkSession, data_dir, "labels")),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Add each document's copy count in the production mix."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], MAX_COPIES
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, and return the layout of their pieces.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_CAPACITY.tokens, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, folds=5))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_in_fold(0, folds=5).alias("held_out"),
        F.col("score"),
        predicted,
    ]

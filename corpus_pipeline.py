"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import queries
from tillwatch.llm.mixing import explode_copies
from tillwatch.llm.repeated_spans import remove_repeated_spans
from tillwatch.llm.rows import WORD_PATTERN, pack_row, unpack_row
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.staging import materialize
from tillwatch.operators.ordering import repartition_if_small


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including those with null or empty text."""
    return unpack_row(
        queries.evaluate_quality(_select_input_columns(docs, "lang"), sf_dir).filter(
            "kept"
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        repartition_if_small(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans that meet the byte or word threshold, and drop documents this leaves with no words."""
    deduped_df = remove_repeated_spans(
        _select_input_columns(docs), queries.MIN_REPEAT_BYTES, queries.MIN_REPEAT_WORDS
    )
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    retained_df = deduped_df.filter(
        (F.size("spans") == 0) | F.col("kept_text").rlike(WORD_PATTERN)
    )
    updated_df = retained_df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("bigint")}
    )
    return unpack_row(updated_df, "text", "n_chars").select(
        *[f"`{name}`" for name in docs.columns]
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ``doc_id``."""
    return unpack_row(
        explode_copies(queries.mix_documents(_select_input_columns(docs, "source")))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each row, including upsampled copies, a position in a training sequence."""
    return queries.pack_documents(repartition_if_small(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_spans),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_input_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Expose only the columns an operator reads, so its output columns cannot overwrite the others."""
    return pack_row(
        repartition_if_small(docs),
        **{name: F.col(name) for name in ("doc_id", "text", *extra_columns)},
    )

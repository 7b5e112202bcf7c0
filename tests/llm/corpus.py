"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.rows import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "ÄÖ é x 日本語 😀\x00 \x1c",
    "a|b #c <d>\n\n a|b",
]
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "carried score kept size source_size target draw label count spans fingerprint root copy offset a.b".split()


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_doc_rows(texts: list) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with sequential ids."""
    return list(enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own, plus one it must leave unchanged."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "extra")]
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    digits_to_letters = str.maketrans("0123456789", "aeiobdklmn")
    return " ".join(
        "w" + str(int(vocabulary ** rng.random()) + 10).translate(digits_to_letters)
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text into words."""
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()

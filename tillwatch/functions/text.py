"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, in order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )

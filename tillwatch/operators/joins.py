"""Null-safe joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of

MAX_BROADCAST_ROWS = 500_000
# Keys with more rows than this are salted. Salting only the largest keys bounds the broadcast size; any key beyond
# that limit has at most a thousandth of the rows.
ROWS_PER_SALT_BUCKET = 10_000
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 4_096
_BLOOM_WORD_BITS = 21


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join keys have a match in ``right``."""
    return _join_on_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join keys have no match in ``right``."""
    return _join_on_keys(left, right, keys, "left_anti")


def bloom_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``left`` with a match in ``right``, plus some false positives, without shuffling ``left``.

    Broadcasts a Bloom filter of bounded size, in which each key sets three bits of a single word. With
    twenty million keys, the false positive rate is about one in sixteen.
    """
    return _apply_bloom_filter(left, right, keys, "left_semi")


def bloom_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that :func:`bloom_semi_join` filters out."""
    return _apply_bloom_filter(left, right, keys, "left_anti")


def _apply_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, 6 * n) % 64)
        for n in range(3)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return left.join(F.broadcast(bloom_filter), might_contain, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid shuffling the other join side."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``df`` to a lookup table with at most one row per key. Unmatched rows get nulls.

    Use this instead of a window function when keys may be skewed. Null-safe keys give each side its own shuffle,
    even if ``lookup`` was just grouped by them, which lets adaptive query execution (AQE) split a hot key's
    rows across tasks with Spark's default settings. AQE broadcasts ``lookup`` instead if it is small.
    """
    lookup_cols = [f"facts.{name}" for name in lookup.columns if name not in keys]
    return _join_on_keys(df, lookup, keys, "left").select("rows.*", *lookup_cols)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, size: str, salt_by: str
) -> DataFrame:
    """Run a salted :func:`lookup_join`, where the ``size`` column of ``lookup`` holds each key's row count in ``df``.

    Rows with a hot key are hashed into salt buckets by ``salt_by``, and the lookup row is replicated to each bucket.
    """
    hot_keys = (
        lookup.filter(F.col(size) > ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    bucket_counts = F.broadcast(
        hot_keys.select(
            key,
            F.least(
                F.ceil(F.col(size) / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
            ).alias("_parts"),
        )
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    salted = (
        lookup_join(df, bucket_counts, [key])
        .withColumn("_part", F.pmod(F.xxhash64(salt_by), num_buckets))
        .drop("_parts")
    )
    replicated = (
        lookup_join(lookup, bucket_counts, [key])
        .withColumn("_part", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .drop("_parts")
    )
    return lookup_join(salted, replicated, [key, "_part"]).drop("_part")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = all_of(
        F.col(f"rows.{key}").eqNullSafe(F.col(f"facts.{key}")) for key in keys
    )
    return left.alias("rows").join(right.alias("facts"), join_condition, how)

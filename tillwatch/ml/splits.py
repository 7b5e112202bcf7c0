"""Exact stratified random splits of labelled rows.

Within each class, rows are ordered by a seeded hash of their unique ``sample_id`` and split at the target ranks. Only
the split boundaries are computed; each row is then assigned from its own id and label. This avoids shuffling or
sorting the full dataset and makes the split independent of its partitioning and storage order.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.ml.features import LABEL
from tillwatch.operators.ordering import rows_before

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
TRAIN, TEST = "train", "test"

# Number of leading hash bits that determine a row's bucket.
_BUCKET_BITS = 16


def with_split(
    samples: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_share`` of each class, rounded to the nearest row, and ``train`` otherwise."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    split_idx, _ = _assign_stratified_splits(
        samples,
        _random_sort_key("split", seed),
        [Fraction(test_share).limit_denominator()],
    )
    return samples.withColumn("split", F.when(split_idx == 0, TEST).otherwise(TRAIN))


def with_folds(samples: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold`` column. Within a class, fold sizes differ by at most one row."""
    if folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {folds}")
    fold_idx, class_sizes = _assign_stratified_splits(
        samples,
        _random_sort_key("fold", seed),
        [Fraction(fold, folds) for fold in range(1, folds)],
    )
    for label in (0, 1):
        if (row_count := class_sizes.get(label, 0)) < folds:
            raise ValueError(
                f"class {label} has {row_count} usable rows, too few for {folds} folds"
            )
    return samples.withColumn("fold", fold_idx)


def _random_sort_key(salt: str, seed: int) -> Column:
    """Return a pseudorandom sort key. For a given seed, the hash is collision-free over 64-bit ids."""
    return F.xxhash64(F.lit(f"{salt} {seed}"), F.col("sample_id").cast("bigint"))


def _assign_stratified_splits(
    samples: DataFrame, sort_key: Column, boundary_fractions: Sequence[Fraction]
) -> tuple[Column, dict[int, int]]:
    """Return each row's split index (the number of its class's boundaries at or before it) and the class sizes."""
    bucketed_df = samples.select(
        LABEL,
        F.shiftright(sort_key, 64 - _BUCKET_BITS).alias("bucket"),
        sort_key.alias("draw"),
    )
    boundaries = _find_split_boundaries(
        bucketed_df, [Fraction(0), *boundary_fractions]
    ).collect()
    ranked_df = (
        bucketed_df.filter(
            F.col("bucket").isin([boundary.bucket for boundary in boundaries])
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(LABEL, "bucket").orderBy("draw")),
        )
        .filter(F.col("rank").isin([boundary.rank for boundary in boundaries]))
    )
    boundary_keys = {
        (row[LABEL], row.bucket, row.rank): row.draw for row in ranked_df.collect()
    }
    boundary_indicators = [
        (
            (F.col(LABEL) == boundary[LABEL])
            & (
                sort_key
                >= boundary_keys[boundary[LABEL], boundary.bucket, boundary.rank]
            )
        ).cast("int")
        for boundary in boundaries
        if boundary.part > 0
    ]
    return sum(boundary_indicators, F.lit(0)), {
        boundary[LABEL]: boundary.class_size for boundary in boundaries
    }


def _find_split_boundaries(
    bucketed_df: DataFrame, start_fractions: Sequence[Fraction]
) -> DataFrame:
    """Find the bucket and within-bucket rank at which each split of each class starts, using only bucket counts."""
    class_size = F.col("class_size")
    preceding_count = F.col("before")
    start_offsets = [
        F.floor(class_size * fraction.numerator / fraction.denominator + 0.5)
        for fraction in start_fractions
    ]
    return (
        bucketed_df.groupBy(LABEL, "bucket")
        .count()
        .withColumn("class_size", F.sum("count").over(Window.partitionBy(LABEL)))
        .withColumn(
            "before",
            F.coalesce(F.sum("count").over(rows_before([LABEL], "bucket")), F.lit(0)),
        )
        .select(
            "*",
            F.posexplode(
                F.array(*[offset - preceding_count + 1 for offset in start_offsets])
            ).alias("part", "rank"),
        )
        .filter(F.col("rank").between(1, F.col("count")))
    )

"""Feature drift between live payments and a model's training baseline."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.ml.features import FEATURES
from tillwatch.operators.ordering import number_rows

BINS = 10
# Lower bound on a bin's proportion, which keeps the logarithm finite.
MIN_SHARE = 0.0001


def compute_weekly_drift(
    baseline_df: DataFrame, live_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the baseline mean, live mean and population stability index (``psi``) per week and feature.

    Weeks are based on ``transaction_date``. PSI compares bin proportions, using the baseline deciles as bin edges:
    about 0.1 warrants investigation, and 0.25 retraining. An empty baseline returns no rows. The live data is scanned
    once and only its aggregates are shuffled.
    """
    bin_edges = _compute_deciles(baseline_df, features)
    baseline_histograms = _compute_histograms(
        baseline_df, F.lit("all"), features, bin_edges
    ).select(
        "feature",
        F.col("mean").alias("baseline_mean"),
        F.col("shares").alias("expected"),
    )
    weekly_histograms = _compute_histograms(
        live_df, F.trunc("transaction_date", "week"), features, bin_edges
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return weekly_histograms.join(F.broadcast(baseline_histograms), "feature").select(
        F.col("period").alias("week_start"),
        "feature",
        "transactions",
        "baseline_mean",
        F.col("mean").alias("live_mean"),
        F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term).alias(
            "psi"
        ),
    )


def _compute_deciles(
    baseline_df: DataFrame, features: Sequence[str]
) -> Mapping[str, set[float]]:
    """Compute the exact deciles of each feature, deduplicated."""
    row_count = baseline_df.count()
    indexed_df = baseline_df.withColumn("row", F.monotonically_increasing_id())
    unpivoted_df = indexed_df.unpivot("row", list(features), "feature", "value")
    ranked_df = number_rows(unpivoted_df, ["feature"], ["value", "row"], "rank")
    deciles = defaultdict(set)
    for row in ranked_df.filter(
        F.col("rank").isin(
            [-(-decile * row_count // BINS) for decile in range(1, BINS)]
        )
    ).collect():
        deciles[row.feature].add(row.value)
    return deciles


def _compute_histograms(
    df: DataFrame,
    period: Column,
    features: Sequence[str],
    bin_edges: Mapping[str, set[float]],
) -> DataFrame:
    """Compute the row count, mean and bin proportions per period and feature. Unused bins stay empty."""

    def bin_feature(name: str) -> Column:
        value = F.col(name).cast("double")
        bin_idx = sum(
            ((value > edge).cast("int") for edge in bin_edges[name]), F.lit(0)
        )
        return F.struct(
            F.lit(name).alias("feature"), value.alias("value"), bin_idx.alias("bin")
        )

    proportions = [
        F.greatest(F.count_if(F.col("bin") == bin_idx) / F.count("*"), F.lit(MIN_SHARE))
        for bin_idx in range(BINS)
    ]
    return (
        df.select(
            period.alias("period"), F.inline(F.array(*map(bin_feature, features)))
        )
        .groupBy("period", "feature")
        .agg(
            F.count("*").alias("transactions"),
            F.avg("value").alias("mean"),
            F.array(*proportions).alias("shares"),
        )
    )

"""Request routing, scoring and canary rollout reports for the two versions of the served fraud model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of, to_per_mille, safe_divide
from tillwatch.functions.times import utc_date
from tillwatch.ml.metrics import (
    confusion_counts,
    is_flagged,
    with_classification_metrics,
)
from tillwatch.operators.requests import PREDICT

DEFAULT_VERSION = "v1"
CANARY_VERSION = "v2"
# Probability scaling factor for each model version.
VERSION_FACTORS = {"v1": 1.0, "v2": 0.95}
# The base probability is amount / AMOUNT_SCALE, capped at AMOUNT_CEILING, plus a fixed increment for a suspicious
# merchant name.
AMOUNT_SCALE = 1_000
AMOUNT_CEILING = 0.8
SUSPICIOUS_MERCHANT_KEYWORD = "SUSPICIOUS"
SUSPICIOUS_MERCHANT_INCREMENT = 0.3

_CANARY_BUCKETS = 1_000_000


def routed_version(header: Column) -> Column:
    """Return the requested model version, falling back to the default if the header is missing or unknown."""
    return F.when(header.isin(*VERSION_FACTORS), header).otherwise(DEFAULT_VERSION)


def served_probability(version: Column | str = DEFAULT_VERSION) -> Column:
    """Return the unrounded fraud probability from ``amount`` and ``merchant``, or null if either is null.

    ``version`` is a model version name or a column of version names.
    """
    amount = F.col("amount")
    merchant = F.col("merchant")
    amount_term = F.least(amount / AMOUNT_SCALE, F.lit(AMOUNT_CEILING))
    merchant_term = (
        F.upper(merchant).contains(SUSPICIOUS_MERCHANT_KEYWORD).cast("double")
        * SUSPICIOUS_MERCHANT_INCREMENT
    )
    factor = F.coalesce(
        *[
            F.when(F.lit(version) == name, factor)
            for name, factor in VERSION_FACTORS.items()
        ]
    )
    clamped = F.least(
        F.greatest(F.lit(0.0), (amount_term + merchant_term) * factor), F.lit(1.0)
    )
    return F.when(amount.isNotNull() & merchant.isNotNull(), clamped)


def round_probability(probability: Column) -> Column:
    """Round a probability to the three decimal places reported to callers."""
    return to_per_mille(probability) / 1000


def route_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated valid scoring requests with their ``model_version`` and unrounded ``probability``."""
    return (
        PREDICT.accepted(requests)
        .withColumn("model_version", routed_version(F.col("version_header")))
        .withColumn("probability", served_probability(F.col("model_version")))
        .select(
            "request_id",
            "requested_at",
            "version_header",
            "model_version",
            "probability",
        )
        .distinct()
    )


def build_scoring_responses(requests: DataFrame) -> DataFrame:
    """Build a response for each valid scoring request. The prediction uses the unrounded probability."""
    probability = F.col("probability")
    return route_requests(requests).select(
        "request_id",
        "model_version",
        round_probability(probability).alias("fraud_probability"),
        is_flagged(probability).alias("is_fraud"),
    )


def summarize_daily_rollout(requests: DataFrame) -> DataFrame:
    """Summarize traffic, fallbacks and flag rate per UTC date and model version."""
    header = F.col("version_header")
    request_count = F.col("requests")
    grouped = route_requests(requests).groupBy(
        utc_date("requested_at").alias("request_date"), "model_version"
    )
    return grouped.agg(
        F.count("*").alias("requests"),
        F.count_if(header.isNull()).alias("missing_header"),
        F.count_if(header != F.col("model_version")).alias("unknown_header"),
        F.count_if(is_flagged(F.col("probability"))).alias("flagged"),
        F.avg("probability").alias("avg_probability"),
    ).select(
        "request_date",
        "model_version",
        "requests",
        "missing_header",
        "unknown_header",
        (
            request_count
            / F.sum(request_count).over(Window.partitionBy("request_date"))
        ).alias("traffic_share"),
        "flagged",
        (F.col("flagged") / request_count).alias("flag_rate"),
        "avg_probability",
    )


def canary_version(user_id: Column, canary_share: float) -> Column:
    """Assign a fixed share of users to the canary version by hash. Raising the share keeps existing canary users."""
    if not 0 <= canary_share <= 1:
        raise ValueError(
            f"the canary share must lie between 0 and 1, not {canary_share}"
        )
    bucket = F.pmod(F.xxhash64(user_id.cast("bigint")), F.lit(_CANARY_BUCKETS))
    return F.when(bucket < canary_share * _CANARY_BUCKETS, CANARY_VERSION).otherwise(
        DEFAULT_VERSION
    )


def compute_canary_outcomes(payments: DataFrame, canary_share: float) -> DataFrame:
    """Return each user's assigned model version and its confusion counts on their labelled payments."""
    return (
        payments.dropna(subset=["user_id", "merchant", "is_fraud"])
        .withColumn("model_version", canary_version(F.col("user_id"), canary_share))
        .withColumn("flagged", is_flagged(served_probability(F.col("model_version"))))
        .groupBy("user_id", "model_version")
        .agg(
            F.count("*").alias("transactions"),
            *confusion_counts(F.col("is_fraud"), F.col("flagged")),
        )
    )


def summarize_canary(outcomes: DataFrame) -> DataFrame:
    """Summarize users, payments, flag rate and classification metrics per model version."""
    totals = [
        F.sum(name).alias(name) for name in ("transactions", "tp", "fp", "fn", "tn")
    ]
    return _with_rates(
        outcomes.groupBy("model_version").agg(F.count("*").alias("users"), *totals)
    )


def compare_versions(payments: DataFrame) -> DataFrame:
    """Evaluate each version on the same labelled payments in one pass, and count the payments only it flags."""
    flags = {
        version: is_flagged(served_probability(version)) for version in VERSION_FACTORS
    }

    def count_version_outcomes(version: str) -> Column:
        not_flagged_by_others = all_of(
            ~F.col(other) for other in VERSION_FACTORS if other != version
        )
        return F.struct(
            F.lit(version).alias("model_version"),
            F.count("*").alias("transactions"),
            *confusion_counts(F.col("is_fraud"), F.col(version)),
            F.count_if(F.col(version) & not_flagged_by_others).alias("alone"),
        )

    version_counts = (
        payments.dropna(subset=["merchant", "is_fraud"])
        .withColumns(flags)
        .agg(F.array(*map(count_version_outcomes, VERSION_FACTORS)).alias("versions"))
        .select(F.inline("versions"))
    )
    return (
        _with_rates(version_counts)
        .withColumn("flagged_alone", F.col("alone"))
        .drop("alone")
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return with_classification_metrics(counts).withColumn(
        "flag_rate", safe_divide(F.col("tp") + F.col("fp"), "transactions")
    )

"""Analyst review queues and rule performance reports. All functions take scored payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import safe_divide, sum_if
from tillwatch.functions.wording import build_explanation_text
from tillwatch.ml.metrics import is_flagged
from tillwatch.operators.ordering import first_per_key, number_rows
from tillwatch.operators.rules import (
    LABEL_FREE_RULES,
    Rule,
    label_free_score,
    risk_level,
)
from tillwatch.operators.serving import served_probability, round_probability
from tillwatch.operators.silver import filter_valid_event_time


def build_daily_review_queue(scored: DataFrame) -> DataFrame:
    """Rank each day's payments that require review by score and amount, and add an explanation.

    Payments are deduplicated by ``transaction_id``, keeping the record with the highest score.
    """
    flagged = filter_valid_event_time(scored.filter("requires_review")).select(
        "transaction_id",
        "record_id",
        "transaction_date",
        "amount",
        "fraud_score",
        "merchant",
    )
    deduplicated = first_per_key(
        flagged, ["transaction_id"], [-F.col("fraud_score"), "record_id"]
    )
    order_by = [F.desc("fraud_score"), F.desc("amount"), "record_id"]
    return (
        number_rows(deduplicated, ["transaction_date"], order_by, "queue_rank")
        .withColumn("fraud_probability", round_probability(served_probability()))
        .select(
            "transaction_id",
            "record_id",
            "transaction_date",
            "queue_rank",
            "amount",
            "fraud_score",
            risk_level(F.col("fraud_score")).alias("risk_level"),
            "fraud_probability",
            build_explanation_text().alias("explanation"),
        )
    )


def evaluate_rules(
    scored: DataFrame, rules: Sequence[Rule] = LABEL_FREE_RULES
) -> DataFrame:
    """Compute each rule's precision, recall and lift on labelled payments, and count the frauds only it detects."""
    is_fraud = F.col("is_fraud")
    matched_rule_count = sum(rule.holds().cast("int") for rule in rules)

    def count_rule_hits(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.holds()).alias("hits"),
            F.count_if(rule.holds() & is_fraud).alias("fraud_hits"),
            F.count_if(rule.holds() & is_fraud & (matched_rule_count == 1)).alias(
                "sole_fraud_hits"
            ),
        )

    precision = safe_divide("fraud_hits", "hits")
    return (
        scored.filter(is_fraud.isNotNull())
        .agg(
            F.array(*map(count_rule_hits, rules)).alias("rules"),
            F.count("*").alias("labelled"),
            F.count_if(is_fraud).alias("frauds"),
        )
        .select(F.inline("rules"), "labelled", "frauds")
        .withColumns(
            {
                "precision": precision,
                "recall": safe_divide("fraud_hits", "frauds"),
                "lift": safe_divide(precision, safe_divide("frauds", "labelled")),
            }
        )
        .drop("labelled", "frauds")
    )


def sweep_thresholds(scored: DataFrame, step: int = 5) -> DataFrame:
    """Compute review volume and fraud caught on labelled payments at each label-free score threshold."""
    is_fraud = F.col("is_fraud")
    totals_by_score = (
        scored.filter(is_fraud.isNotNull())
        .groupBy(label_free_score().alias("score"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_fraud).alias("frauds"),
            sum_if(is_fraud, "amount").alias("fraud_amount"),
        )
    )

    def aggregate_at_threshold(threshold: int) -> Column:
        is_reviewed = F.col("score") >= threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            sum_if(is_reviewed, "payments").alias("reviewed"),
            sum_if(is_reviewed, "frauds").alias("frauds_caught"),
            sum_if(is_reviewed, "fraud_amount").alias("fraud_amount_caught"),
        )

    thresholds = range(0, sum(rule.points for rule in LABEL_FREE_RULES) + 1, step)
    return (
        totals_by_score.agg(
            F.array(*map(aggregate_at_threshold, thresholds)).alias("thresholds"),
            F.sum("payments").alias("payments"),
            F.sum("frauds").alias("frauds"),
        )
        .select(F.inline("thresholds"), "payments", "frauds")
        .withColumns(
            {
                "review_share": safe_divide("reviewed", "payments"),
                "precision": safe_divide("frauds_caught", "reviewed"),
                "recall": safe_divide("frauds_caught", "frauds"),
            }
        )
        .drop("payments", "frauds")
    )


def compare_rules_with_model(scored: DataFrame) -> DataFrame:
    """Aggregate payments and known fraud by label-free risk level and the served model's prediction."""
    return (
        scored.filter(F.col("merchant").isNotNull())
        .withColumn("blind_score", label_free_score())
        .groupBy(
            risk_level(F.col("blind_score")).alias("blind_risk_level"),
            is_flagged(served_probability()).alias("model_flag"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.count("is_fraud").alias("labelled"),
            F.count_if("is_fraud").alias("frauds"),
        )
        .withColumn("fraud_share", F.try_divide("frauds", "labelled"))
    )

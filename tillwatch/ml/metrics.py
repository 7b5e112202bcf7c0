"""Classification metrics for fraud predictions, per model or any other grouping. Fraud is the positive class.

Predictions contain the label ``is_fraud`` (0 or 1) and the model's ``probability``. Ratios with a zero denominator
are reported as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import safe_divide, sum_if
from tillwatch.operators.ordering import rows_before

DECISION_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
QUALITY = ("accuracy", "precision", "recall", "f1_score")


def is_flagged(probability: Column) -> Column:
    """Return whether fraud is predicted. A probability of exactly 0.5 is not flagged."""
    return probability > DECISION_THRESHOLD


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated held-out scores that have a valid label and a probability between 0 and 1."""
    return scores.filter(
        F.col("is_fraud").isin(0, 1) & F.col("probability").between(0, 1)
    ).distinct()


def confusion_counts(is_fraud: Column, flagged: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a boolean label and prediction."""
    conditions = (
        is_fraud & flagged,
        ~is_fraud & flagged,
        is_fraud & ~flagged,
        ~is_fraud & ~flagged,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions, strict=True)
    ]


def count_outcomes(predictions: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the confusion matrix counts per group."""
    return predictions.groupBy(*keys).agg(
        *confusion_counts(F.col("is_fraud") == 1, is_flagged(F.col("probability")))
    )


def class_metric_fractions(
    tp: Column, fp: Column, fn: Column
) -> dict[str, tuple[Column, Column]]:
    """Return the numerator and denominator of a class's precision, recall and F1."""
    return {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return a class's precision, recall and F1."""
    return {
        name: safe_divide(*fraction)
        for name, fraction in class_metric_fractions(tp, fp, fn).items()
    }


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            **class_metrics(tp, fp, fn),
        }
    )


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four rows per group, one for each ``actual`` and ``predicted`` class pair."""
    cell_labels = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("examples"),
        )
        for name, (actual, predicted) in cell_labels.items()
    ]
    return counts.select(*keys, F.inline(F.array(*cells)))


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert confusion counts to metrics for each observed or predicted class, plus macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)

    def build_class_entry(
        name: str, class_tp: Column, class_fp: Column, class_fn: Column
    ) -> Column:
        metric_cols = [
            value.alias(metric)
            for metric, value in class_metrics(class_tp, class_fp, class_fn).items()
        ]
        entry = F.struct(
            F.lit(name).alias("label"),
            *metric_cols,
            (class_tp + class_fn).alias("support")
        )
        return F.when(class_tp + class_fp + class_fn > 0, entry)

    def build_weighted_entry(entry: Column, weight: Column) -> Column:
        return F.struct(entry.alias("entry"), weight.cast("bigint").alias("weight"))

    class_entries = F.array_compact(
        F.array(build_class_entry("0", tn, fn, fp), build_class_entry("1", tp, fp, fn))
    )
    weighted_entries = F.array(
        build_weighted_entry(F.col("label"), F.lit(1)),
        build_weighted_entry(F.lit("macro avg"), F.lit(1)),
        build_weighted_entry(F.lit("weighted avg"), F.col("support")),
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in QUALITY[1:]
    ]
    return (
        counts.select(*keys, F.inline(class_entries))
        .select("*", F.inline(weighted_entries))
        .groupBy(*keys, "entry")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )


def evaluate(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion counts, classification metrics and exact ROC AUC per group.

    ``roc_auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. It is null unless both classes are present. Pairs are never materialized and no group is fully sorted.
    Instead, rows are aggregated by score and merged into progressively wider buckets, and each merge credits a
    sub-bucket's positives with the negatives in the sub-buckets below it. Buckets are logarithmic and nested so that
    none has more than about two million sub-buckets, regardless of the score distribution.
    """
    sub_bucket = F.col("part")
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    bucket_counts = count_outcomes(
        predictions, [*keys, F.col("probability").alias("part")]
    )
    bucket_counts = bucket_counts.withColumn("wins", positives * (negatives / 2))
    # log(0) is null and nulls sort first, so a score of zero is still ordered correctly.
    for bucket in (
        F.floor(F.log(sub_bucket) * 2**32),
        F.shiftright(sub_bucket, 21),
        F.lit(0),
    ):
        negatives_below = F.coalesce(
            F.sum(negatives).over(rows_before([*keys, "band"], "part")), F.lit(0)
        )
        bucket_counts = (
            bucket_counts.withColumn("band", bucket)
            .withColumn(
                "wins", F.col("wins") + positives * negatives_below.cast("double")
            )
            .groupBy(*keys, F.col("band").alias("part"))
            .agg(*[F.sum(name).alias(name) for name in (*CONFUSION_COLUMNS, "wins")])
        )
    roc_auc = F.try_divide("wins", positives.cast("double") * negatives)
    return with_classification_metrics(bucket_counts).select(
        *keys, *CONFUSION_COLUMNS, *QUALITY, roc_auc.alias("roc_auc")
    )


def compute_threshold_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per group and ``threshold_pct`` (0 to 100), predicting fraud strictly above the threshold."""
    probability = F.col("probability")
    is_fraud = F.col("is_fraud") == 1
    nearest_pct = F.rint(probability * 100)
    highest_exceeded = (
        F.when(probability > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    flagged = F.col("highest_exceeded") >= F.col("threshold_pct")
    return (
        predictions.groupBy(*keys, highest_exceeded.alias("highest_exceeded"))
        .agg(
            F.count_if(is_fraud).alias("frauds"), F.count_if(~is_fraud).alias("honest")
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_if(flagged, "frauds").alias("tp"),
            sum_if(flagged, "honest").alias("fp"),
            sum_if(~flagged, "frauds").alias("fn"),
        )
        .withColumns(class_metrics(F.col("tp"), F.col("fp"), F.col("fn")))
    )

"""Evaluation metrics for past training runs, computed from their logged holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.training import promote_runs
from tillwatch.ml import metrics
from tillwatch.ml.registry import (
    DEFAULT_GATE,
    Gate,
    get_best_run_per_date,
    get_finished_runs,
)
from tillwatch.plans.inputs import create_lake
from tillwatch.sources.landing import read_landed

RUN_KEY = ["run_id"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per run."""
    return metrics.with_classification_metrics(
        _compute_confusion_counts(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per run, true class and predicted class, including zero counts."""
    return metrics.unpivot_confusion_counts(
        _compute_confusion_counts(spark, data_dir), RUN_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, with macro and weighted averages."""
    return metrics.build_classification_report(
        _compute_confusion_counts(spark, data_dir), RUN_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    run_metrics = metrics.evaluate(_read_holdout_scores(spark, data_dir), RUN_KEY)
    return run_metrics.select(
        "run_id", positives.alias("positives"), negatives.alias("negatives"), "roc_auc"
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finished run with the highest F1 for each training date."""
    runs = read_landed(spark, data_dir, "training_runs")
    scores = read_landed(spark, data_dir, "holdout_scores")
    return get_best_run_per_date(get_finished_runs(runs, scores))


def deployment_gate(
    spark: SparkSession, data_dir: str, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Apply the deployment gate to finished runs, and register those that pass as numbered model versions."""
    runs = read_landed(spark, data_dir, "training_runs")
    scores = read_landed(spark, data_dir, "holdout_scores")
    return promote_runs(runs, scores, create_lake(spark).table("registry"), gate)


def gate_threshold_curve(
    spark: SparkSession, data_dir: str, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Compute each run's metrics and deployment gate result at decision thresholds in 1% steps."""
    return metrics.compute_threshold_curve(
        _read_holdout_scores(spark, data_dir), RUN_KEY
    ).withColumn("passes_gate", gate.passes())


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_scores(read_landed(spark, data_dir, "holdout_scores"))


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_outcomes(_read_holdout_scores(spark, data_dir), RUN_KEY)

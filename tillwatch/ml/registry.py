"""Weekly model selection, the deployment gate and the registry of released model versions."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of, holds
from tillwatch.ml.metrics import (
    count_outcomes,
    class_metric_fractions,
    get_valid_scores,
    with_classification_metrics,
)
from tillwatch.operators.ordering import number_rows
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class Gate:
    """Minimum held-out metrics required to deploy a model."""

    precision: float = 0.80
    recall: float = 0.70
    f1_score: float = 0.75

    def passes(self) -> Column:
        """Return whether ``tp``, ``fp`` and ``fn`` meet all three thresholds, compared as exact fractions."""

        def meets_threshold(
            threshold: float, numerator: Column, denominator: Column
        ) -> Column:
            min_ratio = Fraction(str(threshold))
            numerator = numerator.cast("decimal(19)")
            denominator = F.greatest(denominator, F.lit(1)).cast("decimal(19)")
            return (
                numerator * min_ratio.denominator >= denominator * min_ratio.numerator
            )

        fractions = class_metric_fractions(F.col("tp"), F.col("fp"), F.col("fn"))
        return all_of(
            meets_threshold(getattr(self, name), *fraction)
            for name, fraction in fractions.items()
        )


DEFAULT_GATE = Gate()


def get_finished_runs(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the finished training runs that logged valid scores, with their held-out metrics."""
    run_metrics = with_classification_metrics(
        count_outcomes(get_valid_scores(scores), ["run_id"])
    )
    return runs.filter(F.col("run_status") == "FINISHED").join(run_metrics, "run_id")


def get_best_run_per_date(runs: DataFrame) -> DataFrame:
    """Return the finished run with the highest F1 for each training date, breaking ties by earliest start."""
    sort_key = F.struct(-F.col("f1_score"), "started_at", "run_id")
    best_run = F.min_by(F.struct("run_id", "model_name", "f1_score"), sort_key)
    return (
        runs.groupBy("round_date")
        .agg(best_run.alias("winner"), F.count("*").alias("candidates"))
        .select("round_date", "winner.*", "candidates")
    )


def get_current_version(spark: SparkSession, registry: Table) -> int:
    """Return the highest registered version, or 0 if there is none."""
    if not registry.exists(spark):
        return 0
    return registry.read(spark).agg(F.max("model_version")).first()[0] or 0


def register_runs(runs: DataFrame, registry: Table) -> None:
    """Register runs as new versions in start-time order. Already registered runs keep their version."""
    spark = runs.sparkSession
    if registry.exists(spark):
        runs = runs.join(registry.read(spark), "run_id", "left_anti")
    version = (F.col("model_version") + get_current_version(spark, registry)).cast(
        "int"
    )
    numbered_runs = number_rows(runs, [], ["started_at", "run_id"], "model_version")
    registry.append(
        numbered_runs.withColumns(
            {"model_version": version, "registered_at": F.current_timestamp()}
        )
    )


def with_versions(runs: DataFrame, registry: Table) -> DataFrame:
    """Add each run's ``model_version`` (null if unregistered) and an ``is_current`` flag."""
    spark = runs.sparkSession
    versions = registry.read(spark).select("run_id", "model_version")
    is_current = holds(F.col("model_version") == get_current_version(spark, registry))
    return runs.join(versions, "run_id", "left").withColumn("is_current", is_current)

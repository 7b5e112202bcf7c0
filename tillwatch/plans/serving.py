"""Queries for scoring with served and saved models, and for monitoring rollouts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import serving
from tillwatch.jobs.training import retrain, train_model, get_weekly_registry
from tillwatch.ml.features import STATELESS_FEATURES, build_history_examples
from tillwatch.ml.learners import Forest, Logistic
from tillwatch.ml.models import FraudModel
from tillwatch.operators.serving import (
    compute_canary_outcomes,
    summarize_canary,
    compare_versions,
    summarize_daily_rollout,
)
from tillwatch.operators.silver import filter_valid_payments
from tillwatch.plans.inputs import (
    read_landed_payments,
    create_lake,
    read_payment_history,
    read_payment_stream,
    read_valid_samples,
)
from tillwatch.sources.landing import read_landed
from tillwatch.sources.workspace import unique_folder_path
from tillwatch.streaming.sinks import finish


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with its requested model version, and quarantine invalid requests."""
    lake = create_lake(spark)
    requests = read_landed(spark, data_dir, "scoring_requests")
    responses_table = lake.table("responses")
    serving.process_scoring_requests(
        requests, responses_table, lake.table("rejected_requests")
    )
    return responses_table.read(spark)


def version_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic and flag rate per model version, and the number of fallbacks to the default version."""
    return summarize_daily_rollout(read_landed(spark, data_dir, "scoring_requests"))


def canary_split(
    spark: SparkSession, data_dir: str, share: float = serving.CANARY_FRACTION
) -> DataFrame:
    """Deterministically route a fraction of users to the canary version, and count scoring outcomes per user."""
    lake = create_lake(spark)
    users_table = lake.table("canary_users")
    serving.run_canary(
        filter_valid_payments(read_landed_payments(spark, data_dir)),
        users_table,
        lake.table("canary_versions"),
        share,
    )
    return users_table.read(spark)


def canary_version_metrics(
    spark: SparkSession, data_dir: str, share: float = serving.CANARY_FRACTION
) -> DataFrame:
    """Report users, payments, flag rate and model metrics per version, to decide whether to ramp up the canary."""
    return summarize_canary(
        compute_canary_outcomes(
            filter_valid_payments(read_landed_payments(spark, data_dir)), share
        )
    )


def ab_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both model versions on the same labelled payments."""
    return compare_versions(
        filter_valid_payments(read_landed_payments(spark, data_dir))
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression baseline and its scaler, reload both, and score the payment history."""
    model_dir = unique_folder_path(spark, "model")
    train_model(read_valid_samples(spark, data_dir), Logistic(), model_dir)
    examples = build_history_examples(read_payment_history(spark, data_dir))
    return (
        FraudModel.load(spark, model_dir)
        .score(examples)
        .select(*serving.PREDICTION_COLUMNS)
    )


def registered_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly retraining, then score every payment with the registry's current model."""
    output_dir = unique_folder_path(spark, "retraining")
    predictions_table = create_lake(spark).table("predictions")
    retrain(read_payment_history(spark, data_dir), output_dir, run_id=1)
    serving.predict_with_registry(
        read_payment_history(spark, data_dir),
        get_weekly_registry(output_dir),
        predictions_table,
    )
    return predictions_table.read(spark)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on stateless features, and use it to score the payment stream."""
    model_dir = unique_folder_path(spark, "model")
    predictions_table = create_lake(spark).table("predictions")
    train_model(
        read_valid_samples(spark, data_dir), Forest(), model_dir, STATELESS_FEATURES
    )
    finish(
        serving.predict_stream(
            read_payment_stream(spark, data_dir), model_dir, predictions_table
        )
    )
    return predictions_table.read(spark)

"""Test model training, tuning and inference, evaluated on held-out data."""

import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tillwatch.jobs.serving import predict_stream, predict_with_registry
from tillwatch.ml.features import (
    EXTRACT_FEATURES,
    FEATURES,
    STATELESS_FEATURES,
    with_stateless_features,
)
from tillwatch.ml.metrics import count_outcomes, with_classification_metrics
from tillwatch.plans import serving, training
from tillwatch.plans.inputs import read_payment_history, read_valid_samples
from tillwatch.sources.tables import Table

TOY_FEATURES = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def samples(spark, small_data):
    return read_valid_samples(spark, small_data).toPandas().set_index("sample_id")


@pytest.fixture(scope="module")
def toy(spark):
    """Return a synthetic dataset in which a single feature determines the label."""
    signal = F.pmod(F.xxhash64("id"), F.lit(50))
    return spark.range(600, numPartitions=1).select(
        F.col("id").alias("sample_id"),
        signal.cast("double").alias("signal"),
        F.pmod(F.hash("id"), F.lit(40)).alias("noise"),
        F.lit(3).alias("constant"),
        (signal >= 40).cast("int").alias("is_fraud"),
    )


@pytest.fixture(scope="module")
def known_trials():
    return {}


def test_logistic_weights_match_reference_optimum(spark, small_data, samples):
    weights = dict(training.logistic_regression(spark, small_data).collect())
    assert list(weights) == [*FEATURES, "intercept"]
    expected = by_hand.fit_logistic_weights(samples.is_fraud, samples[list(FEATURES)])
    assert np.allclose(list(weights.values()), expected, atol=3e-4)


@pytest.mark.parametrize("query", [training.random_forest, training.gradient_boosting])
def test_tree_models_beat_single_feature_baseline_on_held_out_rows(
    spark, small_data, samples, query
):
    predictions = query(spark, small_data).toPandas().set_index("sample_id")
    assert sorted(predictions.index) == sorted(samples.index)
    assert (
        predictions.probability.between(0, 1).all()
        and (predictions.prediction == (predictions.probability > 0.5)).all()
    )
    held_out = predictions[predictions.split == "test"]
    baseline_auc = by_hand.best_feature_auc(
        held_out.is_fraud, samples.loc[held_out.index, list(FEATURES)]
    )
    assert by_hand.roc_auc(held_out.is_fraud, held_out.probability) > baseline_auc


def test_cross_validation_predicts_every_row_once(spark, small_data, samples):
    report = training.cross_validate(spark, small_data).toPandas().set_index("fold")
    folds = report.drop("mean")
    mean = report.loc["mean"]
    assert sorted(folds.index) == list("01234")
    assert (mean.tp + mean.fn, mean.fp + mean.tn) == (
        samples.is_fraud.sum(),
        (samples.is_fraud == 0).sum(),
    )
    assert mean.f1_score == pytest.approx(folds.f1_score.mean())
    assert mean.roc_auc > by_hand.best_feature_auc(
        samples.is_fraud, samples[list(FEATURES)]
    )


def test_weekly_retrain_beats_single_feature_baseline(spark, small_data):
    run = training.weekly_retrain(spark, small_data).first()
    examples = training.training_csv_export(spark, small_data).toPandas()
    assert (run.examples, run.fraud_examples) == (
        len(examples),
        examples.is_fraud.sum(),
    )
    assert abs(run.tp + run.fn - run.fraud_examples / 5) < 1
    assert run.roc_auc > by_hand.best_feature_auc(
        examples.is_fraud, examples[list(EXTRACT_FEATURES)]
    )
    assert run.deploy == (
        run.precision >= 0.8 and run.recall >= 0.7 and run.f1_score >= 0.75
    )


def test_payments_are_scored_iff_weekly_model_is_deployed(spark, small_data):
    scored = serving.registered_model_scoring(spark, small_data).toPandas()
    is_deployed = training.weekly_retrain(spark, small_data).first().deploy
    assert len(scored) == read_payment_history(spark, small_data).count()
    assert (scored.model_version.notna() == is_deployed).all()
    assert scored.probability.notna().equals(
        scored.transaction_hour.notna() & is_deployed
    )
    if len(complete_rows := scored.dropna()):
        baseline_auc = by_hand.best_feature_auc(
            complete_rows.is_fraud, complete_rows[list(EXTRACT_FEATURES)]
        )
        assert (
            by_hand.roc_auc(complete_rows.is_fraud, complete_rows.probability)
            > baseline_auc
        )


def test_history_scoring_standardizes_with_training_statistics(spark, tiny_data):
    samples = read_valid_samples(spark, tiny_data).toPandas()
    features = samples[list(FEATURES)]
    *weights, intercept = by_hand.fit_logistic_weights(samples.is_fraud, features)
    history = (
        training.training_features(spark, tiny_data).toPandas().sort_values("record_id")
    )
    margins = (
        (history[list(FEATURES)] - features.mean()) / features.std(ddof=0)
    ) @ weights + intercept
    scored = (
        serving.saved_model_scoring(spark, tiny_data)
        .toPandas()
        .sort_values("record_id")
    )
    assert np.allclose(scored.probability, (1 + np.tanh(margins / 2)) / 2, atol=1e-3)


def test_stream_scoring_beats_single_feature_baseline(spark, small_data):
    scored = (
        serving.stream_model_scoring(spark, small_data)
        .toPandas()
        .sort_values("record_id", ignore_index=True)
    )
    history = with_stateless_features(read_payment_history(spark, small_data)).select(
        "record_id", *STATELESS_FEATURES
    )
    features = history.toPandas().sort_values("record_id", ignore_index=True)
    assert scored.record_id.equals(features.pop("record_id"))
    assert scored.probability.isna().equals(features.transaction_hour.isna())
    complete_rows = scored.dropna()
    baseline_auc = by_hand.best_feature_auc(
        complete_rows.is_fraud, features.loc[complete_rows.index]
    )
    assert (
        by_hand.roc_auc(complete_rows.is_fraud, complete_rows.probability)
        > baseline_auc
    )

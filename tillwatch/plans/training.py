"""Queries for training data preparation, model training and hyperparameter tuning."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.concurrency import run_side_by_side
from tillwatch.functions.times import utc_date
from tillwatch.jobs import training
from tillwatch.ml import search
from tillwatch.ml.drift import compute_weekly_drift
from tillwatch.ml.features import (
    FEATURES,
    LABEL,
    summarize_labels,
    build_history_examples,
)
from tillwatch.ml.history import RunHistory, RunLog
from tillwatch.ml.learners import LEARNERS, Boosting, Forest, Logistic, Trees
from tillwatch.ml.scaling import Scaler
from tillwatch.ml.splits import TRAIN, with_folds, with_split
from tillwatch.ml.validation import fold_report
from tillwatch.plans.inputs import create_lake, read_payment_history, read_valid_samples
from tillwatch.sources.landing import read_landed
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import unique_folder_path


def training_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled examples from the scored payments to CSV files, and read them back."""
    return training.export_examples(
        read_payment_history(spark, data_dir), unique_folder_path(spark, "extract")
    )


def training_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-supplied CSV files into typed training rows, and quarantine invalid lines and files."""
    lake = create_lake(spark)
    examples_table = lake.table("examples")
    training.load_examples(
        read_landed(spark, data_dir, "training_csv_lines"),
        examples_table,
        lake.table("rejected_lines"),
    )
    return examples_table.read(spark)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight point-in-time features and the label for each payment, without label leakage."""
    return build_history_examples(read_payment_history(spark, data_dir))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, fraud rate and valid fraction of the training samples."""
    return summarize_labels(read_landed(spark, data_dir, "training_samples"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid samples to a deterministic 80/20 train/test split, stratified by label."""
    return with_split(read_valid_samples(spark, data_dir)).select(
        "sample_id", LABEL, "split"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid samples to five deterministic folds, stratified by label."""
    return with_folds(read_valid_samples(spark, data_dir)).select(
        "sample_id", LABEL, "fold"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the train split, save it for later scoring, and apply it to both splits."""
    samples = with_split(read_valid_samples(spark, data_dir))
    scaler = Scaler.fit(_filter_train_rows(samples), FEATURES)
    scaler.save(spark, unique_folder_path(spark, "scaler"))
    return samples.withColumns(scaler.scaled()).select(
        "sample_id", LABEL, "split", *FEATURES
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic regression baseline on all valid samples, and return its coefficients."""
    model = training.train_model(
        read_valid_samples(spark, data_dir),
        Logistic(),
        unique_folder_path(spark, "model"),
    )
    return model.coefficients(spark)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest on the train split, and score all valid samples."""
    return _predict_samples(spark, data_dir, Forest())


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees on the train split, and score all valid samples."""
    return _predict_samples(spark, data_dir, Boosting())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for the random forest and the gradient-boosted trees."""
    train_samples = _filter_train_rows(with_split(read_valid_samples(spark, data_dir)))
    models_dir = unique_folder_path(spark, "models")

    def compute_importances(learner: Trees) -> DataFrame:
        return training.train_model(
            train_samples, learner, f"{models_dir}/{learner.name}"
        ).importances(spark)

    forest_importances, boosting_importances = run_side_by_side(
        spark, compute_importances, [Forest(), Boosting()]
    )
    return forest_importances.unionByName(boosting_importances)


def cross_validate(
    spark: SparkSession, data_dir: str, model: str = Logistic.name
) -> DataFrame:
    """Return per-fold and mean metrics from stratified five-fold cross-validation. ``model`` names the model type."""
    return fold_report(read_valid_samples(spark, data_dir), LEARNERS[model]())


def grid_search(
    spark: SparkSession, data_dir: str, grid: search.Space = search.FOREST_GRID
) -> DataFrame:
    """Return the cross-validated F1 of each random forest configuration in the grid. Refit and save the best."""
    trials = _tune_hyperparameters(spark, data_dir, search.grid_settings(Forest, grid))
    return trials.drop("trial", "learning_rate", "subsample")


def random_search(
    spark: SparkSession,
    data_dir: str,
    space: search.Space = search.BOOSTING_SPACE,
    trials: int = search.BOOSTING_TRIALS,
) -> DataFrame:
    """Return the cross-validated F1 of randomly sampled gradient boosting configurations. Refit and save the best."""
    return _tune_hyperparameters(
        spark, data_dir, search.random_settings(Boosting, space, trials)
    )


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three model types, compare them on the holdout set and save the best."""
    return training.train_all(
        read_landed(spark, data_dir, "training_samples"),
        unique_folder_path(spark, "training"),
    )


def tune_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest and gradient-boosted trees, compare them on the holdout set and save the better model."""
    return training.tune_all(
        read_landed(spark, data_dir, "training_samples"),
        unique_folder_path(spark, "tuning"),
    )


def weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract examples from the payments, fit a random forest, and register it if it passes the deployment gate."""
    run_id = int(f"{datetime.now(UTC):%Y%m%d}")
    return training.retrain(
        read_payment_history(spark, data_dir),
        unique_folder_path(spark, "retraining"),
        run_id,
    )


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log next week's three training runs, then compare all runs, select the best and apply the deployment gate."""
    history = RunHistory(unique_folder_path(spark, "history"))
    history.runs.append(read_landed(spark, data_dir, "training_runs"))
    history.scores.append(read_landed(spark, data_dir, "holdout_scores"))
    next_week = F.coalesce(F.max("round_date") + 7, utc_date(F.current_timestamp()))
    run_log = RunLog(history, history.runs.read(spark).agg(next_week).first()[0])
    training.train_all(
        read_landed(spark, data_dir, "training_samples"),
        unique_folder_path(spark, "training"),
        run_log=run_log,
    )
    return training.review_history(spark, history)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift per feature between live payments and the training samples. Labels are not required."""
    live_examples = build_history_examples(
        read_payment_history(spark, data_dir),
        labelled_only=False,
        kept=["transaction_date"],
    )
    return compute_weekly_drift(read_valid_samples(spark, data_dir), live_examples)


def _filter_train_rows(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("split") == TRAIN)


def _predict_samples(spark: SparkSession, data_dir: str, learner: Trees) -> DataFrame:
    samples = with_split(read_valid_samples(spark, data_dir))
    model = training.train_model(
        _filter_train_rows(samples), learner, unique_folder_path(spark, "model")
    )
    return model.score(samples).select(
        "sample_id", LABEL, "split", "probability", "prediction"
    )


def _tune_hyperparameters(
    spark: SparkSession, data_dir: str, settings: list[Trees]
) -> DataFrame:
    output_dir = unique_folder_path(spark, "search")
    training.tune(
        _filter_train_rows(with_split(read_valid_samples(spark, data_dir))),
        settings,
        output_dir,
    )
    return Table(f"{output_dir}/trials").read(spark)

"""Jobs that train, tune and release fraud models. Each writes its models and reports to one output folder."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.concurrency import run_side_by_side
from tillwatch.ml.csv_examples import (
    LINE_KEY,
    REQUIRED_COLUMNS,
    parse_lines,
    read_extract,
    write_extract,
)
from tillwatch.ml.features import (
    EXTRACT_FEATURES,
    FEATURES,
    LABEL,
    summarize_labels,
    extract_examples,
    is_valid_example,
)
from tillwatch.ml.history import RunHistory, RunLog
from tillwatch.ml.learners import Boosting, Forest, Learner, Logistic, Trees
from tillwatch.ml.metrics import (
    CONFUSION_COLUMNS,
    QUALITY,
    build_classification_report,
    unpivot_confusion_counts,
    evaluate,
    get_valid_scores,
)
from tillwatch.ml.models import FraudModel
from tillwatch.ml.registry import (
    DEFAULT_GATE,
    Gate,
    get_best_run_per_date,
    get_finished_runs,
    register_runs,
    with_versions,
)
from tillwatch.ml.search import (
    BOOSTING_SPACE,
    BOOSTING_TRIALS,
    FOREST_GRID,
    Space,
    Trial,
    best_trial,
    grid_settings,
    random_settings,
    run_trials,
    trial_table,
)
from tillwatch.ml.splits import TEST, TRAIN, with_split
from tillwatch.operators.ordering import number_rows
from tillwatch.sources import files
from tillwatch.sources.landing import create_small_df
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import cached, checkpoint_rows

METRIC_COLUMNS = (*CONFUSION_COLUMNS, *QUALITY, "roc_auc")
_REGISTRY_RUN_COLUMNS = (
    "run_id",
    "model_name",
    "started_at",
    "precision",
    "recall",
    "f1_score",
)

log = logging.getLogger(__name__)


def export_examples(payments: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV extract with labelled examples from clean payments, then read it back and return it."""
    write_extract(extract_examples(payments), path)
    examples = read_extract(payments.sparkSession, path)
    _report_dataset_stats(examples, EXTRACT_FEATURES, path)
    return examples


def load_examples(lines: DataFrame, examples: Table, rejects: Table) -> None:
    """Write valid lines of user-supplied CSV files as typed rows, and quarantine invalid lines with a reason."""
    with cached(parse_lines(lines)) as parsed:
        examples.overwrite(
            parsed.filter(F.col("reason").isNull()).select(*LINE_KEY, *REQUIRED_COLUMNS)
        )
        rejects.overwrite(
            parsed.filter(F.col("reason").isNotNull()).select(
                *LINE_KEY, "line_text", "reason"
            )
        )


def with_sample_ids(examples: DataFrame) -> DataFrame:
    """Add the surrogate key ``sample_id`` required for the train/test split. It depends only on the row values."""
    # The last column is a tiebreaker that lets many duplicates span ranges; their relative order does not matter.
    with_tiebreaker = examples.withColumn("sample_id", F.monotonically_increasing_id())
    numbered = number_rows(with_tiebreaker, [], with_tiebreaker.columns, "_number")
    return numbered.drop("sample_id").withColumnRenamed("_number", "sample_id")


def split_valid_samples(
    samples: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Drop invalid samples and split the rest into training and test sets."""
    split = with_split(samples.filter(is_valid_example(features)))
    return split.filter(F.col("split") == TRAIN), split.filter(F.col("split") == TEST)


def train_model(
    train: DataFrame,
    learner: Learner,
    folder: str,
    features: Sequence[str] = FEATURES,
    scale: bool = True,
) -> FraudModel:
    """Fit a model and save it with its hyperparameters and scaler, plus feature importances for tree models."""
    spark = train.sparkSession
    model = FraudModel.fit(train, learner, features, scale)
    model.save(spark, folder)
    if isinstance(learner, Trees):
        Table(f"{folder}/importances").overwrite(model.importances(spark))
    return model


def train_all(
    samples: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    learners: Sequence[Learner] = (Logistic(), Forest(), Boosting()),
    run_log: RunLog | None = None,
) -> DataFrame:
    """Fit each learner, compare the models on the same test set, and save the best to ``<folder>/best``.

    Selects the highest F1, breaking ties by the order of ``learners``. Returns the comparison. If ``run_log`` is
    given, each model is also recorded in the run history, as in the other training jobs.
    """
    usable_rows, _ = _report_dataset_stats(samples, features, folder)
    train, test = split_valid_samples(samples, features)
    fit_fns = {
        learner.name: partial(FraudModel.fit, train, learner, features)
        for learner in learners
    }
    with cached(train):
        models = _run_fits(fit_fns, test, run_log)
    comparison = _evaluate_and_save_best(models, test, folder)
    return comparison.select(
        "model",
        _bigint_literal(usable_rows).alias("usable_rows"),
        *METRIC_COLUMNS,
        "is_best",
    )


def tune(
    train: DataFrame,
    candidates: Sequence[Trees],
    folder: str,
    features: Sequence[str] = FEATURES,
    boosting_rows: int | None = None,
) -> tuple[Trial, FraudModel]:
    """Cross-validate candidates, log them to ``<folder>/trials``, then refit the best on all of ``train`` and save it."""
    trials = run_trials(train, candidates, features, boosting_rows=boosting_rows)
    Table(f"{folder}/trials").overwrite(trial_table(train.sparkSession, trials))
    best = best_trial(trials)
    return best, train_model(train, best.setting, f"{folder}/model", features)


def tune_all(
    samples: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    forest_grid: Space = FOREST_GRID,
    boosting_space: Space = BOOSTING_SPACE,
    boosting_trials: int = BOOSTING_TRIALS,
    boosting_rows: int | None = None,
    run_log: RunLog | None = None,
) -> DataFrame:
    """Tune random forest and gradient boosting models on the training set, and return their test set comparison.

    The better model is saved to ``<folder>/best``. Ties go to gradient boosting.
    """
    spark = samples.sparkSession
    usable_rows, _ = _report_dataset_stats(samples, features, folder)
    train, test = split_valid_samples(samples, features)
    searches = {
        "tuned_gradient_boosting": (
            boosting_space,
            random_settings(Boosting, boosting_space, boosting_trials),
        ),
        "tuned_random_forest": (forest_grid, grid_settings(Forest, forest_grid)),
    }

    def run_search(name: str) -> FraudModel:
        space, candidates = searches[name]
        best, model = tune(
            train, candidates, f"{folder}/{name}", features, boosting_rows
        )
        best_params = json.dumps(
            {param: getattr(best.setting, param) for param in space}
        )
        search_results.append(
            {
                "model": name,
                "settings": best_params,
                "cv_f1": best.mean_f1,
                "usable_rows": usable_rows,
            }
        )
        return model

    search_results = []
    comparison = _evaluate_and_save_best(
        _run_fits(
            {name: partial(run_search, name) for name in searches}, test, run_log
        ),
        test,
        folder,
    )
    summary = create_small_df(
        spark,
        search_results,
        "model string, settings string, cv_f1 double, usable_rows bigint",
    )
    return summary.join(comparison, "model")


def retrain(
    payments: DataFrame,
    folder: str,
    run_id: int,
    gate: Gate = DEFAULT_GATE,
    learner: Trees = Forest(),
    run_log: RunLog | None = None,
) -> DataFrame:
    """Retrain the weekly forest on examples from clean payments, and register it if it passes the deployment gate.

    Writes run artifacts to ``<folder>/runs/<run_id>`` and the registry entry to ``<folder>/registry``. Returns one
    row of metrics. Retrying a registered run leaves the released model unchanged.
    """
    spark = payments.sparkSession
    run_folder = f"{folder}/runs/{run_id}"
    registry = get_weekly_registry(folder)
    metrics_table = Table(f"{run_folder}/metrics")
    if (
        registry.exists(spark)
        and not registry.read(spark).filter(F.col("run_id") == run_id).isEmpty()
    ):
        return metrics_table.read(spark)

    write_extract(extract_examples(payments), f"{run_folder}/examples")
    examples = with_sample_ids(read_extract(spark, f"{run_folder}/examples"))
    example_count, fraud_count = _report_dataset_stats(
        examples, EXTRACT_FEATURES, run_folder
    )
    train, test = split_valid_samples(examples, EXTRACT_FEATURES)
    fit_fn = partial(
        train_model,
        train,
        learner,
        f"{run_folder}/model",
        EXTRACT_FEATURES,
        scale=False,
    )
    (model,) = _run_fits({f"weekly_{learner.name}": fit_fn}, test, run_log).values()

    count_columns = [
        _bigint_literal(example_count).alias("examples"),
        _bigint_literal(fraud_count).alias("fraud_examples"),
    ]
    metrics_table.overwrite(
        evaluate(model.score(test), []).select(
            *count_columns, *METRIC_COLUMNS, gate.passes().alias("deploy")
        )
    )
    run_columns = {
        "run_id": _bigint_literal(run_id),
        "model_name": F.lit(learner.name),
        "started_at": F.current_timestamp(),
        "model_path": F.lit(files.qualify_path(spark, f"{run_folder}/model")),
        "features": F.lit(list(EXTRACT_FEATURES)),
    }
    register_runs(
        _to_registry_entries(metrics_table.read(spark).withColumns(run_columns)),
        registry,
    )
    return metrics_table.read(spark)


def get_weekly_registry(folder: str) -> Table:
    """Return the model registry table that :func:`retrain` maintains under ``folder``."""
    return Table(f"{folder}/registry")


def promote_runs(
    runs: DataFrame, scores: DataFrame, registry: Table, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Register the finished runs that pass the deployment gate, and return the decision for every finished run."""
    evaluated_runs = checkpoint_rows(
        get_finished_runs(runs, scores).withColumn("deploy", gate.passes())
    )
    register_runs(_to_registry_entries(evaluated_runs), registry)
    return with_versions(
        evaluated_runs.select(
            "run_id", "model_name", "precision", "recall", "f1_score", "deploy"
        ),
        registry,
    )


def review_history(
    spark: SparkSession, history: RunHistory, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Register stored runs that pass the gate, and return all runs with metrics, version and a best-per-date flag."""
    runs = history.runs.read(spark)
    scores = history.scores.read(spark)
    versions = promote_runs(runs, scores, history.registry, gate).select(
        "run_id", "model_version"
    )
    evaluated_runs = checkpoint_rows(
        runs.join(evaluate(get_valid_scores(scores), ["run_id"]), "run_id", "left")
    )
    best_runs = get_best_run_per_date(
        evaluated_runs.filter("run_status = 'FINISHED' AND f1_score IS NOT NULL")
    )
    return (
        evaluated_runs.select(
            "run_id",
            "round_date",
            "model_name",
            "run_status",
            *CONFUSION_COLUMNS,
            "f1_score",
            "roc_auc",
        )
        .join(
            best_runs.select("run_id", F.lit(True).alias("is_best")), "run_id", "left"
        )
        .fillna({"is_best": False})
        .join(versions, "run_id", "left")
    )


def _to_registry_entries(evaluated_runs: DataFrame) -> DataFrame:
    """Convert the runs approved for deployment to registry rows. Externally trained runs have no saved model here."""
    artifact_columns = [
        name for name in ("model_path", "features") if name in evaluated_runs.columns
    ]
    return evaluated_runs.filter("deploy").select(
        *_REGISTRY_RUN_COLUMNS, *artifact_columns
    )


def _run_fits(
    fit_fns: Mapping[str, Callable[[], FraudModel]],
    test: DataFrame,
    run_log: RunLog | None,
) -> dict[str, FraudModel]:
    """Fit the models concurrently and log each run in order. Failures are raised only after all runs are logged."""

    def try_fit(name: str) -> FraudModel | Exception:
        try:
            return fit_fns[name]()
        except Exception as error:
            return error

    results = dict(
        zip(fit_fns, run_side_by_side(test.sparkSession, try_fit, fit_fns), strict=True)
    )
    for name, result in results.items() if run_log else ():
        run_log.record(name, None if isinstance(result, Exception) else result, test)
    for result in results.values():
        if isinstance(result, Exception):
            raise result
    return results


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _report_dataset_stats(
    samples: DataFrame, features: Sequence[str], folder: str
) -> tuple[int, int]:
    """Log the row counts and fraud rate, save them to ``folder``, and return the usable row and usable fraud counts."""
    stats = summarize_labels(samples, features).first()
    log.info(
        "%d rows, %d usable, fraud rate %.4f",
        stats.total_rows,
        stats.usable_rows,
        stats.fraud_rate or 0,
    )
    files.write_json(samples.sparkSession, f"{folder}/_labels.json", stats.asDict())
    return stats.usable_rows, stats.usable_fraud_rows


def _evaluate_and_save_best(
    models: Mapping[str, FraudModel], test: DataFrame, folder: str
) -> DataFrame:
    """Write each model's hyperparameters and test metrics, and save the first model with the highest F1."""
    spark = test.sparkSession
    predictions = [
        model.score(test).select(F.lit(name).alias("model"), LABEL, "probability")
        for name, model in models.items()
    ]
    metrics_table = Table(f"{folder}/metrics")
    metrics_table.overwrite(
        evaluate(reduce(DataFrame.unionByName, predictions), ["model"])
    )
    metrics = metrics_table.read(spark)
    Table(f"{folder}/confusion_matrix").overwrite(
        unpivot_confusion_counts(metrics, ["model"])
    )
    Table(f"{folder}/class_report").overwrite(
        build_classification_report(metrics, ["model"])
    )
    files.write_json(
        spark,
        f"{folder}/settings.json",
        {name: asdict(model.learner) for name, model in models.items()},
    )

    f1_scores = dict(metrics.select("model", "f1_score").collect())
    best_name = max(models, key=f1_scores.__getitem__)
    models[best_name].save(spark, f"{folder}/best")
    return metrics.withColumn("is_best", F.col("model") == best_name)

"""Command-line interface. Each ``@command`` function is a subcommand, and its parameters are the CLI arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import (
    fraud,
    medallion,
    messages,
    metrics,
    serving,
    training,
    warehouse,
)
from tillwatch.jobs.health import build_health_report
from tillwatch.ml import search
from tillwatch.ml.csv_examples import read_labelled_csv
from tillwatch.ml.drift import compute_weekly_drift
from tillwatch.ml.features import LABEL, build_history_examples, is_valid_example
from tillwatch.ml.history import RunHistory, RunLog
from tillwatch.ml.learners import LEARNERS, Logistic
from tillwatch.ml.registry import DEFAULT_GATE, Gate
from tillwatch.ml.validation import fold_report
from tillwatch.operators.silver import clean_payments, filter_valid_payments
from tillwatch.operators.velocity import ALLOWED_LATENESS_SECONDS
from tillwatch.plans.catalog import discover_queries
from tillwatch.retrieval.encoders import sentence_transformer
from tillwatch.schemas import LANDED_SCHEMAS
from tillwatch.session import build_session
from tillwatch.sources import compaction
from tillwatch.sources.lake import Lake
from tillwatch.sources.landing import read_files, stream_files
from tillwatch.sources.messages import DEFAULT_TOPIC, stream_messages
from tillwatch.sources.tables import Table
from tillwatch.streaming.sinks import finish

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(action: Callable[..., DataFrame | None]) -> Callable[..., DataFrame | None]:
    """Register a function as a subcommand. If it returns a DataFrame, the CLI displays it."""
    COMMANDS[action.__name__.replace("_", "-")] = action
    return action


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of raw tables; preview the result or write it to a table."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return Table(output).overwrite(result_df) if output else result_df


@command
def publish(
    spark: SparkSession, payments: str, destination: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish raw payments as JSON messages to kafka://host:port or a directory."""
    messages.publish_payments(_read_payments(spark, payments), destination, topic)


@command
def stream_lake(
    spark: SparkSession,
    source: str,
    lake: Lake,
    topic: str | None = None,
    every: str | None = None,
    increment_size: int | None = None,
    extra_fields: dict | None = None,
) -> None:
    """Stream messages from Kafka or a directory through Bronze and Silver to Gold."""
    finish(
        *medallion.run_medallion(
            stream_messages(spark, source, topic, increment_size),
            lake,
            every,
            extra_fields,
        )
    )


@command
def stream_silver(
    spark: SparkSession,
    payments: str,
    lake: Lake,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Stream raw payments into Silver."""
    finish(
        medallion.stream_to_silver(
            _read_payment_stream(spark, payments, max_files), lake, every
        )
    )


@command
def stream_first_copies(
    spark: SparkSession,
    payments: str,
    lake: Lake,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Stream raw payments into a deduplicated table, keeping the first valid record of each."""
    finish(
        medallion.deduplicate_payment_stream(
            _read_payment_stream(spark, payments, max_files), lake, every
        )
    )


@command
def stream_kpis(spark: SparkSession, lake: Lake, every: str | None = None) -> None:
    """Stream Silver into the merchant, user, country and hourly KPI tables."""
    finish(*metrics.publish_kpis(lake.silver.stream(spark), lake, every))


@command
def stream_suspicious_users(
    spark: SparkSession, lake: Lake, every: str | None = None
) -> None:
    """Stream Silver into the table of users with suspicious hourly activity."""
    finish(metrics.publish_suspicious_users(lake.silver.stream(spark), lake, every))


@command
def stream_sessions(
    spark: SparkSession,
    payments: str,
    lake: Lake,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Sessionize raw payments by user and write each session once it closes."""
    finish(
        *metrics.publish_sessions(
            clean_payments(_read_payment_stream(spark, payments, max_files)),
            lake,
            every,
        )
    )


@command
def stream_fraud(
    spark: SparkSession,
    lake: Lake,
    every: str | None = None,
    alerts: str | None = None,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> None:
    """Score the Silver stream. Alerts go to the lake (default), console, kafka://host:port or a directory."""
    alert_sink = fraud.create_alert_sink(alerts) if alerts else None
    finish(
        *fraud.score_stream(
            lake.silver.stream(spark),
            lake,
            every,
            alert_sink,
            wait_seconds=wait_seconds,
        )
    )


@command
def stream_velocity(
    spark: SparkSession,
    payments: str,
    lake: Lake,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Flag high-velocity payments as they arrive."""
    payments_df = clean_payments(_read_payment_stream(spark, payments, max_files))
    finish(fraud.stream_velocity_flags(payments_df, lake.table("velocity"), every))


@command
def stream_predictions(
    spark: SparkSession, payments: str, model: str, lake: Lake, every: str | None = None
) -> None:
    """Score incoming payments with a saved model that does not require payment history."""
    payments_df = clean_payments(_read_payment_stream(spark, payments))
    finish(serving.predict_stream(payments_df, model, lake.table("predictions"), every))


@command
def stream_ingestion(
    spark: SparkSession, source: str, lake: Lake, every: str | None = None
) -> DataFrame:
    """Track per-minute throughput and consumer lag for messages from Kafka or a directory."""
    partials_table = lake.table("ingestion")
    finish(
        messages.track_ingestion_metrics(
            stream_messages(spark, source), partials_table, every
        )
    )
    return messages.read_ingestion_metrics(spark, partials_table)


@command
def quarantine(spark: SparkSession, log: str, lake: Lake) -> None:
    """Split a stored message log into valid typed rows and quarantined messages."""
    messages_df = read_files(spark, log, "txn_messages")
    messages.quarantine_messages(
        messages_df, lake.table("valid_messages"), lake.table("quarantine")
    )


@command
def backfill(spark: SparkSession, log: str, lake: Lake) -> None:
    """Rebuild Bronze, Silver, Gold and the scored payments from a stored message log."""
    medallion.backfill_lake(read_files(spark, log, "txn_messages"), lake)


@command
def health(spark: SparkSession, log: str, lake: Lake) -> DataFrame:
    """Report whether the lake's tables exist, are fresh and reconcile with a stored message log."""
    return build_health_report(read_files(spark, log, "txn_messages"), lake)


@command
def merge(spark: SparkSession, payments: str, lake: Lake) -> None:
    """Upsert a batch of raw payments into the current versions table."""
    medallion.upsert_payments(_read_payments(spark, payments), lake)


@command
def compact(
    spark: SparkSession,
    table: str,
    partition_by: str = "",
    target_mib: int = compaction.TARGET_FILE_BYTES >> 20,
) -> None:
    """Compact small files within each partition of a Parquet table. Partition columns are comma-separated."""
    compaction.compact(
        spark,
        Table(table, tuple(filter(None, partition_by.split(",")))),
        target_mib << 20,
    )


@command
def restate(spark: SparkSession, payments: str, lake: Lake) -> DataFrame:
    """Restate Gold to include raw payments that arrived after their window was published."""
    return metrics.restate_gold(clean_payments(_read_payments(spark, payments)), lake)


@command
def rescore(spark: SparkSession, payments: str, lake: Lake) -> None:
    """Rescore the full history of raw payments using fraud rules and velocity checks."""
    fraud.rescore_history(clean_payments(_read_payments(spark, payments)), lake)


@command
def build_warehouse(
    spark: SparkSession, payments: str, lake: Lake, jdbc_url: str | None = None
) -> DataFrame:
    """Rebuild the payment fact table and report its data quality test results."""
    return warehouse.build_warehouse(_read_payments(spark, payments), lake, jdbc_url)


@command
def train(
    spark: SparkSession, samples: str, folder: str, history: str | None = None
) -> DataFrame:
    """Train all three model types on a labelled Parquet or .csv dataset and save the best model."""
    samples_df, feature_cols = _load_samples(spark, samples)
    return training.train_all(
        samples_df, folder, feature_cols, run_log=_create_run_log(history)
    )


@command
def cross_validate(
    spark: SparkSession, samples: str, model: str = Logistic.name
) -> DataFrame:
    """Cross-validate logistic_regression, random_forest or gradient_boosting."""
    samples_df, feature_cols = _load_samples(spark, samples)
    return fold_report(
        samples_df.filter(is_valid_example(feature_cols)),
        LEARNERS[model](),
        feature_cols,
    )


@command
def tune(
    spark: SparkSession,
    samples: str,
    folder: str,
    forest_grid: dict = search.FOREST_GRID,
    boosting_space: dict = search.BOOSTING_SPACE,
    trials: int = search.BOOSTING_TRIALS,
    boosting_rows: int = 0,
    history: str | None = None,
) -> DataFrame:
    """Tune forest and boosting models over JSON search spaces and save the best. --boosting-rows 0 uses all rows."""
    samples_df, feature_cols = _load_samples(spark, samples)
    search_args = (forest_grid, boosting_space, trials, boosting_rows or None)
    return training.tune_all(
        samples_df, folder, feature_cols, *search_args, run_log=_create_run_log(history)
    )


@command
def retrain(
    spark: SparkSession,
    payments: str,
    folder: str,
    run_id: int,
    history: str | None = None,
) -> DataFrame:
    """Train a random forest on raw payments and register it if it passes the deployment gate."""
    return training.retrain(
        clean_payments(_read_payments(spark, payments)),
        folder,
        run_id,
        run_log=_create_run_log(history),
    )


@command
def predict(
    spark: SparkSession,
    payments: str,
    registry: str,
    output: str,
    version: int | None = None,
) -> None:
    """Score raw payments with the registry's current model or a specified version."""
    serving.predict_with_registry(
        clean_payments(_read_payments(spark, payments)),
        Table(registry),
        Table(output),
        version,
    )


@command
def review_runs(spark: SparkSession, history: str) -> DataFrame:
    """Compare the runs that train, tune and retrain have logged with --history, and register those that pass."""
    return training.review_history(spark, RunHistory(history))


@command
def drift(spark: SparkSession, samples: str, payments: str) -> DataFrame:
    """Report weekly feature drift of raw payments against the training samples."""
    live_df = build_history_examples(
        clean_payments(_read_payments(spark, payments)),
        labelled_only=False,
        kept=["transaction_date"],
    )
    return compute_weekly_drift(
        read_files(spark, samples, "training_samples").filter(is_valid_example()),
        live_df,
    )


@command
def release(
    spark: SparkSession,
    runs: str,
    scores: str,
    registry: str,
    precision: float = DEFAULT_GATE.precision,
    recall: float = DEFAULT_GATE.recall,
    f1_score: float = DEFAULT_GATE.f1_score,
) -> DataFrame:
    """Register the logged training runs whose holdout scores pass the deployment gate."""
    input_dfs = read_files(spark, runs, "training_runs"), read_files(
        spark, scores, "holdout_scores"
    )
    return training.promote_runs(
        *input_dfs, Table(registry), Gate(precision, recall, f1_score)
    )


@command
def score(spark: SparkSession, requests: str, lake: Lake) -> None:
    """Process logged scoring requests."""
    requests_df = read_files(spark, requests, "scoring_requests")
    serving.process_scoring_requests(
        requests_df, lake.table("scoring_responses"), lake.table("scoring_rejects")
    )


@command
def canary(
    spark: SparkSession,
    payments: str,
    lake: Lake,
    share: float = serving.CANARY_FRACTION,
) -> DataFrame:
    """Replay raw payments, routing a fraction of users to the new model version."""
    versions_table = lake.table("canary_versions")
    serving.run_canary(
        filter_valid_payments(_read_payments(spark, payments)),
        lake.table("canary_users"),
        versions_table,
        share,
    )
    return versions_table.read(spark)


@command
def explain(spark: SparkSession, requests: str, notes: str, lake: Lake) -> None:
    """Process logged explanation requests using a table of knowledge base documents."""
    input_dfs = read_files(spark, requests, "explain_requests"), read_files(
        spark, notes, "knowledge_docs"
    )
    serving.process_explanation_requests(
        *input_dfs, lake.table("explanations"), lake.table("explanation_rejects")
    )


@command
def explain_text(
    spark: SparkSession, requests: str, notes: str, lake: Lake, model: str | None = None
) -> None:
    """Process explanation requests that have no embeddings, optionally using a sentence-transformers model."""
    input_dfs = read_files(spark, requests, "explain_requests"), read_files(
        spark, notes, "knowledge_docs"
    )
    encoder = sentence_transformer(model) if model else None
    serving.process_text_explanation_requests(
        *input_dfs,
        lake.table("explanations"),
        lake.table("explanation_rejects"),
        encoder,
    )


@command
def embed(
    spark: SparkSession, documents: str, lake: Lake, model: str | None = None
) -> None:
    """Compute and store an embedding for each document, optionally using a sentence-transformers model."""
    encoder = sentence_transformer(model) if model else None
    serving.index_documents(
        read_files(spark, documents, "documents"),
        lake.table("document_vectors"),
        encoder,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    command_name = options.pop("command")
    file_format = options.pop("format")
    if "lake" in options:
        options["lake"] = Lake(options["lake"], file_format)
    result_df = COMMANDS[command_name](
        build_session(f"tillwatch {command_name}"), **options
    )
    if result_df is not None:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment analytics and fraud detection on Spark."
    )
    parser.add_argument(
        "--format", default="parquet", help="the file format of the lake's tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, action in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for parameter in list(inspect.signature(action).parameters.values())[1:]:
            param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            converter = {int: int, float: float, dict: json.loads}.get(param_type, str)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=converter,
                    default=parameter.default,
                )
    return parser


def _read_payments(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, path, "raw_transactions")


def _read_payment_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    return stream_files(
        spark, path, LANDED_SCHEMAS["raw_transactions"], max_files=max_files
    )


def _create_run_log(history: str | None) -> RunLog | None:
    return RunLog(RunHistory(history), datetime.now(UTC).date()) if history else None


def _load_samples(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the labelled samples with IDs and the feature column names (all columns except the label and ID)."""
    samples_df = (
        read_labelled_csv(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    feature_cols = [
        name for name in samples_df.columns if name not in (LABEL, "sample_id")
    ]
    return (
        samples_df
        if "sample_id" in samples_df.columns
        else training.with_sample_ids(samples_df)
    ), feature_cols

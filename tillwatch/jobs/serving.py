"""Jobs that batch-process logged requests, score streams with saved models and build the knowledge index."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.text import words
from tillwatch.ml.features import (
    EXTRACT_FEATURES,
    with_extract_features,
    with_stateless_features,
)
from tillwatch.ml.models import FraudModel
from tillwatch.ml.registry import get_current_version, load_version
from tillwatch.operators.ordering import repartition_if_small
from tillwatch.operators.requests import EXPLAIN, PREDICT
from tillwatch.operators.serving import (
    build_scoring_responses,
    compute_canary_outcomes,
    summarize_canary,
)
from tillwatch.retrieval.encoders import Encoder, SparseTermEncoder, TermEncoder
from tillwatch.retrieval.explanations import (
    explain,
    explain_by_words,
    with_source_texts,
)
from tillwatch.sources.tables import Table
from tillwatch.streaming.sinks import append_stream

CANARY_FRACTION = 0.1
PREDICTION_COLUMNS = (
    "record_id",
    "transaction_id",
    "is_fraud",
    "probability",
    "prediction",
)

log = logging.getLogger(__name__)


def process_scoring_requests(
    requests: DataFrame, responses: Table, rejects: Table
) -> None:
    """Write a response for each valid request, and quarantine invalid requests with the fields that failed."""
    rejects.overwrite(PREDICT.rejected(requests))
    responses.overwrite(build_scoring_responses(requests))


def process_explanation_requests(
    requests: DataFrame, notes: DataFrame, responses: Table, rejects: Table
) -> None:
    """Write an explanation and its cited source texts for each valid request, and quarantine invalid requests."""
    if notes.isEmpty():
        raise ValueError("the knowledge base holds no notes to cite")
    rejects.overwrite(EXPLAIN.rejected(requests))
    responses.overwrite(with_source_texts(explain(requests, notes), notes))


def process_text_explanation_requests(
    requests: DataFrame,
    notes: DataFrame,
    responses: Table,
    rejects: Table,
    encoder: Encoder | None = None,
) -> None:
    """Like :func:`process_explanation_requests`, but use lexical matching for requests and notes without vectors.

    The note vectors are written to a table alongside the responses.
    """
    vectors = replace(responses, path=f"{responses.path}_note_vectors")
    encoder = index_notes(notes, vectors, encoder)
    rejects.overwrite(EXPLAIN.rejected(requests))
    responses.overwrite(
        with_source_texts(
            explain_by_words(requests, vectors.read(notes.sparkSession), encoder), notes
        )
    )


def run_canary(
    payments: DataFrame,
    users: Table,
    versions: Table,
    fraction: float = CANARY_FRACTION,
) -> None:
    """Replay valid payments with a fraction of users on the new version; write outcomes per user and per version."""
    users.overwrite(compute_canary_outcomes(payments, fraction))
    versions.overwrite(summarize_canary(users.read(payments.sparkSession)))


def predict_stream(
    payments: DataFrame,
    model_path: str,
    predictions: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a saved model's prediction for each clean payment. The model must use only stateless features."""
    model = FraudModel.load(payments.sparkSession, model_path)
    features_df = with_stateless_features(payments)
    if missing := [
        name for name in model.scaler.features if name not in features_df.columns
    ]:
        raise ValueError(
            f"the model needs {', '.join(missing)}, which a payment alone does not give"
        )
    return append_stream(
        model.score(features_df).select(*PREDICTION_COLUMNS),
        predictions,
        trigger_interval,
    )


def predict_with_registry(
    payments: DataFrame, registry: Table, predictions: Table, version: int | None = None
) -> None:
    """Write a registered model's prediction for every clean payment, using the current version by default.

    If the registry is empty, log a warning and write the payments with a null version and prediction.
    """
    spark = payments.sparkSession
    features_df = with_extract_features(payments)
    if version is None and not (
        version := get_current_version(spark, registry) or None
    ):
        log.warning("%s holds no model, so no payment is scored", registry.path)
        scored = features_df.withColumns(
            {
                "probability": F.lit(None).cast("double"),
                "prediction": F.lit(None).cast("int"),
            }
        )
    else:
        model = load_version(spark, registry, version)
        if missing := [
            name for name in model.scaler.features if name not in features_df.columns
        ]:
            raise ValueError(
                f"version {version} needs {', '.join(missing)}, which the weekly features do not include"
            )
        scored = model.score(features_df)
    version_column = F.lit(version).cast("int").alias("model_version")
    predictions.overwrite(
        scored.select(
            *PREDICTION_COLUMNS[:3],
            *EXTRACT_FEATURES,
            version_column,
            *PREDICTION_COLUMNS[3:],
        )
    )


def index_notes(
    notes: DataFrame, vectors: Table, encoder: Encoder | None = None
) -> Encoder:
    """Write a vector for each knowledge note containing words. Defaults to exact term weights with no projection."""
    non_empty_notes = notes.select("doc_id", F.col("doc_text").alias("text")).filter(
        F.size(words("text")) > 0
    )
    if non_empty_notes.isEmpty():
        raise ValueError("no note of the knowledge base has any words")
    if encoder is None:
        encoder = SparseTermEncoder.fit(non_empty_notes)
        encoder.save(get_encoder_path(vectors))
    return index_documents(non_empty_notes, vectors, encoder)


def index_documents(
    documents: DataFrame, vectors: Table, encoder: Encoder | None = None
) -> Encoder:
    """Write a sentence embedding for each ``doc_id`` and ``text``, and return the encoder to use for queries.

    If no pretrained ``encoder`` is given, fit one on the documents and save it at :func:`get_encoder_path`.
    """
    if documents.isEmpty():
        raise ValueError("there are no documents to index")
    texts = repartition_if_small(documents.select("doc_id", "text"))
    if encoder is None:
        encoder = TermEncoder.fit(texts)
        encoder.save(get_encoder_path(vectors))
    vectors.overwrite(encoder.encode(texts))
    return encoder


def get_encoder_path(vectors: Table) -> str:
    """Return the path of a vector table's fitted encoder."""
    return f"{vectors.path}_encoder"

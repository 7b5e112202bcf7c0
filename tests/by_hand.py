"""Naive reference implementations used to verify the library's results."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd

from tests.builders import Record


def get_event_time(record: Record) -> datetime | None:
    """Return a test payment's event time in UTC."""
    return record["timestamp"] and datetime.fromisoformat(record["timestamp"]).replace(
        tzinfo=UTC
    )


def get_event_seconds(record: Record) -> int | None:
    """Return a test payment's event time in whole epoch seconds."""
    return record["timestamp"] and int(get_event_time(record).timestamp())


def get_window_records(record: Record, records: list[Record]) -> list[Record]:
    """Return the same user's payments in the record's trailing 30-minute window frame."""
    same_user = [other for other in records if other["user_id"] == record["user_id"]]
    if get_event_seconds(record) is None:
        return [other for other in same_user if get_event_seconds(other) is None]
    return [
        other
        for other in same_user
        if get_event_seconds(other)
        and 0 <= get_event_seconds(record) - get_event_seconds(other) <= 1_800
    ]


def counts_on_arrival(records: list[Record]) -> list[tuple[int, int | None]]:
    """Return each payment's id and the count of on-time payments in its window as of its arrival."""
    timestamped = [record for record in records if record["timestamp"]]
    on_time = [
        record
        for record in timestamped
        if record["received_at"] - get_event_time(record) <= timedelta(minutes=10)
    ]
    counts = {
        record["record_id"]: sum(
            peer["received_at"] <= record["received_at"]
            for peer in get_window_records(record, on_time)
        )
        for record in on_time
    }
    return [
        (record["record_id"], counts.get(record["record_id"])) for record in records
    ]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked fraud/non-fraud pairs, counting ties as half."""
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(float), scores[labels == 0].to_numpy(float)
    )
    return float((np.sign(differences).mean() + 1) / 2)


def best_feature_auc(labels: pd.Series, features: pd.DataFrame) -> float:
    """Return the best ROC AUC of any single feature, ranked in either direction."""
    return max(0.5 + abs(roc_auc(labels, features[name]) - 0.5) for name in features)


def best_threshold_f1(labels: pd.Series, features: pd.DataFrame) -> float:
    """Return the best F1 score achievable by thresholding a single feature."""
    scores = [sign * features[name] for name in features for sign in (1, -1)]
    cumulative_counts = [
        labels.groupby(score).agg(["sum", "count"]).cumsum() for score in scores
    ]
    return max(
        (2 * flagged["sum"] / (flagged["count"] + labels.sum())).max()
        for flagged in cumulative_counts
    )


def fit_logistic_weights(labels: pd.Series, features: pd.DataFrame) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return the weights, intercept last."""
    design = (
        ((features - features.mean()) / features.std(ddof=0))
        .assign(intercept=1.0)
        .to_numpy()
    )
    penalty = np.diag([1.0] * len(features.columns) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels.to_numpy()) + penalty @ weights
        )
    return weights

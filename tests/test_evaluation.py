"""Test evaluation metrics, the deployment gate and the model registry."""

import random
from datetime import date

import pandas as pd

from tests import by_hand
from tests.builders import aware_utc_at, create_landed_df
from tests.compare import assert_rows_equal
from tillwatch.jobs.training import promote_runs
from tillwatch.ml.metrics import (
    build_classification_report,
    count_outcomes,
    evaluate,
    compute_threshold_curve,
    get_valid_scores,
    with_classification_metrics,
)
from tillwatch.ml.registry import Gate, get_best_run_per_date, get_finished_runs
from tillwatch.sources.landing import create_small_df

PERFECT = [(1, 0.9), (0, 0.1)]
BLIND = [(1, 0.5), (0, 0.5)]


def create_holdout_scores_df(spark, scores_by_run):
    records = [
        {
            "example_id": example_id,
            "run_id": run_id,
            "is_fraud": label,
            "probability": probability,
        }
        for run_id, scores in scores_by_run.items()
        for example_id, (label, probability) in enumerate(scores)
    ]
    return create_landed_df(spark, records, "holdout_scores")


def create_training_runs_df(spark, start_times, killed=()):
    records = [
        {
            "run_id": run_id,
            "round_date": date(2024, 2, 28),
            "run_status": "KILLED" if run_id in killed else "FINISHED",
            "started_at": aware_utc_at(start_time),
        }
        for run_id, start_time in start_times.items()
    ]
    return create_landed_df(spark, records, "training_runs")


def test_roc_auc_is_exact_for_tied_and_nearly_equal_scores(spark):
    rng = random.Random(4)

    def generate_score():
        near_tie = rng.choice([0.5, 1e-300, 0.999]) * (
            1 - rng.randrange(50) * rng.choice([2e-16, 1e-10, 1e-4])
        )
        return rng.choice(
            [
                0.0,
                -0.0,
                5e-324,
                1.0,
                round(rng.random(), 1),
                rng.random(),
                near_tie,
                near_tie,
            ]
        )

    samples = pd.DataFrame(
        [(int(rng.random() < 0.3), generate_score()) for _ in range(1_500)],
        columns=["label", "score"],
    )
    scores = create_holdout_scores_df(
        spark, {1: list(samples.itertuples(index=False)), 2: [(0, 0.2)], 3: BLIND}
    )
    expected = [(1, by_hand.roc_auc(samples.label, samples.score)), (2, None), (3, 0.5)]
    assert_rows_equal(
        evaluate(scores, ["run_id"]).select("run_id", "roc_auc"), expected
    )


def test_invalid_and_duplicate_scores_are_ignored_and_undefined_metrics_are_zero(spark):
    scores = create_holdout_scores_df(
        spark,
        {1: [*BLIND, (None, 0.9), (2, 0.9), (1, None), (1, 1.1), (1, float("nan"))]},
    )
    metrics = with_classification_metrics(
        count_outcomes(get_valid_scores(scores.union(scores)), ["run_id"])
    )
    assert_rows_equal(metrics, [(1, 0, 0, 1, 1, 0.5, 0.0, 0.0, 0.0)])


def test_report_omits_class_absent_from_labels_and_predictions(spark):
    counts = count_outcomes(
        create_holdout_scores_df(spark, {1: [(0, 0.1)], 2: [(0, 0.1), (0, 0.9)]}),
        ["run_id"],
    )
    assert_rows_equal(
        build_classification_report(counts, ["run_id"]).select(
            "run_id", "entry", "recall", "support"
        ),
        [(1, entry, 1.0, 1) for entry in ("0", "macro avg", "weighted avg")]
        + [
            (2, "0", 0.5, 2),
            (2, "1", 0.0, 0),
            (2, "macro avg", 0.25, 2),
            (2, "weighted avg", 0.5, 2),
        ],
    )


def test_score_equal_to_threshold_is_not_fraud(spark):
    curve = compute_threshold_curve(
        create_holdout_scores_df(
            spark, {1: [(1, percent / 100) for percent in range(101)]}
        ),
        ["run_id"],
    )
    assert_rows_equal(
        curve.select("threshold_pct", "tp"),
        [(percent, 100 - percent) for percent in range(101)],
    )


def test_deployment_gate_compares_exact_fractions(spark):
    cases = [
        (28, 7, 12, False),
        (12, 3, 5, True),
        (21, 5, 9, True),
        (799, 200, 0, False),
        (0, 0, 0, False),
    ]
    columns = ("tp", "fp", "fn", "expected")
    counts = create_small_df(
        spark,
        [dict(zip(columns, case, strict=True)) for case in cases],
        "tp long, fp long, fn long",
    )
    assert_rows_equal(counts.withColumn("passes", Gate().passes()), cases)


def test_best_finished_run_breaks_ties_by_earliest_start(spark):
    runs = create_training_runs_df(spark, {1: 30, 2: 20, 3: 20, 4: 0, 5: 0}, killed=[4])
    best = get_best_run_per_date(
        get_finished_runs(
            runs,
            create_holdout_scores_df(spark, {1: BLIND, 2: BLIND, 3: BLIND, 4: PERFECT}),
        )
    )
    assert_rows_equal(best.drop("round_date"), [(2, None, 0.0, 3)])


def test_registry_assigns_one_version_per_passing_run(spark, lake):
    registry = lake.table("registry")
    scores = create_holdout_scores_df(
        spark, {1: PERFECT, 2: PERFECT, 3: BLIND, 4: PERFECT}
    )
    assert_rows_equal(
        promote_runs(create_training_runs_df(spark, {3: 0}), scores, registry).select(
            "deploy", "is_current"
        ),
        [(False, False)],
    )
    promote_runs(create_training_runs_df(spark, {1: 20, 2: 10, 3: 0}), scores, registry)
    result = promote_runs(
        create_training_runs_df(spark, {1: 20, 2: 10, 3: 0, 4: 30}), scores, registry
    )
    expected = [(1, 2, False), (2, 1, False), (3, None, False), (4, 3, True)]
    assert_rows_equal(result.select("run_id", "model_version", "is_current"), expected)
    assert registry.read(spark).count() == 3

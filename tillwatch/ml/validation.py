"""Stratified cross-validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.concurrency import run_side_by_side
from tillwatch.ml.features import FEATURES
from tillwatch.ml.learners import Learner
from tillwatch.ml.metrics import CONFUSION_COLUMNS, QUALITY, evaluate
from tillwatch.ml.models import FraudModel
from tillwatch.ml.splits import FOLDS, with_folds
from tillwatch.sources.workspace import cached


def predict_fold(
    folds_df: DataFrame, fold: int, learner: Learner, features: Sequence[str]
) -> DataFrame:
    """Score the held-out fold using a scaler and model fitted on the remaining folds."""
    model = FraudModel.fit(folds_df.filter(F.col("fold") != fold), learner, features)
    return model.score(folds_df.filter(F.col("fold") == fold))


def fold_report(
    samples: DataFrame,
    learner: Learner,
    features: Sequence[str] = FEATURES,
    folds: int = FOLDS,
) -> DataFrame:
    """Return held-out metrics per fold of the valid rows, plus a ``mean`` row of summed counts and averaged metrics."""
    with cached(with_folds(samples, folds)) as folds_df:
        predictions = run_side_by_side(
            samples.sparkSession,
            lambda fold: predict_fold(folds_df, fold, learner, features),
            range(folds),
        )
    return (
        evaluate(reduce(DataFrame.unionByName, predictions), ["fold"])
        .withColumn(
            "fold", F.explode(F.array(F.col("fold").cast("string"), F.lit("mean")))
        )
        .groupBy("fold")
        .agg(
            *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS],
            *[F.avg(name).alias(name) for name in (*QUALITY, "roc_auc")],
        )
    )

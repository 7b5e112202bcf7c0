"""Mixing sources to target weights by hash thresholds, with built-in functions only.

Every document has a *draw*, a hash that stands in for a random number. A source is taken whole as often as its target
allows, and once more up to the draw at which the target is reached. That threshold is read off a histogram of words
per bucket of draws; only the bucket in which it lies is looked at more finely. Documents are never sorted or shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import WORD_PATTERN, pack_row, unpack_row, text_or_empty
from tillwatch.llm.staging import StagingArea, materialize
from tillwatch.operators.joins import lookup_join, broadcast_if_small
from tillwatch.operators.ordering import number_rows, rows_before

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """A ``weight`` per ``source``: the pattern, repeated over the sources in code point order with null last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    place = (F.col("place") - 1) % len(pattern)
    weight = F.lit([float(value) for value in pattern])[place.cast("int")]
    return number_rows(sources, [], [F.asc_nulls_last("source")], "place").select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_copies: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Decide how often each document is taken, so that the sources share a budget of words by their weights.

    ``weights`` has ``source`` and ``weight``. A budget is a multiple of all words. No source gives more than
    ``max_copies`` times its words; what it cannot give is shared among the others. Sources miss their targets by at
    most half a document. Adds ``size`` in words and ``source_size``; for the last budget ``target``, ``copies`` and
    ``taken`` words; and ``copies_by_budget``, in which a smaller budget's mix is always part of a larger one's.

    The result depends on the rows and the seed only. A null text has size 0, and a null source is one like any other.
    Sources without a positive, finite weight or without words give nothing. Rows equal in id and text, null ids
    included, have one draw and so are taken together, like one document. An empty table gives no rows. Other columns
    stay, unless a result has their name.
    """
    if (
        not budgets
        or not all(0 <= budget < math.inf for budget in budgets)
        or max_copies < 1
    ):
        raise ValueError(
            "there must be budgets, all finite and not negative, and max_copies must be at least 1"
        )
    rows = pack_row(
        docs,
        source=F.col("source"),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint"),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLING_HASH_BITS
        ),
    )
    with StagingArea(docs.sparkSession, "mixing") as staging:
        sizes = staging.store(rows.drop("carried"))
        targets = _compute_source_targets(
            staging.store(_compute_source_stats(sizes, weights)), budgets, max_copies
        )
        quotas = lookup_join(
            targets,
            _compute_sampling_thresholds(sizes, targets, staging),
            ["source", "budget"],
        )
        in_order = F.sort_array(
            F.collect_list(F.struct("budget", "target", "passes", "threshold"))
        )
        plan = materialize(
            quotas.groupBy("source", "source_size").agg(in_order.alias("quotas")), "mix"
        )

    def copies(quota: Column) -> Column:
        is_below = F.coalesce(F.col("draw") < quota["threshold"], F.lit(False))
        return F.least(quota["passes"] + is_below.cast("int"), F.lit(max_copies))

    last = F.element_at("quotas", -1)
    results = {
        "target": last["target"],
        "copies": copies(last),
        "taken": copies(last) * F.col("size"),
        "copies_by_budget": F.transform("quotas", copies),
    }
    mixed = lookup_join(rows, broadcast_if_small(plan), ["source"]).withColumns(results)
    return unpack_row(mixed, "size", "source_size", *results)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` as often as it is taken, numbered by ``copy`` from 0."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _compute_source_stats(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Each source's ``source_size`` and ``weight``. Weights are decimals, whose sums are the same in any order."""
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").try_cast("decimal(38, 18)")).alias("weight")
    )
    sources = lookup_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
    )
    return sources.withColumn("weight", F.greatest("weight", F.lit(0)))


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Per source and budget, the ``target``, the whole ``passes`` over the source in it, and the words ``wanted``."""
    size = F.col("source_size")
    return (
        sources.select(
            "*",
            F.posexplode(
                F.lit(_compute_allocation_rates(sources, budgets, max_copies))
            ).alias("budget", "rate"),
        )
        .select(
            "source",
            "budget",
            size,
            F.least(F.col("rate") * F.col("weight"), max_copies * size).alias("target"),
        )
        .withColumn(
            "passes", F.floor(F.col("target") / F.greatest(size, F.lit(1))).cast("int")
        )
        .withColumn(
            "wanted", F.greatest(F.col("target") - F.col("passes") * size, F.lit(0.0))
        )
    )


def _compute_allocation_rates(
    sources: DataFrame, budgets: Sequence[float], max_copies: int
) -> list[float]:
    """Per budget, the words that a source gives for each unit of its weight, unless it is full before.

    Each pass shares what the full sources leave among the others, which may fill more of them. That is Newton's method
    on a concave function, so few passes are needed, and each is an aggregate: the sources never meet in one task.
    """
    size = F.col("source_size")
    weight = F.col("weight")

    def reshared(budget: float, rate: float) -> Column:
        is_full = (weight > 0) & (rate * weight >= max_copies * size)
        rest = float(budget) * F.sum(size) - max_copies * F.sum(
            F.when(is_full, size).otherwise(0)
        )
        return F.greatest(
            F.try_divide(rest, F.sum(F.when(~is_full, weight))), F.lit(rate)
        )

    before, rates = None, [0.0] * len(budgets)
    while rates != before:
        before = rates
        rates = list(sources.agg(*map(reshared, budgets, rates)).first())
    return rates


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, staging: StagingArea
) -> DataFrame:
    """Per source and budget, the ``threshold`` below which the draws hold most nearly the words wanted."""
    boundaries = targets.select(
        "source", "budget", "wanted", F.lit(0).cast("bigint").alias("bucket")
    )
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        in_buckets = sizes.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            lookup_join(
                in_buckets, broadcast_if_small(boundaries), ["source", "bucket"]
            )
            .filter(F.col("budget").isNotNull())
            .groupBy(
                "source",
                "budget",
                "wanted",
                F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        below = F.coalesce(
            F.sum("words").over(rows_before(["source", "budget"], "bucket")), F.lit(0)
        )
        remaining = histogram.withColumn("wanted", F.col("wanted") - below)
        boundaries = staging.store(remaining.filter("wanted >= 0 AND wanted < words"))
        if boundaries.filter("lowest < highest").isEmpty():
            break
    is_nearer_with_it = 2 * F.col("wanted") >= F.col("words")
    return boundaries.select(
        "source",
        "budget",
        (F.col("lowest") + is_nearer_with_it.cast("int")).alias("threshold"),
    )

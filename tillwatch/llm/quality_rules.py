"""Rule-based quality filtering whose cutoffs come with a guarantee ("learn then test", Angelopoulos et al., 2021).

All rules tighten together, level by level. For each stratum, an exact binomial test on the labelled good documents
finds the strictest level at which the rules surely reject few enough of them. Up to that level, each rule then takes
the cutoff that best tells bad from good. Laxer cutoffs reject fewer documents, so this choice keeps the guarantee.

Everything here is made of built-in functions, and no text is shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    WORD_PATTERN,
    pack_row,
    expand_struct,
    unpack_row,
    get_valid_labels,
    text_or_empty,
)
from tillwatch.llm.staging import materialize
from tillwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    broadcast_if_small,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
# Level 0 switches a rule off; level 1 is its lax cutoff and this level its strict one.
NUM_LEVELS = 20
TEXT_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal``, SQL over :data:`MEASURES`, lies beyond the cutoff on the ``lax`` side."""

    name: str
    signal: str
    lax: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """The cutoff at a level; null at level 0."""
        return F.when(
            level > 0,
            self.lax + (self.strict - self.lax) * (level - 1) / (NUM_LEVELS - 1),
        )

    def rejects(self, cutoff: Column) -> Column:
        """Whether the document is beyond the cutoff. A null signal or cutoff rejects nothing."""
        signal = F.expr(self.signal)
        return F.coalesce(
            signal > cutoff if self.lax > self.strict else signal < cutoff, F.lit(False)
        )


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.6, 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("capitals", "try_divide(n_upper, word_chars)", 0.8, 0.2),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.9, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 30, 12),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3),
)


def apply_quality_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Judge documents by the cutoffs that :func:`calibrate` found for the same ``stratum`` and ``rules``.

    Adds the :data:`MEASURES`; ``base_failed`` for texts that are too short or repeat too much, whatever the cutoffs;
    ``failed_rules``; and ``kept``. A null or empty text measures 0 throughout and fails the base. Texts of any length
    are measured whole. A signal equal to its cutoff passes. A null stratum is one like any other, and strata without
    cutoffs of their own take the pooled ones. Rows are judged one by one, so null ids, repeated rows and an empty
    table need no care. Other columns stay, unless a result has their name.
    """
    pool = cutoffs.filter("is_pool").select("cutoffs").first()
    pooled = F.array(
        *[
            F.lit(pool.cutoffs[place] if pool else None).cast("double")
            for place in range(len(rules))
        ]
    )
    own = broadcast_if_small(cutoffs.filter("NOT is_pool").select("stratum", "cutoffs"))
    rows = lookup_join(
        _compute_text_metrics(
            pack_row(docs, stratum=F.col(stratum), text=text_or_empty())
        ),
        own,
        ["stratum"],
    )
    in_force = F.coalesce("cutoffs", pooled)
    failed = F.array(
        *[
            F.when(rule.rejects(in_force[place]), rule.name)
            for place, rule in enumerate(rules)
        ]
    )
    judged = rows.withColumn("failed_rules", F.array_compact(failed))
    judged = judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
    return unpack_row(
        judged, *TEXT_METRIC_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    stratum: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    min_good: int = 150,
) -> DataFrame:
    """Per stratum, the rules' ``cutoffs``, null where a rule is off, with the proven ``level`` and its ``p_value``.

    If the labelled documents are a random holdout, then except with ``error_chance`` no stratum loses more than
    ``max_false_rejection`` of the good documents that pass the base. Levels are tested in a fixed sequence, and
    Bonferroni's correction shares the chance among the strata. Strata with fewer than ``min_good`` good documents
    are tested as one, in the row marked ``is_pool``. Where labels are too few to prove anything, all rules stay off.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error_chance between 0 and 0.5"
        )
    counts = _count_rejections(
        _build_holdout(docs, get_valid_labels(labels, label), stratum), rules, min_good
    )
    tests = counts.select("is_pool", "stratum").distinct().count()
    good = F.col("good")
    lost = F.col("good_rejected")
    is_joint = F.col("rule") == len(rules)
    # From the expected number of losses on, the tail is at least a half and need not be added up.
    p_value = F.when(
        is_joint & (lost < good * max_false_rejection),
        binomial_cdf(lost, good, max_false_rejection),
    )
    per_stratum = Window.partitionBy("is_pool", "stratum")
    proven = F.max(
        F.when(F.col("p_value") * tests <= error_chance, F.col("level")).otherwise(0)
    ).over(per_stratum)
    allowed = (
        counts.withColumn("p_value", p_value)
        .withColumn("proven", proven)
        .filter("level <= proven")
    )

    # Of equally good levels the middle one leaves a margin on both sides. A rule that gains nothing stays off.
    gain = F.col("bad_rejected") - lost
    best = allowed.withColumn(
        "best", F.max(gain).over(Window.partitionBy("is_pool", "stratum", "rule"))
    )
    is_best = (gain == F.col("best")) & (gain > 0)
    ties = [
        F.collect_list(F.when(is_best & (F.col("rule") == place), F.col("level")))
        for place in range(len(rules))
    ]
    chosen = [
        rule.cutoff(F.get(F.sort_array(tie), F.shiftright(F.size(tie), 1)))
        for rule, tie in zip(rules, ties)
    ]
    found = best.groupBy("is_pool", "stratum").agg(
        F.array(*chosen).alias("cutoffs"),
        *[F.max(name).alias(name) for name in ("good", "level", "p_value")],
    )
    return materialize(found, "quality-cutoffs")


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most so many successes. Terms are added as logarithms, so none underflows."""

    def add_term(sums: Column, count: Column) -> Column:
        term = (
            sums["term"]
            + F.log((trials - count + 1) / count)
            + math.log(chance / (1 - chance))
        )
        total = F.greatest(term, sums["total"]) + F.log1p(
            F.exp(-F.abs(term - sums["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    none = trials * math.log1p(-chance)
    counts = F.when(successes > 0, F.sequence(F.lit(1), successes)).otherwise(F.array())
    return F.exp(
        F.aggregate(
            counts, F.struct(none.alias("term"), none.alias("total")), add_term
        )["total"]
    )


def _build_holdout(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """The measured documents with a label. Few labels pick their texts first; many are joined to the measures."""
    texts = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), text_or_empty().alias("text")
    )
    if labels.count() <= MAX_BROADCAST_ROWS:
        return _compute_text_metrics(texts.join(F.broadcast(labels), "doc_id"))
    return _compute_text_metrics(texts).join(labels, "doc_id")


def _count_rejections(
    holdout: DataFrame, rules: Sequence[QualityRule], min_good: int
) -> DataFrame:
    """Per stratum, rule and level, the good and bad documents rejected. The rule after the last is all together."""

    def first_rejecting_level(rule: QualityRule) -> Column:
        return F.size(
            F.filter(
                F.sequence(F.lit(0), F.lit(NUM_LEVELS)),
                lambda level: ~rule.rejects(rule.cutoff(level)),
            )
        )

    def rejected(name: str) -> Column:
        return F.sum(
            F.when(F.col("first") <= F.col("level"), F.col(name)).otherwise(0)
        ).alias(f"{name}_rejected")

    firsts = _evaluate_once(
        F.array(*map(first_rejecting_level, rules)),
        lambda each: F.array_append(each, F.array_min(each)),
    )
    histogram = (
        holdout.filter("NOT base_failed")
        .select("stratum", "label", F.posexplode(firsts).alias("rule", "first"))
        .groupBy("stratum", "rule", "first")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    )
    counts = (
        histogram.withColumn(
            "is_pool",
            F.sum("good").over(Window.partitionBy("stratum", "rule")) < min_good,
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(NUM_LEVELS))))
        .groupBy(
            "is_pool",
            F.when(~F.col("is_pool"), F.col("stratum")).alias("stratum"),
            "rule",
            "level",
        )
        .agg(F.sum("good").alias("good"), rejected("good"), rejected("bad"))
    )
    return materialize(counts, "quality-rejections")


def _compute_text_metrics(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its measures and ``base_failed``."""
    text = F.col("text")

    def measures(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *[values[name].cast("bigint").alias(name) for name in TEXT_METRIC_COLUMNS]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            worded_lines, lambda lines: measures(words, lines)
        ),
    )
    repeats_much = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    base_failed = (F.col("n_words") < MIN_WORDS) | repeats_much
    return (
        rows.select("*", expand_struct(measured))
        .drop("text")
        .withColumn("base_failed", base_failed)
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur twice. Sorting brings equal windows together."""
    width = REPEAT_WINDOW_WORDS

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, rank - 1)["hash"], F.get(ordered, rank + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, rank: F.least(F.lit(width), start - F.get(starts, rank - 1)),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            _evaluate_once(
                _evaluate_once(F.sort_array(placed), repeated_starts), covered
            )
        )

    return F.when(F.size(words) <= width, 0).otherwise(
        _evaluate_once(_hash_windows(words, width), count)
    )


def _hash_windows(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of so many words, from the hashes of its two halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = width // 2

    def combined(halves: Column) -> Column:
        first, second = (
            F.slice(halves, start, F.size(halves) - step) for start in (1, 1 + step)
        )
        return F.zip_with(
            first,
            second,
            lambda left, right: left.bitwiseXOR(F.shiftrightunsigned(right, step)),
        )

    return _evaluate_once(_hash_windows(words, width - step), combined)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once per row. Named as a column, it could be inlined into a loop and computed per element."""
    return F.transform(F.array(value), use)[0]

"""Rule-based fraud scores and risk levels. Nulls never trigger a rule, and string comparisons are exact."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import holds
from tillwatch.operators.silver import EVENT_TIME
from tillwatch.operators.velocity import with_velocity


@dataclass(frozen=True)
class Rule:
    """A SQL condition on a cleaned payment and the points it adds to the fraud score."""

    name: str
    points: int
    condition: str

    def holds(self) -> Column:
        """Return whether the rule matches, treating null as false."""
        return holds(F.expr(self.condition))

    def awarded(self) -> Column:
        """Return the rule's points if it matches, otherwise 0."""
        return F.when(F.expr(self.condition), self.points).otherwise(0)


# Scoring rules and their points.
KNOWN_FRAUD = Rule("known_fraud", 50, "is_fraud")
HIGH_AMOUNT = Rule("high_amount", 30, "amount > 5000")
CRYPTO = Rule("crypto", 20, "payment_method = 'crypto'")
RISKY_COUNTRY = Rule("risky_country", 15, "country IN ('Nigeria', 'Russia', 'China')")
LATE_NIGHT = Rule("late_night", 10, "transaction_hour >= 23 OR transaction_hour <= 5")
WEEKEND = Rule("weekend", 5, "is_weekend")
HIGH_VELOCITY = Rule("high_velocity", 25, "is_high_velocity")

# Rules that can be evaluated before the fraud label is known.
LABEL_FREE_RULES = (
    HIGH_AMOUNT,
    CRYPTO,
    RISKY_COUNTRY,
    LATE_NIGHT,
    WEEKEND,
    HIGH_VELOCITY,
)
ALL_RULES = (KNOWN_FRAUD, *LABEL_FREE_RULES)
# Rules that need no payment history, keyed by the output column for their points.
ITEMIZED_RULES = {
    "label_points": KNOWN_FRAUD,
    "amount_points": HIGH_AMOUNT,
    "crypto_points": CRYPTO,
    "country_points": RISKY_COUNTRY,
    "night_points": LATE_NIGHT,
    "weekend_points": WEEKEND,
}

# Risk levels and their minimum scores. Lower scores are "MINIMAL".
RISK_LEVELS = (("CRITICAL", 75), ("HIGH", 50), ("MEDIUM", 25), ("LOW", 10))
REVIEW_THRESHOLD = 50

# (condition, score) pairs for the quick score, in order of precedence.
QUICK_SCORES = (
    ("is_fraud", 1.0),
    ("amount > 1000", 0.7),
    ("payment_method = 'crypto'", 0.5),
    ("true", 0.1),
)

# Payment columns retained in the scored table. Rules may reference these in addition to the velocity columns.
PAYMENT_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "merchant",
    "payment_method",
    "location",
    "country",
    "device_id",
    EVENT_TIME,
    "transaction_hour",
    "is_weekend",
    "is_fraud",
)
SCORED_COLUMNS = (
    *PAYMENT_COLUMNS,
    "fraud_score",
    "risk_level",
    "requires_review",
    "is_high_velocity",
    "tx_count_30min",
)
ALERT_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "merchant",
    EVENT_TIME,
    "fraud_score",
    "risk_level",
    "tx_count_30min",
)


def total_points(rules: Sequence[Rule]) -> Column:
    """Return the uncapped sum of points from the matching rules."""
    return sum((rule.awarded() for rule in rules), F.lit(0))


def label_free_score() -> Column:
    """Return the score without the known-fraud rule, to avoid label leakage when predicting fraud."""
    return total_points(LABEL_FREE_RULES)


def risk_level(score: Column) -> Column:
    """Map a score to the name of its risk level."""
    return F.coalesce(
        *[F.when(score >= min_score, name) for name, min_score in RISK_LEVELS],
        F.lit("MINIMAL")
    )


def quick_score() -> Column:
    """Return a score from 0.1 to 1.0 based on the first matching condition."""
    return F.coalesce(
        *[F.when(F.expr(condition), score) for condition, score in QUICK_SCORES]
    )


def itemize_points(payments: DataFrame) -> DataFrame:
    """Add a points column for each rule that needs no payment history, and their sum as ``fraud_score``."""
    points = {column: rule.awarded() for column, rule in ITEMIZED_RULES.items()}
    return payments.withColumns(
        {**points, "fraud_score": total_points(list(ITEMIZED_RULES.values()))}
    )


def with_risk(payments: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Add ``fraud_score``, ``risk_level`` and ``requires_review`` to cleaned payments with velocity columns."""
    score = F.col("fraud_score")
    return payments.withColumn("fraud_score", total_points(rules)).withColumns(
        {"risk_level": risk_level(score), "requires_review": score >= REVIEW_THRESHOLD}
    )


def score_payments(payments: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Compute velocity and apply the scoring rules to a stored history of cleaned payments."""
    return with_risk(with_velocity(payments), rules)


def build_alerts(scored: DataFrame) -> DataFrame:
    """Return one alert for each HIGH or CRITICAL payment."""
    alert_levels = [
        name for name, min_score in RISK_LEVELS if min_score >= REVIEW_THRESHOLD
    ]
    return scored.filter(F.col("risk_level").isin(alert_levels)).select(*ALERT_COLUMNS)

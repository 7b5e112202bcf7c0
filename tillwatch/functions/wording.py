"""Text templates for prediction explanations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of, to_per_mille, format_plain_decimal

# (threshold, message) pairs. The first threshold the probability exceeds applies; LOW_RISK_MESSAGE is the fallback.
RISK_MESSAGES = (
    (0.7, "HIGH FRAUD RISK: This transaction shows multiple risk factors."),
    (0.3, "MODERATE FRAUD RISK: Some suspicious patterns detected."),
)
LOW_RISK_MESSAGE = "LOW FRAUD RISK: Transaction appears normal."
HIGH_RISK_THRESHOLD = RISK_MESSAGES[0][0]
# Templates for the explanation (risk message, amount, merchant, percentage) and the query that retrieves its sources.
EXPLANATION_FORMAT = "%s Amount of $%s from merchant '%s' has %.1f%% fraud probability."
QUERY_FORMAT = "fraud prediction amount %s merchant %s"


def build_explanation_text() -> Column:
    """Build the explanation from ``fraud_probability``, ``amount`` and ``merchant``, or null if any is null."""
    probability = F.col("fraud_probability")
    risk_cases = [
        F.when(probability > threshold, message) for threshold, message in RISK_MESSAGES
    ]
    risk_message = F.coalesce(*risk_cases, F.lit(LOW_RISK_MESSAGE))
    format_args = (
        risk_message,
        format_plain_decimal("amount"),
        "merchant",
        to_per_mille(probability) / 10,
    )
    is_complete = all_of(
        F.col(name).isNotNull() for name in ("fraud_probability", "amount", "merchant")
    )
    return F.when(is_complete, F.format_string(EXPLANATION_FORMAT, *format_args))


def build_query_text() -> Column:
    """The words with which the knowledge base is searched for a request that has an amount and a merchant."""
    return F.format_string(QUERY_FORMAT, format_plain_decimal("amount"), "merchant")

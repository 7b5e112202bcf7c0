"""Boolean, arithmetic and number formatting helpers that handle nulls, NaN, infinities and division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Significant digits needed for any double to round-trip through a string.
_ROUND_TRIP_DIGITS = 17


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do, and return a Column."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Uses plain comparisons to allow predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round the value down, toward negative infinity, to a multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def to_per_mille(fraction: Column) -> Column:
    """Convert a fraction to whole thousandths, rounding half up. Returns a double to avoid integer overflow."""
    shifted = fraction * 1000 + 0.5
    rounded = F.rint(shifted)
    return F.when(rounded > shifted, rounded - 1).otherwise(rounded)


def format_plain_decimal(value: Column | str) -> Column:
    """Format a finite double as the shortest round-trip decimal string, with a fractional part and no exponent."""
    value = as_column(value)
    text = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    plain_decimal = F.transform(
        F.array(_format_shortest_scientific(F.abs(value))), _scientific_to_decimal
    )[0]
    return F.when(text.contains("E"), F.concat(sign, plain_decimal)).otherwise(text)


def _format_shortest_scientific(value: Column) -> Column:
    """Try each precision until one round-trips, as Java 17 prints extra digits for some very large or small doubles."""

    def keep_first_round_trip(acc: Column, precision: Column) -> Column:
        text = F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), value
        )
        return F.coalesce(acc, F.when(text.cast("double") == value, text))

    precisions = F.sequence(F.lit(0), F.lit(_ROUND_TRIP_DIGITS))
    return F.aggregate(precisions, F.lit(None).cast("string"), keep_first_round_trip)


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    point_position = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(
        digits, F.greatest(F.length(digits), point_position + 1), F.lit("0")
    )
    text_below_one = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -point_position), digits
    )
    text_at_least_one = F.concat(
        F.left(padded, point_position), F.lit("."), F.substr(padded, point_position + 1)
    )
    return F.when(point_position > 0, text_at_least_one).otherwise(text_below_one)

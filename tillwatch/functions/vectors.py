"""Validation of vectors stored in array columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import holds

DIMENSIONS = 64


def is_valid_vector(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Return true for an array of exactly ``dimensions`` finite numbers, and false otherwise."""
    # array_contains returns null if there is no match but a null element, so this rejects both NaN and nulls.
    has_only_numbers = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return holds((F.size(vector) == dimensions) & has_only_numbers & is_bounded)

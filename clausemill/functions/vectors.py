"""Column functions for numeric arrays: embeddings and logits."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausemill.functions.common import let

DIMENSIONS = 384


def is_finite(vector: Column | str, size: Column | int) -> Column:
    """Return whether the array contains exactly ``size`` finite numbers. The result is never null.

    NaN sorts above infinity, and ``array_contains`` returns null for an array that contains a null,
    so the check needs no higher-order function and remains eligible for codegen.
    """
    is_bounded = (F.array_max(vector) < math.inf) & ~F.array_contains(
        vector, F.lit(-math.inf).cast("float")
    )
    return F.coalesce((F.array_size(vector) == size) & is_bounded, F.lit(False))


def is_searchable(vector: Column | str, size: int = DIMENSIONS) -> Column:
    """Return whether the array is a non-zero vector of exactly ``size`` finite numbers."""
    return is_finite(vector, size) & (
        (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
    )


def norm(vector: Column | str) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def argmax(values: Column | str) -> Column:
    """Return the 0-based index of the largest value (the first on ties), or null for an empty array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_sum_exp(logits: Column | str) -> Column:
    def shifted_log_sum_exp(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
        )

    return let(F.array_max(logits).cast("double"), shifted_log_sum_exp)


def top_probability(logits: Column | str) -> Column:
    """Return the softmax probability of the largest logit."""
    return F.exp(F.array_max(logits) - log_sum_exp(logits))

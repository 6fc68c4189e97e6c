"""Numeric column functions that handle nulls, NaN and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

PROBABILITY_FLOOR = 1e-7


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_default(value: Column, default: float) -> Column:
    """Return the value if it is finite, otherwise `default`."""
    return when(is_finite(value), value).otherwise(default)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full BIGINT range."""
    return call_function("div", dividend, lit(divisor))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(probability: Column) -> Column:
    """Return the negative natural log of the true-class probability, clipping it to keep the loss finite."""
    floored = greatest(probability.cast("double"), lit(PROBABILITY_FLOOR))
    return -log(least(floored, lit(1 - PROBABILITY_FLOOR)))


def seeded_hash(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a pseudorandom BIGINT that is deterministic across retries."""
    return xxhash64(lit(seed).cast("bigint"), *key_columns)


def seeded_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from `seeded_hash`."""
    return shiftrightunsigned(seeded_hash(seed, *key_columns), 11) / float(1 << 53)

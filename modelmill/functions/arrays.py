"""Validation and lookup functions for array columns."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    nullif,
)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from Python values, sending them to the JVM in one call regardless of size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_finite(floats: Column) -> Column:
    """Check that an ARRAY<FLOAT> is non-empty and has no null, NaN or infinite elements. Never returns null.

    Uses two built-in scans because a per-pixel lambda would not support code generation:
    array_contains returns null if it finds a null but no match, and array_max orders NaN highest.
    """
    no_negative_infinity = ~array_contains(floats, lit(-math.inf).cast("float"))
    return coalesce(no_negative_infinity & (array_max(floats) < math.inf), lit(False))


def all_in_range(values: Column, max_value: Column | int) -> Column:
    """Check that an ARRAY<SMALLINT> is non-empty and all elements are in [0, `max_value`]. Never returns null."""
    no_missing = ~array_contains(values, lit(-1).cast("smallint"))
    return coalesce(
        no_missing & (array_min(values) >= 0) & (array_max(values) <= max_value),
        lit(False),
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def index_of(values: Column, target: Column) -> Column:
    """Return the zero-based index of `target` in an array, or null if it is not found."""
    return (nullif(array_position(values, target), lit(0)) - 1).cast("int")


def one_hot(index: Column, num_classes: int) -> Column:
    """One-hot encode an index as an array of length `num_classes`. Returns null for a null index."""
    zero = lit(0)
    return concat(
        array_repeat(zero, index),
        array(lit(1)),
        array_repeat(zero, num_classes - 1 - index),
    )

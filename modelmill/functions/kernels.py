"""Run a NumPy function of one image as a column function.

Spark interprets array lambdas element by element, which is too slow for dense pixel work. Here
each array reaches the function as a NumPy view of its Arrow batch, without a copy.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Results can be far larger than their inputs, so they go back in small batches.
ROWS_PER_RESULT_BATCH = 128


def row_values(column: pa.Array) -> list:
    """An Arrow column as Python values, with lists of numbers as read-only NumPy arrays."""
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    flat = column.values.to_numpy(zero_copy_only=False)
    bounds = itertools.pairwise(column.offsets.to_pylist())
    return [
        flat[start:end] if valid else None
        for (start, end), valid in zip(bounds, column.is_valid().to_pylist())
    ]


def row_udf(returns: str) -> Callable[[Callable], Callable[..., Column]]:
    """Decorate a function of one row's values so that it takes columns and gives a column.

    Positional arguments become columns and keyword arguments stay constants. A row with a null
    argument gives null without a call.
    """

    def decorate(function: Callable) -> Callable[..., Column]:
        @functools.wraps(function)
        def on_columns(*columns: Column | str, **constants: object) -> Column:
            result_type = DataType.fromDDL(returns)
            arrow_type = to_arrow_type(result_type)

            def on_row(row: tuple) -> object:
                return (
                    None
                    if any(value is None for value in row)
                    else function(*row, **constants)
                )

            def on_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                for batch in batches:
                    results = map(on_row, zip(*map(row_values, batch.flatten())))
                    while chunk := list(
                        itertools.islice(results, ROWS_PER_RESULT_BATCH)
                    ):
                        yield pa.array(chunk, arrow_type)

            on_batches.__name__ = function.__name__
            arguments = [
                col(column) if isinstance(column, str) else column for column in columns
            ]
            packed = struct(
                *[
                    argument.alias(f"argument_{n}")
                    for n, argument in enumerate(arguments)
                ]
            )
            return arrow_udf(on_batches, result_type)(packed)

        return on_columns

    return decorate

"""The library's jobs with default settings, ready to run on a directory of the standard tables.

Every query takes a SparkSession and that directory, and returns a DataFrame. Any output is written
to a new path under spark.checkpoint.dir. For a module NAME.py, NAME_sql.py provides independent
DuckDB SQL reference implementations that the tests compare with the Spark results.
"""

import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modelmill.errors import SettingsError


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by its dotted name, such as 'scores.roc_curve'."""
    module, _, function = name.partition(".")
    try:
        return getattr(pkgutil.resolve_name(f"{__name__}.{module}"), function)
    except (AttributeError, ValueError) as error:
        raise SettingsError(f"there is no query {name!r} in {__name__}") from error

"""Library exceptions and validation helpers."""

from pyspark.sql import DataFrame, Row


class SettingsError(ValueError):
    """A setting is missing, out of range or conflicts with another setting."""


class DataError(ValueError):
    """The data is invalid for the requested operation."""


class EmptyTrainingSetError(DataError):
    """The training split contains no usable examples."""


class NonBinaryLabelError(DataError):
    """A step that requires binary labels found a value other than 0 or 1."""


def require_non_empty(**settings: object) -> None:
    """Fail fast with a SettingsError if any setting is None or an empty string."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or (isinstance(value, str) and not value)
    ]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")


def require_positive(**settings: float) -> None:
    """Raise a SettingsError if any setting is missing or not positive."""
    require_non_empty(**settings)
    invalid = [f"{name}={value}" for name, value in settings.items() if not value > 0]
    if invalid:
        raise SettingsError(f"settings must be positive: {', '.join(invalid)}")


def raise_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise a DataError with a sample row if `invalid_df` is not empty."""
    sample_row = invalid_df.first()
    if sample_row is not None:
        raise DataError(f"{message}: {sample_row.asDict()}")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model data to the driver. Raise a DataError rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"more than {limit:,} {description}")
    return rows

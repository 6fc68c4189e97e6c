"""Select feature columns and classify them as numeric or categorical."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, NumericType

from modelmill.errors import SettingsError


@dataclass(frozen=True)
class Features:
    """Numeric and categorical feature column names. Categorical values are treated as strings."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names."""
        return (*self.numeric, *self.categorical)

    @classmethod
    def of(cls, df: DataFrame, excluding: Collection[str]) -> "Features":
        """Infer numeric and categorical features from the schema, skipping the columns in `excluding`."""
        missing_columns = [name for name in excluding if name not in df.columns]
        if missing_columns:
            raise SettingsError(f"the table has no column {', '.join(missing_columns)}")
        fields = [field for field in df.schema if field.name not in excluding]
        nested_columns = [
            field.name for field in fields if not isinstance(field.dataType, AtomicType)
        ]
        if nested_columns or not fields:
            raise SettingsError(
                f"features must be one or more flat columns; nested are: {nested_columns}"
            )
        numeric_columns = tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric_columns,
            tuple(field.name for field in fields if field.name not in numeric_columns),
        )

"""Limits on how much model data a job collects to the driver. Each is configurable per Spark session."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from modelmill.errors import collect_bounded


@dataclass(frozen=True)
class Limit:
    """A row limit, defined by a Spark config key and the default to use when it is unset."""

    setting: str
    default: int

    def collect(self, df: DataFrame, description: str) -> list[Row]:
        """Collect all rows. If they exceed the limit, raise an error naming the config key to increase."""
        max_rows = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        return collect_bounded(
            df, max_rows, f"{description}; raise {self.setting} if memory allows"
        )


MODEL_LIMIT = Limit("spark.modelmill.limits.models", 100_000)
TERM_LIMIT = Limit("spark.modelmill.limits.terms", 1_000_000)
CLASS_LIMIT = Limit("spark.modelmill.limits.classes", 10_000)
PIXEL_CLASS_LIMIT = Limit("spark.modelmill.limits.pixelClasses", 1000)

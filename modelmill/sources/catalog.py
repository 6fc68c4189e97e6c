"""Read inputs by table name or SQL query, and save results as catalog tables."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelmill import storage
from modelmill.errors import DataError, SettingsError, require_non_empty


def register_temp_view(df: DataFrame) -> str:
    """Register a DataFrame as a uniquely named temporary view and return the name."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    return view_name


@dataclass(frozen=True)
class Source:
    """An input defined by either a table name or a SQL query, but not both."""

    table: str | None = None
    query: str | None = None

    def __post_init__(self) -> None:
        if bool(self.table) == bool(self.query):
            raise SettingsError("give exactly one of a table and a query")

    @classmethod
    def of(cls, df: DataFrame) -> "Source":
        """Create a source backed by a temporary view of the DataFrame."""
        return cls(table=register_temp_view(df))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the source as a lazily evaluated DataFrame."""
        return spark.table(self.table) if self.table else spark.sql(self.query)


def check_destination_empty(spark: SparkSession, table: str | None) -> None:
    """Fail if the table already holds rows, so that a job can stop before its costly steps."""
    if table and spark.catalog.tableExists(table) and not spark.table(table).isEmpty():
        raise DataError(f"table {table} already holds rows")


def write_table(
    df: DataFrame, table: str | None = None, folder: str | None = None
) -> str:
    """Write a DataFrame to a new or empty table and return the table name.

    The catalog determines the location of a named table. If `table` is omitted, a name is generated
    and the files are written to `folder`, which defaults to a new path in the shared work folder.
    """
    spark = df.sparkSession
    check_destination_empty(spark, table)
    if not table:
        table = f"result_{uuid.uuid4().hex}"
        df.write.saveAsTable(
            table,
            format="parquet",
            path=folder or storage.new_work_path(spark, "table"),
        )
    elif spark.catalog.tableExists(table):
        target_columns = spark.table(table).columns
        if sorted(target_columns) != sorted(df.columns):
            raise DataError(
                f"table {table} has the columns {target_columns}, not {df.columns}"
            )
        df.select(*target_columns).write.insertInto(table)
    else:
        df.write.saveAsTable(table)
    return table


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location, which outlives the session even without a persistent catalog."""
    metadata_json = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    ).first()[0]
    return json.loads(metadata_json)["location"]


def query_to_table(
    spark: SparkSession, query: str, table: str | None = None, folder: str | None = None
) -> str:
    """Run a SQL query, save the result as a table and return the table name."""
    require_non_empty(query=query)
    return write_table(spark.sql(query), table, folder)

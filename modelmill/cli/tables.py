"""Commands that run queries and save or export tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from modelmill.cli.options import (
    DESTINATION_TABLE_OPTION,
    FILE_FORMAT_OPTIONS,
    VIEWS_OPTION,
    Commands,
    create_views,
    build_export_format,
    option,
    source_options,
)
from modelmill.queries import find_query
from modelmill.sources.catalog import Source, query_to_table, get_table_location
from modelmill.sources.exports import export_table

command = Commands()


@command(
    option("name", "a function of modelmill.queries, such as scores.roc_curve"),
    option("--data-dir", "the folder that holds the standard tables", required=True),
    option("--destination", "a new folder for the result", required=True),
)
def query(spark: SparkSession, options: Namespace) -> dict:
    """Run a predefined query and write its result as Parquet."""
    find_query(options.name)(spark, options.data_dir).write.parquet(options.destination)
    return {"result": options.destination}


@command(
    option("--query", "the SQL text", required=True),
    DESTINATION_TABLE_OPTION,
    VIEWS_OPTION,
)
def sql(spark: SparkSession, options: Namespace) -> dict:
    """Run a SQL query and save the result as a table."""
    create_views(spark, options)
    table = query_to_table(spark, options.query, options.destination_table)
    return {"table": table, "result": get_table_location(spark, table)}


@command(
    source_options(),
    option("--destination", "a new folder for the files", required=True),
    FILE_FORMAT_OPTIONS,
    VIEWS_OPTION,
)
def export(spark: SparkSession, options: Namespace) -> dict:
    """Export a table or query result to files that round-trip losslessly."""
    create_views(spark, options)
    df = Source(options.table, options.query).read(spark)
    return {
        "result": export_table(df, options.destination, build_export_format(options))
    }

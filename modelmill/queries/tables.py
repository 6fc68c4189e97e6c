"""Queries that store, export, register and split tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from modelmill.operators.splits import Fractions, random_split
from modelmill.plans.imports import import_table
from modelmill.plans.workspace import Workspace
from modelmill.sources import catalog
from modelmill.sources.exports import ExportFormat, export_table, read_export
from modelmill.sources.tables import read_table
from modelmill.storage import new_work_path


def select_all_specimens(spark: SparkSession, data_dir: str) -> str:
    """Register the specimens as a temporary view and return a SQL query that selects all of them."""
    return f"SELECT * FROM {catalog.register_temp_view(read_table(spark, data_dir, 'specimens'))}"


def query_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all specimens with SQL, save the result under a generated table name and read it back."""
    return spark.table(
        catalog.query_to_table(spark, select_all_specimens(spark, data_dir))
    )


def _round_trip_export(
    spark: SparkSession, data_dir: str, table: str, file_format: ExportFormat
) -> DataFrame:
    return read_export(
        spark,
        export_table(
            read_table(spark, data_dir, table), new_work_path(spark, table), file_format
        ),
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the specimens through gzipped CSV files with headers."""
    return _round_trip_export(spark, data_dir, "specimens", ExportFormat("csv", "gzip"))


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the nested session records through gzipped JSON Lines."""
    return _round_trip_export(
        spark, data_dir, "web_sessions", ExportFormat("json", "gzip")
    )


def export_binary_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the images through Snappy-compressed Parquet."""
    return _round_trip_export(
        spark, data_dir, "image_objects", ExportFormat("parquet", "snappy")
    )


def tabular_dataset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the specimens with their predefined split and count rows and distinct specimens per split and species."""
    workspace = Workspace.scratch(spark)
    view_name = catalog.register_temp_view(read_table(spark, data_dir, "specimens"))
    import_table(
        workspace,
        "specimens",
        table=view_name,
        split_column="ml_use",
        item_labels={"origin": "field notes"},
    )
    grouped = workspace.datasets.open("specimens").rows.groupBy("split_name", "species")
    return grouped.agg(
        count("*").alias("row_count"), count_distinct("specimen_id").alias("specimens")
    )


def split_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen ID with its row count and its 80/10/10 and 60/20/20 split assignments."""
    id_counts = (
        read_table(spark, data_dir, "specimens")
        .groupBy("specimen_id")
        .agg(count("*").alias("row_count"))
    )
    splits = {"default_split": Fractions(), "custom_split": Fractions(0.6, 0.2, 0.2)}
    return id_counts.withColumns(
        {
            name: random_split("specimen_id", fractions)
            for name, fractions in splits.items()
        }
    )

"""Queries that import, count, shuffle and sample manifest lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.operators import splits
from modelmill.plans import imports
from modelmill.plans.workspace import Workspace
from modelmill.sources.manifests import parse_well_formed_items
from modelmill.sources.tables import read_table


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_lines")


def read_lines_and_images(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the manifest lines and the image table they reference."""
    return _read_lines(spark, data_dir), read_table(spark, data_dir, "image_objects")


def image_class_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flower dataset, and return each line's status, class index and one-hot label."""
    validated = imports.import_image_classes(
        Workspace.scratch(spark),
        "flowers",
        *read_lines_and_images(spark, data_dir),
        item_labels={"subject": "flowers"}
    ).checked
    return validated.select(
        "line_id",
        "status",
        col("uri").alias("image_uri"),
        "label",
        "label_index",
        "one_hot",
    )


def image_box_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bounding boxes from all CSV and JSON manifests, and return one row per box."""
    imported = imports.import_image_boxes(
        Workspace.scratch(spark), "plants", *read_lines_and_images(spark, data_dir)
    )
    return imported.dataset.rows


def mask_manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the segmentation manifests by split, and return each item with its colours as 8-bit RGB values."""
    imported = imports.import_masks(
        Workspace.scratch(spark), "leaves", _read_lines(spark, data_dir)
    )
    return imported.dataset.rows.drop("split_name")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts, file counts and steps per epoch (batch size 16) for each dataset and split."""
    return splits.split_sizes(parse_well_formed_items(_read_lines(spark, data_dir)))


def shuffle_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every training item a shuffled position and batch for each of ten epochs."""
    training_lines = _read_lines(spark, data_dir).filter(
        col("ml_use") == splits.TRAINING
    )
    return splits.assign_epoch_batches(
        parse_well_formed_items(training_lines), epochs=10
    )


def smoke_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each manifest file, the sample used by test runs."""
    first_lines = splits.first_line_per_file(_read_lines(spark, data_dir))
    return first_lines.select(
        "source_file", "line_id", "line_no", "dataset", "ml_use", "raw_line"
    )

"""Queries on land-cover patches labelled by two annotators."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import patches
from modelmill.plans.patches import (
    validate_files,
    convert_patches,
    split_by_file,
    read_class_balance,
)
from modelmill.plans.workspace import Run, Workspace
from modelmill.sources.tables import read_table


def _read_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patch_records")


def patch_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid patches and return a validation summary for each patch file."""
    return validate_files(
        Run.scratch(spark, "check patches"), _read_patches(spark, data_dir)
    )


def patch_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two training examples per valid patch, pairing the image with each annotator's mask."""
    return patches.build_training_examples(_read_patches(spark, data_dir))


def patch_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid patches into one row per pixel."""
    return patches.explode_pixels(_read_patches(spark, data_dir))


def patch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image and mask shapes of the first example."""
    return patches.preview_examples(_read_patches(spark, data_dir), count=1)


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pixel-level confusion matrix between the two annotators."""
    return patches.annotator_confusion(_read_patches(spark, data_dir))


def mask_paint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colourise each annotation mask using the legend and list the classes it contains."""
    return patches.colourise_masks(_read_patches(spark, data_dir))


def duplicate_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate colourised masks and pair each with its first occurrence."""
    validated = patches.validate_patches(_read_patches(spark, data_dir), checksums=True)
    return patches.find_duplicate_masks(patches.build_mask_index(validated))


def split_patch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patches 80/20 by source file, write them by split and return each file's assignment."""
    file_splits = split_by_file(
        Run.scratch(spark, "split patches"), _read_patches(spark, data_dir)
    )
    return file_splits.withColumnRenamed("row_count", "patches")


def patch_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the patches into a segmentation dataset and return the conversion result for each annotation."""
    annotations = convert_patches(
        Workspace.scratch(spark), _read_patches(spark, data_dir)
    ).rows
    metadata_columns = ("patch_id", "annotator", "source_file", "ml_use")
    return annotations.select(
        *metadata_columns,
        "mask_md5",
        "class_names",
        "is_duplicate",
        "image_uri",
        "mask_uri"
    )


def patch_dataset_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the patches, read back the written manifest and PNG masks, and count pixels per class."""
    return read_class_balance(
        convert_patches(Workspace.scratch(spark), _read_patches(spark, data_dir)).run
    )

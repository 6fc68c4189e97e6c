"""Queries on segmentation manifests and their colour masks."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.pixels import CHANNELS
from modelmill.operators import masks
from modelmill.operators.examples import parse_and_materialise
from modelmill.plans import segmentation
from modelmill.plans.workspace import Run, Workspace
from modelmill.queries.manifests import read_lines_and_images
from modelmill.sources.manifests import IMAGE_MASK, parse_lines, parse_well_formed_items
from modelmill.sources.tables import read_table


def mask_class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class vocabulary from the training masks, with background at index 0."""
    return masks.build_class_vocabulary(
        parse_lines(read_table(spark, data_dir, "manifest_lines"), IMAGE_MASK)
    )


def mask_recolour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each well-formed line's colour mask to class indices, reporting any failure reason in `status`."""
    lines, images = read_lines_and_images(spark, data_dir)
    parsed = parse_and_materialise(lines, IMAGE_MASK).filter("well_formed")
    class_masks = masks.build_class_masks(
        parsed, images, masks.build_class_vocabulary(parsed)
    )
    return class_masks.select("line_id", "status", "height", "width", "class_mask")


def mask_distinct_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pixels per distinct colour for each mask in the manifest."""
    lines, images = read_lines_and_images(spark, data_dir)
    return masks.mask_colours(parse_lines(lines, IMAGE_MASK), images)


def paired_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first epoch's training image/mask pairs, with about half randomly flipped."""
    lines, images = read_lines_and_images(spark, data_dir)
    return masks.random_flip_pairs(
        parse_and_materialise(lines, IMAGE_MASK), images, epoch=1
    )


def segmentation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 128x128 examples by split and return each example's channel means and per-class pixel counts."""
    run = Run.scratch(spark, "segmentation examples")
    examples, _ = segmentation.write_examples(
        run, *read_lines_and_images(spark, data_dir)
    )
    mean_columns = [
        examples.channel_means[index].alias(f"mean_{name}")
        for index, name in enumerate(CHANNELS)
    ]
    return examples.select("line_id", "ml_use", *mean_columns, "class_pixels")


def segmentation_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the per-pixel leaf classifier and return per-class counts and metrics on the test split."""
    inputs = read_lines_and_images(spark, data_dir)
    return segmentation.train_segmenter(
        Workspace.scratch(spark), *inputs, incumbent_accuracy=0.0
    ).rows


def segmentation_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the leaf segmenter, then use the saved model to predict a class mask per manifest image."""
    workspace, (lines, images) = Workspace.scratch(spark), read_lines_and_images(
        spark, data_dir
    )
    model_folder = segmentation.train_segmenter(workspace, lines, images).model_folder
    return segmentation.predict_masks(
        workspace, model_folder, images, parse_well_formed_items(lines, IMAGE_MASK)
    ).rows

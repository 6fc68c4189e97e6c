"""Commands that register datasets."""

from argparse import Namespace

from pyspark.sql import SparkSession

from modelmill.cli.options import (
    FILE_FORMAT_OPTIONS,
    IMAGE_SOURCE_OPTIONS,
    MANIFESTS_OPTION,
    NAMED_OUTPUT_OPTIONS,
    SPLIT_MANIFEST_OPTIONS,
    STRICT_OPTION,
    VIEWS_OPTION,
    Commands,
    assignment,
    create_views,
    build_export_format,
    load_images,
    mutually_exclusive,
    option,
    read_split_manifests,
    build_workspace,
)
from modelmill.operators.examples import FLOWER_CLASSES
from modelmill.plans import imports
from modelmill.sources.manifests import (
    IMAGE_BOX,
    IMAGE_CLASS,
    IMAGE_MASK,
    read_manifests,
)

command = Commands()

ITEM_LABELS_OPTION = option(
    "--item-label",
    "label all items with KEY=VALUE",
    type=assignment,
    action="append",
    default=[],
)
IMAGE_CLASSES_OPTION = option(
    "--classes", "the class names, in class order", nargs="+", default=FLOWER_CLASSES
)


def _summarize_import(result: imports.ImportResult) -> dict:
    output_paths = {
        "dataset": result.dataset.location,
        "quarantine": result.run.path("quarantine"),
    }
    return {**output_paths, "quarantined": result.quarantine.count()}


@command(
    NAMED_OUTPUT_OPTIONS,
    MANIFESTS_OPTION,
    IMAGE_SOURCE_OPTIONS,
    IMAGE_CLASSES_OPTION,
    ITEM_LABELS_OPTION,
    STRICT_OPTION,
)
def import_image_classes(spark: SparkSession, options: Namespace) -> dict:
    """Register labelled images from CSV and JSON Lines manifests."""
    workspace = build_workspace(spark, options)
    item_labels = dict(options.item_label)
    manifest_df = read_manifests(spark, options.manifests, IMAGE_CLASS)
    images_df = load_images(spark, options)
    return _summarize_import(
        imports.import_image_classes(
            workspace,
            options.name,
            manifest_df,
            images_df,
            options.classes,
            item_labels,
            options.strict,
        )
    )


@command(
    NAMED_OUTPUT_OPTIONS,
    MANIFESTS_OPTION,
    IMAGE_SOURCE_OPTIONS,
    ITEM_LABELS_OPTION,
    STRICT_OPTION,
)
def import_boxes(spark: SparkSession, options: Namespace) -> dict:
    """Register bounding boxes from CSV and JSON Lines manifests."""
    workspace = build_workspace(spark, options)
    item_labels = dict(options.item_label)
    manifest_df = read_manifests(spark, options.manifests, IMAGE_BOX)
    images_df = load_images(spark, options)
    return _summarize_import(
        imports.import_image_boxes(
            workspace, options.name, manifest_df, images_df, item_labels, options.strict
        )
    )


@command(
    NAMED_OUTPUT_OPTIONS, SPLIT_MANIFEST_OPTIONS, ITEM_LABELS_OPTION, STRICT_OPTION
)
def import_masks(spark: SparkSession, options: Namespace) -> dict:
    """Register a segmentation dataset from training, validation and test manifests."""
    workspace = build_workspace(spark, options)
    manifest_df = read_split_manifests(spark, options, IMAGE_MASK)
    return _summarize_import(
        imports.import_masks(
            workspace,
            options.name,
            manifest_df,
            dict(options.item_label),
            options.strict,
        )
    )


@command(
    NAMED_OUTPUT_OPTIONS,
    mutually_exclusive(
        option("--table", "a table"),
        option("--files", "files, folders or patterns", nargs="+", default=[]),
    ),
    option("--schema", "the columns of the files, such as 'id bigint, species string'"),
    option("--split-column", "a column that says training, validation or test"),
    FILE_FORMAT_OPTIONS,
    ITEM_LABELS_OPTION,
    VIEWS_OPTION,
)
def import_table(spark: SparkSession, options: Namespace) -> dict:
    """Register a table or a set of files as a tabular dataset."""
    create_views(spark, options)
    dataset = imports.import_table(
        build_workspace(spark, options),
        options.name,
        table=options.table,
        files=options.files,
        schema=options.schema,
        file_format=build_export_format(options),
        split_column=options.split_column,
        item_labels=dict(options.item_label),
    )
    return {"dataset": dataset.location}

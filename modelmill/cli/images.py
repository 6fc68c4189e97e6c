"""Training and inference commands for image classification, object detection and segmentation."""

from argparse import Namespace
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from modelmill.cli.datasets import IMAGE_CLASSES_OPTION
from modelmill.cli.options import (
    BUDGET_OPTIONS,
    DESTINATION_TABLE_OPTION,
    IMAGE_SOURCE_OPTIONS,
    INCUMBENT_OPTION,
    MANIFESTS_OPTION,
    NAMED_OUTPUT_OPTIONS,
    OUTPUT_ROOT_OPTION,
    SPLIT_MANIFEST_OPTIONS,
    TEST_RUN_OPTION,
    Commands,
    Option,
    assignment,
    build_search_budget,
    fractions_option,
    load_images,
    option,
    build_schedule,
    schedule_options,
    read_split_manifests,
    summary,
    combine_options,
    build_workspace,
)
from modelmill.functions.resizing import Size
from modelmill.operators.images import CLASSIFIER_SIZE
from modelmill.operators.masks import SEGMENTATION_SIZE
from modelmill.operators.splits import SPLITS, TEST, Fractions
from modelmill.plans import detection, images, segmentation
from modelmill.plans.results import ResultLocations
from modelmill.plans.workspace import Workspace
from modelmill.sources.catalog import get_table_location
from modelmill.sources.manifests import (
    IMAGE_BOX,
    IMAGE_CLASS,
    IMAGE_MASK,
    read_manifests,
)
from modelmill.sources.objects import read_image_objects

command = Commands()


def _image_size_option(default_size: Size) -> Option:
    return option(
        "--image-size",
        "the height and width that images are resized to",
        type=int,
        nargs=2,
        default=default_size,
    )


CLASSIFIER_OPTIONS = combine_options(
    NAMED_OUTPUT_OPTIONS,
    IMAGE_SOURCE_OPTIONS,
    IMAGE_CLASSES_OPTION,
    _image_size_option(CLASSIFIER_SIZE),
)
CLASSIFIER_TRAINING_OPTIONS = combine_options(
    CLASSIFIER_OPTIONS, fractions_option(), schedule_options(images.CLASSIFIER_SCHEDULE)
)
DETECTOR_OPTIONS = combine_options(
    NAMED_OUTPUT_OPTIONS,
    MANIFESTS_OPTION,
    IMAGE_SOURCE_OPTIONS,
    _image_size_option(CLASSIFIER_SIZE),
    fractions_option(),
    INCUMBENT_OPTION,
)
MODEL_DIR_OPTION = option(
    "--model-dir", "where the model is saved, if not under the output root"
)
RESULT_NAMES = [field.name for field in fields(ResultLocations)]


def _load_inputs(
    spark: SparkSession, options: Namespace, dataset: str
) -> tuple[Workspace, DataFrame, DataFrame]:
    return (
        build_workspace(spark, options),
        read_manifests(spark, options.manifests, dataset),
        load_images(spark, options),
    )


def _build_classifier_settings(options: Namespace) -> images.ClassifierSettings:
    size = tuple(options.image_size)
    fractions = Fractions(*options.fractions)
    return images.ClassifierSettings(options.name, options.classes, size, fractions)


def _build_classifier_training_settings(
    options: Namespace,
) -> images.ClassifierSettings:
    return replace(
        _build_classifier_settings(options),
        schedule=build_schedule(options, images.CLASSIFIER_SCHEDULE),
    )


@command(
    CLASSIFIER_TRAINING_OPTIONS, MANIFESTS_OPTION, INCUMBENT_OPTION, TEST_RUN_OPTION
)
def train_image_classifier(spark: SparkSession, options: Namespace) -> dict:
    """Train and evaluate an image classifier, and export it if its accuracy is at least the incumbent's."""
    settings = _build_classifier_training_settings(options)
    inputs = _load_inputs(spark, options, IMAGE_CLASS)
    return summary(
        images.train_classifier(*inputs, settings, options.incumbent, options.test_run)
    )


@command(
    CLASSIFIER_OPTIONS,
    schedule_options(images.CLASSIFIER_SCHEDULE),
    *[
        option(
            f"--{split}",
            f"the {split} split's manifests",
            nargs="+",
            required=split != TEST,
        )
        for split in SPLITS
    ],
    MODEL_DIR_OPTION,
)
def train_on_image_splits(spark: SparkSession, options: Namespace) -> dict:
    """Train an image classifier on pre-split manifests."""
    schedule = build_schedule(options, images.CLASSIFIER_SCHEDULE)
    settings = images.ClassifierSettings(
        options.name, options.classes, tuple(options.image_size), schedule=schedule
    )
    inputs = (
        build_workspace(spark, options),
        load_images(spark, options),
        options.training,
        options.validation,
        options.test,
    )
    return summary(
        images.train_on_delivered_splits(*inputs, settings, options.model_dir)
    )


@command(
    CLASSIFIER_OPTIONS,
    MANIFESTS_OPTION,
    fractions_option(images.SEARCH_FRACTIONS),
    BUDGET_OPTIONS,
    INCUMBENT_OPTION,
)
def choose_image_classifier(spark: SparkSession, options: Namespace) -> dict:
    """Tune an image classifier and export it if its AUPRC is at least the incumbent's."""
    settings = _build_classifier_settings(options)
    budget = build_search_budget(options, images.SEARCH_BUDGET)
    return summary(
        images.choose_classifier(
            *_load_inputs(spark, options, IMAGE_CLASS),
            settings,
            budget,
            options.incumbent,
        )
    )


@command(
    CLASSIFIER_TRAINING_OPTIONS,
    option(
        "--threshold",
        "a minimum such as auPrc=0.95",
        type=assignment,
        action="append",
        required=True,
    ),
)
def release_image_classifier(spark: SparkSession, options: Namespace) -> dict:
    """Train on a registered image dataset and release the model only if it meets the given metric thresholds."""
    workspace = build_workspace(spark, options)
    settings = _build_classifier_training_settings(options)
    thresholds = {metric: float(minimum) for metric, minimum in options.threshold}
    return summary(
        images.release_on_thresholds(
            workspace, load_images(spark, options), thresholds, settings
        )
    )


@command(
    OUTPUT_ROOT_OPTION,
    option("--model", "the folder of a saved image classifier", required=True),
    option(
        "--image-files",
        "JPEG or PNG files, folders or patterns",
        nargs="+",
        required=True,
    ),
    DESTINATION_TABLE_OPTION,
)
def classify_images(spark: SparkSession, options: Namespace) -> dict:
    """Predict labels for image files with a saved classifier."""
    workspace = build_workspace(spark, options)
    images_df = read_image_objects(spark, *options.image_files)
    result = images.classify_images(
        workspace, options.model, images_df, options.destination_table
    )
    return {
        "table": result.table,
        "result": get_table_location(spark, result.table),
        "run": result.run.path(),
    }


@command(DETECTOR_OPTIONS, schedule_options(detection.DETECTOR_SCHEDULE))
def train_detector(spark: SparkSession, options: Namespace) -> dict:
    """Train an object detector and export it if its accuracy is at least the incumbent's."""
    result = detection.train_detector(
        *_load_inputs(spark, options, IMAGE_BOX),
        name=options.name,
        schedule=build_schedule(options, detection.DETECTOR_SCHEDULE),
        size=tuple(options.image_size),
        fractions=Fractions(*options.fractions),
        incumbent_accuracy=options.incumbent,
    )
    return summary(result)


@command(DETECTOR_OPTIONS, BUDGET_OPTIONS)
def choose_detector(spark: SparkSession, options: Namespace) -> dict:
    """Tune an object detector and export it if its AUPRC is at least the incumbent's."""
    result = detection.tune_detector(
        *_load_inputs(spark, options, IMAGE_BOX),
        name=options.name,
        budget=build_search_budget(options, detection.SEARCH_BUDGET),
        size=tuple(options.image_size),
        fractions=Fractions(*options.fractions),
        incumbent_au_prc=options.incumbent,
    )
    return summary(result)


@command(
    NAMED_OUTPUT_OPTIONS,
    SPLIT_MANIFEST_OPTIONS,
    IMAGE_SOURCE_OPTIONS,
    _image_size_option(SEGMENTATION_SIZE),
    schedule_options(segmentation.SEGMENTER_SCHEDULE),
    MODEL_DIR_OPTION,
    *[
        option(f"--{name.replace('_', '-')}", "a new file, if not in the run's folder")
        for name in RESULT_NAMES
    ],
    INCUMBENT_OPTION,
)
def train_segmenter(spark: SparkSession, options: Namespace) -> dict:
    """Train and evaluate a segmentation model, and export it if its accuracy is at least the incumbent's."""
    result = segmentation.train_segmenter(
        build_workspace(spark, options),
        read_split_manifests(spark, options, IMAGE_MASK),
        load_images(spark, options),
        name=options.name,
        schedule=build_schedule(options, segmentation.SEGMENTER_SCHEDULE),
        size=tuple(options.image_size),
        models_folder=options.model_dir,
        results=ResultLocations(*[getattr(options, name) for name in RESULT_NAMES]),
        incumbent_accuracy=options.incumbent,
    )
    return summary(result)


@command(
    OUTPUT_ROOT_OPTION,
    option("--model", "the folder of a saved segmenter", required=True),
    IMAGE_SOURCE_OPTIONS,
    DESTINATION_TABLE_OPTION,
)
def predict_masks(spark: SparkSession, options: Namespace) -> dict:
    """Predict class masks for images with a saved segmentation model."""
    workspace = build_workspace(spark, options)
    images_df = load_images(spark, options)
    result = segmentation.predict_masks(
        workspace, options.model, images_df, destination_table=options.destination_table
    )
    return {
        "table": result.table,
        "result": get_table_location(spark, result.table),
        "run": result.run.path(),
    }

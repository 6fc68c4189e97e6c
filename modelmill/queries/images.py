"""Queries for image decoding, resizing, classification and object detection."""

import functools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.learning.epochs import Schedule
from modelmill.operators import images
from modelmill.operators.examples import parse_and_materialise
from modelmill.operators.skew import salted_join, prefilter_by_keys
from modelmill.plans import detection
from modelmill.plans import images as image_jobs
from modelmill.plans.imports import import_image_classes
from modelmill.plans.workspace import Run, Workspace
from modelmill.queries.manifests import read_lines_and_images
from modelmill.sources.manifests import IMAGE_CLASS
from modelmill.sources.tables import read_table

RETRAINING_EPOCHS = (10, 1, 50)


def image_resize_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every valid image to 32x32 and scale its pixel values to [0, 1]."""
    return images.scale_images(read_table(spark, data_dir, "image_objects"))


def png_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode uploads to RGB pixels; unreadable files are flagged and recorded in the run folder."""
    return image_jobs.decode_files(
        Run.scratch(spark, "decode uploads"), read_table(spark, data_dir, "png_uploads")
    )


def approx_colour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count, pixel count and approximate distinct colour count per storage bucket."""
    return images.estimate_distinct_colours(
        read_table(spark, data_dir, "image_objects")
    )


def image_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the flower classifier, and return each example's scores and whether the model was exported."""
    inputs = read_lines_and_images(spark, data_dir)
    result = image_jobs.train_classifier(
        Workspace.scratch(spark), *inputs, incumbent_accuracy=0.0
    )
    return result.rows.withColumn("exported", lit(result.export_folder is not None))


def image_incumbent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the flower classifier three times in one workspace, comparing each run with the current incumbent.

    Returns one row per example per run, with that run's prediction and export decision, and the label
    predicted by the job's current model after that run.
    """
    workspace = Workspace.scratch(spark)
    defaults = image_jobs.ClassifierSettings()
    lines, images_df = read_lines_and_images(spark, data_dir)
    line_uris = parse_and_materialise(lines, IMAGE_CLASS).select("line_id", "uri")
    valid_images = prefilter_by_keys(
        images.filter_valid_images(images_df), line_uris, "uri"
    )
    run_numbers = {}
    run_dfs = []
    for run_number, epochs in enumerate(RETRAINING_EPOCHS, start=1):
        result = image_jobs.train_classifier(
            workspace, lines, images_df, replace(defaults, schedule=Schedule(epochs))
        )
        run_numbers[result.run.name], decision = run_number, next(
            workspace.decisions(defaults.name).latest_first()
        )
        current_predictions = image_jobs.label_images(
            spark, workspace.current_model(defaults.name), valid_images
        )
        labels = current_predictions.select(
            "uri", col("predicted_label").alias("current_label")
        )
        run_dfs.append(
            salted_join(
                result.rows.join(line_uris, "line_id"), labels, "uri", ["line_id"]
            ).select(
                lit(run_number).alias("run_no"),
                "line_id",
                "label",
                "split_name",
                "predicted_label",
                lit(decision.value).cast("double").alias("accuracy"),
                lit(run_numbers.get(decision.incumbent_run))
                .cast("int")
                .alias("incumbent_run"),
                lit(decision.incumbent_value)
                .cast("double")
                .alias("incumbent_accuracy"),
                lit(decision.export_folder is not None).alias("exported"),
                "current_label",
            )
        )
    return functools.reduce(DataFrame.union, run_dfs)


def image_auto_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best flower classifier, and return each example's scores and whether the model was accepted."""
    inputs = read_lines_and_images(spark, data_dir)
    result = image_jobs.choose_classifier(
        Workspace.scratch(spark), *inputs, incumbent_au_prc=0.0
    )
    return result.rows.withColumn("accepted", lit(result.export_folder is not None))


def threshold_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the registered flower dataset, and release the model if its PR AUC is at least 0.95."""
    workspace = Workspace.scratch(spark)
    settings = image_jobs.ClassifierSettings()
    lines, images_df = read_lines_and_images(spark, data_dir)
    import_image_classes(workspace, settings.name, lines, images_df)
    return image_jobs.release_on_thresholds(
        workspace, images_df, {"auPrc": 0.95}, settings
    ).rows.drop("failed_metrics")


def classify_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the flower classifier, then classify every uploaded file with the saved model."""
    workspace = Workspace.scratch(spark)
    model_folder = image_jobs.train_classifier(
        workspace, *read_lines_and_images(spark, data_dir)
    ).model_folder
    decoded_df = images.decode_uploads(read_table(spark, data_dir, "png_uploads"))
    return image_jobs.classify_images(workspace, model_folder, decoded_df).rows


def object_detector_auto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of several detectors and return its detections per image. Export is gated on PR AUC."""
    inputs = read_lines_and_images(spark, data_dir)
    return detection.tune_detector(
        Workspace.scratch(spark), *inputs, incumbent_au_prc=0.0
    ).rows


def object_detector_custom_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector for 50 epochs at 32x32 and return its detections per image. Export is gated on accuracy."""
    inputs = read_lines_and_images(spark, data_dir)
    return detection.train_detector(
        Workspace.scratch(spark), *inputs, incumbent_accuracy=0.0
    ).rows

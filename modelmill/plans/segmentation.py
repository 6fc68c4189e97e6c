"""Jobs that prepare segmentation examples, train a per-pixel classifier and run batch inference."""

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from modelmill import limits, storage
from modelmill.functions.kernels import row_udf
from modelmill.functions.packing import IMAGE_VALUE, unpack_example
from modelmill.functions.resizing import Size, nearest_mask, scaled_image
from modelmill.learning.encoders import PixelEncoder
from modelmill.learning.epochs import Schedule, train_softmax
from modelmill.learning.shards import stored_shards
from modelmill.learning.softmax import SoftmaxModel, best_classes
from modelmill.operators import masks
from modelmill.operators.examples import is_ok, parse_and_materialise
from modelmill.operators.images import filter_valid_images
from modelmill.operators.skew import salted_join, prefilter_by_keys
from modelmill.operators.splits import TEST, predefined_split
from modelmill.plans.imports import quarantine_invalid_lines
from modelmill.plans.results import ResultLocations, write_results
from modelmill.plans.workspace import Outcome, Run, Workspace
from modelmill.session import scan_tasks
from modelmill.sources.catalog import write_table
from modelmill.sources.manifests import IMAGE_MASK
from modelmill.sources.models import ModelStore

SEGMENTER_SCHEDULE = Schedule(epochs=8)
PIXEL_METRICS = ("loss", "accuracy", "IoU")
UNUSABLE = "unusable"
# Packed examples are expensive to process relative to their byte size, so size training tasks by row count.
EXAMPLES_PER_TASK = 400
# Each row holds a full image. Small row groups keep downstream read batches small, and
# dictionary encoding and min/max statistics only add overhead for tensor columns.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 8,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#image": False,
    "parquet.column.statistics.enabled#mask": False,
}


def write_examples(
    run: Run, lines: DataFrame, images: DataFrame, size: Size = masks.SEGMENTATION_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Write resized images and class masks to a table partitioned by split, and quarantine invalid lines.

    Returns the valid examples read back from that table, and the class vocabulary.
    """
    parsed_df = parse_and_materialise(lines, IMAGE_MASK)
    vocabulary = run.write("classes", masks.build_class_vocabulary(parsed_df))
    split = when(is_ok(), predefined_split(col("ml_use"))).otherwise(UNUSABLE)
    examples = masks.build_segmentation_examples(
        parsed_df, images, vocabulary, size
    ).withColumn("split_name", split)
    examples.write.options(**WIDE_ROW_OPTIONS).partitionBy("split_name").parquet(
        run.path("examples")
    )
    written_df = run.workspace.spark.read.schema(examples.schema).parquet(
        run.path("examples")
    )
    quarantine_invalid_lines(run, written_df)
    return written_df.filter(col("split_name") != UNUSABLE), vocabulary


def train_segmenter(
    workspace: Workspace,
    lines: DataFrame,
    images: DataFrame,
    name: str = "leaves",
    schedule: Schedule = SEGMENTER_SCHEDULE,
    size: Size = masks.SEGMENTATION_SIZE,
    models_folder: str | None = None,
    results: ResultLocations = ResultLocations(),
    incumbent_accuracy: float | None = None,
) -> Outcome:
    """Train a per-pixel classifier and export it if its test accuracy is at least the incumbent's.

    `lines` contains the manifests for all three splits, identified by `ml_use`. The result has one
    row per class with its pixel counts and metrics on the test split.
    """
    spark = workspace.spark
    run = workspace.new_run(name)
    examples, vocabulary = write_examples(run, lines, images, size)
    classes = limits.PIXEL_CLASS_LIMIT.collect(
        vocabulary.select("class_index", "class_name"), "mask classes"
    )
    renamed_df = examples.withColumnsRenamed({"image": "inputs", "mask": "labels"})
    shards = stored_shards(
        renamed_df,
        "line_id",
        schedule.seed,
        functools.partial(unpack_example, size=size),
    )
    class_names = [class_name for _, class_name in sorted(classes)]
    with scan_tasks(spark, sum(shards.examples.values()) // EXAMPLES_PER_TASK):
        training = train_softmax(shards, PixelEncoder(size), class_names, schedule)

    confusion = write_results(run, training, PIXEL_METRICS, results)
    store = ModelStore(spark, models_folder) if models_folder else workspace.models
    model_folder = store.save(
        name,
        training.model,
        replace=True,
        evaluation=training.final(TEST, PIXEL_METRICS),
    )
    export_folder = run.export_if_accepted(model_folder, "accuracy", incumbent_accuracy)
    return Outcome(
        confusion.class_scores().drop("run_id"), run, model_folder, export_folder
    )


@row_udf("struct<predicted_mask: array<int>, class_names: array<string>>")
def _segment(pixels, width, *, model: SoftmaxModel):
    input_size = model.encoder.size
    classes = best_classes(
        model.probabilities(scaled_image(pixels, width, input_size).astype(IMAGE_VALUE))
    )
    mask = (
        nearest_mask(classes, input_size[1], (len(pixels) // (3 * width), width))
        .astype(np.int32)
        .ravel()
    )
    return mask, [model.class_names[index] for index in np.unique(mask)]


def predict_masks(
    workspace: Workspace,
    model_folder: str,
    images: DataFrame,
    requested_df: DataFrame | None = None,
    destination_table: str | None = None,
) -> Outcome:
    """Predict a class mask at each image's original size with a saved segmenter, and write the masks to a table.

    The output has one row per distinct `uri` in `requested_df`, which defaults to all images. Missing or invalid
    images get `has_image` false and a null mask, and are recorded in the run folder. Even small images cost a
    full inference pass, so the requested images are repartitioned across all tasks regardless of file layout.
    """
    spark = workspace.spark
    run = workspace.new_run("predict masks")
    uris = storage.checkpoint(
        (images if requested_df is None else requested_df).select("uri").distinct()
    )
    segmented = _segment(
        "pixels", "width", model=SoftmaxModel.load(spark, model_folder)
    ).alias("segmented")
    matched = prefilter_by_keys(filter_valid_images(images), uris, "uri")
    joined = salted_join(uris, matched, "uri", ["uri"], bulky=True, hot=[]).select(
        "uri", "height", "width", segmented
    )
    has_image = col("segmented").isNotNull().alias("has_image")
    masks_df = joined.select(
        col("uri").alias("image_uri"), has_image, "height", "width", "segmented.*"
    )
    table = write_table(masks_df, destination_table, run.path("masks"))
    run.write(
        "missing_photos", spark.table(table).filter("NOT has_image").select("image_uri")
    )
    return Outcome(spark.table(table), run, model_folder, table=table)

"""Jobs that train object detectors from bounding box manifests.

A detector classifies every grid cell of the resized image and outputs a bounding box for each
connected component of the same class.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform

from modelmill import limits, storage
from modelmill.errors import EmptyTrainingSetError
from modelmill.functions.arrays import constant_array
from modelmill.functions.resizing import Size, image_tensor
from modelmill.learning.encoders import PixelEncoder
from modelmill.learning.epochs import Schedule, Training, train_softmax
from modelmill.learning.search import (
    Budget,
    select_best_trial,
    build_leaderboard,
    search,
)
from modelmill.learning.shards import Shards, dealt_shards
from modelmill.learning.softmax import SoftmaxModel
from modelmill.operators.boxes import (
    detect,
    detection_metrics,
    match_detections,
    with_class_grid,
)
from modelmill.operators.examples import label_index
from modelmill.operators.images import CLASSIFIER_SIZE, build_model_inputs
from modelmill.operators.masks import BACKGROUND
from modelmill.operators.splits import (
    TEST,
    TRAINING,
    VALIDATION,
    Fractions,
    filter_split,
    random_split,
)
from modelmill.plans.imports import import_image_boxes
from modelmill.plans.results import write_results
from modelmill.plans.segmentation import PIXEL_METRICS
from modelmill.plans.workspace import Outcome, Run, Workspace
from modelmill.sources.manifests import BOX_COORDINATE_KEYS, IMAGE_BOX, parse_lines

DETECTOR_SCHEDULE = Schedule(epochs=50)
SEARCH_BUDGET = Budget(at_once=3)
DETECTOR_CANDIDATES = {
    f"ridge {l2}": Schedule(epochs=50, l2=l2, patience=3) for l2 in (1e-4, 1e-5, 1e-3)
}


@dataclass(frozen=True)
class _DetectionDataset:
    """A dataset's deduplicated boxes, images with their class grids, and class names."""

    boxes: DataFrame
    images: DataFrame
    class_names: list[str]


def _prepare_dataset(
    workspace: Workspace,
    name: str,
    lines: DataFrame,
    images: DataFrame,
    size: Size,
    fractions: Fractions,
) -> _DetectionDataset:
    model_inputs = build_model_inputs(
        images,
        parse_lines(lines, IMAGE_BOX),
        image_tensor("pixels", "width", size=size),
    )
    dataset = import_image_boxes(workspace, name, lines, model_inputs).dataset
    split = random_split("image_uri", fractions)
    items = dataset.rows.filter("has_image").select(
        "image_uri", split.alias("split_name"), "label", *BOX_COORDINATE_KEYS
    )
    distinct_items = storage.checkpoint(items.distinct())
    annotations = distinct_items.dropna(subset="label")
    label_rows = limits.PIXEL_CLASS_LIMIT.collect(
        filter_split(annotations, TRAINING).select("label").distinct(), "box labels"
    )
    if not label_rows:
        raise EmptyTrainingSetError("the training split holds no box on a sound image")
    labels = sorted(row.label for row in label_rows)
    # Labels absent from the training split get a null class index, so their boxes count as false negatives.
    boxes = annotations.withColumn("class_index", label_index(labels) + 1)

    dataset_images = model_inputs.toDF("image_uri", "inputs").join(
        distinct_items.select("image_uri").distinct(), "image_uri", "left_semi"
    )
    # Rebalance to avoid skew: images are often stored in a few files, whose tasks would run all the inference.
    rebalanced = dataset_images.hint("rebalance", "image_uri")
    examples = with_class_grid(
        rebalanced.withColumn("split_name", split),
        boxes.dropna(subset="class_index"),
        size,
    )
    return _DetectionDataset(boxes, storage.checkpoint(examples), [BACKGROUND, *labels])


def _detect_and_match(
    model: SoftmaxModel, images: DataFrame, boxes: DataFrame
) -> DataFrame:
    detections = images.select(
        "image_uri", "split_name", detect("inputs", model=model).alias("detections")
    )
    return storage.checkpoint(match_detections(storage.checkpoint(detections), boxes))


def _box_metrics(split: str, metrics: DataFrame) -> dict[str, float | None]:
    row = filter_split(metrics, split).first()
    return {
        "accuracy": row.accuracy if row else None,
        "auPrc": row.au_prc if row else None,
    }


def _report_and_gate(
    run: Run,
    name: str,
    training: Training,
    dataset: _DetectionDataset,
    metric: str,
    incumbent_score: float | None,
) -> Outcome:
    matched = _detect_and_match(training.model, dataset.images, dataset.boxes)
    test_metrics = _box_metrics(
        TEST, run.write("detection_metrics", detection_metrics(matched))
    )
    model_folder = run.workspace.models.save(
        name, training.model, replace=True, evaluation=test_metrics
    )
    export_folder = run.export_if_accepted(model_folder, metric, incumbent_score)

    def label_detection(detection: Column) -> Column:
        label = constant_array(dataset.class_names, "string")[detection["class_index"]]
        return struct(
            label.alias("label"),
            *[
                detection[field].alias(field)
                for field in (*BOX_COORDINATE_KEYS, "confidence", "matched")
            ],
        )

    result_columns = {
        "detections": transform("detections", label_detection),
        "accuracy": lit(test_metrics["accuracy"]).cast("double"),
        "au_prc": lit(test_metrics["auPrc"]).cast("double"),
        "exported": lit(export_folder is not None),
    }
    return Outcome(
        matched.withColumns(result_columns), run, model_folder, export_folder
    )


def train_detector(
    workspace: Workspace,
    lines: DataFrame,
    images: DataFrame,
    name: str = "plants",
    schedule: Schedule = DETECTOR_SCHEDULE,
    size: Size = CLASSIFIER_SIZE,
    fractions: Fractions = Fractions(),
    incumbent_accuracy: float | None = None,
) -> Outcome:
    """Import box manifests, train a detector, and export it if its test box accuracy is at least the incumbent's.

    The result has one row per image, with its `detections`, whether each `matched` a ground-truth
    box, and the test split's `accuracy` and `au_prc`. The training history and the confusion
    matrix are computed over grid cells.
    """
    run = workspace.new_run(name)
    dataset = _prepare_dataset(workspace, name, lines, images, size, fractions)
    with dealt_shards(dataset.images, "image_uri") as shards:
        training = train_softmax(
            shards, PixelEncoder(size), dataset.class_names, schedule
        )
    write_results(run, training, PIXEL_METRICS)
    return _report_and_gate(
        run, name, training, dataset, "accuracy", incumbent_accuracy
    )


def tune_detector(
    workspace: Workspace,
    lines: DataFrame,
    images: DataFrame,
    name: str = "plants",
    candidates: Mapping[str, Schedule] = DETECTOR_CANDIDATES,
    budget: Budget = SEARCH_BUDGET,
    size: Size = CLASSIFIER_SIZE,
    fractions: Fractions = Fractions(),
    incumbent_au_prc: float | None = None,
) -> Outcome:
    """Like `train_detector`, but run a hyperparameter search, selecting and gating on box-level AUPRC."""
    spark = workspace.spark
    run = workspace.new_run(name)
    dataset = _prepare_dataset(workspace, name, lines, images, size, fractions)
    validation_images = filter_split(dataset.images, VALIDATION)
    validation_boxes = filter_split(dataset.boxes, VALIDATION)

    def run_trial(shards: Shards, schedule: Schedule) -> tuple[Training, float | None]:
        training = train_softmax(
            shards, PixelEncoder(size), dataset.class_names, schedule
        )
        matched = _detect_and_match(training.model, validation_images, validation_boxes)
        return training, _box_metrics(VALIDATION, detection_metrics(matched))["auPrc"]

    with dealt_shards(dataset.images, "image_uri") as shards:
        trials = search(
            spark, candidates, functools.partial(run_trial, shards), budget=budget
        )
    best_trial = select_best_trial(trials)
    run.write("candidates", build_leaderboard(spark, trials, "auPrc", best_trial))
    return _report_and_gate(
        run, name, best_trial.model, dataset, "auPrc", incumbent_au_prc
    )

"""Bounding box operators: rasterize training targets, detect objects and match detections to ground truth.

Coordinates are normalized by the image's width and height. Class 0 is the background, so box labels
are numbered from 1. Ground-truth boxes always stay in separate rows, since an image can have any
number of them; only detections, whose count is bounded by the grid size, are stored in an array.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from modelmill.functions.kernels import row_udf
from modelmill.functions.numbers import safe_divide
from modelmill.functions.packing import IMAGE_VALUE, MASK_VALUE
from modelmill.functions.resizing import Size
from modelmill.operators.ranking import label_counts, auc_metrics
from modelmill.operators.skew import salted_join
from modelmill.sources.manifests import BOX_COORDINATE_KEYS

MIN_IOU = 0.5
# A component of this many cells gets half the confidence of a large one, so tiny components rank last.
HALF_CONFIDENCE_CELLS = 4
DETECTION_SCHEMA = "struct<confidence: double, class_index: int, x_min: double, y_min: double, x_max: double, y_max: double>"


def _area(box: Column) -> Column:
    return (box["x_max"] - box["x_min"]) * (box["y_max"] - box["y_min"])


def box_iou(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU) of two boxes."""
    width, height = (
        greatest(
            least(box_a[max_key], box_b[max_key])
            - greatest(box_a[min_key], box_b[min_key]),
            lit(0.0),
        )
        for min_key, max_key in (("x_min", "x_max"), ("y_min", "y_max"))
    )
    return safe_divide(width * height, _area(box_a) + _area(box_b) - width * height)


@row_udf("binary")
def _dense_grid(cells, classes, *, size: Size):
    grid = np.zeros(size[0] * size[1], MASK_VALUE)
    grid[cells] = classes
    return grid.tobytes()


def with_class_grid(images: DataFrame, boxes: DataFrame, size: Size) -> DataFrame:
    """Add the mask tensor `labels`: for each grid cell, the class of the smallest box covering it, or 0 if none."""

    def explode_cell_range(min_col: str, max_col: str, cells: int) -> Column:
        first_cell = least(floor(col(min_col) * cells + 0.5), lit(cells - 1))
        return explode(
            sequence(
                first_cell, greatest(floor(col(max_col) * cells + 0.5) - 1, first_cell)
            )
        )

    height, width = size
    cells = boxes.withColumn(
        "y", explode_cell_range("y_min", "y_max", height)
    ).withColumn("x", explode_cell_range("x_min", "x_max", width))
    smallest_box_class = F.min(
        struct(_area(struct(*BOX_COORDINATE_KEYS)).alias("area"), "class_index")
    )["class_index"]
    sparse_grids = (
        cells.groupBy("image_uri", (col("y") * width + col("x")).alias("cell"))
        .agg(smallest_box_class.alias("class_index"))
        .groupBy("image_uri")
        .agg(collect_list(struct("cell", "class_index")).alias("painted"))
    )
    sparse_cols = (
        coalesce(col("painted")[name], array()) for name in ("cell", "class_index")
    )
    labelled = images.join(sparse_grids, "image_uri", "left").withColumn(
        "labels", _dense_grid(*sparse_cols, size=size)
    )
    return labelled.drop("painted")


def _label_connected_components(classes: np.ndarray) -> np.ndarray:
    """Label each cell with the lowest flat index in its 4-connected component of same-class cells."""
    labels = np.arange(classes.size).reshape(classes.shape)
    while True:
        previous_labels = labels.copy()
        for label_grid, class_grid in ((labels, classes), (labels.T, classes.T)):
            same_class = class_grid[1:] == class_grid[:-1]
            np.minimum(
                label_grid[1:], label_grid[:-1], out=label_grid[1:], where=same_class
            )
            np.minimum(
                label_grid[:-1], label_grid[1:], out=label_grid[:-1], where=same_class
            )
        labels = labels.ravel()[labels]
        if np.array_equal(labels, previous_labels):
            return labels


@row_udf(f"array<{DETECTION_SCHEMA}>")
def detect(image, *, model):
    """Return a box for each foreground connected component predicted by a pixel model, by descending confidence."""
    height, width = model.encoder.size
    probabilities = model.probabilities(np.frombuffer(image, IMAGE_VALUE)).reshape(
        -1, height, width
    )
    classes = probabilities.argmax(axis=0)
    max_probabilities = probabilities.max(axis=0)
    components = _label_connected_components(classes)
    detections = []
    for component in np.unique(components[classes > 0]):
        ys, xs = np.nonzero(components == component)
        confidence = float(max_probabilities[ys, xs].sum()) / (
            len(ys) + HALF_CONFIDENCE_CELLS
        )
        box = (
            xs.min() / width,
            ys.min() / height,
            (xs.max() + 1) / width,
            (ys.max() + 1) / height,
        )
        detections.append((confidence, int(classes.flat[component]), *box))
    return sorted(detections, reverse=True)


def _greedy_match(candidates: Column) -> Column:
    """Greedily match candidate pairs, given in priority order, and return the matched detection indices."""

    def add_match(acc: Column, candidate: Column) -> Column:
        already_matched = array_contains(
            acc["box_no"], candidate["box_no"]
        ) | array_contains(acc["box"], candidate["box"])
        return when(already_matched, acc).otherwise(array_append(acc, candidate))

    return aggregate(candidates, F.slice(candidates, 1, 0), add_match)["box_no"]


def match_detections(
    predictions: DataFrame, boxes: DataFrame, min_iou: float = MIN_IOU
) -> DataFrame:
    """Return each image with its count of ground-truth `boxes` and a `matched` flag on each of its `detections`.

    Detections are matched greedily by descending confidence. Each gets the distinct, unmatched box
    of its class with the highest IoU, provided the IoU is at least `min_iou`.
    """
    box = struct("class_index", *BOX_COORDINATE_KEYS)
    detection = col("detection")
    pairs = (
        salted_join(
            boxes,
            predictions.select("image_uri", "detections"),
            "image_uri",
            list(BOX_COORDINATE_KEYS),
            "inner",
        )
        .select("*", posexplode("detections").alias("box_no", "detection"))
        .filter(detection["class_index"] == col("class_index"))
        .select(
            "image_uri",
            "box_no",
            box_iou(detection, box).alias("overlap"),
            box.alias("box"),
        )
        .filter(col("overlap") >= min_iou)
    )
    iou_rank = row_number().over(
        Window.partitionBy("image_uri", "box_no").orderBy(desc("overlap"), "box")
    )
    # Earlier detections match at most `box_no` boxes, which bounds the candidates needed even in crowded images.
    top_pairs = pairs.withColumn("choice", iou_rank).filter(
        col("choice") <= col("box_no") + 1
    )
    candidates = sort_array(collect_list(struct("box_no", "choice", "box")))
    matches = top_pairs.groupBy("image_uri").agg(
        _greedy_match(candidates).alias("winners")
    )
    box_counts = boxes.groupBy("image_uri").agg(count("*").alias("boxes"))

    def with_matched_flag(prediction: Column, index: Column) -> Column:
        return prediction.withField(
            "matched", coalesce(array_contains("winners", index), lit(False))
        )

    joined = (
        predictions.join(box_counts, "image_uri", "left")
        .join(matches, "image_uri", "left")
        .fillna({"boxes": 0})
    )
    return joined.select(
        "image_uri",
        "split_name",
        "boxes",
        transform("detections", with_matched_flag).alias("detections"),
    )


def detection_metrics(matched: DataFrame) -> DataFrame:
    """Compute precision, recall, PR AUC and accuracy for each split that has ground-truth boxes.

    An undetected box lowers recall at every threshold, and therefore the AUC. Accuracy is
    TP / (TP + FN + FP), so a model that detects nothing scores 0.
    """
    detections = matched.select("split_name", inline("detections"))
    scores = detections.select(
        "split_name", col("confidence").alias("score"), *label_counts(col("matched"))
    )
    box_counts = (
        matched.groupBy("split_name")
        .agg(F.sum("boxes").alias("boxes"))
        .filter(col("boxes") > 0)
    )
    splits = box_counts.join(
        auc_metrics(scores, ["split_name"]), "split_name", "left"
    ).fillna(0)
    tp = col("positives")
    detection_count = col("positives") + col("negatives")
    return splits.select(
        "split_name",
        "boxes",
        detection_count.alias("detections"),
        safe_divide(tp, detection_count).alias("precision"),
        (tp / col("boxes")).alias("recall"),
        (col("au_prc") * tp / col("boxes")).alias("au_prc"),
        (tp / (col("boxes") + col("negatives"))).alias("accuracy"),
    )

"""Tests for bounding box operators and object detectors."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from modelmill.errors import EmptyTrainingSetError
from modelmill.operators import boxes
from modelmill.operators.splits import Fractions
from modelmill.plans import detection
from modelmill.queries import images
from modelmill.queries.manifests import read_lines_and_images
from modelmill.queries.manifests_sql import BOXES
from modelmill.session import create_local_df, setting
from tests.support import index_by_key, read_json, run_sql, table

BOX_SCHEMA = "image_uri string, class_index int, x_min double, y_min double, x_max double, y_max double"


def _create_test_split_df(spark, rows, schema):
    return create_local_df(spark, rows, schema).withColumn("split_name", lit("test"))


def _compute_iou(box_a, box_b):
    def area(left, top, right, bottom):
        return max(right - left, 0) * max(bottom - top, 0)

    coords_a, coords_b = (
        [box[edge] for edge in ("x_min", "y_min", "x_max", "y_max")]
        for box in (box_a, box_b)
    )
    intersection = area(
        *map(max, coords_a[:2], coords_b[:2]), *map(min, coords_a[2:], coords_b[2:])
    )
    return intersection / (area(*coords_a) + area(*coords_b) - intersection)


def test_class_grid_prefers_smaller_box_and_assigns_tiny_box_one_cell(spark):
    annotations = [
        ("a", 1, 0.0, 0.0, 0.75, 1.0),
        ("a", 2, 0.25, 0.5, 0.5, 1.0),
        ("a", 3, 0.98, 0.0, 0.99, 0.01),
    ]
    images_df = create_local_df(spark, zip("ab"), "image_uri string")
    grids = boxes.with_class_grid(
        images_df, create_local_df(spark, annotations, BOX_SCHEMA), (2, 4)
    ).collect()
    cells = {uri: np.frombuffer(grid, "<i4").tolist() for uri, grid in grids}
    assert cells == {"a": [1, 1, 1, 3, 1, 2, 1, 0], "b": [0] * 8}


def _evaluate_detections(spark, annotations, detections):
    detections_df = _create_test_split_df(
        spark,
        [("a", detections)],
        f"image_uri string, detections array<{boxes.DETECTION_SCHEMA}>",
    )
    ground_truth_df = _create_test_split_df(
        spark, [("a", 1, *box) for box in annotations], BOX_SCHEMA
    )
    matched_df = boxes.match_detections(detections_df, ground_truth_df)
    return [
        detection.matched for detection in matched_df.first().detections
    ], boxes.detection_metrics(matched_df).first()[1:]


def _make_full_height_box(left, right):
    return left, 0.0, right, 1.0


def test_box_matches_at_most_once_and_missed_box_lowers_pr_auc(spark):
    left = _make_full_height_box(0.0, 0.5)
    right = _make_full_height_box(0.5, 1.0)
    detections = [
        (0.9, 2, *right),
        (0.8, 1, *_make_full_height_box(0.0, 0.25)),
        (0.7, 1, *left),
    ]
    assert _evaluate_detections(spark, [left, right], detections) == (
        [False, True, False],
        (2, 3, 1 / 3, 0.5, 0.25, 0.25),
    )


@pytest.mark.parametrize(
    "second", [_make_full_height_box(0.3, 0.9), _make_full_height_box(0.05, 0.75)]
)
def test_each_detection_matches_best_unmatched_box(spark, second):
    annotations = [_make_full_height_box(0.0, 0.6), _make_full_height_box(0.3, 0.9)]
    detections = [(0.9, 1, *_make_full_height_box(0.05, 0.75)), (0.8, 1, *second)]
    assert _evaluate_detections(spark, annotations, detections) == (
        [True, True],
        (2, 2, 1.0, 1.0, 1.0, 1.0),
    )


@pytest.mark.parametrize(
    "job", [images.object_detector_auto_job, images.object_detector_custom_job]
)
def test_detectors_find_objects_in_test_split(spark, large_dir, job):
    boxes_by_uri = {}
    for box in run_sql(
        large_dir,
        f"SELECT DISTINCT * EXCLUDE (line_id, box_no) FROM ({BOXES}) WHERE has_image",
    ):
        boxes_by_uri.setdefault(box["image_uri"], []).extend(
            [box] if box["label"] else []
        )
    rows = index_by_key(job(spark, large_dir), "image_uri")
    assert {uri: row["boxes"] for uri, row in rows.items()} == {
        uri: len(image_boxes) for uri, image_boxes in boxes_by_uri.items()
    }
    for uri, row in rows.items():
        for prediction in row["detections"]:
            assert (
                0 <= prediction["x_min"] < prediction["x_max"] <= 1
                and 0 <= prediction["y_min"] < prediction["y_max"] <= 1
            )
            if prediction["matched"]:
                assert (
                    max(
                        _compute_iou(prediction, box)
                        for box in boxes_by_uri[uri]
                        if box["label"] == prediction["label"]
                    )
                    > 0.4999
                )
    test_rows = [row for row in rows.values() if row["split_name"] == "test"]
    matches = [
        prediction["matched"] for row in test_rows for prediction in row["detections"]
    ]
    ((pr_auc, accuracy, exported),) = {
        (row["au_prc"], row["accuracy"], row["exported"]) for row in rows.values()
    }
    assert accuracy == sum(matches) / (
        sum(row["boxes"] for row in test_rows) + matches.count(False)
    )
    assert pr_auc >= 0.5 and accuracy >= 0.1 and exported
    assert (
        sum(
            any(prediction["matched"] for prediction in row["detections"])
            for row in test_rows
        )
        > len(test_rows) / 2
    )


def test_images_from_one_partition_are_repartitioned_evenly(spark, workspace):
    # Generate 100 synthetic grey images per partition. The manifest references only the first partition.
    num_partitions = spark.sparkContext.defaultParallelism
    grey_image_df = table(
        spark, "image_objects", [{"height": 1, "width": 1, "pixels": [9] * 3}]
    ).drop("uri")
    images_df = (
        spark.range(0, 100 * num_partitions, 1, num_partitions)
        .selectExpr("string(id) AS uri")
        .crossJoin(grey_image_df.hint("broadcast"))
    )
    source_fields = {"source_file": "boxes.csv", "dataset": "image_box"}
    lines = [
        {**source_fields, "line_id": line_id, "raw_line": f"{line_id},fern,0,0,0.5,0.5"}
        for line_id in range(100)
    ]
    manifest_df = table(spark, "manifest_lines", lines)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        prepared = detection._prepare_dataset(
            workspace, "ferns", manifest_df, images_df, (4, 4), Fractions()
        )
    partition_sizes = [
        size
        for _, size in prepared.images.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 and max(partition_sizes) <= 25


def test_training_without_boxes_raises(spark, empty_dir):
    with pytest.raises(EmptyTrainingSetError):
        images.object_detector_custom_job(spark, empty_dir)

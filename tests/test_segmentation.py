"""Test segmentation examples and the per-pixel classifier."""

import json
from pathlib import Path

import numpy as np
import pytest

from modelmill.errors import EmptyTrainingSetError
from modelmill.plans import segmentation
from modelmill.queries import masks, masks_sql
from modelmill.queries.manifests import read_lines_and_images
from modelmill.queries.manifests_sql import MASK_ITEMS
from modelmill.session import scan_tasks
from modelmill.sources.manifests import IMAGE_MASK, parse_well_formed_items
from tests.support import index_by_key, read_json, run_sql, table


def test_report_covers_all_classes_and_test_pixels(spark, data_dir):
    report = index_by_key(masks.segmentation_train_job(spark, data_dir), "class_index")
    classes = {
        row["class_index"]: row["class_name"]
        for row in run_sql(data_dir, masks_sql.CLASS_VOCABULARY)
    }
    assert {index: row["class_name"] for index, row in report.items()} == classes
    examples = run_sql(data_dir, masks_sql.EXAMPLE_SUMMARIES)
    support = np.sum(
        [
            example["class_pixels"]
            for example in examples
            if example["ml_use"] == "test"
        ],
        axis=0,
    )
    assert [report[index]["support"] for index in sorted(classes)] == support.tolist()
    assert sum(row["predicted"] for row in report.values()) == support.sum()


def _check_predicted_masks(workspace, model_folder, data_dir):
    lines_df, images_df = read_lines_and_images(workspace.spark, data_dir)
    items_df = (
        parse_well_formed_items(lines_df, IMAGE_MASK)
        .filter("ml_use = 'test'")
        .select("line_id", "uri")
    )
    predictions = index_by_key(
        segmentation.predict_masks(workspace, model_folder, images_df, items_df).rows,
        "image_uri",
    )
    annotations = index_by_key(
        masks.mask_recolour(workspace.spark, data_dir), "line_id"
    )
    pixel_accuracies = []
    for line_id, uri in items_df.collect():
        truth = annotations[line_id]
        prediction = predictions[uri]
        if truth["status"] == "ok" and (truth["height"], truth["width"]) == (
            prediction["height"],
            prediction["width"],
        ):
            pixel_accuracies.append(
                np.mean(np.equal(truth["class_mask"], prediction["predicted_mask"]))
            )
    assert len(pixel_accuracies) >= 50 and np.mean(pixel_accuracies) >= 0.75


def test_each_manifest_image_gets_same_size_mask_or_is_flagged(spark, awkward_dir):
    predictions = index_by_key(
        masks.segmentation_predict_job(spark, awkward_dir), "image_uri"
    )
    assert predictions.keys() == {
        item["image_uri"] for item in run_sql(awkward_dir, MASK_ITEMS)
    }
    classes = {
        row["class_index"]: row["class_name"]
        for row in run_sql(awkward_dir, masks_sql.CLASS_VOCABULARY)
    }
    assert {row["has_image"] for row in predictions.values()} == {True, False}
    for _, has_image, height, width, mask, class_names in map(
        dict.values, predictions.values()
    ):
        if has_image:
            assert len(mask) == height * width and class_names == [
                classes[index] for index in sorted(set(mask))
            ]
        else:
            assert height is width is mask is class_names is None


def test_scan_tasks_temporarily_increases_partitions_for_small_table(spark, tmp_path):
    folder = str(tmp_path / "rows")
    num_tasks = spark.sparkContext.defaultParallelism + 5
    spark.range(0, 5000 * num_tasks, 1, 1).selectExpr("rand(0)").write.parquet(folder)
    default_partitions = spark.read.parquet(folder).rdd.getNumPartitions()
    with scan_tasks(spark, num_tasks):
        assert (
            spark.read.parquet(folder).rdd.getNumPartitions()
            >= num_tasks
            > default_partitions
        )
    assert spark.read.parquet(folder).rdd.getNumPartitions() == default_partitions


def test_empty_training_set_raises(spark, empty_dir):
    with pytest.raises(EmptyTrainingSetError):
        masks.segmentation_train_job(spark, empty_dir)

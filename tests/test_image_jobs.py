"""Tests for image classifier training, quality gates and inference."""

from pathlib import Path

import numpy as np
import pytest
from modelmill.operators.examples import FLOWER_CLASSES
from modelmill.operators.images import decode_uploads
from modelmill.operators.splits import Fractions
from modelmill.plans.imports import import_image_classes
from modelmill.queries import images
from modelmill.queries.manifests import read_lines_and_images
from modelmill.queries.manifests_sql import IMAGE_CLASS_LINES
from modelmill.sources.tables import read_table
from tests.png_files import read_png
from tests.support import (
    accuracy,
    assert_predictions_match_scores,
    assert_proportions,
    average_precision,
    index_by_key,
    read_json,
    collect_rows,
    run_sql,
    read_table_rows,
)


def _read_decoded_uploads(spark, data_dir):
    return decode_uploads(read_table(spark, data_dir, "png_uploads"))


def _validate_and_get_test_rows(rows, data_dir, **split_fractions):
    """Assert that each example has one scored row and no image leaks across splits, then return the test rows."""
    examples = index_by_key(
        [
            line
            for line in run_sql(data_dir, IMAGE_CLASS_LINES)
            if line["status"] == "ok"
        ],
        "line_id",
    )
    assert index_by_key(rows, "line_id").keys() == examples.keys()
    assert all(row["label"] == examples[row["line_id"]]["label"] for row in rows)
    image_splits = {
        (examples[row["line_id"]]["image_uri"], row["split_name"]) for row in rows
    }
    assert len(image_splits) == len(dict(image_splits))
    assert_proportions([split for _, split in image_splits], **split_fractions)
    assert_predictions_match_scores(rows, FLOWER_CLASSES)
    return [row for row in rows if row["split_name"] == "test"]


def test_unreadable_uploads_have_null_scores_and_duplicates_score_identically(
    spark, awkward_dir
):
    rows = index_by_key(images.classify_uploads(spark, awkward_dir), "uri")
    for upload in read_table_rows(awkward_dir, "png_uploads"):
        row = rows[upload["uri"]]
        readable = read_png(upload["file_bytes"]) is not None
        assert (
            readable
            == row["readable"]
            == (row["scores"] is not None)
            == (row["predicted_label"] is not None)
        )
    assert rows["store://new/0"]["scores"] == rows["store://new/1"]["scores"]


@pytest.mark.usefixtures("every_group_is_hot")
def test_classifier_trains_on_edge_case_manifests(spark, awkward_dir):
    rows = collect_rows(images.image_classifier_job(spark, awkward_dir))
    test_rows = _validate_and_get_test_rows(
        rows, awkward_dir, training=0.8, validation=0.1, test=0.1
    )
    assert {row["exported"] for row in rows} == {bool(test_rows)}


def test_model_worse_than_incumbent_is_not_exported_or_promoted(spark, sample_dir):
    rows = collect_rows(images.image_incumbent_job(spark, sample_dir))
    incumbent = (None, None)
    current_labels = {}
    export_decisions = []
    for run_no in (1, 2, 3):
        run_rows = [row for row in rows if row["run_no"] == run_no]
        test_accuracy = accuracy(
            [row for row in run_rows if row["split_name"] == "test"]
        )
        export_decisions.append(run_no == 1 or test_accuracy >= incumbent[1])
        reported = {
            (
                row["accuracy"],
                row["incumbent_run"],
                row["incumbent_accuracy"],
                row["exported"],
            )
            for row in run_rows
        }
        assert reported == {(test_accuracy, *incumbent, export_decisions[-1])}
        if export_decisions[-1]:
            incumbent = (run_no, test_accuracy)
            current_labels = {
                row["line_id"]: row["predicted_label"] for row in run_rows
            }
        assert {
            row["line_id"]: row["current_label"] for row in run_rows
        } == current_labels


def test_selected_classifier_is_gated_on_micro_averaged_pr_auc(spark, large_dir):
    rows = collect_rows(images.image_auto_classifier_job(spark, large_dir))
    test_rows = _validate_and_get_test_rows(
        rows, large_dir, training=0.6, validation=0.2, test=0.2
    )
    cases = [
        (score, name == row["label"])
        for row in test_rows
        for name, score in zip(FLOWER_CLASSES, row["scores"])
    ]
    ((pr_auc, accepted),) = {(row["au_prc"], row["accepted"]) for row in rows}
    assert (
        pr_auc == pytest.approx(average_precision(cases)) and pr_auc >= 0.7 and accepted
    )


def test_release_candidate_meets_baseline_and_is_gated_on_pr_auc(spark, large_dir):
    row = images.threshold_release_job(spark, large_dir).first()
    assert row.au_prc >= 0.7 and row.released == (row.au_prc >= 0.95)

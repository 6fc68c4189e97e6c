"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from modelmill.queries import (
    images,
    images_sql,
    manifests,
    manifests_sql,
    masks,
    masks_sql,
    patches,
    patches_sql,
    runs,
    runs_sql,
    scores,
    scores_sql,
    sessions,
    sessions_sql,
    specimens,
    specimens_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    text,
    text_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    sessions.session_shard_scan: sessions_sql.SHARD_COUNTS,
    sessions.session_window_features: sessions_sql.WINDOW_FEATURES,
    sessions.session_predict: sessions_sql.PREDICTIONS,
    sessions.session_evaluate: sessions_sql.CLASSIFIER_METRICS,
    sessions.session_threshold_evaluate: sessions_sql.THRESHOLD_METRICS,
    sessions.session_confusion_matrix: sessions_sql.CONFUSION_MATRIX,
    sessions.session_roc_thresholds: sessions_sql.ROC_AT_THRESHOLDS,
    sessions.session_roc_curve: sessions_sql.FULL_ROC_CURVES,
    specimens.regression_evaluate: specimens_sql.REGRESSION_METRICS,
    tables.query_to_table: tables_sql.ALL_SPECIMENS,
    tables.export_csv: tables_sql.ALL_SPECIMENS,
    tables.export_json_lines: tables_sql.ALL_SESSIONS,
    tables.export_binary_format: tables_sql.ALL_IMAGES,
    tables.tabular_dataset_register: tables_sql.PREDEFINED_SPLIT_COUNTS,
    manifests.image_class_import: manifests_sql.IMAGE_CLASS_LINES,
    manifests.image_box_import: manifests_sql.BOXES,
    manifests.mask_manifest_import: manifests_sql.MASK_ITEMS,
    manifests.split_sizes: manifests_sql.SPLIT_SIZES,
    manifests.smoke_test_sample: manifests_sql.FIRST_LINES,
    text.text_examples_load: text_sql.TEXT_LINES,
    text.text_tokens: text_sql.TOKEN_LISTS,
    text.text_vocabulary: text_sql.VOCABULARY,
    text.text_vectorise: text_sql.TOKEN_IDS,
    text.class_token_counts: text_sql.CLASS_TOKEN_COUNTS,
    images.image_resize_scale: images_sql.SCALED_IMAGES,
    masks.mask_class_vocabulary: masks_sql.CLASS_VOCABULARY,
    masks.mask_recolour: masks_sql.CLASS_MASKS,
    masks.mask_distinct_colours: masks_sql.DISTINCT_COLOURS,
    masks.segmentation_examples: masks_sql.EXAMPLE_SUMMARIES,
    patches.patch_file_check: patches_sql.FILE_SUMMARY,
    patches.patch_examples: patches_sql.TRAINING_EXAMPLES,
    patches.patch_pixels: patches_sql.PIXEL_ROWS,
    patches.patch_preview: patches_sql.FIRST_EXAMPLE,
    patches.annotator_agreement: patches_sql.ANNOTATOR_CONFUSION,
    patches.mask_paint: patches_sql.COLOURISED_MASKS,
    patches.duplicate_masks: patches_sql.DUPLICATE_MASKS,
    scores.roc_curve: scores_sql.ROC_CURVES,
    scores.ranking_areas: scores_sql.AUC_METRICS,
    scores.predict_class_names: scores_sql.PREDICTED_CLASSES,
    scores.weighted_confusion: scores_sql.WEIGHTED_CONFUSION,
    scores.confusion_document: scores_sql.NESTED_MATRICES,
    scores.class_report: scores_sql.CLASS_REPORTS,
    scores.held_out_metrics: scores_sql.LOSS_AND_ACCURACY,
    scores.multiclass_evaluation: scores_sql.MICRO_AVERAGED_AUC,
    scores.predicted_masks: scores_sql.PREDICTED_MASKS,
    scores.segmentation_report: scores_sql.PIXEL_REPORTS,
    scores.segmentation_test_metrics: scores_sql.LOGIT_METRICS,
    scores.weighted_mean_iou: scores_sql.WEIGHTED_MEAN_IOU,
    scores.binary_mean_iou: scores_sql.BINARY_MEAN_IOU,
    runs.history_last_values: runs_sql.FINAL_VALUES,
    runs.report_table: runs_sql.REPORT_ROWS,
    runs.logged_confusion_cells: runs_sql.STORED_CONFUSION_CELLS,
    runs.evaluation_roc_points: runs_sql.STORED_ROC_POINTS,
    runs.threshold_gate: runs_sql.THRESHOLD_DECISIONS,
    runs.run_names: runs_sql.RUN_NAMES,
    runs.run_test_flags: runs_sql.SMOKE_TEST_FLAGS,
    runs.model_uri_parts: runs_sql.MODEL_LOCATIONS,
    runs.run_review_job: runs_sql.REVIEW_DECISIONS,
    streams.stream_session_features: streams_sql.FEATURE_SHARD_TOTALS,
    streams.stream_session_scoring: streams_sql.LATEST_PREDICTIONS,
    streams.stream_manifest_import: streams_sql.IMPORT_SUMMARY,
    streams.stream_text_examples: streams_sql.COMPLETE_EXAMPLES,
    streams.stream_iou_state: streams_sql.PIXEL_METRICS,
    streams.stream_duplicate_masks: streams_sql.MASK_CHECKSUMS,
    streams.stream_incumbents: streams_sql.BEST_RUNS,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@parametrize_queries
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, SQL_BY_QUERY[query]))

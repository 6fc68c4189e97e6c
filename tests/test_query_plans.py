"""Test that query plans scale to large tables: pruned scans, no unnecessary Python UDFs and few shuffles."""

import re

import pytest

from modelmill.operators import ranking
from modelmill.operators.examples import parse_and_materialise
from modelmill.operators.masks import (
    build_class_vocabulary,
    random_flip_pairs,
    build_segmentation_examples,
)
from modelmill.operators.text import vectorise_examples
from modelmill.plans.review import review_runs
from modelmill.queries import (
    images,
    manifests,
    masks,
    masks_sql,
    patches,
    runs,
    runs_sql,
    scores,
    sessions,
    text,
)
from modelmill.sources.manifests import IMAGE_MASK
from modelmill.sources.tables import read_table
from tests.support import assert_same_rows, explain_plan, run_sql


def _parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@_parametrize_queries(
    sessions.session_window_features,
    text.text_tokens,
    patches.patch_examples,
    patches.patch_pixels,
    patches.mask_paint,
    scores.predicted_masks,
    runs.history_last_values,
    runs.logged_confusion_cells,
    runs.threshold_gate,
)
def test_narrow_transformations_use_single_scan_without_shuffle_or_python_udfs(
    spark, small_dir, query
):
    plan = explain_plan(query(spark, small_dir))
    assert plan.count("ReadSchema") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


@_parametrize_queries(
    sessions.session_roc_thresholds,
    manifests.split_sizes,
    images.approx_colour_counts,
    masks.mask_recolour,
    masks.paired_flip,
    patches.annotator_agreement,
    scores.ranking_areas,
    scores.approx_roc_curve,
    scores.weighted_confusion,
    scores.weighted_mean_iou,
)
def test_joins_and_aggregations_avoid_python_udfs_and_cross_joins(
    spark, small_dir, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", explain_plan(query(spark, small_dir))
    )


def test_session_window_query_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = explain_plan(sessions.session_window_features(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(suffix,20160801\)", plan)
    assert not re.search("landing_page|visitor_id", plan)


def test_json_is_parsed_once_per_row(spark, small_dir):
    primary_parse, fallback_parse = re.findall(
        ".*parseJson", explain_plan(manifests.split_sizes(spark, small_dir))
    )
    assert "too large" not in primary_parse and "octet_length" in fallback_parse


def _with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.usefixtures("every_group_is_hot")
def test_roc_curve_with_skew_handling_reads_input_once(spark):
    columns = ("id / 500 AS score", "id % 2 AS positives", "1 - id % 2 AS negatives")
    counted_df, rows_read = _with_read_counter(spark.range(500).selectExpr(*columns))
    assert (
        ranking.roc_curve(counted_df, []).toArrow().num_rows == rows_read.value == 500
    )


def test_vectorise_examples_reads_manifests_once(spark, small_dir):
    lines_df = read_table(spark, small_dir, "manifest_lines")
    counted_df, rows_read = _with_read_counter(lines_df)
    assert (
        vectorise_examples(counted_df, read_table(spark, small_dir, "text_objects"))
        .toArrow()
        .num_rows
    )
    assert rows_read.value == lines_df.count()


def test_review_reads_training_runs_once(spark, small_dir, workspace):
    runs_df = read_table(spark, small_dir, "training_runs")
    counted_df, rows_read = _with_read_counter(runs_df)
    tables = review_runs(workspace.new_run("review"), counted_df)
    assert rows_read.value == runs_df.count()
    assert_same_rows(
        tables["confusion_cells"], run_sql(small_dir, runs_sql.STORED_CONFUSION_CELLS)
    )
    assert_same_rows(tables["report_rows"], run_sql(small_dir, runs_sql.REPORT_ROWS))
    assert_same_rows(tables["final_values"], run_sql(small_dir, runs_sql.FINAL_VALUES))


def test_palettes_are_resolved_without_a_shuffle(spark, small_dir):
    assert "hashpartitioning(line_id" not in explain_plan(
        masks.mask_recolour(spark, small_dir)
    )


@pytest.mark.usefixtures("every_group_is_hot")
def test_large_vocabulary_falls_back_to_join_with_same_masks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("modelmill.operators.masks.MAX_INLINE_CLASSES", 1)
    recoloured_df = masks.mask_recolour(spark, awkward_dir)
    assert "hashpartitioning(line_id" in explain_plan(recoloured_df)
    assert_same_rows(recoloured_df, run_sql(awkward_dir, masks_sql.CLASS_MASKS))


def test_loss_is_not_computed_when_unused(spark, small_dir):
    assert "EXP(" not in explain_plan(scores.weighted_mean_iou(spark, small_dir))


@pytest.mark.usefixtures("every_group_is_hot")
def test_images_and_masks_are_read_in_single_scan(spark, small_dir):
    lines_df, images_df = manifests.read_lines_and_images(spark, small_dir)
    parsed_df = parse_and_materialise(lines_df, IMAGE_MASK)
    for pairs_df in (
        random_flip_pairs(parsed_df, images_df, epoch=1),
        build_segmentation_examples(
            parsed_df, images_df, build_class_vocabulary(parsed_df)
        ),
    ):
        pairs_df.collect()
        final_plan = explain_plan(pairs_df).partition("== Initial Plan ==")[0]
        assert final_plan.count("Scan parquet") == 1

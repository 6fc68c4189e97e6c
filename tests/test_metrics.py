"""Test metrics against hand-computed values and Spark ML's evaluator."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit

from modelmill.operators import evaluation, pixel_scores, ranking
from modelmill.session import create_local_df
from tests.support import table

CASES = [(0.9, 1, 0), (0.5, 1, 1), (0.1, 0, 1)]


@pytest.fixture
def cases(spark):
    return create_local_df(
        spark, CASES, "score double, positives bigint, negatives bigint"
    ).withColumn("run", lit(1))


def test_tied_scores_get_half_credit_and_share_one_roc_point(cases):
    assert ranking.auc_metrics(cases, ["run"]).first() == pytest.approx(
        (1, 2, 2, 3.5 / 4, (1 + 2 / 3) / 2)
    )
    roc_df = ranking.roc_curve(cases, ["run"]).select(
        "threshold", "recall", "false_positive_rate"
    )
    assert sorted(roc_df.collect()) == [(0.1, 1, 1), (0.5, 1, 0.5), (0.9, 0.5, 0)]


def test_score_equal_to_threshold_is_positive(spark, cases):
    roc_df = ranking.roc_at_thresholds(
        cases, create_local_df(spark, [(1,), (2,)], "run int"), [0.95, 0.5]
    )
    counts_df = roc_df.select("run", "threshold", "true_positives", "false_positives")
    assert sorted(counts_df.collect()) == [
        (1, 0.5, 2, 1),
        (1, 0.95, 0, 0),
        (2, 0.5, 0, 0),
        (2, 0.95, 0, 0),
    ]


def test_threshold_range_has_no_floating_point_drift():
    assert ranking.threshold_range(0, 0.99, 0.01) == [step / 100 for step in range(100)]
    assert ranking.threshold_range(0.1, 0.35, 0.1) == [0.1, 0.2, 0.3]


def test_roc_auc_matches_spark_ml(spark):
    labels_df = spark.range(5000).selectExpr("int(rand(1) < 0.3) AS label")
    scores_df = labels_df.selectExpr(
        "label", "round((rand(2) + label / 2) / 1.5, 2) AS score"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scores_df)
    assert ranking.auc_metrics(
        ranking.binary_cases(scores_df, []), []
    ).first().au_roc == pytest.approx(expected)


def test_loss_is_finite_for_large_logits(spark):
    tile = {
        "run_id": 1,
        "channels": 2,
        "truth": [0, 1],
        "scores": [5000.0, 5000.0, 3000.0, 0.0],
    }
    metrics = pixel_scores.logit_metrics(table(spark, "pixel_scores", [tile])).first()
    assert metrics.loss == pytest.approx((math.log(2) + 3000) / 2)


def test_median_averages_middle_values_for_even_count(spark):
    rows = [("odd", value) for value in (9.0, 1.0, 2.0)] + [
        ("even", value) for value in (1.0, 1.0, 4.0, 9.0, None)
    ]
    medians_df = evaluation.exact_median(
        create_local_df(spark, rows, "key string, x double"), ["key"], col("x")
    )
    assert dict(medians_df.collect()) == {"odd": 2.0, "even": 2.5}

"""Tests for linear model training, scoring, evaluation, export and import."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from modelmill import limits
from modelmill.errors import DataError, EmptyTrainingSetError, SettingsError
from modelmill.learning import linear as linear_models
from modelmill.learning.features import Features
from modelmill.learning.linear import LINEAR, LOGISTIC, LinearModels
from modelmill.plans import linear
from modelmill.queries import sessions
from modelmill.queries.sessions_sql import FEATURES
from modelmill.session import create_local_df, setting
from modelmill.sources.catalog import Source, query_to_table
from modelmill.sources.models import load_metric
from modelmill.sources.tables import SCHEMAS
from tests.support import (
    index_by_key,
    pairwise_roc_auc,
    read_json,
    collect_rows,
    run_sql,
)

FEATURE_NAMES = ("os", "is_mobile", "country", "pageviews")
LABELLED_SOURCE = Source(
    query="SELECT id AS size, id % 2 = 0 AS even, int(id % 10 < id / 10) AS label FROM range(100)"
)
UNLABELLED_SOURCE = Source(
    query="SELECT * FROM VALUES (0, true), (4, NULL), (99, false) AS new_rows(size, even)"
)


def _query_features_in_range(data_dir, start_date, end_date):
    return run_sql(
        data_dir,
        f"WITH {FEATURES} SELECT * FROM features WHERE suffix BETWEEN '{start_date}' AND '{end_date}'",
    )


def _get_feature_values(row):
    return tuple(row[name] for name in FEATURE_NAMES)


def _build_models(spark, model_type):
    terms = [("intercept", "", -2.0), ("size", "", 0.5), ("even", "true", -800.0)]
    weights_df = create_local_df(
        spark, [("m", model_type, *term) for term in terms], SCHEMAS["model_weights"]
    )
    return LinearModels(weights_df, model_type, Features(("size",), ("even",)))


def _term_values(row):
    categories = [(name, row[name]) for name in ("os", "country")]
    if row["is_mobile"] is not None:
        categories.append(("is_mobile", str(row["is_mobile"]).lower()))
    return {
        ("intercept", ""): 1,
        ("pageviews", ""): row["pageviews"],
        **dict.fromkeys(categories, 1),
    }


def _log_loss(design_matrix, labels, weights):
    margins = design_matrix @ weights
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def _minimize_log_loss(design_matrix, labels):
    """Return the minimum log loss, using Newton's method with line search run well past convergence."""
    design_matrix = design_matrix / np.abs(design_matrix).max(axis=0)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix
        step = np.linalg.solve(
            hessian + 1e-12 * np.eye(len(weights)),
            design_matrix.T @ (probabilities - labels),
        )
        weights = min(
            (weights - step / 4**n for n in range(12)),
            key=lambda candidate: _log_loss(design_matrix, labels, candidate),
        )
    return _log_loss(design_matrix, labels, weights)


def test_fitted_weights_reach_minimum_log_loss(spark, data_dir):
    training_rows = _query_features_in_range(data_dir, "20160801", "20170630")
    term_values = [_term_values(row) for row in training_rows]
    terms = index_by_key(
        sessions.session_logistic_fit(spark, data_dir), "feature", "category"
    )
    assert {term: row["sessions"] for term, row in terms.items()} == Counter(
        term for row in term_values for term in row
    )

    design_matrix = np.array(
        [[row.get(term, 0) for term in terms] for row in term_values], float
    )
    labels = np.array([row["label"] for row in training_rows])
    weights = [row["weight"] for row in terms.values()]
    assert (
        _log_loss(design_matrix, labels, weights)
        <= _minimize_log_loss(design_matrix, labels) + 0.002
    )


def test_every_new_session_gets_a_prediction(spark, data_dir):
    predictions = collect_rows(sessions.session_purchase_job(spark, data_dir))
    new_sessions = _query_features_in_range(data_dir, "20170801", "20170901")
    actual, expected = (
        Counter((row["session_id"], _get_feature_values(row)) for row in rows)
        for rows in (predictions, new_sessions)
    )
    assert actual == expected
    assert all(0 <= row["probability"] <= 1 for row in predictions)
    assert all(
        row["predicted_label"] == (row["probability"] >= 0.5) for row in predictions
    )
    assert len(
        {(_get_feature_values(row), row["probability"]) for row in predictions}
    ) == len(set(map(_get_feature_values, new_sessions)))


def test_purchase_model_meets_minimum_roc_auc_on_unseen_sessions(spark, large_dir):
    probabilities = {
        _get_feature_values(row): row["probability"]
        for row in collect_rows(sessions.session_purchase_job(spark, large_dir))
    }
    new_sessions = _query_features_in_range(large_dir, "20170801", "20170901")
    assert (
        pairwise_roc_auc(
            [
                (probabilities[_get_feature_values(row)], row["label"] == 1)
                for row in new_sessions
            ]
        )
        >= 0.82
    )


def test_export_import_round_trip_preserves_scores(spark, data_dir):
    segments = index_by_key(
        sessions.session_model_export_job(spark, data_dir), *FEATURE_NAMES
    )
    training_rows = _query_features_in_range(data_dir, "20160801", "20170630")
    assert {key: segment["sessions"] for key, segment in segments.items()} == Counter(
        map(_get_feature_values, training_rows)
    )
    assert all(
        segment["trained_probability"] == segment["imported_probability"]
        for segment in segments.values()
    )
    purchases = sum(row["label"] for row in training_rows)
    assert sum(segment["purchases"] for segment in segments.values()) == purchases
    expected_purchases = sum(
        segment["sessions"] * segment["trained_probability"]
        for segment in segments.values()
    )
    assert expected_purchases == pytest.approx(purchases, abs=0.01 * len(training_rows))


def test_run_writes_reports_and_rerun_replaces_model(spark, workspace):
    first_result = linear.train_export_import(workspace, "m", LABELLED_SOURCE, "copy")
    result = linear.train_evaluate_predict(
        workspace,
        "m",
        LABELLED_SOURCE,
        LABELLED_SOURCE,
        UNLABELLED_SOURCE,
        "size_predictions",
    )
    assert (
        workspace.models.locate("m") == result.model_folder != first_result.model_folder
    )
    assert result.table == "size_predictions"
    assert dict(
        spark.table(result.table).select("size", "predicted_label").collect()
    ) == {0: 0, 4: 0, 99: 1}

    losses = read_json(result.run.path("model_history.json"))["loss"]
    assert losses[-1] < losses[0]
    for stage in ("training", "evaluation"):
        reports = [
            spark.read.parquet(result.run.path(name))
            for name in ("metrics", "confusion_matrix", "roc_curve")
        ]
        metrics, (matrix,), curve = (
            collect_rows(report.filter(report.stage == stage)) for report in reports
        )
        assert {
            "precision",
            "recall",
            "accuracy",
            "f1_score",
            "log_loss",
            "roc_auc",
        } < index_by_key(metrics, "metric").keys()
        assert matrix["categories"] == ["0", "1"] and np.sum(matrix["matrix"]) == 100
        assert max(
            (point["recall"], point["false_positive_rate"]) for point in curve
        ) == (1, 1)


def test_regression_recovers_true_weights_and_omits_classification_reports(workspace):
    label_expr = "if(id = 5, double('nan'), 7 + 2 * (id % 20) + 30 * int(id % 3 = 0))"
    source = Source(
        query=f"SELECT id % 20 AS size, id % 3 = 0 AS even, {label_expr} AS label FROM range(200)"
    )
    result = linear.train_evaluate_predict(
        workspace, "m", source, source, UNLABELLED_SOURCE, model_type=LINEAR, l2=0.0
    )
    predictions = dict(result.rows.dropna().select("size", "predicted_label").collect())
    assert predictions == pytest.approx({0: 37, 99: 205}, abs=0.01)
    assert load_metric(
        workspace.spark, result.model_folder, "r2_score"
    ) == pytest.approx(1)
    assert {
        path.name for path in Path(result.run.path()).iterdir() if path.is_dir()
    } == {"metrics", "predictions"}


def test_import_requires_replace_to_overwrite_existing_model(spark, workspace):
    workspace.models.save("m", _build_models(spark, LOGISTIC))
    export_path = linear.export_model(workspace, "m")
    assert export_path.startswith(workspace.path("exported_model"))
    linear.import_model(workspace, export_path, "shown")
    with pytest.raises(FileExistsError):
        linear.import_model(workspace, export_path, "shown")
    linear.import_model(workspace, export_path, "shown", replace=True)
    assert linear.load_saved_model(workspace, "shown").names == ["shown"]


def test_job_fails_before_training_on_invalid_settings(spark, workspace):
    with pytest.raises(SettingsError, match="model_name, held_out"):
        linear.train_evaluate_predict(
            workspace, "", LABELLED_SOURCE, None, UNLABELLED_SOURCE
        )
    non_empty_table = query_to_table(spark, "SELECT 1 AS a")
    with pytest.raises(DataError, match="already holds rows"):
        linear.train_evaluate_predict(
            workspace,
            "m",
            LABELLED_SOURCE,
            LABELLED_SOURCE,
            UNLABELLED_SOURCE,
            non_empty_table,
        )
    assert "m" not in workspace.models


def test_single_class_yields_confident_model_and_empty_training_set_raises(workspace):
    result = linear.train_export_import(
        workspace, "m", Source(query="SELECT 3 AS size, 0 AS label"), "copy"
    )
    assert result.rows.first().trained_probability < 1e-6
    with pytest.raises(EmptyTrainingSetError):
        linear.train_export_import(
            workspace,
            "m",
            Source(query="SELECT 3 AS size, 0 AS label LIMIT 0"),
            "other",
        )


@pytest.mark.parametrize(
    ("threshold", "labels"), [(0.0, [1, 1, 1]), (0.5, [0, 1, 1]), (0.51, [0, 0, 1])]
)
def test_predict_applies_decision_threshold(spark, threshold, labels):
    predictions = sorted(
        _build_models(spark, LOGISTIC)
        .predict(UNLABELLED_SOURCE.read(spark), threshold)
        .collect()
    )
    assert [row.predicted_label for row in predictions] == labels
    assert predictions[1].predicted_label_probs == [(1, 0.5), (0, 0.5)]


def test_input_columns_can_be_excluded_from_predictions(spark):
    predictions_df = spark.table(
        linear.predict_to_table(
            _build_models(spark, LOGISTIC), UNLABELLED_SOURCE, keep_columns=False
        )
    )
    assert predictions_df.columns == [
        "model_name",
        "probability",
        "predicted_label",
        "predicted_label_probs",
    ]


@pytest.mark.usefixtures("every_group_is_hot")
def test_predictions_are_unchanged_when_weights_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(linear_models, "MAX_BROADCAST_BYTES", 0)
    predictions_df = _build_models(spark, LINEAR).predict(UNLABELLED_SOURCE.read(spark))
    assert sorted(row.predicted_label for row in predictions_df.collect()) == [
        -802.0,
        0.0,
        47.5,
    ]


def test_only_classifiers_report_confusion_matrix_and_roc_curve(spark, workspace):
    classifier_reports = linear.evaluate(
        workspace.new_run("a"),
        _build_models(spark, LOGISTIC),
        LABELLED_SOURCE,
        thresholds=[0.2, 0.8],
    )
    assert list(classifier_reports) == [
        "metrics",
        "confusion_matrix",
        "roc_curve",
        "threshold_metrics",
        "threshold_matrices",
    ]
    assert (
        classifier_reports["roc_curve"].count()
        == classifier_reports["threshold_matrices"].count()
        == 2
    )
    assert list(
        linear.evaluate(
            workspace.new_run("b"), _build_models(spark, LINEAR), LABELLED_SOURCE
        )
    ) == ["metrics"]


def test_confusion_matrix_matches_predictions_at_threshold(spark, workspace):
    model = _build_models(spark, LOGISTIC)
    counts = Counter(
        (row.label, row.predicted_label)
        for row in model.predict(LABELLED_SOURCE.read(spark), 0.9).collect()
    )
    (evaluation,) = linear.evaluate_at_thresholds(
        workspace.new_run("a"), model, LABELLED_SOURCE, 0.9
    ).collect()
    assert evaluation.matrix == [
        [counts[0, 0], counts[0, 1]],
        [counts[1, 0], counts[1, 1]],
    ]
    with pytest.raises(SettingsError, match="from 0 to 1"):
        linear.evaluate_at_thresholds(
            workspace.new_run("b"), model, LABELLED_SOURCE, [0.5, 2]
        )


def test_last_by_name_avoids_collecting_all_models_and_model_limit_is_configurable(
    spark,
):
    column_exprs = (
        "format_string('m%05d', id)",
        "'logistic_reg'",
        "'intercept'",
        "''",
        "double(id)",
    )
    weights_df = (
        spark.range(10_001)
        .selectExpr(*column_exprs)
        .toDF(*_build_models(spark, LOGISTIC).weights.columns)
    )
    models = LinearModels(weights_df, LOGISTIC, Features(("size",), ()))
    with setting(spark, limits.MODEL_LIMIT.setting, "10"):
        assert models.last_by_name().names == ["m10000"]
        with pytest.raises(DataError, match=limits.MODEL_LIMIT.setting):
            models.predict(UNLABELLED_SOURCE.read(spark))
    assert models.predict(UNLABELLED_SOURCE.read(spark)).count() == 3 * 10_001

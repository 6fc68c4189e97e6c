"""Queries on e-commerce sessions and purchase prediction models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.learning.linear import LOGISTIC, LinearModels
from modelmill.learning.linear_fit import count_labels_by_features
from modelmill.operators import evaluation, ranking, sessions
from modelmill.operators.sessions import (
    EVALUATE_WINDOW,
    PREDICT_WINDOW,
    SESSION_FEATURES,
    TRAIN_WINDOW,
)
from modelmill.plans import linear, weekly
from modelmill.plans.linear import MODEL
from modelmill.plans.workspace import Run, Workspace
from modelmill.sources.catalog import Source
from modelmill.sources.shards import SuffixRange, in_range, read_shards, write_shards
from modelmill.sources.tables import read_table
from modelmill.storage import checkpoint, new_work_path

FEATURE_COLUMNS = ("os", "is_mobile", "country", "pageviews")
PREDICTION_COLUMNS = ("session_id", *FEATURE_COLUMNS, "probability", "predicted_label")


def read_stored_models(spark: SparkSession, data_dir: str) -> LinearModels:
    """Load the imported purchase models from their stored weights."""
    return LinearModels(
        read_table(spark, data_dir, "model_weights"), LOGISTIC, SESSION_FEATURES
    )


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def _labelled_source(spark: SparkSession, data_dir: str, window: SuffixRange) -> Source:
    return Source.of(
        sessions.labelled_sessions(_read_sessions(spark, data_dir), window)
    )


def _scoring_source(spark: SparkSession, data_dir: str) -> Source:
    return Source.of(
        sessions.sessions_to_score(_read_sessions(spark, data_dir), PREDICT_WINDOW)
    )


def _read_feature_cells(
    spark: SparkSession, data_dir: str, window: SuffixRange
) -> DataFrame:
    return count_labels_by_features(
        sessions.labelled_sessions(_read_sessions(spark, data_dir), window),
        SESSION_FEATURES.names,
    )


def session_shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions as date shards and count rows, sessions and visitors in each training shard."""
    sessions_df = _read_sessions(spark, data_dir)
    shard_dir = write_shards(sessions_df, new_work_path(spark, "sessions"))
    return sessions.summarise_shards(
        read_shards(spark, shard_dir, sessions_df.schema, in_range(TRAIN_WINDOW))
    )


def session_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the training, evaluation and prediction windows; prediction rows are unlabelled."""
    return sessions.window_features(_read_sessions(spark, data_dir))


def session_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest sessions with each stored model at threshold 0.5, write to a table and read it back."""
    table_name = linear.predict_to_table(
        read_stored_models(spark, data_dir), _scoring_source(spark, data_dir)
    )
    return spark.table(table_name).select("model_name", *PREDICTION_COLUMNS)


def session_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each stored model on the holdout sessions."""
    run = Run.scratch(spark, "evaluate")
    return linear.record_metrics(
        run,
        read_stored_models(spark, data_dir),
        _labelled_source(spark, data_dir, EVALUATE_WINDOW),
    )


def session_threshold_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's holdout metrics and confusion matrix at thresholds 0.00 to 0.95."""
    run = Run.scratch(spark, "evaluate")
    holdout_source = _labelled_source(spark, data_dir, EVALUATE_WINDOW)
    thresholds = ranking.threshold_range(0, 0.95, 0.05)
    return linear.evaluate_at_thresholds(
        run, read_stored_models(spark, data_dir), holdout_source, thresholds
    )


def session_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the 2x2 confusion matrix for each stored model on the holdout sessions."""
    models = read_stored_models(spark, data_dir)
    margins = models.margin_cases(_read_feature_cells(spark, data_dir, EVALUATE_WINDOW))
    matrices = checkpoint(evaluation.wide_confusion_matrix(margins, models.name_rows()))
    Run.scratch(spark, "evaluate").write(
        "confusion_matrix", evaluation.to_matrix_records(matrices, MODEL)
    )
    return matrices


def session_roc_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC points for each stored model on the holdout sessions at thresholds 0.00 to 0.99."""
    models = read_stored_models(spark, data_dir)
    cases = evaluation.margins_to_probabilities(
        models.margin_cases(_read_feature_cells(spark, data_dir, EVALUATE_WINDOW))
    )
    return ranking.roc_at_thresholds(
        cases, models.name_rows(), ranking.threshold_range(0, 0.99, 0.01)
    )


def session_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's full ROC curve on the holdout sessions, with one point per distinct probability."""
    margins = read_stored_models(spark, data_dir).margin_cases(
        _read_feature_cells(spark, data_dir, EVALUATE_WINDOW)
    )
    return linear.full_roc_curve(ranking.cumulative_counts_by_score(margins, MODEL))


def session_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularised purchase model and return the weight and session count for each term."""
    run = Run.scratch(spark, "purchase")
    fit, _ = linear.train_and_save(
        run,
        "purchase",
        _read_feature_cells(spark, data_dir, TRAIN_WINDOW),
        SESSION_FEATURES,
        l2=0.0,
    )
    return fit.terms.withColumnRenamed("examples", "sessions")


def session_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on eleven months of sessions, evaluate on the next month and predict purchases for the latest sessions."""
    train_source, holdout_source = (
        _labelled_source(spark, data_dir, window)
        for window in (TRAIN_WINDOW, EVALUATE_WINDOW)
    )
    scoring_source = _scoring_source(spark, data_dir)
    result = linear.train_evaluate_predict(
        Workspace.scratch(spark),
        "purchase",
        train_source,
        holdout_source,
        scoring_source,
    )
    return result.rows.select(*PREDICTION_COLUMNS)


def session_model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature combination in the training window before and after a model export/import round trip."""
    train_source = _labelled_source(spark, data_dir, TRAIN_WINDOW)
    result = linear.train_export_import(
        Workspace.scratch(spark), "purchase", train_source, "purchase-imported"
    )
    return result.rows.select(
        *FEATURE_COLUMNS,
        (col("positives") + col("negatives")).alias("sessions"),
        col("positives").alias("purchases"),
        "trained_probability",
        "imported_probability",
    )


def weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill weekly retraining for each Monday in July and August 2017 and return the run table."""
    start_date = date(2017, 7, 3)
    end_date = date(2017, 8, 28)
    return weekly.retrain_weekly(
        Workspace.scratch(spark), _read_sessions(spark, data_dir), start_date, end_date
    )

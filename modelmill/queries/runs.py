"""Queries on the log of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import gates, run_results
from modelmill.plans import review
from modelmill.plans.workspace import Run
from modelmill.sources.tables import read_table
from modelmill.storage import new_work_path


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def history_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final value of each metric in each run's training history and test results."""
    return run_results.final_values(_read_runs(spark, data_dir))


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored classification report entries to CSV and read them back."""
    return review.write_report_table(
        _read_runs(spark, data_dir), new_work_path(spark, "reports")
    )


def logged_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored confusion matrix cells, with class names, for custom and AutoML runs."""
    return run_results.confusion_cells(_read_runs(spark, data_dir))


def evaluation_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ROC points from each run's first stored evaluation."""
    return run_results.curve_points(_read_runs(spark, data_dir))


def evaluation_metrics_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first stored evaluation as a JSON string, excluding the curve."""
    return run_results.evaluation_metrics(_read_runs(spark, data_dir))


def threshold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate decision and failed metrics for each run with minimum AUC thresholds."""
    return gates.threshold_decisions(_read_runs(spark, data_dir))


def run_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's slug and timestamped name, and whether its job name is valid."""
    return run_results.run_names(_read_runs(spark, data_dir))


def run_test_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify smoke test runs by parsing the boolean `--test-run` argument."""
    return run_results.smoke_test_flags(_read_runs(spark, data_dir))


def model_uri_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's model URI into scheme, bucket and key, and build the directory URI for version 1."""
    return run_results.model_locations(_read_runs(spark, data_dir), version=1)


def run_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metric, the incumbent it was compared with and whether its model is exported."""
    tables = review.review_runs(
        Run.scratch(spark, "run review"), _read_runs(spark, data_dir)
    )
    return tables["decisions"].drop("model_uri")

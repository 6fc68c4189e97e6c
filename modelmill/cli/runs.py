"""Commands that report on and review past training runs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from modelmill.cli.options import OUTPUT_ROOT_OPTION, Commands, option, build_workspace
from modelmill.operators.class_scores import class_confusion
from modelmill.operators.confusion import Confusion
from modelmill.operators.pixel_scores import pixel_confusion
from modelmill.plans import reports, review
from modelmill.plans.workspace import Run
from modelmill.sources.tables import read_files

command = Commands()

RUNS_OPTION = option("--runs", "Parquet files of the run log", nargs="+", required=True)
SCORES_OPTION = option(
    "--scores", "Parquet files of logged scores", nargs="+", required=True
)


def _write_confusion_reports(run: Run, confusion: Confusion) -> dict:
    reports.write_matrices(run, confusion)
    reports.write_reports(run, confusion)
    return {name: run.path(name) for name in reports.FOLDERS}


@command(OUTPUT_ROOT_OPTION, SCORES_OPTION, RUNS_OPTION)
def report_classifiers(spark: SparkSession, options: Namespace) -> dict:
    """Write each multiclass run's confusion matrix, classification report and test metrics as JSON."""
    run = build_workspace(spark, options).new_run("classifier reports")
    scores_df = read_files(spark, "class_scores", *options.scores)
    runs_df = read_files(spark, "training_runs", *options.runs)
    reports.write_class_metrics(run, scores_df, runs_df)
    return _write_confusion_reports(run, class_confusion(scores_df, runs_df))


@command(OUTPUT_ROOT_OPTION, SCORES_OPTION)
def report_segmenters(spark: SparkSession, options: Namespace) -> dict:
    """Write each segmentation run's confusion matrix, classification report and test metrics as JSON."""
    run = build_workspace(spark, options).new_run("segmenter reports")
    pixel_scores_df = read_files(spark, "pixel_scores", *options.scores)
    reports.write_pixel_metrics(run, pixel_scores_df)
    return _write_confusion_reports(run, pixel_confusion(pixel_scores_df))


@command(OUTPUT_ROOT_OPTION, RUNS_OPTION)
def review_runs(spark: SparkSession, options: Namespace) -> dict:
    """Record the results of past runs, compare each with its incumbent and list the models to export."""
    run = build_workspace(spark, options).new_run("run review")
    tables = review.review_runs(run, read_files(spark, "training_runs", *options.runs))
    return {name: run.path(name) for name in tables}

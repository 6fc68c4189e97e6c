"""Queries that evaluate past runs from their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelmill.operators import class_scores, pixel_scores, ranking
from modelmill.operators.evaluation import unpivot_metrics
from modelmill.plans import reports
from modelmill.plans.workspace import Run
from modelmill.sources.tables import read_table

RUN_KEYS = ["run_id"]


def _read_binary_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.binary_cases(read_table(spark, data_dir, "binary_scores"), RUN_KEYS)


def _read_scores_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "class_scores"), read_table(
        spark, data_dir, "training_runs"
    )


def _read_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixel_scores")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each binary classification run, with one point per distinct score."""
    return ranking.roc_curve(_read_binary_cases(spark, data_dir), RUN_KEYS).drop(
        "true_negatives", "false_negatives"
    )


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC for each binary classification run."""
    return ranking.auc_metrics(_read_binary_cases(spark, data_dir), RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.005 for each binary classification run, using quantile sketches."""
    return ranking.approximate_roc_auc(_read_binary_cases(spark, data_dir), RUN_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100 ROC points for each binary classification run, at approximate score percentiles."""
    points = ranking.percentile_roc_curve(_read_binary_cases(spark, data_dir), "run_id")
    example_count = expr(
        "true_positives + false_positives + true_negatives + false_negatives"
    ).alias("examples")
    return points.select(
        "run_id", "step", example_count, "threshold", "recall", "false_positive_rate"
    )


def predict_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class index, name and confidence for each valid score vector."""
    return class_scores.predicted_classes(*_read_scores_and_runs(spark, data_dir))


def weighted_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total weight of every confusion matrix cell for each multi-class run."""
    return class_scores.class_confusion(*_read_scores_and_runs(spark, data_dir)).grid()


def confusion_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each multi-class run's labels and confusion matrix as JSON and read them back."""
    confusion = class_scores.class_confusion(*_read_scores_and_runs(spark, data_dir))
    return reports.write_matrices(Run.scratch(spark, "matrices"), confusion)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multi-class run's classification report and write it as JSON."""
    confusion = class_scores.class_confusion(*_read_scores_and_runs(spark, data_dir))
    return reports.write_reports(Run.scratch(spark, "reports"), confusion)


def held_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each multi-class run's test loss and accuracy as JSON and return one row per run and metric."""
    metrics = reports.write_class_metrics(
        Run.scratch(spark, "metrics"), *_read_scores_and_runs(spark, data_dir)
    )
    return unpivot_metrics(metrics, RUN_KEYS)


def multiclass_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute micro-averaged PR AUC and ROC AUC for each multi-class run."""
    return class_scores.pooled_areas(*_read_scores_and_runs(spark, data_dir))


def predicted_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid tile's scores to a predicted class mask."""
    return pixel_scores.predicted_masks(_read_tiles(spark, data_dir))


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pixel counts, precision, recall, F1 and IoU per run and class; write matrices and reports as JSON."""
    run = Run.scratch(spark, "reports")
    confusion = pixel_scores.pixel_confusion(_read_tiles(spark, data_dir))
    reports.write_matrices(run, confusion)
    reports.write_reports(run, confusion)
    return confusion.class_scores().drop("class_name")


def segmentation_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss, pixel accuracy and mean IoU for each multi-class segmentation run and write them as JSON."""
    return reports.write_pixel_metrics(
        Run.scratch(spark, "metrics"), _read_tiles(spark, data_dir)
    )


def weighted_mean_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean IoU for each multi-class segmentation run, using per-tile sample weights."""
    return pixel_scores.weighted_mean_iou(_read_tiles(spark, data_dir))


def binary_mean_iou(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute foreground, background and mean IoU for each run that outputs one probability per pixel."""
    return pixel_scores.binary_mean_iou(_read_tiles(spark, data_dir))

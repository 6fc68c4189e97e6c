"""Jobs that write one JSON document per run from the logged scores of classification and segmentation models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelmill.operators import class_scores, pixel_scores
from modelmill.operators.confusion import MATRIX_FIELDS, Confusion
from modelmill.plans.workspace import Run
from modelmill.sources.documents import as_document, read_documents, write_documents
from modelmill.storage import checkpoint

MATRICES, REPORTS, METRICS = FOLDERS = (
    "confusion_matrices",
    "classification_reports",
    "test_metrics",
)


def write_matrices(run: Run, confusion: Confusion) -> DataFrame:
    """Write the confusion matrices, then read back and return their `labels` and `matrix`."""
    folder = write_documents(confusion.matrix_documents(), run.path(MATRICES))
    return read_documents(run.workspace.spark, folder, MATRIX_FIELDS)


def write_reports(run: Run, confusion: Confusion) -> DataFrame:
    """Write the classification reports, and return their entries as rows."""
    write_documents(confusion.report_documents(), run.path(REPORTS))
    return confusion.report()


def write_class_metrics(run: Run, scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Write and return the loss and accuracy of the multi-class runs."""
    metrics = checkpoint(class_scores.loss_and_accuracy(scores, runs))
    write_documents(
        metrics.select("run_id", as_document("loss", "accuracy")), run.path(METRICS)
    )
    return metrics


def write_pixel_metrics(run: Run, tiles: DataFrame) -> DataFrame:
    """Write and return the loss, accuracy and mean IoU of the multi-class segmentation runs."""
    metrics = checkpoint(pixel_scores.logit_metrics(tiles))
    document = as_document("loss", "accuracy", col("mean_iou").alias("IoU"))
    write_documents(metrics.select("run_id", document), run.path(METRICS))
    return metrics

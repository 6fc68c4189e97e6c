"""Train and evaluate a multi-class logistic regression with a string or integer `label`."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, zeroifnull

from modelmill import limits, storage
from modelmill.errors import require_non_empty
from modelmill.functions.arrays import index_of
from modelmill.functions.numbers import log_loss
from modelmill.learning.features import Features
from modelmill.learning.linear_fit import DEFAULT_L2
from modelmill.learning.multiclass import MulticlassModel
from modelmill.plans.workspace import Outcome, Run, Workspace
from modelmill.session import create_local_df
from modelmill.sources.catalog import Source


def _compute_confusion(
    model: MulticlassModel, labelled: DataFrame, label_column: str
) -> tuple[list[str], np.ndarray, float]:
    """Return all model and observed classes, the confusion matrix (expected by predicted), and the total log loss."""
    target = col(label_column).cast("string")
    probabilities = col("predicted_label_probs")
    loss = log_loss(
        zeroifnull(get(probabilities["prob"], index_of(probabilities["label"], target)))
    )
    grouped = model.predict(labelled.filter(target.isNotNull())).groupBy(
        target.alias("expected"), "predicted_label"
    )
    cells = storage.checkpoint(grouped.agg(F.count("*"), F.sum(loss)))
    label_rows = limits.CLASS_LIMIT.collect(
        cells.select("expected").distinct(), "classes"
    )
    classes = sorted({*model.classes, *(row.expected for row in label_rows)})
    class_to_index = {name: index for index, name in enumerate(classes)}
    matrix = np.zeros((len(classes), len(classes)), np.int64)
    total_loss = 0.0
    for expected, predicted, count, cell_loss in cells.collect():
        matrix[class_to_index[expected], class_to_index[predicted]] = count
        total_loss += cell_loss
    return classes, matrix, total_loss


def _compute_metrics(matrix: np.ndarray, total_loss: float) -> dict[str, float | None]:
    true_positives = matrix.diagonal()
    support = matrix.sum(axis=1)
    predicted_counts = matrix.sum(axis=0)
    num_examples = int(support.sum())
    num_classes = np.count_nonzero(support + predicted_counts)
    ratios = {
        "precision": (
            (true_positives / np.maximum(predicted_counts, 1)).sum(),
            num_classes,
        ),
        "recall": ((true_positives / np.maximum(support, 1)).sum(), num_classes),
        "accuracy": (true_positives.sum(), num_examples),
        "f1_score": (
            (2 * true_positives / np.maximum(support + predicted_counts, 1)).sum(),
            num_classes,
        ),
        "log_loss": (total_loss, num_examples),
    }
    metrics = {
        name: float(numerator / denominator) if denominator else None
        for name, (numerator, denominator) in ratios.items()
    }
    return {"examples": float(num_examples), **metrics}


def evaluate(
    run: Run, model: MulticlassModel, source: Source, label_column: str = "label"
) -> dict[str, DataFrame]:
    """Write the metrics in long format, and the confusion matrix with its categories.

    Precision, recall and F1 are macro-averaged over the observed or predicted classes. Rows of a class
    unseen in training count as misclassified; only rows with a null label are excluded.
    """
    spark = run.workspace.spark
    classes, matrix, total_loss = _compute_confusion(
        model, source.read(spark), label_column
    )
    metrics = [
        (model.name, *metric) for metric in _compute_metrics(matrix, total_loss).items()
    ]
    matrix_schema = (
        "model_name string, categories array<string>, matrix array<array<bigint>>"
    )
    return run.write_all(
        {
            "metrics": create_local_df(
                spark, metrics, "model_name string, metric string, metric_value double"
            ),
            "confusion_matrix": create_local_df(
                spark, [(model.name, classes, matrix.tolist())], matrix_schema
            ),
        }
    )


def train_and_evaluate(
    workspace: Workspace,
    model_name: str,
    training_source: Source,
    holdout_source: Source,
    l2: float = DEFAULT_L2,
) -> Outcome:
    """Fit a model on all training classes, evaluate it on the holdout data, and save it as `model_name`.

    The result is the wide confusion matrix: one row per `expected_label` in either source, with its
    `class_index`, `train_rows`, `test_rows`, and the holdout counts per predicted class in `predicted`.
    """
    require_non_empty(
        model_name=model_name, training=training_source, held_out=holdout_source
    )
    spark = workspace.spark
    run = workspace.new_run(model_name)
    labelled = storage.checkpoint(training_source.read(spark))
    model = MulticlassModel.fit(
        labelled, Features.of(labelled, excluding=["label"]), model_name, l2
    )
    reports = evaluate(run, model, holdout_source)
    metrics = dict(reports["metrics"].select("metric", "metric_value").collect())
    model_folder = workspace.models.save(
        model_name, model, replace=True, evaluation=metrics
    )

    training_counts = dict(
        labelled.groupBy(col("label").cast("string")).count().collect()
    )
    _, classes, matrix = reports["confusion_matrix"].first()
    rows = [
        (name, index, training_counts.get(name, 0), sum(matrix[index]), matrix[index])
        for index, name in enumerate(classes)
    ]
    schema = "expected_label string, class_index int, train_rows bigint, test_rows bigint, predicted array<bigint>"
    return Outcome(create_local_df(spark, rows, schema), run, model_folder)

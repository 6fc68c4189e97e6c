"""Standard binary classification and regression metrics, one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from modelmill.functions.numbers import (
    log_loss,
    safe_divide,
    sigmoid,
    total,
    integer_divide,
)
from modelmill.operators.ordering import running_sums
from modelmill.operators.ranking import roc_auc, roc_at_thresholds


def _count_predicted(count_col: str, positive: bool) -> Column:
    return total(when((col("score") >= 0) == positive, col(count_col)))


def margins_to_probabilities(margins: DataFrame) -> DataFrame:
    """Convert the `score` column from a margin to a probability."""
    return margins.withColumn("score", sigmoid(col("score")))


def classifier_metrics(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, accuracy, F1, log loss and ROC AUC from label counts per margin `score`.

    Ranking by margin avoids ties between examples whose probabilities would saturate to 0 or 1.
    """
    tp = _count_predicted("positives", True)
    fp = _count_predicted("negatives", True)
    positive_count = total("positives")
    example_count = total("positives") + total("negatives")
    margin = col("score")
    losses = col("positives") * log_loss(sigmoid(margin)) + col("negatives") * log_loss(
        sigmoid(-margin)
    )
    return score_counts.groupBy(*keys).agg(
        example_count.alias("examples"),
        *_classification_rates(tp, fp, positive_count, example_count),
        safe_divide(F.sum(losses), example_count).alias("log_loss"),
        roc_auc().alias("roc_auc"),
    )


def _classification_rates(
    tp: Column, fp: Column, positive_count: Column, example_count: Column
) -> list[Column]:
    return [
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, positive_count).alias("recall"),
        safe_divide(tp + (example_count - positive_count - fp), example_count).alias(
            "accuracy"
        ),
        safe_divide(2 * tp, positive_count + tp + fp).alias("f1_score"),
    ]


def threshold_metrics(
    score_counts: DataFrame, groups: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute `classifier_metrics` and the confusion `matrix` at each probability threshold, indexed by `step`.

    Keys in `groups` that have no examples produce no rows.
    """
    keys = groups.columns
    confusion_cols = (
        "true_negatives",
        "false_positives",
        "false_negatives",
        "true_positives",
    )
    tn, fp, fn, tp = map(col, confusion_cols)
    overall_metrics = classifier_metrics(score_counts, keys).select(
        *keys, "examples", "log_loss", "roc_auc"
    )
    roc_points = roc_at_thresholds(
        margins_to_probabilities(score_counts), groups, thresholds
    ).join(overall_metrics, keys)
    matrix = array(array(tn, fp), array(fn, tp)).alias("matrix")
    rates = _classification_rates(tp, fp, tp + fn, col("examples"))
    return roc_points.select(
        *keys, "step", "threshold", "examples", matrix, *rates, "log_loss", "roc_auc"
    )


def wide_confusion_matrix(margins: DataFrame, groups: DataFrame) -> DataFrame:
    """Return two rows for every key in `groups`, one per `expected_label`, with a column per predicted label."""

    def build_matrix_row(label: int, count_col: str) -> Column:
        predicted_counts = [
            _count_predicted(count_col, bool(prediction)).alias(
                f"predicted_{prediction}"
            )
            for prediction in (0, 1)
        ]
        return struct(lit(label).alias("expected_label"), *predicted_counts)

    matrices = (
        margins.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(
            array(
                build_matrix_row(0, "negatives"), build_matrix_row(1, "positives")
            ).alias("matrix")
        )
    )
    return matrices.select(*groups.columns, inline("matrix"))


def to_matrix_records(wide_matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse a wide confusion matrix to one row per key, with `categories` and a nested `matrix` array."""
    row = struct("expected_label", array("predicted_0", "predicted_1").alias("counts"))
    matrix = sort_array(collect_list(row))["counts"]
    return wide_matrix.groupBy(*keys).agg(
        lit(["0", "1"]).alias("categories"), matrix.alias("matrix")
    )


def regression_metrics(
    predictions: DataFrame, keys: Sequence[str], label: Column, prediction: Column
) -> DataFrame:
    """Compute MAE, MSE, exact median absolute error, R-squared and explained variance.

    The last two are null when the label is constant.
    """
    errors = predictions.select(
        *keys, label.alias("truth"), (label - prediction).alias("error")
    )
    mse = avg(col("error") * col("error"))
    label_variance = when(F.min("truth") < F.max("truth"), var_pop("truth"))
    metrics = errors.groupBy(*keys).agg(
        count("*").alias("examples"),
        avg(F.abs("error")).alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        (1 - try_divide(mse, label_variance)).alias("r2_score"),
        (1 - try_divide(var_pop("error"), label_variance)).alias("explained_variance"),
    )
    medians = exact_median(errors, keys, F.abs("error")).withColumnRenamed(
        "median", "median_absolute_error"
    )
    *leading_cols, r2_score, explained_variance = metrics.columns
    return metrics.join(medians, list(keys)).select(
        *leading_cols, "median_absolute_error", r2_score, explained_variance
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute the exact `median` of each key's non-null values by rank.

    This avoids Spark's built-in median, which collects all distinct values of a key in one task.
    """
    values = df.select(*keys, value.alias("value"), lit(1).alias("count")).dropna(
        subset="value"
    )
    ranked = running_sums(values, keys, "value", ["count"])
    middle_ranks = (integer_divide(col("total_count") + offset, 2) for offset in (1, 2))
    upper, lower = (
        F.max(when(col("running_count") >= rank, col("value"))) for rank in middle_ranks
    )
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))


def unpivot_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a table with one column per metric into `metric` and `metric_value` rows."""
    metric_cols = [
        col(name).cast("double").alias(name)
        for name in metrics.columns
        if name not in keys
    ]
    return metrics.select(*keys, *metric_cols).unpivot(
        list(keys), None, "metric", "metric_value"
    )

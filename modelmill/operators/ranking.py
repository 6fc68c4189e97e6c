"""ROC curves and the areas under ROC and precision-recall curves.

Metrics are computed from *cases*: rows with key columns, a `score`, and the counts of `positives` and
`negatives` at that score. A case is either a single example or a pre-aggregated group. An example is
predicted positive when its score is at least the threshold.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    percentile_approx,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.functions.arrays import constant_array
from modelmill.functions.numbers import safe_divide, total
from modelmill.operators.ordering import running_sums, with_searchsorted_index
from modelmill.operators.skew import find_hot_keys, salted_join

COUNT_COLUMNS = ("positives", "negatives")


def label_counts(is_positive: Column) -> list[Column]:
    """Return the `positives` and `negatives` indicator columns for a single example."""
    return [
        is_positive.cast("bigint").alias("positives"),
        (~is_positive).cast("bigint").alias("negatives"),
    ]


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum `positives` and `negatives`."""
    return [total(name).alias(name) for name in COUNT_COLUMNS]


def binary_cases(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build cases from logged rows with a `label` of 0 or 1 and a `score` in [0, 1], dropping all other rows."""
    valid_scores = scores.filter(col("label").isin(0, 1) & col("score").between(0, 1))
    return valid_scores.select(*keys, "score", *label_counts(col("label") == 1))


def one_vs_rest_cases(
    predictions: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Explode `scores` into one case per row and class, positive where the class matches the label."""
    per_class = predictions.select(
        *keys, label_col, posexplode("scores").alias("class_index", "score")
    )
    return per_class.select(
        *keys,
        col("score").cast("double"),
        *label_counts(col("class_index") == col(label_col)),
    )


def cumulative_counts_by_score(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and distinct score, with `running_` counts by descending score and `total_` counts."""
    return running_sums(cases, keys, "score", COUNT_COLUMNS)


def roc_auc() -> Column:
    """Aggregate cumulative counts into the fraction of correctly ranked (positive, negative) pairs; ties count half."""
    concordant_pairs = col("negatives") * (
        col("running_positives") - col("positives") / 2
    )
    return try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def average_precision() -> Column:
    """Aggregate cumulative counts into the mean precision over thresholds, weighted by the increase in recall."""
    precision = safe_divide(
        col("running_positives"), col("running_positives") + col("running_negatives")
    )
    return try_divide(F.sum(col("positives") * precision), F.sum("positives"))


def auc_metrics(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute label counts and the exact `au_roc` and `au_prc` per key. An undefined AUC is null."""
    auc_cols = [roc_auc().alias("au_roc"), average_precision().alias("au_prc")]
    return (
        cumulative_counts_by_score(cases, keys)
        .groupBy(*keys)
        .agg(*summed_counts(), *auc_cols)
    )


def _roc_point_columns() -> list[Column]:
    true_positives = col("running_positives")
    false_positives = col("running_negatives")
    positives = col("total_positives")
    negatives = col("total_negatives")
    return [
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (negatives - false_positives).alias("true_negatives"),
        (positives - true_positives).alias("false_negatives"),
        safe_divide(true_positives, positives).alias("recall"),
        safe_divide(false_positives, negatives).alias("false_positive_rate"),
    ]


def roc_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve: confusion counts, TPR and FPR with each distinct score as `threshold`."""
    return cumulative_counts_by_score(cases, keys).select(
        *keys, col("score").alias("threshold"), *_roc_point_columns()
    )


def rescaled_roc_curve(
    cumulative_counts: DataFrame, keys: Sequence[str], threshold: Column
) -> DataFrame:
    """Compute the full ROC curve over `threshold`, a non-decreasing function of the score that may introduce ties."""
    count_cols = [
        F.max(f"{prefix}_{name}").alias(f"{prefix}_{name}")
        for prefix in ("running", "total")
        for name in COUNT_COLUMNS
    ]
    return (
        cumulative_counts.groupBy(*keys, threshold.alias("threshold"))
        .agg(*count_cols)
        .select(*keys, "threshold", *_roc_point_columns())
    )


def threshold_range(start: float, end: float, step: float) -> list[float]:
    """Return evenly spaced thresholds from start to end inclusive, without accumulating floating-point error."""
    require_positive(step=step)
    first, last, stride = (Decimal(str(value)) for value in (start, end, step))
    return [
        float(first + index * stride)
        for index in range(int((last - first + stride) // stride))
    ]


def _roc_points_at_thresholds(
    cases: DataFrame, grids: DataFrame, keys: Sequence[str], num_thresholds: int
) -> DataFrame:
    """Compute ROC points at `thresholds`, an ascending array column in both inputs; `grids` has one row per key.

    Each case is binned by the highest threshold at or below its score, so cases are not replicated per
    threshold and each window partition has at most num_thresholds + 1 rows.
    """
    indexed = with_searchsorted_index(
        cases, "reached", col("thresholds"), col("score"), num_thresholds
    )
    binned = indexed.select(*keys, (col("reached") - 1).alias("step"), *COUNT_COLUMNS)
    all_thresholds = grids.select(
        *keys, posexplode("thresholds").alias("step", "threshold")
    )
    bins = (
        binned.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy(*keys, "step")
        .agg(F.max("threshold").alias("threshold"), *summed_counts())
    )
    running_window = Window.partitionBy(*keys).orderBy(desc("step"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = {"running": running_window, "total": total_window}
    count_cols = {
        f"{prefix}_{name}": F.sum(name).over(window)
        for prefix, window in windows.items()
        for name in COUNT_COLUMNS
    }
    return (
        bins.withColumns(count_cols)
        .filter(col("step") >= 0)
        .select(*keys, "step", "threshold", *_roc_point_columns())
    )


def roc_at_thresholds(
    cases: DataFrame, groups: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ROC points at the given thresholds for each key in `groups`, indexed by `step` in ascending order."""
    if not thresholds:
        raise SettingsError("missing settings: thresholds")
    grid = constant_array(sorted(thresholds), "double")
    with_grid = (df.withColumn("thresholds", grid) for df in (cases, groups))
    return _roc_points_at_thresholds(*with_grid, groups.columns, len(thresholds))


def percentile_roc_curve(
    cases: DataFrame, key: str, num_thresholds: int = 100, accuracy: int = 1000
) -> DataFrame:
    """Compute a compact ROC curve with `num_thresholds` points per key, at evenly spaced score percentiles.

    Only the choice of thresholds is approximate, with a relative rank error of at most 1/accuracy. The
    counts and rates at those thresholds are exact.
    """
    percentiles = constant_array(
        [step / num_thresholds for step in range(1, num_thresholds + 1)], "double"
    )
    approx_thresholds = cases.groupBy(key).agg(
        percentile_approx("score", percentiles, accuracy).alias("thresholds")
    )
    # Checkpoint because sketch merging is non-deterministic and the thresholds are read twice.
    grids = storage.checkpoint(approx_thresholds)
    score_counts = cases.groupBy(key, "score").agg(*summed_counts())
    with_grid = salted_join(
        score_counts, grids, key, ["score"], "inner", hot=find_hot_keys(cases, key)
    )
    return _roc_points_at_thresholds(
        with_grid, grids, [key], num_thresholds
    ).withColumn("step", col("step") + 1)


def approximate_roc_auc(
    cases: DataFrame,
    keys: Sequence[str],
    num_quantiles: int = 400,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute label counts and an approximate `au_roc` in one pass over single-example cases, without sorting them.

    Each label's scores are summarised by evenly spaced quantiles from a mergeable sketch. The CDF
    error is at most 1/(2 * num_quantiles) + 1/accuracy, even for clustered or tied scores,
    and the AUC error is at most twice that.
    """
    percentiles = constant_array(
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)], "double"
    )
    sketches = [
        percentile_approx(when(col(name) > 0, col("score")), percentiles, accuracy)
        for name in COUNT_COLUMNS
    ]
    summary = cases.groupBy(*keys).agg(
        struct(*summed_counts()).alias("counts"), concat(*sketches).alias("points")
    )
    points = summary.select(
        *keys, "counts", posexplode_outer("points").alias("point_no", "score")
    )
    quantile_cases = points.select(
        *keys, "counts", "score", *label_counts(col("point_no") < num_quantiles)
    )
    score_counts = quantile_cases.groupBy(*keys, "counts", "score").agg(
        *summed_counts()
    )
    running_window = Window.partitionBy(*keys).orderBy(desc("score"))
    cumulative_counts = score_counts.withColumn(
        "running_positives", F.sum("positives").over(running_window)
    )
    return (
        cumulative_counts.groupBy(*keys, "counts")
        .agg(roc_auc().alias("au_roc"))
        .select(*keys, "counts.*", "au_roc")
    )

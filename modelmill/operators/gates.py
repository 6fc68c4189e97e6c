"""Model quality gates: compare metrics against fixed thresholds or against the incumbent model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    lit,
    map_contains_key,
    struct,
    when,
)

from modelmill.functions.json_values import as_number, with_parsed_json
from modelmill.operators.ordering import with_preceding_max
from modelmill.operators.run_results import first_evaluation
from modelmill.session import create_local_df

# The only metrics checked by the threshold gate, in ascending order.
GATED_METRICS = ("auPrc", "auRoc")
COMPARISON_KEYS = ("job_name", "metric_name", "greater_is_better")
CHALLENGER_COLUMNS = ("started_at", *COMPARISON_KEYS, "metric", "model_uri")


def with_threshold_decision(
    df: DataFrame, thresholds_json: Column, evaluation_json: Column
) -> DataFrame:
    """Add `decision` ('true', 'false' or 'error') and the list of `failed_metrics`.

    A metric equal to its threshold passes. The decision is 'error' if either JSON document cannot be
    parsed, or if a gated metric has a threshold but is missing or non-numeric in either document.
    """
    parsed = with_parsed_json(
        with_parsed_json(df, "_minimums", thresholds_json), "_measured", evaluation_json
    )
    thresholds = col("_minimums")
    metrics = col("_measured")
    gated_names = F.filter(
        lit(list(GATED_METRICS)), lambda name: map_contains_key(thresholds, name)
    )

    def is_below_threshold(name: Column) -> Column:
        return as_number(metrics[name]) < as_number(thresholds[name])

    is_parsed = thresholds.isNotNull() & metrics.isNotNull()
    is_comparable = forall(
        gated_names, lambda name: is_below_threshold(name).isNotNull()
    )
    compared = parsed.withColumn(
        "failed_metrics",
        when(is_parsed & is_comparable, F.filter(gated_names, is_below_threshold)),
    )
    decision = coalesce(
        (array_size("failed_metrics") == 0).cast("string"), lit("error")
    )
    return compared.select(*df.columns, decision.alias("decision"), "failed_metrics")


def threshold_decisions(runs: DataFrame) -> DataFrame:
    """Apply the threshold gate to the first stored evaluation of every run that has thresholds."""
    decisions = with_threshold_decision(
        runs.dropna(subset="thresholds_json"),
        col("thresholds_json"),
        first_evaluation(),
    )
    return decisions.select("run_id", "decision", "failed_metrics")


def signed_metric(metric: Column, greater_is_better: Column) -> Column:
    """Return the metric, negated if necessary so that higher is always better."""
    return when(greater_is_better, metric).otherwise(-metric)


def meets_or_beats_incumbent(
    metric: Column, incumbent_metric: Column, greater_is_better: Column
) -> Column:
    """Return true if `incumbent_metric` is null, or if `metric` is non-null and at least as good; otherwise false."""
    is_at_least_as_good = signed_metric(metric, greater_is_better) >= signed_metric(
        incumbent_metric, greater_is_better
    )
    return incumbent_metric.isNull() | coalesce(is_at_least_as_good, lit(False))


def is_accepted(
    spark: SparkSession,
    metric: float | None,
    incumbent_metric: float | None,
    greater_is_better: bool = True,
) -> bool:
    """Evaluate `meets_or_beats_incumbent` for the single model of a running job."""
    comparison = create_local_df(
        spark, [(metric, incumbent_metric)], "metric double, incumbent double"
    )
    return comparison.select(
        meets_or_beats_incumbent(
            col("metric"), col("incumbent"), lit(greater_is_better)
        )
    ).first()[0]


def with_challenger_decision(
    runs: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    metric: Column,
    greater_is_better: Column,
) -> DataFrame:
    """Evaluate each group's runs in order, adding `incumbent` (its `sort_key`), `incumbent_metric` and `accepted`.

    Each decision depends on the earlier ones, but a running maximum avoids a loop. An accepted run
    is at least as good as all earlier runs, so the incumbent is always the best preceding run. The
    latest run wins ties, including ties between runs without a metric.
    """
    ranking_key = struct(
        signed_metric(metric, greater_is_better).alias("merit"),
        sort_key.alias("place"),
        metric.alias("metric"),
    )
    runs_with_incumbent = with_preceding_max(
        runs, keys, sort_key, ranking_key, "_holder"
    )
    decision_cols = {
        "incumbent": col("_holder.place"),
        "incumbent_metric": col("_holder.metric"),
        "accepted": meets_or_beats_incumbent(
            metric, col("_holder.metric"), greater_is_better
        ),
    }
    return runs_with_incumbent.withColumns(decision_cols).drop("_holder")


def review_decisions(challengers: DataFrame) -> DataFrame:
    """Apply the challenger gate to runs with `CHALLENGER_COLUMNS`, grouped by job, metric name and direction."""
    sort_key = struct("started_at", "run_id")
    decisions = with_challenger_decision(
        challengers, COMPARISON_KEYS, sort_key, col("metric"), col("greater_is_better")
    )
    incumbent_run_id = col("incumbent.run_id").alias("incumbent_run_id")
    return decisions.select(
        "run_id",
        "metric",
        incumbent_run_id,
        "incumbent_metric",
        "accepted",
        "model_uri",
    )

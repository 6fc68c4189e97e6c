"""Labels and features from exported e-commerce sessions."""

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from modelmill.learning.features import Features
from modelmill.sources.shards import SuffixRange, in_range

# Shard date ranges for the purchase model's training, evaluation and prediction. Bounds are inclusive,
# so shard 20170801 belongs to two windows.
TRAIN_WINDOW = ("20160801", "20170630")
EVALUATE_WINDOW = ("20170701", "20170801")
PREDICT_WINDOW = ("20170801", "20170901")
WINDOWS = {
    "train": TRAIN_WINDOW,
    "evaluate": EVALUATE_WINDOW,
    "predict": PREDICT_WINDOW,
}

SESSION_FEATURES = Features(
    numeric=("pageviews",), categorical=("os", "is_mobile", "country")
)


def purchase_label() -> Column:
    """Return 1 if the session's transaction count is non-null (including 0), otherwise 0."""
    return col("totals.transactions").isNotNull().cast("int").alias("label")


def session_features() -> list[Column]:
    """Return the four feature columns. Only `is_mobile` stays nullable, because it has no neutral default."""
    return [
        coalesce("device.operating_system", lit("")).alias("os"),
        col("device.is_mobile").alias("is_mobile"),
        coalesce("geo_network.country", lit("")).alias("country"),
        coalesce("totals.pageviews", lit(0)).alias("pageviews"),
    ]


def labelled_sessions(sessions: DataFrame, window: SuffixRange) -> DataFrame:
    """Return the label and features of the sessions in a date window."""
    return sessions.filter(in_range(window)).select(
        purchase_label(), *session_features()
    )


def sessions_to_score(sessions: DataFrame, window: SuffixRange) -> DataFrame:
    """Return the id and features of the sessions in a date window, without the label."""
    return sessions.filter(in_range(window)).select("session_id", *session_features())


def window_features(
    sessions: DataFrame,
    windows: Mapping[str, SuffixRange] = WINDOWS,
    unlabelled_window: str = "predict",
) -> DataFrame:
    """Return one row per session and matching window in a single scan. The label is null in `unlabelled_window`."""
    in_any_window = functools.reduce(operator.or_, map(in_range, windows.values()))
    window_names = array(
        *[when(in_range(window), name) for name, window in windows.items()]
    )
    features = (
        sessions.filter(in_any_window)
        .select(
            explode(window_names).alias("window_name"),
            "session_id",
            purchase_label(),
            *session_features()
        )
        .dropna(subset="window_name")
    )
    return features.withColumn(
        "label", when(col("window_name") != unlabelled_window, col("label"))
    )


def summarise_shards(sessions: DataFrame) -> DataFrame:
    """Count rows, distinct sessions and distinct visitors per shard."""
    return sessions.groupBy("suffix").agg(
        count("*").alias("row_count"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("visitor_id").alias("visitors"),
    )

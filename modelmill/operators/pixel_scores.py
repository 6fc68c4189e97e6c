"""Masks and metrics from the logged per-pixel scores of segmentation runs.

Tiles are exploded into pixels and partially aggregated into confusion matrix cells within one
whole-stage codegen stage, so only the cells are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from modelmill import storage
from modelmill.functions.arrays import all_finite, all_in_range, argmax
from modelmill.functions.numbers import finite_or_default, total
from modelmill.operators.confusion import Confusion, run_summaries


def filter_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Return the tiles with in-range ground truth labels and a finite score for every pixel and channel."""
    channels = col("channels")
    return tiles.filter(
        (channels >= 1)
        & (size("scores") == size("truth").cast("bigint") * channels)
        & all_in_range(col("truth"), greatest(channels, lit(2)) - 1)
        & all_finite(col("scores"))
    )


def _scores_for_pixel(pixel_index: Column) -> Column:
    return F.slice("scores", pixel_index * col("channels") + 1, col("channels"))


def _predicted_class(scores: Column) -> Column:
    """Threshold a single channel as the probability of class 1, or take the argmax of per-class scores."""
    return when(col("channels") == 1, (scores[0] > 0.5).cast("int")).otherwise(
        argmax(scores)
    )


def predicted_masks(tiles: DataFrame) -> DataFrame:
    """Return the `predicted_mask` of each valid tile, with one class index per pixel."""
    pixel_scores = transform(
        "truth", lambda _, pixel_index: _scores_for_pixel(pixel_index)
    )
    mask = transform(pixel_scores, _predicted_class).alias("predicted_mask")
    return filter_valid_tiles(tiles).select("run_id", "example_id", mask)


def _cross_entropy(logits: Column, true_index: Column) -> Column:
    """Compute softmax cross-entropy, using the log-sum-exp trick to keep exp() from overflowing."""
    max_logit = col("highest")
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return max_logit - logits[true_index] + log(sum_exp)


def pixel_cells(tiles: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Aggregate the pixels of valid tiles into confusion matrix cells. Supports batch and streaming input.

    Each cell has `examples` (the pixel count), `total_weight`, the summed `loss`, the number of `tiles`
    whose first pixel falls in it and the maximum `channels`. Spark prunes unused aggregates.
    """
    pixels = (
        filter_valid_tiles(tiles)
        .select("*", posexplode("truth").alias("pixel", "true_class"))
        .withColumns(
            {
                "logits": _scores_for_pixel(col("pixel")),
                "true_index": col("true_class").cast("int"),
            }
        )
        .withColumn("highest", array_max("logits").cast("double"))
    )
    return pixels.groupBy(
        *keys, "true_index", _predicted_class(col("logits")).alias("predicted_index")
    ).agg(
        count("*").alias("examples"),
        F.sum(finite_or_default(col("weight"), 1.0)).alias("total_weight"),
        F.sum(_cross_entropy(col("logits"), col("true_index"))).alias("loss"),
        count_if(col("pixel") == 0).alias("tiles"),
        F.max("channels").alias("channels"),
    )


def _multi_class_cells(tiles: DataFrame) -> DataFrame:
    return pixel_cells(tiles.filter(col("channels") >= 2))


def pixel_confusion(tiles: DataFrame) -> Confusion:
    """Compute the pixel-level confusion matrix of each run, using class indices as class names."""
    cells = storage.checkpoint(pixel_cells(tiles).drop("total_weight", "loss", "tiles"))
    class_indices = sequence(lit(0), greatest(F.max("channels"), lit(2)) - 1)
    runs = cells.groupBy("run_id").agg(
        class_indices.cast("array<string>").alias("class_names")
    )
    return Confusion(cells.drop("channels"), runs)


def logit_metrics(tiles: DataFrame) -> DataFrame:
    """Compute `pixels`, mean `loss`, `accuracy` and `mean_iou` per run, over tiles with two or more channels."""
    runs = run_summaries(
        _multi_class_cells(tiles), also_sum=("loss",)
    ).withColumnRenamed("examples", "pixels")
    return runs.select(
        "run_id",
        "pixels",
        (col("loss") / col("pixels")).alias("loss"),
        "accuracy",
        "mean_iou",
    )


def weighted_mean_iou(tiles: DataFrame) -> DataFrame:
    """Compute `valid_classes` and `mean_iou` per run, weighting each pixel by its tile's weight."""
    return run_summaries(_multi_class_cells(tiles), "total_weight").select(
        "run_id", "valid_classes", "mean_iou"
    )


def binary_mean_iou(tiles: DataFrame) -> DataFrame:
    """Compute foreground, background and mean IoU per run, over single-channel tiles."""

    def count_pixels(condition: Column) -> Column:
        return total(when(condition, col("examples")))

    def iou(class_index: int) -> Column:
        is_actual = col("true_index") == class_index
        is_predicted = col("predicted_index") == class_index
        return try_divide(
            count_pixels(is_actual & is_predicted),
            count_pixels(is_actual | is_predicted),
        )

    foreground_iou, background_iou = iou(1), iou(0)
    return (
        pixel_cells(tiles.filter(col("channels") == 1))
        .groupBy("run_id")
        .agg(
            F.sum("examples").alias("pixels"),
            foreground_iou.alias("foreground_iou"),
            background_iou.alias("background_iou"),
            coalesce(
                (foreground_iou + background_iou) / 2, foreground_iou, background_iou
            ).alias("mean_iou"),
        )
    )

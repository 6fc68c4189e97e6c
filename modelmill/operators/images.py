"""Validation, decoding, resizing and colour statistics for stored and uploaded images."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from modelmill import storage
from modelmill.functions.json_values import with_column_evaluated_once
from modelmill.functions.naming import uri_bucket
from modelmill.functions.pixels import (
    colour_at,
    is_valid_image,
    pixel_offsets,
    unpack_colour,
)
from modelmill.functions.png import decode_png
from modelmill.functions.resizing import Size, resize_and_scale
from modelmill.operators.skew import prefilter_by_keys
from modelmill.session import repartition_small_scan

CLASSIFIER_SIZE = (32, 32)


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return `uri`, `height`, `width` and `pixels` for images whose pixel data matches their declared size."""
    is_valid = is_valid_image(col("pixels"), col("height"), col("width"))
    return images.filter(is_valid).select("uri", "height", "width", "pixels")


def build_model_inputs(
    images: DataFrame, referenced_uris: DataFrame, inputs: Column
) -> DataFrame:
    """Return `uri` and `inputs` for the valid images in `referenced_uris`; other valid images may be included.

    The result is checkpointed so a training job reads the pixels once, at the source, then uses the much smaller inputs.
    """
    prefiltered = prefilter_by_keys(
        repartition_small_scan(filter_valid_images(images)), referenced_uris, "uri"
    )
    return storage.checkpoint(prefiltered.select("uri", inputs.alias("inputs")))


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode each uploaded PNG file. Corrupt files get `readable` set to false and null image fields."""
    decoded = with_column_evaluated_once(
        repartition_small_scan(uploads.select("uri", "file_bytes")),
        "image",
        decode_png("file_bytes"),
    )
    return decoded.select("uri", col("image").isNotNull().alias("readable"), "image.*")


def scale_images(images: DataFrame, size: Size = CLASSIFIER_SIZE) -> DataFrame:
    """Return the `scaled_pixels` of every valid image, resized to the model's input size."""
    scaled = resize_and_scale("pixels", "width", size=size).alias("scaled_pixels")
    return repartition_small_scan(filter_valid_images(images)).select("uri", scaled)


def _explode_pixels(images: DataFrame) -> DataFrame:
    """Explode `pixels` into one row per pixel, with its `start` offset and packed `colour`."""
    pixels = col("pixels")
    exploded = images.withColumn("start", explode(pixel_offsets(pixels)))
    return exploded.withColumn("colour", colour_at(pixels, col("start"))).drop("pixels")


def count_pixels_by_colour(images: DataFrame) -> DataFrame:
    """Count the `pixels` of each colour in each valid image."""
    counts = (
        _explode_pixels(filter_valid_images(images))
        .groupBy("uri", "colour")
        .agg(count("*").alias("pixels"))
    )
    return counts.select("uri", *unpack_colour(col("colour")), "pixels")


def estimate_distinct_colours(images: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count valid `images`, their `pixels` and their approximate distinct `colours` per storage bucket.

    The estimate uses a HyperLogLog sketch; 14 bits give a standard error of 0.8%.
    """
    return (
        _explode_pixels(
            filter_valid_images(images).select(
                uri_bucket(col("uri")).alias("bucket"), "pixels"
            )
        )
        .groupBy("bucket")
        .agg(
            count_if(col("start") == 0).alias("images"),
            count("*").alias("pixels"),
            hll_sketch_estimate(hll_sketch_agg("colour", sketch_bits)).alias("colours"),
        )
    )

"""Validation and transforms for square land-cover patches labelled by two annotators."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from modelmill import storage
from modelmill.errors import raise_on_invalid_rows
from modelmill.functions.arrays import all_finite
from modelmill.functions.legend import (
    LEGEND,
    get_distinct_classes,
    legend_entries,
    mask_checksum,
    mask_to_rgb_values,
)
from modelmill.functions.numbers import total, integer_divide
from modelmill.functions.pixels import interleave
from modelmill.operators.skew import salted_join
from modelmill.session import create_local_df

BANDS = ("r", "g", "b")
LABEL_PLANES = ("label_1", "label_2")
PLANES = (*BANDS, *LABEL_PLANES)

WRONG_SHAPE, BAD_VALUES, SOUND = CONDITIONS = ("wrong_shape", "bad_values", "sound")


def _pixel_count() -> Column:
    return col("side").cast("bigint") * col("side")


def patch_validation_status() -> Column:
    """Return 'wrong_shape' unless every plane has side * side values, then 'sound' if all are finite, else 'bad_values'."""
    has_valid_shape = functools.reduce(
        operator.and_,
        [size(plane) == _pixel_count() for plane in PLANES],
        col("side") >= 1,
    )
    is_finite = functools.reduce(
        operator.and_, [all_finite(col(plane)) for plane in PLANES]
    )
    return when(
        has_valid_shape, when(is_finite, SOUND).otherwise(BAD_VALUES)
    ).otherwise(WRONG_SHAPE)


def filter_valid_patches(patches: DataFrame) -> DataFrame:
    """Return the patches whose five planes have the declared shape and only finite values."""
    return patches.filter(patch_validation_status() == SOUND)


def validate_patches(
    patches: DataFrame, strict: bool = False, checksums: bool = False
) -> DataFrame:
    """Return each patch's validation `condition`, without its planes. Strict mode raises on a shape mismatch.

    With `checksums`, the same scan also summarises both `masks` for `build_mask_index`.
    """
    validation_cols = [
        patch_validation_status().alias("condition"),
        *([_mask_summaries().alias("masks")] if checksums else []),
    ]
    validated = storage.checkpoint(
        patches.select("patch_id", "source_file", "side", *validation_cols)
    )
    if strict:
        raise_on_invalid_rows(
            validated.filter(col("condition") == WRONG_SHAPE),
            "a patch does not have its declared shape",
        )
    return validated


def get_invalid_patches(validated: DataFrame) -> DataFrame:
    """Return the patches that failed validation, with the failure `reason`."""
    invalid = validated.filter(col("condition") != SOUND)
    return invalid.select(
        "patch_id", "source_file", "side", col("condition").alias("reason")
    )


def summarise_files(validated: DataFrame) -> DataFrame:
    """Count each file's patches by validation status, and the pixels in its valid patches."""
    condition = col("condition")
    return validated.groupBy("source_file").agg(
        F.count("*").alias("patches"),
        *[count_if(condition == name).alias(name) for name in CONDITIONS],
        total(when(condition == SOUND, _pixel_count())).alias("sound_pixels"),
    )


def _explode_annotators(patches: DataFrame) -> DataFrame:
    annotations = [
        struct(lit(annotator).alias("annotator"), col(plane).alias("mask"))
        for annotator, plane in enumerate(LABEL_PLANES, start=1)
    ]
    return patches.select("*", inline(array(*annotations))).drop(*LABEL_PLANES)


def explode_annotations(patches: DataFrame) -> DataFrame:
    """Explode each valid patch into one row per `annotator`, with that annotator's label plane as `mask`."""
    return _explode_annotators(filter_valid_patches(patches))


def build_training_examples(patches: DataFrame) -> DataFrame:
    """Build one example per valid patch and annotator, interleaving the bands into `image` once per patch."""
    image = interleave(*map(col, BANDS)).alias("image")
    with_image = filter_valid_patches(patches).select(
        "patch_id", "side", image, *LABEL_PLANES
    )
    return _explode_annotators(with_image).select(
        "patch_id", "annotator", "side", "image", "mask"
    )


def preview_examples(patches: DataFrame, count: int = 1) -> DataFrame:
    """Return the shapes of the first `count` examples by id, as a sanity check before a long run."""
    sorted_examples = (
        explode_annotations(patches)
        .select("patch_id", "annotator", "source_file", "side")
        .orderBy("patch_id", "annotator")
    )
    channel_counts = {"image_shape": len(BANDS), "mask_shape": 1}
    shapes = {
        name: array("side", "side", lit(channels))
        for name, channels in channel_counts.items()
    }
    return sorted_examples.limit(count).withColumns(shapes).drop("side")


def explode_pixels(patches: DataFrame) -> DataFrame:
    """Explode valid patches into one row per pixel, with `y`, `x` and the values of the five planes."""
    position, side = col("position"), col("side")
    return (
        filter_valid_patches(patches)
        .select(
            "patch_id", side, posexplode(arrays_zip(*PLANES)).alias("position", "pixel")
        )
        .withColumns(
            {"y": integer_divide(position, side).cast("int"), "x": position % side}
        )
        .select("patch_id", "y", "x", "pixel.*")
    )


def annotator_confusion(patches: DataFrame) -> DataFrame:
    """Compute the pixel-level confusion matrix between the two annotators over all pairs of legend classes."""

    def to_class_index(plane: str) -> Column:
        class_index = col(plane).try_cast("int")
        return when(class_index.between(0, len(LEGEND) - 1), class_index)

    counts = (
        filter_valid_patches(patches)
        .select(inline(arrays_zip(*LABEL_PLANES)))
        .groupBy(
            to_class_index("label_1").alias("class_1"),
            to_class_index("label_2").alias("class_2"),
        )
        .agg(F.count("*").alias("pixels"))
    )
    class_pairs = [
        (class_1, class_2, name_1, name_2)
        for class_1, name_1 in enumerate(LEGEND)
        for class_2, name_2 in enumerate(LEGEND)
    ]
    matrix = create_local_df(
        patches.sparkSession,
        class_pairs,
        "class_1 int, class_2 int, name_1 string, name_2 string",
    )
    return matrix.join(counts, ["class_1", "class_2"], "left").fillna({"pixels": 0})


def colourise_masks(patches: DataFrame) -> DataFrame:
    """Render each mask in legend colours as `painted`, and list the numbers and names of its classes."""
    mask = col("mask")
    colourised = explode_annotations(patches).select(
        "patch_id",
        "annotator",
        mask_to_rgb_values(mask).alias("painted"),
        get_distinct_classes(mask).alias("class_numbers"),
    )
    return colourised.withColumn(
        "class_names", legend_entries(col("class_numbers"))["name"]
    )


def _mask_summaries() -> Column:
    def summarise_mask(annotator: int, mask: Column) -> Column:
        checksum = mask_checksum(mask).alias("mask_md5")
        classes = get_distinct_classes(mask).alias("class_numbers")
        return struct(lit(annotator).alias("annotator"), checksum, classes)

    return array(
        *[
            summarise_mask(annotator, col(plane))
            for annotator, plane in enumerate(LABEL_PLANES, start=1)
        ]
    )


def build_mask_index(validated: DataFrame) -> DataFrame:
    """Return each valid mask's checksum and classes, with the size and first occurrence of its duplicate group.

    Expects the output of `validate_patches` with `checksums=True`. Only mask summaries are shuffled, and
    groups are reduced by aggregation, so a blank mask with millions of copies does not cause skew.
    """
    masks = validated.filter(col("condition") == SOUND).select(
        "patch_id", "source_file", inline("masks")
    )
    mask_id = struct("patch_id", "annotator")
    checksum_groups = masks.groupBy("mask_md5").agg(
        F.min(mask_id).alias("first"), F.count("*").alias("copies")
    )
    duplicate_cols = {
        "first_patch_id": col("first.patch_id"),
        "first_annotator": col("first.annotator"),
        "is_duplicate": mask_id != col("first"),
    }
    return (
        salted_join(masks, checksum_groups, "mask_md5", ["patch_id"], "inner")
        .withColumns(duplicate_cols)
        .drop("first")
    )


def find_duplicate_masks(mask_index: DataFrame, strict: bool = False) -> DataFrame:
    """Return duplicate masks, each with its first occurrence. Strict mode raises if any exist."""
    columns = (
        "patch_id",
        "annotator",
        "mask_md5",
        "first_patch_id",
        "first_annotator",
        "copies",
    )
    duplicates = mask_index.filter("is_duplicate").select(*columns)
    if strict:
        raise_on_invalid_rows(duplicates, "a mask repeats an earlier one")
    return duplicates

"""Build class masks and model-ready examples from segmentation manifests and colour masks.

The functions take *parsed* image_mask lines, as returned by `examples.parse_and_materialise`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_set,
    exists,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    reverse,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from modelmill import storage
from modelmill.functions.arrays import constant_array, index_of
from modelmill.functions.numbers import seeded_uniform, total
from modelmill.functions.pixels import (
    CHANNELS,
    colour_at,
    flip_horizontal,
    pack_colour,
    pixel_offsets,
)
from modelmill.functions.resizing import Size, segmentation_example
from modelmill.operators.examples import LINEAGE_COLUMNS, OK, is_ok, require_all_ok
from modelmill.operators.images import count_pixels_by_colour, filter_valid_images
from modelmill.operators.ordering import with_row_index
from modelmill.operators.skew import find_hot_keys, salted_join, prefilter_by_keys
from modelmill.operators.splits import DEFAULT_SEED, TRAINING
from modelmill.session import create_local_df

BACKGROUND = "background"
SEGMENTATION_SIZE = (128, 128)
# Vocabularies up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_CLASSES = 1000

ImageJoin = Callable[[DataFrame, str, str], DataFrame]


def build_class_vocabulary(parsed: DataFrame) -> DataFrame:
    """Return `class_name`, `class_index` and `line_count` for each class in the training lines.

    Background is always class 0, even if no line lists it. The other names follow in code point order.
    """
    training = parsed.filter(col("ml_use") == TRAINING)
    class_names = training.select(
        explode(array_distinct("colours.name")).alias("class_name"),
        lit(1).alias("lines"),
    )
    background = create_local_df(
        parsed.sparkSession, [(BACKGROUND, 0)], "class_name string, lines int"
    )
    counts = (
        class_names.unionByName(background)
        .groupBy("class_name")
        .agg(total("lines").alias("line_count"))
    )
    sort_key = struct(
        (col("class_name") != BACKGROUND).alias("is_object"), "class_name"
    )
    indexed = with_row_index(storage.checkpoint(counts), [], sort_key, "class_index")
    return indexed.select("class_name", col("class_index").cast("int"), "line_count")


def _make_image_joiner(
    manifest: DataFrame, images: DataFrame, *uri_cols: str
) -> ImageJoin:
    """Return a function that joins valid images on a URI column, adding each as a struct (null if unmatched).

    The images are prefiltered and salted identically for every URI column, so Spark reads and
    shuffles them only once.
    """
    referenced_uris = manifest.select(explode(array(*uri_cols)).alias("_uri"))
    valid_images = (
        filter_valid_images(images)
        .select("uri", struct("height", "width", "pixels"))
        .toDF("_uri", "_image")
    )
    prefiltered = prefilter_by_keys(valid_images, referenced_uris, "_uri")
    hot_keys = find_hot_keys(referenced_uris, "_uri", bulky=True)

    def with_image(lines: DataFrame, uri_col: str, output_col: str) -> DataFrame:
        joined = salted_join(
            lines.withColumn("_uri", col(uri_col)),
            prefiltered,
            "_uri",
            ["line_id"],
            bulky=True,
            hot=hot_keys,
        )
        return joined.select(*lines.columns, col("_image").alias(output_col))

    return with_image


def _with_class_indices(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `_numbers`, the class index of each entry in `_names`, or null for out-of-vocabulary names."""
    classes = vocabulary.select("class_name", "class_index")
    class_rows = classes.orderBy("class_index").take(MAX_INLINE_CLASSES + 1)
    if len(class_rows) <= MAX_INLINE_CLASSES:
        entries = constant_array(
            [row.asDict() for row in class_rows],
            "struct<class_name: string, class_index: int>",
        )
        return lines.withColumn(
            "_numbers",
            transform("_names", lambda name: map_from_entries(entries)[name]),
        )
    names = lines.select(
        "line_id", posexplode("_names").alias("position", "class_name")
    )
    ordered_indices = sort_array(collect_set(struct("position", "class_index")))[
        "class_index"
    ]
    class_indices = (
        salted_join(names, classes, "class_name", ["line_id"])
        .groupBy("line_id")
        .agg(ordered_indices.alias("_numbers"))
    )
    return lines.join(class_indices, "line_id", "left")


def _with_palette(parsed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace `colours` with packed `_colours` and their class indices `_numbers`; lookups use the first match.

    A duplicate name keeps its first position and its last colour. If several names then share a
    colour, the last name takes precedence.
    """

    def get_last_colour(name: Column) -> Column:
        entry = get("_backwards", index_of(col("_backwards.name"), name))
        return pack_colour(*[entry[channel] for channel in CHANNELS])

    temp_cols = {
        "_names": reverse(array_distinct("colours.name")),
        "_backwards": reverse("colours"),
    }
    indexed = _with_class_indices(parsed.withColumns(temp_cols), vocabulary)
    return indexed.withColumn("_colours", transform("_names", get_last_colour)).drop(
        "colours", *temp_cols
    )


def _map_colours_to_classes(
    parsed: DataFrame, with_image: ImageJoin, vocabulary: DataFrame
) -> DataFrame:
    status = (
        when(~col("well_formed"), "malformed")
        .when(col("mask").isNull(), "missing_mask")
        .when(exists("_numbers", isnull), "unknown_label")
        .otherwise(OK)
    )
    pixels = col("mask.pixels")

    def class_at(offset: Column) -> Column:
        palette_index = (
            array_position("_colours", colour_at(pixels, offset)).cast("int") - 1
        )
        return zeroifnull(get("_numbers", palette_index))

    class_mask = transform(pixel_offsets(pixels), class_at)
    mask_cols = {
        "height": col("mask.height"),
        "width": col("mask.width"),
        "class_mask": class_mask,
    }
    output_cols = [
        when(is_ok(), value).alias(name) for name, value in mask_cols.items()
    ]
    validated = with_image(
        _with_palette(parsed, vocabulary), "mask_uri", "mask"
    ).withColumn("status", status)
    return validated.select(*LINEAGE_COLUMNS, "ml_use", "uri", "status", *output_cols)


def build_class_masks(
    parsed: DataFrame, images: DataFrame, vocabulary: DataFrame, strict: bool = False
) -> DataFrame:
    """Return every line with its `status`, plus the mask's `height`, `width` and `class_mask` for valid lines.

    Colours are mapped using each line's own palette; unlisted colours map to background.
    Strict mode raises an error if any line is invalid.
    """
    class_masks = _map_colours_to_classes(
        parsed, _make_image_joiner(parsed, images, "mask_uri"), vocabulary
    )
    if strict:
        require_all_ok(class_masks)
    return class_masks


def build_segmentation_examples(
    parsed: DataFrame,
    images: DataFrame,
    vocabulary: DataFrame,
    size: Size = SEGMENTATION_SIZE,
) -> DataFrame:
    """Return every line with its `status`, plus the scaled `image` and class `mask` at `size` for valid lines.

    Both are packed; use `packing.unpack_example` to get the tensors. `channel_means` and `class_pixels`
    summarize each example, so a dataset can be validated without rereading the tensors.
    """
    with_image = _make_image_joiner(parsed, images, "uri", "mask_uri")
    joined = with_image(
        _map_colours_to_classes(parsed, with_image, vocabulary), "uri", "photo"
    )
    status = when(is_ok() & col("photo").isNull(), "missing_image").otherwise(
        col("status")
    )
    example = segmentation_example(
        "photo.pixels",
        "photo.width",
        "class_mask",
        "width",
        size=size,
        classes=vocabulary.count(),
    )
    lines = joined.withColumns(
        {"status": status, "image_uri": col("uri"), "example": example}
    )
    return lines.select(*LINEAGE_COLUMNS, "ml_use", "image_uri", "status", "example.*")


def is_flipped(epoch: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a seeded random flag that is true with probability 0.5, drawn per `line_id` and epoch."""
    return seeded_uniform(seed, lit(epoch), "line_id") < 0.5


def random_flip_pairs(
    parsed: DataFrame, images: DataFrame, epoch: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply one epoch's random horizontal flips to the training pairs, flipping each image and its colour mask together."""
    training = parsed.filter(col("ml_use") == TRAINING).select(
        "line_id", col("uri").alias("image_uri"), "mask_uri"
    )
    with_image = _make_image_joiner(training, images, "image_uri", "mask_uri")
    pairs = with_image(
        with_image(training, "mask_uri", "mask"), "image_uri", "image"
    ).dropna()

    def maybe_flip(name: str) -> Column:
        pixels = col(name)["pixels"]
        width = col(name)["width"]
        return (
            when(col("flipped"), flip_horizontal(pixels, width))
            .otherwise(pixels)
            .alias(f"{name}_pixels")
        )

    flagged = pairs.withColumn("flipped", is_flipped(epoch, seed))
    return flagged.select(
        *training.columns, "flipped", maybe_flip("image"), maybe_flip("mask")
    )


def mask_colours(parsed: DataFrame, images: DataFrame) -> DataFrame:
    """Count pixels by colour in each referenced mask, regardless of the colours declared in the manifest."""
    mask_uris = parsed.select(col("mask_uri").alias("uri")).distinct()
    return count_pixels_by_colour(
        images.join(mask_uris, "uri", "left_semi")
    ).withColumnRenamed("uri", "mask_uri")

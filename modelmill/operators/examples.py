"""Validate manifest lines against their class list and join them to the objects they reference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from modelmill import storage
from modelmill.errors import raise_on_invalid_rows
from modelmill.functions.arrays import constant_array, index_of, one_hot
from modelmill.operators.images import filter_valid_images
from modelmill.operators.skew import salted_join
from modelmill.sources.manifests import IMAGE_BOX, IMAGE_CLASS, TEXT_CLASS, parse_lines

# Class names of the two labelled datasets, ordered by class index.
FLOWER_CLASSES = ("daisy", "dandelion", "roses", "sunflowers", "tulips")
QUESTION_CLASSES = ("csharp", "java", "javascript", "python")

OK = "ok"
LINEAGE_COLUMNS = ("line_id", "source_file", "line_no")


def is_ok() -> Column:
    """Return whether a line's `status` marks it as a valid example."""
    return col("status") == OK


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lineage columns and `status` of each line that failed validation."""
    return validated.filter(~is_ok()).select(*LINEAGE_COLUMNS, "status")


def require_all_ok(validated: DataFrame) -> None:
    """Enforce strict mode: if any line failed validation, raise an error identifying one of them."""
    raise_on_invalid_rows(
        get_rejected_lines(validated), "a manifest line cannot be used"
    )


def parse_and_materialise(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's lines and checkpoint the result so downstream steps do not parse them again."""
    return storage.checkpoint(
        parse_lines(lines, dataset).drop("raw_line", "dataset", "written_at")
    )


def label_index(classes: Sequence[str]) -> Column:
    """Return the class index of a line's `label`, or null if it is not in `classes`."""
    return index_of(constant_array(classes, "string"), col("label"))


def _with_status(
    lines: DataFrame, classes: Sequence[str], object_exists: Column, missing_status: str
) -> DataFrame:
    status = (
        when(~col("well_formed"), "malformed")
        .when(label_index(classes).isNull(), "unknown_label")
        .when(~object_exists, missing_status)
        .otherwise(OK)
    )
    indexed = lines.withColumn("status", status).withColumn(
        "label_index", when(is_ok(), label_index(classes))
    )
    return indexed.withColumn(
        "one_hot", one_hot(col("label_index"), len(classes))
    ).drop("well_formed")


def _with_image_flag(lines: DataFrame, images: DataFrame) -> DataFrame:
    """Add `has_image`. `images` holds stored images (validated here) or `build_model_inputs` output (already valid)."""
    valid_images = images if "inputs" in images.columns else filter_valid_images(images)
    image_flags = valid_images.select("uri", lit(True).alias("has_image"))
    return salted_join(lines, image_flags, "uri", ["line_id"]).fillna(
        {"has_image": False}
    )


def validate_image_class_lines(
    lines: DataFrame, images: DataFrame, classes: Sequence[str] = FLOWER_CLASSES
) -> DataFrame:
    """Return every image_class line with its `status`, plus `label_index` and `one_hot` for valid lines."""
    flagged = _with_image_flag(parse_and_materialise(lines, IMAGE_CLASS), images)
    return _with_status(flagged, classes, col("has_image"), "missing_image").drop(
        "has_image"
    )


def validate_text_class_lines(
    lines: DataFrame, texts: DataFrame, classes: Sequence[str] = QUESTION_CLASSES
) -> DataFrame:
    """Return every text_class line with its `status`, plus `body`, `label_index` and `one_hot` for valid lines."""
    return validate_parsed_text_lines(
        parse_and_materialise(lines, TEXT_CLASS), texts, classes
    )


def validate_parsed_text_lines(
    parsed: DataFrame, texts: DataFrame, classes: Sequence[str] = QUESTION_CLASSES
) -> DataFrame:
    """Validate lines that are already parsed; see `validate_text_class_lines`."""
    joined = salted_join(
        parsed, texts.select("uri", "body"), "uri", ["line_id"], bulky=True
    )
    validated = _with_status(joined, classes, col("body").isNotNull(), "missing_text")
    return validated.withColumn("body", when(is_ok(), col("body")))


def text_load_counts(validated: DataFrame) -> DataFrame:
    """Count the manifest files, referenced text files, and loaded texts and labels per split of validated lines."""
    return validated.groupBy("ml_use").agg(
        count_distinct("source_file").alias("manifest_files"),
        count("uri").alias("files"),
        count_if(is_ok()).alias("texts"),
        count_if(col("status").isin(OK, "missing_text")).alias("labels"),
    )


def validate_image_box_lines(lines: DataFrame, images: DataFrame) -> DataFrame:
    """Return every image_box line with its `boxes`, `has_image` and a `status` of ok or malformed."""
    flagged = _with_image_flag(parse_and_materialise(lines, IMAGE_BOX), images)
    return flagged.withColumn(
        "status", when(col("well_formed"), OK).otherwise("malformed")
    )


def explode_boxes(validated: DataFrame) -> DataFrame:
    """Explode valid lines into one row per box. A line without boxes produces one row with `box_no` -1."""
    return (
        validated.filter(is_ok())
        .select(
            "line_id",
            "uri",
            "has_image",
            posexplode_outer("boxes").alias("box_no", "box"),
        )
        .fillna({"box_no": -1})
        .select(
            "line_id", "box_no", col("uri").alias("image_uri"), "box.*", "has_image"
        )
    )

"""Read and parse dataset manifests: CSV and JSON Lines files with one item and its annotation per line.

Lines are first loaded raw, with their source file and line number, so that malformed ones can be
quarantined and traced. `parse_lines` then parses each line using its dataset's declared layout.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    forall,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from modelmill import storage
from modelmill.errors import SettingsError
from modelmill.functions.json_values import (
    as_number,
    as_text,
    try_cast_variant,
    json_null_to_sql_null,
    with_parsed_json,
    with_column_evaluated_once,
)
from modelmill.functions.pixels import CHANNELS
from modelmill.operators.ordering import with_row_index

IMAGE_CLASS = "image_class"
TEXT_CLASS = "text_class"
IMAGE_BOX = "image_box"
IMAGE_MASK = "image_mask"
Paths = str | Sequence[str]

# The columns that parsing can add, with their types.
ITEM_FIELDS = {
    "uri": "string",
    "label": "string",
    "boxes": "array<struct<label: string, x_min: double, y_min: double, x_max: double, y_max: double>>",
    "mask_uri": "string",
    "colours": "array<struct<name: string, red: int, green: int, blue: int>>",
}
# Maps each bounding box coordinate column to its manifest JSON key.
BOX_COORDINATE_KEYS = {
    "x_min": "xMin",
    "y_min": "yMin",
    "x_max": "xMax",
    "y_max": "yMax",
}

_MASK_ANNOTATION = """struct<
    categoryMaskGcsUri: variant,
    annotationSpecColors: array<struct<
        displayName: variant, color: struct<red: variant, green: variant, blue: variant>>>>"""
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_COMPRESSION_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|zst)\z"

Fields = dict[str, Column]


def _parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields. Return null for malformed quoting, which Spark's CSV parser would accept."""
    terminated_line = concat(line, lit(","))

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"), 1), unquote
    )
    return when(terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z"), fields)


def _parse_classification_json(uri_key: str, document: Column) -> Fields:
    first_annotation = get(document["classificationAnnotations"], 0)
    return {
        "uri": as_text(document[uri_key]),
        "label": as_text(first_annotation["displayName"]),
    }


def _parse_boxes_json(document: Column) -> Fields:
    def parse_box(entry: Column) -> Column:
        coords = [
            as_number(entry[key]).alias(name)
            for name, key in BOX_COORDINATE_KEYS.items()
        ]
        return struct(as_text(entry["displayName"]).alias("label"), *coords)

    return {
        "uri": as_text(document["imageGcsUri"]),
        "boxes": transform(document["boundingBoxAnnotations"], parse_box),
    }


def _parse_boxes_csv(cells: Fields) -> Fields:
    coords = [
        when(cells[name].rlike(_DECIMAL_PATTERN), cells[name].try_cast("double")).alias(
            name
        )
        for name in BOX_COORDINATE_KEYS
    ]
    return {
        "uri": cells["uri"],
        "boxes": array(struct(cells["label"].alias("label"), *coords)),
    }


def _parse_mask_json(document: Column) -> Fields:
    raw_annotation = coalesce(
        json_null_to_sql_null(document["maskAnnotation"]),
        document["segmentationAnnotation"],
    )
    annotation = try_cast_variant(raw_annotation, _MASK_ANNOTATION)

    def to_byte(intensity: Column) -> Column:
        return when(intensity.between(0, 1), floor(intensity * 255).try_cast("int"))

    def parse_colour(entry: Column) -> Column:
        channels = [
            to_byte(as_number(entry["color"][name])).alias(name) for name in CHANNELS
        ]
        return struct(as_text(entry["displayName"]).alias("name"), *channels)

    return {
        "uri": as_text(document["imageGcsUri"]),
        "mask_uri": as_text(annotation["categoryMaskGcsUri"]),
        "colours": transform(annotation["annotationSpecColors"], parse_colour),
    }


def _is_valid_box(box: Column) -> Column:
    def is_valid_range(min_field: str, max_field: str) -> Column:
        return (
            (box[min_field] >= 0)
            & (box[min_field] < box[max_field])
            & (box[max_field] <= 1)
        )

    return (
        (box["label"] != "")
        & is_valid_range("x_min", "x_max")
        & is_valid_range("y_min", "y_max")
    )


def _is_valid_colour(colour: Column) -> Column:
    return (colour["name"] != "") & (
        colour["red"] + colour["green"] + colour["blue"]
    ).isNotNull()


@dataclass(frozen=True)
class ManifestLayout:
    """Schema, parsers and validation rule for the manifest lines of one dataset type.

    The leaf fields of `json_schema` are VARIANT, so type mismatches are detected rather than
    coerced. `is_complete` validates the required fields of a parsed item other than its URI.
    """

    json_schema: str
    from_json: Callable[[Column], Fields]
    is_complete: Callable[[Column], Column]
    csv_columns: tuple[str, ...] = ()
    from_csv: Callable[[Fields], Fields] = dict


def _build_classification_layout(uri_key: str) -> ManifestLayout:
    return ManifestLayout(
        json_schema=f"struct<{uri_key}: variant, classificationAnnotations: array<struct<displayName: variant>>>",
        from_json=functools.partial(_parse_classification_json, uri_key),
        is_complete=lambda item: item["label"] != "",
        csv_columns=("uri", "label"),
    )


LAYOUTS = {
    IMAGE_CLASS: _build_classification_layout("imageGcsUri"),
    TEXT_CLASS: _build_classification_layout("textContent"),
    IMAGE_BOX: ManifestLayout(
        json_schema="""struct<imageGcsUri: variant, boundingBoxAnnotations: array<struct<
            displayName: variant, xMin: variant, yMin: variant, xMax: variant, yMax: variant>>>""",
        from_json=_parse_boxes_json,
        is_complete=lambda item: forall(item["boxes"], _is_valid_box),
        csv_columns=("uri", "label", *BOX_COORDINATE_KEYS),
        from_csv=_parse_boxes_csv,
    ),
    IMAGE_MASK: ManifestLayout(
        json_schema="struct<imageGcsUri: variant, maskAnnotation: variant, segmentationAnnotation: variant>",
        from_json=_parse_mask_json,
        is_complete=lambda item: (item["mask_uri"] != "")
        & forall(item["colours"], _is_valid_colour),
    ),
}


def _get_layout(dataset: str) -> ManifestLayout:
    if dataset not in LAYOUTS:
        raise SettingsError(
            f"unknown kind of dataset {dataset!r}; choose from {', '.join(LAYOUTS)}"
        )
    return LAYOUTS[dataset]


def _parse_item(
    layouts: Mapping[str, ManifestLayout], document: Column, cells: Column
) -> Column:
    branches: list[tuple[Column, Fields]] = []
    for dataset, layout in layouts.items():
        is_dataset = col("dataset") == dataset
        branches.append(
            (
                is_dataset & document.isNotNull(),
                layout.from_json(try_cast_variant(document, layout.json_schema)),
            )
        )
        if layout.csv_columns:
            csv_fields = {
                name: get(cells, position)
                for position, name in enumerate(layout.csv_columns)
            }
            branches.append(
                (
                    is_dataset & (size(cells) == len(csv_fields)),
                    layout.from_csv(csv_fields),
                )
            )
    field_types = {
        name: dtype
        for name, dtype in ITEM_FIELDS.items()
        if any(name in fields for _, fields in branches)
    }

    def build_item_struct(fields: Fields) -> Column:
        return struct(
            *[
                fields.get(name, lit(None).cast(dtype)).alias(name)
                for name, dtype in field_types.items()
            ]
        )

    return coalesce(
        *[when(condition, build_item_struct(fields)) for condition, fields in branches]
    )


def parse_lines(lines_df: DataFrame, dataset: str | None = None) -> DataFrame:
    """Parse batch or streaming manifest lines for one dataset type, or for all types by default.

    Adds `well_formed` and the ITEM_FIELDS columns that the layouts populate; the latter are null
    for malformed lines. A line is parsed as CSV if its file name ends in .csv, otherwise as JSON.
    """
    layouts = {dataset: _get_layout(dataset)} if dataset else LAYOUTS
    is_csv = col("source_file").endswith(".csv")
    line = col("raw_line")
    df = lines_df.filter(col("dataset") == dataset) if dataset else lines_df
    df = with_parsed_json(df, "_document", when(~is_csv, line), "variant")
    df = df.withColumn("_cells", when(is_csv, _parse_csv_fields(line)))
    df = with_column_evaluated_once(
        df, "_item", _parse_item(layouts, col("_document"), col("_cells"))
    )

    item = col("_item")
    checks = [
        when(col("dataset") == name, (item["uri"] != "") & layout.is_complete(item))
        for name, layout in layouts.items()
    ]
    fields = [
        when(col("well_formed"), item[name]).alias(name)
        for name in df.schema["_item"].dataType.names
    ]
    validated_df = df.withColumn("well_formed", coalesce(*checks, lit(False)))
    return validated_df.select(*lines_df.columns, "well_formed", *fields)


def parse_well_formed_items(
    lines_df: DataFrame, dataset: str | None = None
) -> DataFrame:
    """Parse manifest lines and drop the malformed ones."""
    return (
        parse_lines(lines_df, dataset)
        .filter("well_formed")
        .drop("well_formed", "raw_line")
    )


def read_manifests(
    spark: SparkSession, sources: Paths | Mapping[str, Paths], dataset: str
) -> DataFrame:
    """Read manifest files as raw lines, using the schema of the manifest_lines table.

    `sources` is a path, a glob pattern, a list of them, or a mapping from split name to any of
    these. Line numbers are 1-based and stay correct when Spark splits a large file across partitions.
    The compression extension, if any, is stripped from `source_file`.
    """
    _get_layout(dataset)
    paths_by_split = sources if isinstance(sources, Mapping) else {None: sources}
    if not paths_by_split or not all(paths_by_split.values()):
        raise SettingsError("missing settings: manifest files")
    split_dfs = [
        spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
            regexp_replace(
                "_metadata.file_path", _COMPRESSION_SUFFIX_PATTERN, ""
            ).alias("source_file"),
            col("_metadata.file_block_start").alias("block_start"),
            lit(split).cast("string").alias("ml_use"),
            col("value").alias("raw_line"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("written_at"),
        )
        for split, paths in paths_by_split.items()
    ]
    raw_df = functools.reduce(DataFrame.unionByName, split_dfs)
    # The generated IDs depend on partitioning, so checkpoint them before use to keep them stable.
    lines_df = storage.checkpoint(
        raw_df.withColumn("line_id", monotonically_increasing_id())
    )
    indexed_df = with_row_index(
        lines_df,
        ["source_file", "ml_use"],
        struct("block_start", "line_id"),
        "position",
    )
    return indexed_df.select(
        "line_id",
        "source_file",
        (col("position") + 1).alias("line_no"),
        lit(dataset).alias("dataset"),
        "ml_use",
        "raw_line",
        "written_at",
    )


def format_image_class_line(image_uri: Column, label: Column) -> Column:
    """Serialize a labelled image as a JSON manifest line."""
    annotations = array(struct(label.alias("displayName")))
    return to_json(
        struct(
            image_uri.alias("imageGcsUri"),
            annotations.alias("classificationAnnotations"),
        )
    )


def format_mask_line(
    image_uri: Column, mask_uri: Column, colours: Column, ml_use: Column
) -> Column:
    """Serialize a segmentation item as a JSON manifest line. `colours` has the type given in ITEM_FIELDS."""

    def build_colour_spec(colour: Column) -> Column:
        normalized_rgb = struct(
            *[(colour[name] / 255).alias(name) for name in CHANNELS]
        )
        return struct(
            normalized_rgb.alias("color"), colour["name"].alias("displayName")
        )

    annotation = struct(
        mask_uri.alias("categoryMaskGcsUri"),
        transform(colours, build_colour_spec).alias("annotationSpecColors"),
    )
    return to_json(
        struct(
            image_uri.alias("imageGcsUri"),
            annotation.alias("segmentationAnnotation"),
            struct(ml_use.alias("ml_use")).alias("dataItemResourceLabels"),
        )
    )

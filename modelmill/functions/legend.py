"""Render land-cover masks as RGB. Labels that do not exactly match a class ID are rendered black."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    flatten,
    map_from_arrays,
    map_values,
    md5,
    transform,
    unhex,
)

from modelmill.functions.arrays import constant_array
from modelmill.functions.pixels import CHANNELS

# Land-cover classes and their hex colours, ordered by class ID.
LEGEND = {
    "nodata": "000000",
    "water": "a6cee3",
    "opaqueclouds": "1f78b4",
    "treesandshrubs": "b2df8a",
    "builtsurface": "33a02c",
    "bridgesanddams": "fb9a99",
    "grass": "e31a1c",
    "plantgroundmix": "fdbf6f",
    "crops": "ff7f00",
    "palmplantations": "cab2d6",
    "floodedvegetation": "6a3d9a",
    "baregroundandsand": "ffff99",
    "snowandice": "b15928",
    "unknown": "000000",
}
BLACK = "000000"


def _build_label_map(values: list, value_type: str) -> Column:
    """Map each class ID to its entry in `values`. Keys are floats to match the mask data type."""
    return map_from_arrays(
        constant_array(range(len(LEGEND)), "float"), constant_array(values, value_type)
    )


def mask_to_rgb_values(mask: Column) -> Column:
    """Convert a mask to a flat array of interleaved RGB values."""
    colour_map = _build_label_map(
        [list(bytes.fromhex(colour)) for colour in LEGEND.values()], "array<smallint>"
    )
    black = constant_array(bytes.fromhex(BLACK), "smallint")
    return flatten(transform(mask, lambda label: coalesce(colour_map[label], black)))


def mask_to_rgb_bytes(mask: Column) -> Column:
    """Return the same values as `mask_to_rgb_values` in a binary column."""
    colour_map = _build_label_map(list(LEGEND.values()), "string")
    return unhex(
        array_join(
            transform(mask, lambda label: colour_map[label]), "", null_replacement=BLACK
        )
    )


def mask_checksum(mask: Column) -> Column:
    """Return the MD5 of the rendered mask. Classes rendered as black are indistinguishable in the checksum."""
    return md5(mask_to_rgb_bytes(mask))


def get_distinct_classes(mask: Column) -> Column:
    """Return the distinct class IDs in a mask, in ascending order."""
    id_map = _build_label_map(list(range(len(LEGEND))), "int")
    return array_intersect(
        map_values(id_map), transform(array_distinct(mask), lambda label: id_map[label])
    )


def legend_entries(class_ids: Column) -> Column:
    """Look up the name and RGB values for each class ID."""
    entries = [
        {"name": name, **dict(zip(CHANNELS, bytes.fromhex(colour)))}
        for name, colour in LEGEND.items()
    ]
    legend = constant_array(
        entries, "struct<name: string, red: int, green: int, blue: int>"
    )
    return transform(class_ids, lambda class_id: legend[class_id])

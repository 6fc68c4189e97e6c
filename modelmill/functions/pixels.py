"""Column functions for images stored as interleaved RGB values in row-major order from the top left."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    flatten,
    lit,
    sequence,
    shiftright,
    size,
    transform,
    try_multiply,
)

from modelmill.functions.arrays import all_in_range

CHANNELS = ("red", "green", "blue")


def is_valid_image(pixels: Column, height: Column, width: Column) -> Column:
    """Check that the pixel array matches the dimensions and all values are in [0, 255]. Never returns null."""
    expected_size = try_multiply(height.cast("bigint") * width, lit(3))
    has_valid_size = (height >= 1) & (width >= 1) & (size(pixels) == expected_size)
    return coalesce(has_valid_size, lit(False)) & all_in_range(pixels, 255)


def pack_colour(red: Column, green: Column, blue: Column) -> Column:
    """Pack three 8-bit channels into a 0xRRGGBB integer."""
    return red * 0x10000 + green * 0x100 + blue


def unpack_colour(colour: Column) -> list[Column]:
    """Unpack a 0xRRGGBB integer into red, green and blue columns."""
    return [
        shiftright(colour, shift).bitwiseAND(0xFF).alias(name)
        for name, shift in zip(CHANNELS, (16, 8, 0))
    ]


def pixel_offsets(pixels: Column) -> Column:
    """Return the start offset of each pixel. Assumes a valid image."""
    return sequence(lit(0), array_size(pixels) - 1, lit(3))


def _channels_at(pixels: Column, offset: Column) -> list[Column]:
    return [pixels[offset], pixels[offset + 1], pixels[offset + 2]]


def colour_at(pixels: Column, offset: Column) -> Column:
    """Return the packed colour of the pixel at `offset`."""
    return pack_colour(*_channels_at(pixels, offset))


def flip_horizontal(pixels: Column, width: Column) -> Column:
    """Flip an image horizontally. Assumes a valid image."""
    row_length = width * 3
    row_offsets = sequence(lit(0), array_size(pixels) - 1, row_length)
    flipped_offsets = flatten(
        transform(row_offsets, lambda row: sequence(row + row_length - 3, row, lit(-3)))
    )
    return flatten(
        transform(flipped_offsets, lambda offset: array(*_channels_at(pixels, offset)))
    )


def interleave(first: Column, *others: Column) -> Column:
    """Interleave equal-length channel arrays into a single array, pixel by pixel."""
    return flatten(
        transform(
            first,
            lambda value, index: array(value, *[channel[index] for channel in others]),
        )
    )

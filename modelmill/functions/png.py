"""Encode and decode non-interlaced PNG files with 8 bits per sample, following the W3C specification."""

import struct
import zlib
from collections import defaultdict

import numpy as np

from modelmill.functions.kernels import row_udf

SIGNATURE = b"\x89PNG\r\n\x1a\n"
HEADER_LAYOUT = ">IIBBBBB"

# PNG colour types and their samples per pixel.
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
SAMPLES_PER_PIXEL = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}
# Scanline filter types that use only the left (Sub) or upper (Up) neighbour.
SUB, UP = 1, 2


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    chunks, start = defaultdict(list), len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        (checksum,) = struct.unpack_from(">I", content, end)
        if chunk_type[:1].isupper() and checksum != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks[chunk_type].append(content[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _undo_sub_up_filters(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the filters with cumulative sums: along the row for Sub, and down from the last non-Up row for Up."""
    rows = residuals.copy()
    rows[filters == SUB] = rows[filters == SUB].cumsum(axis=1, dtype=np.uint8)
    column_cumsum = rows.cumsum(axis=0, dtype=np.uint8)
    base_row_indices = np.maximum.accumulate(
        np.where(filters == UP, 0, np.arange(len(rows)))
    )
    return column_cumsum - (column_cumsum - rows)[base_row_indices]


def _undo_filters(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters one anti-diagonal at a time, as pixels depend only on left and upper neighbours."""
    if filters.max() <= UP:
        return _undo_sub_up_filters(filters, residuals)
    height, width, num_channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, num_channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, num_channels)
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        start = (top + 1) * (width + 1) + diagonal - top + 1
        current, left, up, up_left = (
            flat[start - offset :: width][: bottom - top]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current += np.choose(
            filters[top:bottom, None], (np.int16(0), left, up, (left + up) >> 1, paeth)
        )
        current &= 0xFF
    return padded[1:, 1:]


def _read_image(content: bytes) -> np.ndarray:
    chunks = _read_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        HEADER_LAYOUT, chunks[b"IHDR"]
    )
    if bit_depth != 8 or any(methods) or not (width and height):
        raise ValueError("unsupported kind of PNG file")
    row_bytes = 1 + width * SAMPLES_PER_PIXEL[colour_type]
    decompressor = zlib.decompressobj()
    rows = np.frombuffer(
        decompressor.decompress(chunks[b"IDAT"], height * row_bytes + 1), np.uint8
    )
    if not decompressor.eof:
        raise ValueError("pixel data does not end where it should")
    rows = rows.reshape(height, row_bytes)
    samples = _undo_filters(rows[:, 0], rows[:, 1:].reshape(height, width, -1))
    if colour_type == PALETTE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return (
        samples[..., :3]
        if colour_type in (RGB, RGBA)
        else samples[..., :1].repeat(3, axis=2)
    )


@row_udf("struct<height: int, width: int, pixels: array<smallint>>")
def decode_png(content):
    """Decode a PNG to its height, width and RGB pixels, dropping alpha. Returns null if decoding fails."""
    try:
        image = _read_image(content)
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None
    return image.shape[0], image.shape[1], image.astype(np.int16).ravel()


def _chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _write_image(samples: np.ndarray, width: int) -> bytes:
    rows = samples.reshape(-1, width * 3)
    header = struct.pack(HEADER_LAYOUT, width, len(rows), 8, RGB, 0, 0, 0)
    compressed = zlib.compress(
        np.hstack([np.zeros((len(rows), 1), np.uint8), rows]).tobytes()
    )
    return (
        SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", compressed)
        + _chunk(b"IEND", b"")
    )


@row_udf("binary")
def encode_png(rgb, width):
    """Encode RGB bytes as a PNG."""
    return _write_image(np.frombuffer(rgb, np.uint8), width)


@row_udf("binary")
def encode_stretched_png(red, green, blue, width):
    """Encode three channels as a PNG, jointly min-max scaled to [0, 255]. Constant input is rendered black."""
    values = np.stack([red, green, blue], axis=1, dtype=np.float64)
    values -= values.min()
    return _write_image((values / (values.max() or 1.0) * 255).astype(np.uint8), width)

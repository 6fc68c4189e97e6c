"""Byte-by-byte reference PNG writer and reader for testing the vectorised codec."""

import itertools
import struct
import zlib

SIGNATURE = b"\x89PNG\r\n\x1a\n"
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
SAMPLES_PER_PIXEL = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}


def _filter_predictor(
    filter_type: int, row: list[int], prev_row: list[int], i: int, channels: int
) -> int:
    left, up, upper_left = (
        (row[i - channels], prev_row[i], prev_row[i - channels])
        if i >= channels
        else (0, prev_row[i], 0)
    )
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def write_png(
    rows: list[list[int]], colour_type: int = RGB, filters=(0,), palette: bytes = b""
) -> bytes:
    """Encode rows of samples as a PNG with two IDAT chunks, cycling through `filters` row by row."""
    channels = SAMPLES_PER_PIXEL[colour_type]
    scanlines = bytearray()
    for row, prev_row, filter_type in zip(
        rows, [[0] * len(rows[0]), *rows], itertools.cycle(filters)
    ):
        scanlines += bytes(
            [
                filter_type,
                *[
                    (value - _filter_predictor(filter_type, row, prev_row, i, channels))
                    % 256
                    for i, value in enumerate(row)
                ],
            ]
        )
    header = encode_chunk(
        b"IHDR",
        struct.pack(
            ">IIBBBBB", len(rows[0]) // channels, len(rows), 8, colour_type, 0, 0, 0
        ),
    )
    data = zlib.compress(scanlines)
    palette_chunk = encode_chunk(b"PLTE", palette) if palette else b""
    return (
        SIGNATURE
        + header
        + palette_chunk
        + encode_chunk(b"IDAT", data[:5])
        + encode_chunk(b"IDAT", data[5:])
        + encode_chunk(b"IEND", b"")
    )


def read_png(content: bytes | None) -> dict | None:
    """Return a PNG's height, width and RGB pixels, or None if the content is missing, not a PNG or truncated."""
    if (
        not content
        or not content.startswith(SIGNATURE)
        or not content.endswith(encode_chunk(b"IEND", b""))
    ):
        return None
    chunks, offset = {}, len(SIGNATURE)
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = SAMPLES_PER_PIXEL[colour_type]
    pixels = []
    prev_row = [0] * width * channels
    for filter_type, *residuals in itertools.batched(
        zlib.decompress(chunks[b"IDAT"]), 1 + width * channels
    ):
        row = []
        for offset, residual in enumerate(residuals):
            row.append(
                (
                    residual
                    + _filter_predictor(filter_type, row, prev_row, offset, channels)
                )
                % 256
            )
        for samples in itertools.batched(row, channels):
            if colour_type == PALETTE:
                pixels += chunks[b"PLTE"][3 * samples[0] : 3 * samples[0] + 3]
            else:
                pixels += samples[:3] if channels >= 3 else samples[:1] * 3
        prev_row = row
    return {"height": height, "width": width, "pixels": pixels}

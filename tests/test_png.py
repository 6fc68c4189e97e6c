"""Test PNG encoding and decoding against a byte-level reference codec."""

import random

import pytest

from modelmill.functions.png import encode_png, encode_stretched_png
from modelmill.operators.images import decode_uploads
from modelmill.queries.images import png_decode
from modelmill.session import create_local_df
from modelmill.sources.objects import read_image_objects
from tests import png_files
from tests.png_files import encode_chunk, read_png, write_png
from tests.support import assert_same_rows, collect_rows, read_table_rows, table

UNREADABLE = {"readable": False, "height": None, "width": None, "pixels": None}


def _compute_expected_rows(uploads):
    images = {upload["uri"]: read_png(upload["file_bytes"]) for upload in uploads}
    return [
        {"uri": uri, **({"readable": True, **image} if image else UNREADABLE)}
        for uri, image in images.items()
    ]


def _make_upload_rows(files):
    return [
        {"uri": str(index), "file_bytes": content}
        for index, content in enumerate(files)
    ]


def test_decodes_stored_uploads(spark, data_dir):
    assert_same_rows(
        png_decode(spark, data_dir),
        _compute_expected_rows(read_table_rows(data_dir, "png_uploads")),
    )


def test_decodes_all_colour_type_and_filter_combinations(spark):
    rng, files = random.Random(0), []
    for colour_type, samples in png_files.SAMPLES_PER_PIXEL.items():
        palette = rng.randbytes(768) if colour_type == png_files.PALETTE else b""
        for height, width in ((1, 1), (1, 6), (6, 1), (7, 4), (3, 9)):
            rows = [list(rng.randbytes(width * samples)) for _ in range(height)]
            files += [
                write_png(rows, colour_type, filters, palette)
                for filters in (*zip(range(5)), (4, 3, 2, 1, 0))
            ]
    assert_same_rows(
        decode_uploads(table(spark, "png_uploads", _make_upload_rows(files))),
        _compute_expected_rows(_make_upload_rows(files)),
    )


def test_corrupt_files_are_flagged_without_failing_job(spark):
    # These files are synthetic and intentionally corrupted.
    valid_png = write_png([[1, 2, 3, 4, 5, 6], [7, 8, 9, 10, 11, 12]], filters=(4,))
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    bit_flipped = [
        valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :]
        for i in range(len(valid_png))
    ]
    headers = [
        size + valid_png[24:29] for size in (b"\xff" * 8, bytes(8), b"\0\0\0\2\0\0\0\3")
    ]
    invalid_size = [
        valid_png[:8] + encode_chunk(b"IHDR", header) + valid_png[33:]
        for header in headers
    ]
    invalid_palette = [
        write_png([[0, 5]], png_files.PALETTE, palette=colours)
        for colours in (b"", bytes(3))
    ]
    uploads = table(
        spark,
        "png_uploads",
        _make_upload_rows(truncated + bit_flipped + invalid_size + invalid_palette),
    )
    assert all(
        row == UNREADABLE for row in collect_rows(decode_uploads(uploads).drop("uri"))
    )


def test_png_encoding_round_trips(spark):
    band_schema = "r array<float>, g array<float>, b array<float>"
    df = create_local_df(
        spark,
        [(bytes(range(6)), 1, [10, 20], [30, 50], [10, 10])],
        f"rgb binary, width int, {band_schema}",
    )
    encoded_df = df.select(
        encode_png("rgb", "width"),
        encode_stretched_png("r", "g", "b", "width"),
        encode_stretched_png(*"bbb", "width"),
    )
    unscaled, stretched, uniform = map(read_png, encoded_df.first())
    assert unscaled == {"height": 2, "width": 1, "pixels": [0, 1, 2, 3, 4, 5]}
    assert stretched["pixels"] == [0, 127, 0, 63, 255, 0]
    assert uniform["pixels"] == [0] * 6


def test_image_files_are_decoded_like_uploads(spark, tmp_path):
    samples = [list(random.Random(row).randbytes(12)) for row in range(3)]
    files = {
        f"kind {mode}+.png": write_png(samples, mode)
        for mode in (png_files.GREY, png_files.RGB, png_files.RGBA)
    }
    files["note.png"] = b"made-up text in place of an image"
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    uploads = [
        {"uri": f"file://{tmp_path}/{name}", "file_bytes": content}
        for name, content in files.items()
    ]
    assert_same_rows(
        read_image_objects(spark, str(tmp_path)), _compute_expected_rows(uploads)
    )


def test_decodes_jpeg_files(spark, tmp_path):
    (tmp_path / "plain.png").write_bytes(write_png([[200, 40, 10] * 8] * 6))
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/plain.png")),
        "jpg",
        java_file(f"{tmp_path}/plain.jpg"),
    )
    (image,) = read_image_objects(spark, str(tmp_path), names="*.jpg").collect()
    assert (image.height, image.width) == (6, 8) and image.pixels == pytest.approx(
        [200, 40, 10] * 48, abs=3
    )

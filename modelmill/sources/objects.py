"""Distributed reads and writes of the files that manifests reference."""

import functools
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    try_validate_utf8,
    url_decode,
    when,
)

from modelmill.functions.kernels import row_udf
from modelmill.functions.numbers import total
from modelmill.storage import FILE_SCHEME, SHORT_FILE_SCHEME

# Writes to these stores are atomic, and a rename would require a copy.
OBJECT_STORES = ("s3", "gcs", "abfs")
# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
S3_SETTINGS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


def _read_whole_files(
    spark: SparkSession, file_format: str, patterns: Sequence[str], names: str
) -> DataFrame:
    return spark.read.load(
        list(patterns), file_format, recursiveFileLookup=True, pathGlobFilter=names
    )


def _uri(path: Column) -> Column:
    return regexp_replace(path, SHORT_FILE_SCHEME, FILE_SCHEME).alias("uri")


def _url_decode_path(path: Column | str) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the `uri` of each zero-byte file, which Spark lists but skips in a binary file scan.

    The listing goes from Spark's file index to the executors without passing through Python.
    """
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    uris_df = DataFrame(paths_jdf, spark).select(_uri(_url_decode_path("value")))
    return uris_df.join(files_df.select(_uri(files_df.path)), "uri", "anti")


def read_binary_objects(
    spark: SparkSession, *patterns: str, names: str = "*"
) -> DataFrame:
    """Read whole files as `uri`, `file_bytes` and `updated_at`, which is null for zero-byte files.

    Folders are searched recursively for files that match the `names` glob.
    """
    files_df = _read_whole_files(spark, "binaryFile", patterns, names)
    non_empty_df = files_df.select(
        _uri(col("path")),
        col("content").alias("file_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("updated_at"),
    )
    return non_empty_df.unionByName(
        _list_empty_files(files_df).withColumn("file_bytes", lit(b"")),
        allowMissingColumns=True,
    )


@row_udf("array<smallint>")
def _rgb_pixels(data, channels):
    """Convert greyscale, BGR or BGRA bytes from Spark's image source to a flat RGB array."""
    pixels = np.frombuffer(data, np.uint8).reshape(-1, channels)
    return (
        pixels.take([0, 0, 0] if channels == 1 else [2, 1, 0], axis=1)
        .astype(np.int16)
        .ravel()
    )


def read_image_objects(
    spark: SparkSession, *patterns: str, names: str = "*"
) -> DataFrame:
    """Read JPEG, PNG, GIF and BMP files as `uri` and `readable`, plus `height`, `width` and RGB `pixels` if readable."""
    is_readable = col("image.height") > 0
    height, width, channels = (
        when(is_readable, col("image")[name])
        for name in ("height", "width", "nChannels")
    )
    non_empty_df = _read_whole_files(spark, "image", patterns, names).select(
        _uri(_url_decode_path("image.origin")),
        is_readable.alias("readable"),
        height.alias("height"),
        width.alias("width"),
        _rgb_pixels("image.data", channels).alias("pixels"),
    )
    empty_files_df = _list_empty_files(
        _read_whole_files(spark, "binaryFile", patterns, names)
    )
    return non_empty_df.unionByName(
        empty_files_df.withColumn("readable", lit(False)), allowMissingColumns=True
    )


def read_text_objects(
    spark: SparkSession, *patterns: str, names: str = "*"
) -> DataFrame:
    """Read whole text files as `uri`, `body` and `updated_at`. The body is null if it is not valid UTF-8."""
    body = try_validate_utf8(col("file_bytes").cast("string"))
    return read_binary_objects(spark, *patterns, names=names).select(
        "uri", body.alias("body"), "updated_at"
    )


def _ensure_folder(uri: str, s3_settings: dict[str, str]) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition("://")
    is_s3 = scheme in ("s3", "s3a")
    if is_s3 and s3_settings:
        return S3FileSystem(**s3_settings), path
    fs, folder = FileSystem.from_uri(
        quote(f"s3://{path}" if is_s3 else uri, safe="/:@")
    )
    if fs.type_name not in OBJECT_STORES:
        fs.create_dir(folder)
    return fs, folder


def _write_file(fs: FileSystem, folder: str, name: str, content: pa.Buffer) -> None:
    attempt_name = (
        name if fs.type_name in OBJECT_STORES else f"_attempt-{uuid.uuid4().hex}"
    )
    with fs.open_output_stream(
        posixpath.join(folder, attempt_name), compression=None
    ) as stream:
        stream.write(content)
    if attempt_name != name:
        fs.move(posixpath.join(folder, attempt_name), posixpath.join(folder, name))


def write_objects(objects_df: DataFrame) -> int:
    """Write each row's `file_bytes` to its `uri`, which must have a scheme, and return the file count.

    Each file is published atomically, so a retried task can safely rewrite it. S3 access uses
    the session's endpoint and credentials, if configured.
    """
    hadoop_conf = objects_df.sparkSession._jsc.hadoopConfiguration()
    s3_settings = {
        option: value
        for key, option in S3_SETTINGS.items()
        if (value := hadoop_conf.get(key))
    }

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ensure_folder_cached = functools.cache(
            lambda uri: _ensure_folder(uri, s3_settings)
        )
        for batch in batches:
            for uri, content in zip(batch["uri"].to_pylist(), batch["file_bytes"]):
                parent, name = posixpath.split(uri)
                _write_file(*ensure_folder_cached(parent), name, content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = objects_df.select("uri", "file_bytes").mapInArrow(
        write_files, "files bigint"
    )
    return file_counts_df.agg(total("files")).first()[0]

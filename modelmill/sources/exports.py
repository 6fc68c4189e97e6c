"""Export tables to files and read them back losslessly."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from modelmill import storage
from modelmill.errors import SettingsError, require_non_empty

COMPRESSIONS = {
    "csv": ("none", "gzip", "bzip2", "deflate"),
    "json": ("none", "gzip", "bzip2", "deflate"),
    "parquet": ("none", "snappy", "gzip", "zstd", "lz4"),
    "orc": ("none", "snappy", "zlib", "zstd", "lz4"),
    "avro": ("none", "snappy", "deflate"),
}
METADATA_FILE = "_export.json"

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Set explicitly: with line ending auto-detection, the CSV reader also normalises line breaks inside values.
_LINE_SEP_OPTIONS = {"lineSep": "\n"}
_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class ExportFormat:
    """File format options. `logical_types` applies to Avro; `delimiter`, `header` and `null_word` apply to CSV.

    Without a null marker (`null_word`), nulls are written as empty fields and empty strings as a pair of quotes.
    """

    name: str = "csv"
    compression: str = "none"
    delimiter: str = ","
    header: bool = True
    logical_types: bool = True
    null_word: str = ""

    def __post_init__(self) -> None:
        if self.name not in COMPRESSIONS:
            raise SettingsError(
                f"unknown format {self.name!r}; choose from {', '.join(COMPRESSIONS)}"
            )
        if self.compression not in COMPRESSIONS[self.name]:
            choices = ", ".join(COMPRESSIONS[self.name])
            raise SettingsError(
                f"{self.name} has no compression {self.compression!r}; choose from {choices}"
            )
        if not self.delimiter or set(self.delimiter) & set('"\r\n'):
            raise SettingsError(f"{self.delimiter!r} cannot separate fields")

    def options(self) -> dict[str, object]:
        """Return the options shared by the reader and writer."""
        if self.name == "csv":
            return {
                **_TIMESTAMP_FORMAT_OPTIONS,
                "sep": self.delimiter,
                "header": self.header,
                "escape": '"',
                "nullValue": self.null_word,
                "multiLine": True,
                "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False,
            }
        return dict(_TIMESTAMP_FORMAT_OPTIONS) if self.name == "json" else {}


def is_format_available(spark: SparkSession, format_name: str) -> bool:
    """Return whether a data source format is available in this session; Avro requires a separate package."""
    try:
        spark.read.format(format_name).schema("probe int").load([])
    except AnalysisException:
        return False
    return True


def cast_datetimes_to_string(df: DataFrame) -> DataFrame:
    """Cast date and timestamp columns to strings for readers that do not support logical types."""
    return df.withColumns(
        {
            name: df[name].cast("string")
            for name, dtype in df.dtypes
            if dtype in _TIME_TYPES
        }
    )


def _resolve_csv_format(df: DataFrame, file_format: ExportFormat) -> ExportFormat:
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    if nested_columns:
        raise SettingsError(
            f"CSV cannot hold the nested columns {', '.join(nested_columns)}"
        )
    if len(df.columns) == 1 and not file_format.null_word:
        # A null in a single-column CSV would be written as a blank line, which is skipped on read.
        return replace(file_format, null_word=_generate_null_marker())
    return file_format


def _generate_null_marker() -> str:
    return f"null-{uuid.uuid4().hex}"


def export_table(
    df: DataFrame, destination: str, file_format: ExportFormat = ExportFormat()
) -> str:
    """Write a DataFrame to a new folder, one file per task, and return the folder path.

    The format and schema are saved in a sidecar metadata file, so `read_export` needs
    only the location.
    """
    require_non_empty(destination=destination)
    spark = df.sparkSession
    output_df = df
    compression = file_format.compression
    if file_format.name == "csv":
        file_format = _resolve_csv_format(df, file_format)
    if file_format.name == "avro":
        if not is_format_available(spark, "avro"):
            raise SettingsError(
                "the avro format is not installed; add the spark-avro package to the session"
            )
        output_df = df if file_format.logical_types else cast_datetimes_to_string(df)
        compression = "uncompressed" if compression == "none" else compression
    output_df.write.save(
        destination,
        file_format.name,
        compression=compression,
        **file_format.options(),
        **_LINE_SEP_OPTIONS,
    )
    metadata = {
        "format": vars(file_format),
        "schema": df.schema.jsonValue(),
        "stored_schema": output_df.schema.jsonValue(),
    }
    storage.write_json(spark, storage.join(destination, METADATA_FILE), metadata)
    return destination


def read_formatted(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: ExportFormat,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read files, folders or glob patterns in the given format, failing on rows that do not match the schema."""
    # With a null marker that never occurs in the data, only unquoted empty fields are read as null.
    strict_options = {
        "mode": "FAILFAST",
        "nullValue": file_format.null_word or _generate_null_marker(),
    }
    return spark.read.load(
        list(paths),
        file_format.name,
        schema,
        **(file_format.options() | strict_options | options),
    )


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read an export using the schema in its metadata file, without schema inference."""
    metadata = storage.read_json(spark, storage.join(location, METADATA_FILE))
    schema, stored_schema = (
        StructType.fromJson(metadata[key]) for key in ("schema", "stored_schema")
    )
    df = read_formatted(
        spark,
        [location],
        ExportFormat(**metadata["format"]),
        stored_schema,
        **_LINE_SEP_OPTIONS,
    )
    fields_to_cast = [
        field
        for field, stored_field in zip(schema, stored_schema)
        if field.dataType != stored_field.dataType
    ]
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in fields_to_cast}
    )

"""Extract tables from the JSON documents and settings logged by past runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    map_entries,
    posexplode,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
    zeroifnull,
)

from modelmill import storage
from modelmill.errors import raise_on_invalid_rows
from modelmill.functions import naming
from modelmill.functions.json_values import (
    JSON_OBJECT_TYPE,
    as_integer,
    as_number,
    as_text,
    try_cast_variant,
    serialize_json_value,
    with_parsed_json,
)

DOCUMENT_KINDS = ("history", "test", "confusion", "report", "thresholds", "evaluation")
TEST_RUN_OPTION = "--test-run"
CURVE_KEY = "confidenceMetrics"
# Map output column names to JSON keys in the stored documents.
REPORT_KEYS = {
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1-score",
    "support": "support",
}
CURVE_KEYS = {
    "threshold": "confidenceThreshold",
    "recall": "recall",
    "false_positive_rate": "falsePositiveRate",
}


def first_evaluation() -> Column:
    """Return a run's first evaluation, ignoring any others."""
    return get("evaluations", 0)


def _document_json(kind: str) -> Column:
    return first_evaluation() if kind == "evaluation" else col(f"{kind}_json")


def _parsed_document(kind: str) -> Column:
    return col(f"_{kind}")


def _parse_documents(
    runs: DataFrame, *kinds: str, schema: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Parse the given document kinds into the columns read by `_parsed_document`."""
    runs = runs.select("run_id", *[name for name in runs.columns if name != "run_id"])
    for kind in kinds:
        runs = with_parsed_json(runs, f"_{kind}", _document_json(kind), schema)
    return runs


def _document_entries(kind: str) -> Column:
    """Return a document's `key`/`value` entries, or an empty array if it is missing or malformed."""
    return coalesce(map_entries(_parsed_document(kind)), array())


def _unreadable_documents() -> Column:
    def get_parse_failure(kind: str) -> Column:
        failure = struct(
            lit(kind).alias("document"), _document_json(kind).alias("text")
        )
        return when(
            _document_json(kind).isNotNull() & _parsed_document(kind).isNull(), failure
        )

    return array_compact(array(*map(get_parse_failure, DOCUMENT_KINDS)))


def _final_values_of(kind: str) -> Column:
    def extract_final_value(entry: Column) -> Column:
        series = entry["series"]
        last_value = when(series.isNull(), entry["value"]).otherwise(
            try_element_at(series, lit(-1))
        )
        return struct(
            lit(kind).alias("document"),
            entry["key"].alias("metric"),
            array_size(series).alias("epochs"),
            as_number(last_value).alias("final_value"),
        )

    def with_series(entry: Column) -> Column:
        return entry.withField(
            "series", try_cast_variant(entry["value"], "array<variant>")
        )

    return transform(
        transform(_document_entries(kind), with_series), extract_final_value
    )


def _final_values() -> Column:
    return concat(_final_values_of("history"), _final_values_of("test"))


def final_values(runs: DataFrame) -> DataFrame:
    """Return the last value of each metric in the history and test documents; `epochs` is null for scalars."""
    return _parse_documents(runs, "history", "test").select(
        "run_id", inline(_final_values())
    )


def _report_rows() -> Column:
    def to_row(entry: Column) -> Column:
        metric_cols = [
            as_number(entry["value"][key]).alias(name)
            for name, key in REPORT_KEYS.items()
        ]
        return struct(entry["key"].alias("entry"), *metric_cols)

    entries = map_entries(
        transform_values(
            _parsed_document("report"),
            lambda _, value: try_cast_variant(value, JSON_OBJECT_TYPE),
        )
    )
    return transform(
        F.filter(entries, lambda entry: entry["value"].isNotNull()), to_row
    )


def report_rows(runs: DataFrame) -> DataFrame:
    """Return the per-class and average rows of stored classification reports, excluding the scalar accuracy."""
    return _parse_documents(runs, "report").select("run_id", inline(_report_rows()))


def _matrices() -> Column:
    """Extract the `layout`, class `names` and `rows` of a run's confusion matrices, skipping ragged or mistyped ones."""

    def build_matrix(layout: str, names: Column, rows: Column) -> Column:
        counts = transform(rows, lambda row: transform(row, as_integer))
        return struct(
            lit(layout).alias("layout"),
            transform(names, as_text).alias("names"),
            counts.alias("rows"),
        )

    def is_square(matrix: Column) -> Column:
        def is_complete(values: Column) -> Column:
            return (size(values) == size(matrix["names"])) & forall(values, isnotnull)

        return (
            is_complete(matrix["names"])
            & is_complete(matrix["rows"])
            & forall(matrix["rows"], is_complete)
        )

    custom_matrix = _parsed_document("confusion")
    auto_matrix = _parsed_document("evaluation")["confusionMatrix"]
    matrix_type = "array<array<variant>>"
    specs = try_variant_get(
        auto_matrix, "$.annotationSpecs", "array<struct<displayName: variant>>"
    )
    matrices = array(
        build_matrix(
            "custom",
            try_cast_variant(custom_matrix["labels"], "array<variant>"),
            try_cast_variant(custom_matrix["matrix"], matrix_type),
        ),
        build_matrix(
            "auto",
            specs["displayName"],
            try_variant_get(auto_matrix, "$.rows", matrix_type),
        ),
    )
    return F.filter(matrices, is_square)


def _explode_matrix_cells(matrices: DataFrame) -> DataFrame:
    rows = matrices.select(
        "run_id", "layout", "names", posexplode("rows").alias("true_index", "counts")
    )
    return rows.select(
        "*", posexplode("counts").alias("predicted_index", "examples")
    ).select(
        "run_id",
        "layout",
        "true_index",
        "predicted_index",
        get("names", "true_index").alias("true_name"),
        get("names", "predicted_index").alias("predicted_name"),
        "examples",
    )


def confusion_cells(runs: DataFrame) -> DataFrame:
    """Explode stored confusion matrices of both layouts into labelled cells, skipping ragged or mistyped matrices."""
    return _explode_matrix_cells(
        _parse_documents(runs, "confusion", "evaluation").select(
            "run_id", inline(_matrices())
        )
    )


def curve_points(runs: DataFrame) -> DataFrame:
    """Extract each evaluation's ROC points in stored order. Missing fields default to 0 because writers omit zeros."""
    point_type = ", ".join(f"{key}: variant" for key in CURVE_KEYS.values())
    schema = f"struct<{CURVE_KEY}: array<struct<{point_type}>>>"
    curve = _parsed_document("evaluation")[CURVE_KEY]
    metric_cols = [
        zeroifnull(as_number(col("point")[key])).alias(name)
        for name, key in CURVE_KEYS.items()
    ]
    return (
        _parse_documents(runs, "evaluation", schema=schema)
        .filter(forall(curve, isnotnull))
        .select("run_id", posexplode(curve).alias("point_no", "point"))
        .select("run_id", "point_no", *metric_cols)
    )


def evaluation_metrics(runs: DataFrame) -> DataFrame:
    """Return each stored evaluation field except the curve, as JSON text and, if numeric, as a number."""
    raw_json = first_evaluation().alias("text")
    entry = explode(_parsed_document("evaluation"))
    entries = _parse_documents(runs, "evaluation").select("run_id", raw_json, entry)
    return entries.filter(col("key") != CURVE_KEY).select(
        "run_id",
        col("key").alias("metric"),
        serialize_json_value(col("value"), col("text")).alias("value_json"),
        as_number(col("value")).alias("value_number"),
    )


def _comparison_columns(results: Column) -> dict[str, Column]:
    return {
        "metric": as_number(results[col("metric_name")]),
        "greater_is_better": coalesce("greater_is_better", lit(True)),
    }


def with_comparison_metric(runs: DataFrame) -> DataFrame:
    """Add the `metric` used to compare runs, and default a null `greater_is_better` to true.

    The metric is looked up by `metric_name` in the test results or, if the run has none, in
    its first evaluation. It is null if the value is missing or not numeric.
    """
    parsed = with_parsed_json(
        runs, "_results", coalesce("test_json", first_evaluation())
    )
    return parsed.withColumns(_comparison_columns(col("_results"))).drop("_results")


def read_results(
    runs: DataFrame, *columns: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Extract run results in a single scan that parses each document once.

    Returns `run_id` and the given columns of `with_comparison_metric`, plus a dict of the tables `confusion_cells`,
    `report_rows`, `final_values` and `unreadable_documents` (documents that are not valid JSON objects).
    """
    results = when(
        _document_json("test").isNull(), _parsed_document("evaluation")
    ).otherwise(_parsed_document("test"))
    array_cols = {
        "confusion_cells": _matrices(),
        "report_rows": _report_rows(),
        "final_values": _final_values(),
        "unreadable_documents": _unreadable_documents(),
    }
    extracted = _parse_documents(runs, *DOCUMENT_KINDS).withColumns(
        _comparison_columns(results) | array_cols
    )
    checkpointed = storage.checkpoint(extracted.select("run_id", *columns, *array_cols))
    tables = {name: checkpointed.select("run_id", inline(name)) for name in array_cols}
    return checkpointed.drop(*array_cols), tables | {
        "confusion_cells": _explode_matrix_cells(tables["confusion_cells"])
    }


def run_names(runs: DataFrame) -> DataFrame:
    """Return each run's `slug` and `run_name`, and whether its original job name is valid."""
    job_name = col("job_name")
    return runs.select(
        "run_id",
        naming.slug(job_name).alias("slug"),
        naming.run_name(job_name, col("started_at")).alias("run_name"),
        naming.is_valid_job_name(job_name).alias("name_allowed"),
    )


def smoke_test_flags(runs: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the test-run flag from each run's arguments. Strict mode raises on an invalid boolean value."""
    arguments = col("run_args")
    flag_value = naming.option_value(arguments, TEST_RUN_OPTION)
    is_test_run = when(
        naming.has_option(arguments, TEST_RUN_OPTION), naming.parse_boolean(flag_value)
    ).otherwise(False)
    flags = runs.select(
        "run_id", flag_value.alias("flag_word"), is_test_run.alias("test_run")
    )
    flags = flags.withColumn("is_valid", col("test_run").isNotNull())
    if strict:
        raise_on_invalid_rows(
            flags.filter("NOT is_valid"), f"{TEST_RUN_OPTION} needs a yes or no word"
        )
    return flags


def model_locations(runs: DataFrame, version: int = 1) -> DataFrame:
    """Parse each run's `model_uri` into its components and build the URI of the given model version."""
    uri = col("model_uri")
    return runs.select(
        "run_id",
        naming.uri_scheme(uri).alias("scheme"),
        naming.uri_bucket(uri).alias("bucket"),
        naming.uri_key(uri).alias("object_key"),
        naming.join_uri(uri, lit(str(version))).alias("version_uri"),
    )

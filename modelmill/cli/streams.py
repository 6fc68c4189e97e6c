"""Commands that start streaming jobs. A job restarted with the same --folder resumes from its checkpoint."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelmill.cli.options import Commands, option, combine_options
from modelmill.learning.linear import LinearModels
from modelmill.sources.tables import stream_files
from modelmill.streaming import manifests, registers, sessions
from modelmill.streaming.job import StreamJob

command = Commands()

STREAM_OPTIONS = combine_options(
    option(
        "--input", "the folder or pattern at which Parquet files arrive", required=True
    ),
    option(
        "--folder",
        "the job's own folder, for its table and its progress",
        required=True,
    ),
    option(
        "--every",
        "keep running at an interval such as '1 minute'; otherwise catch up and stop",
    ),
    option("--files-per-batch", "the most files that one batch takes", type=int),
)


def _read_input_stream(
    spark: SparkSession, options: Namespace, table: str
) -> DataFrame:
    return stream_files(spark, table, options.input, options.files_per_batch)


def _run_streaming_job(job: StreamJob, options: Namespace) -> dict:
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    return {"folder": job.folder}


@command(STREAM_OPTIONS)
def stream_features(spark: SparkSession, options: Namespace) -> dict:
    """Incrementally update a date-sharded feature table from incoming session exports."""
    return _run_streaming_job(
        sessions.feature_table(
            _read_input_stream(spark, options, "web_sessions"), options.folder
        ),
        options,
    )


@command(
    STREAM_OPTIONS,
    option("--model", "the folder of a saved purchase model", required=True),
)
def stream_predictions(spark: SparkSession, options: Namespace) -> dict:
    """Score incoming sessions and upsert the latest prediction for each."""
    sessions_df = _read_input_stream(spark, options, "web_sessions")
    model = LinearModels.load(spark, options.model)
    return _run_streaming_job(
        sessions.upsert_latest_predictions(sessions_df, model, options.folder), options
    )


@command(STREAM_OPTIONS)
def stream_manifests(spark: SparkSession, options: Namespace) -> dict:
    """Ingest incoming manifest lines and quarantine the malformed ones."""
    return _run_streaming_job(
        manifests.line_import(
            _read_input_stream(spark, options, "manifest_lines"), options.folder
        ),
        options,
    )


@command(
    STREAM_OPTIONS,
    option("--texts", "the folder or pattern at which the texts arrive", required=True),
)
def stream_texts(spark: SparkSession, options: Namespace) -> dict:
    """Join incoming manifest lines to their texts, regardless of arrival order."""
    manifest_df = _read_input_stream(spark, options, "manifest_lines")
    texts_df = stream_files(
        spark, "text_objects", options.texts, options.files_per_batch
    )
    return _run_streaming_job(
        manifests.text_examples(manifest_df, texts_df, options.folder), options
    )


@command(
    STREAM_OPTIONS, option("--reset", "count from zero again", action="store_true")
)
def stream_pixel_metrics(spark: SparkSession, options: Namespace) -> dict:
    """Incrementally update each segmentation run's accuracy and mean IoU from incoming scores."""
    if options.reset:
        registers.reset_pixel_metrics(spark, options.folder)
    return _run_streaming_job(
        registers.pixel_metrics(
            _read_input_stream(spark, options, "pixel_scores"), options.folder
        ),
        options,
    )


@command(STREAM_OPTIONS)
def stream_checksums(spark: SparkSession, options: Namespace) -> dict:
    """Maintain a registry of mask checksums from incoming patches."""
    return _run_streaming_job(
        registers.mask_checksums(
            _read_input_stream(spark, options, "patch_records"), options.folder
        ),
        options,
    )


@command(STREAM_OPTIONS)
def stream_incumbents(spark: SparkSession, options: Namespace) -> dict:
    """Maintain a registry of each job's best model from incoming run results."""
    return _run_streaming_job(
        registers.incumbents(
            _read_input_stream(spark, options, "training_runs"), options.folder
        ),
        options,
    )

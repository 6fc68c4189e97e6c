"""Training and inference commands for text classification."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.cli.options import (
    DESTINATION_TABLE_OPTION,
    NAMED_OUTPUT_OPTIONS,
    SPLIT_MANIFEST_OPTIONS,
    TEST_RUN_OPTION,
    Commands,
    mutually_exclusive,
    option,
    build_schedule,
    schedule_options,
    read_split_manifests,
    summary,
    build_workspace,
)
from modelmill.learning.softmax import SoftmaxModel
from modelmill.operators.examples import QUESTION_CLASSES
from modelmill.plans import text
from modelmill.sources.catalog import get_table_location, write_table
from modelmill.sources.manifests import TEXT_CLASS
from modelmill.sources.objects import read_text_objects
from modelmill.sources.tables import read_files

command = Commands()

TEXT_SOURCE_OPTIONS = mutually_exclusive(
    option("--texts", "Parquet files of stored texts", nargs="+"),
    option("--text-files", "text files, folders or patterns", nargs="+"),
)


def _read_texts(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.texts:
        return read_files(spark, "text_objects", *options.texts)
    return read_text_objects(spark, *options.text_files)


@command(
    NAMED_OUTPUT_OPTIONS,
    SPLIT_MANIFEST_OPTIONS,
    TEXT_SOURCE_OPTIONS,
    option(
        "--classes",
        "the class names, in class order",
        nargs="+",
        default=QUESTION_CLASSES,
    ),
    schedule_options(text.TEXT_SCHEDULE),
    option(
        "--model-dir",
        "where the model's versions are saved, if not under the output root",
    ),
    option(
        "--model-version", "the version to save; otherwise the next free one", type=int
    ),
    option("--progress-dir", "keep finished epochs here, and go on from the last one"),
    TEST_RUN_OPTION,
)
def train_text_classifier(spark: SparkSession, options: Namespace) -> dict:
    """Train a text classifier and save it with its vocabulary."""
    result = text.train_text_classifier(
        build_workspace(spark, options),
        read_split_manifests(spark, options, TEXT_CLASS),
        _read_texts(spark, options),
        name=options.name,
        classes=options.classes,
        schedule=build_schedule(options, text.TEXT_SCHEDULE),
        model_dir=options.model_dir,
        model_version=options.model_version,
        progress_folder=options.progress_dir,
        test_run=options.test_run,
    )
    return summary(result)


@command(
    option("--model", "the folder of a saved text classifier", required=True),
    TEXT_SOURCE_OPTIONS,
    DESTINATION_TABLE_OPTION,
)
def classify_texts(spark: SparkSession, options: Namespace) -> dict:
    """Predict labels for raw texts with a saved classifier."""
    model = SoftmaxModel.load(spark, options.model)
    texts_df = _read_texts(spark, options).dropna(subset="body")
    predictions_df = text.classify_texts(model, texts_df, col("body")).select(
        "uri", "scores", "predicted_label"
    )
    table = write_table(predictions_df, options.destination_table)
    return {"table": table, "result": get_table_location(spark, table)}

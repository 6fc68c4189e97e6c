"""Model selection and training commands for tabular data."""

from argparse import Namespace

from pyspark.sql import SparkSession

from modelmill.cli.options import (
    BUDGET_OPTIONS,
    FILE_FORMAT_OPTIONS,
    NAMED_OUTPUT_OPTIONS,
    VIEWS_OPTION,
    Commands,
    build_search_budget,
    create_views,
    build_export_format,
    fractions_option,
    option,
    summary,
    combine_options,
    build_workspace,
)
from modelmill.learning.tabular import CLASSIFICATION, REGRESSION, PredictionTask
from modelmill.operators.splits import Fractions
from modelmill.plans import tabular

command = Commands()

QUERY_OPTIONS = combine_options(
    option("--query", "SQL that selects the examples", required=True), VIEWS_OPTION
)
COLUMN_OPTIONS = combine_options(
    option("--target", "the column to predict", required=True),
    option("--ignore", "columns that are no features", nargs="+", default=[]),
)
PREDICTION_TYPE_OPTION = option(
    "--prediction-type",
    "what the target is",
    choices=(CLASSIFICATION, REGRESSION),
    required=True,
)
ID_COLUMN_OPTION = option("--id-column", "rows that agree in this column share a split")
SPLIT_COLUMN_OPTION = option(
    "--split-column",
    "the column that says training, validation or test",
    default="ml_use",
)


def _task(options: Namespace) -> PredictionTask:
    return PredictionTask(options.target, options.prediction_type)


@command(
    NAMED_OUTPUT_OPTIONS,
    QUERY_OPTIONS,
    COLUMN_OPTIONS,
    PREDICTION_TYPE_OPTION,
    ID_COLUMN_OPTION,
    fractions_option(),
    BUDGET_OPTIONS,
)
def choose_tabular(spark: SparkSession, options: Namespace) -> dict:
    """Register a query result as a dataset, train several model types on it and save the best model."""
    create_views(spark, options)
    result = tabular.select_best_model(
        build_workspace(spark, options),
        options.name,
        options.query,
        _task(options),
        options.id_column,
        options.ignore,
        Fractions(*options.fractions),
        build_search_budget(options),
    )
    return summary(result)


@command(
    NAMED_OUTPUT_OPTIONS,
    QUERY_OPTIONS,
    COLUMN_OPTIONS,
    PREDICTION_TYPE_OPTION,
    SPLIT_COLUMN_OPTION,
    FILE_FORMAT_OPTIONS,
)
def export_and_train(spark: SparkSession, options: Namespace) -> dict:
    """Export a query result to files and train a model on them."""
    create_views(spark, options)
    workspace = build_workspace(spark, options)
    task = _task(options)
    result = tabular.export_and_train(
        workspace,
        options.name,
        options.query,
        task,
        options.split_column,
        options.ignore,
        build_export_format(options),
    )
    return summary(result)


@command(
    NAMED_OUTPUT_OPTIONS,
    option("--data-uri", "the folder of an export", required=True),
    COLUMN_OPTIONS,
    PREDICTION_TYPE_OPTION,
    SPLIT_COLUMN_OPTION,
)
def train_tabular(spark: SparkSession, options: Namespace) -> dict:
    """Train a model using only previously exported files."""
    run = build_workspace(spark, options).new_run(options.name)
    task = _task(options)
    result = tabular.train_from_export(
        run, options.name, options.data_uri, task, options.split_column, options.ignore
    )
    return summary(result)


@command(
    NAMED_OUTPUT_OPTIONS,
    QUERY_OPTIONS,
    COLUMN_OPTIONS,
    SPLIT_COLUMN_OPTION,
    option("--trial-id", "the trial to export, if not the best", type=int),
)
def regression_trials(spark: SparkSession, options: Namespace) -> dict:
    """Train several regression models and export the best trial, or the one specified by --trial-id."""
    create_views(spark, options)
    workspace = build_workspace(spark, options)
    df = spark.sql(options.query)
    result = tabular.run_regression_trials(
        workspace,
        options.name,
        df,
        options.target,
        options.split_column,
        options.ignore,
        options.trial_id,
    )
    return summary(result)

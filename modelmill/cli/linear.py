"""Commands for linear models such as the purchase model."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from modelmill.cli.options import (
    DESTINATION_TABLE_OPTION,
    NAMED_OUTPUT_OPTIONS,
    VIEWS_OPTION,
    Commands,
    create_views,
    mutually_exclusive,
    option,
    source_options,
    build_workspace,
    yes_or_no,
)
from modelmill.learning.linear import LOGISTIC
from modelmill.learning.linear_fit import DEFAULT_L2
from modelmill.operators.ranking import threshold_range
from modelmill.operators.sessions import TRAIN_WINDOW
from modelmill.plans import linear, weekly
from modelmill.sources.catalog import Source, get_table_location
from modelmill.sources.models import load_evaluation
from modelmill.sources.shards import read_shards
from modelmill.sources.tables import SCHEMAS

command = Commands()


@command(
    NAMED_OUTPUT_OPTIONS,
    *map(source_options, ("training", "evaluation", "prediction")),
    DESTINATION_TABLE_OPTION,
    option(
        "--model-type",
        "whether the label is a class or a number",
        choices=list(linear.FIT_FUNCTIONS),
        default=LOGISTIC,
    ),
    option("--l2", "the strength of the ridge penalty", type=float, default=DEFAULT_L2),
    VIEWS_OPTION,
)
def train_linear(spark: SparkSession, options: Namespace) -> dict:
    """Train a logistic or linear regression model on the `label` column, evaluate it and write predictions."""
    create_views(spark, options)
    result = linear.train_evaluate_predict(
        build_workspace(spark, options),
        options.name,
        Source(options.training_table, options.training_query),
        Source(options.evaluation_table, options.evaluation_query),
        Source(options.prediction_table, options.prediction_query),
        options.destination_table,
        options.model_type,
        options.l2,
    )
    table_info = {
        "table": result.table,
        "result": get_table_location(spark, result.table),
    }
    return {**table_info, "run": result.run.path(), "model": result.model_folder}


@command(
    NAMED_OUTPUT_OPTIONS,
    source_options(required=False),
    option("--label", "the column with the truth", default="label"),
    mutually_exclusive(
        option(
            "--thresholds",
            "start, end and step of the thresholds to evaluate at",
            type=float,
            nargs=3,
        ),
        option("--at", "single thresholds to evaluate at", type=float, nargs="+"),
        required=False,
    ),
    VIEWS_OPTION,
)
def evaluate(spark: SparkSession, options: Namespace) -> dict:
    """Evaluate a saved linear model on a table or query. If neither is given, show its stored holdout metrics."""
    create_views(spark, options)
    workspace = build_workspace(spark, options)
    if not (options.table or options.query):
        return {
            "metrics": load_evaluation(spark, workspace.models.locate(options.name))
        }
    run = workspace.new_run(f"evaluate {options.name}")
    model = linear.load_saved_model(workspace, options.name)
    thresholds = (
        threshold_range(*options.thresholds) if options.thresholds else options.at
    )
    tables = linear.evaluate(
        run, model, Source(options.table, options.query), options.label, thresholds
    )
    return {"run": run.path(), "metrics": linear.metrics_by_name(tables["metrics"])}


@command(
    NAMED_OUTPUT_OPTIONS,
    source_options(),
    DESTINATION_TABLE_OPTION,
    option(
        "--threshold",
        "the probability from which the prediction is 1",
        type=float,
        default=0.5,
    ),
    option(
        "--keep-columns",
        "whether the input columns are written too",
        type=yes_or_no,
        default=True,
    ),
    VIEWS_OPTION,
)
def predict(spark: SparkSession, options: Namespace) -> dict:
    """Score rows with a saved linear model and write the predictions to a table."""
    create_views(spark, options)
    model = linear.load_saved_model(build_workspace(spark, options), options.name)
    source = Source(options.table, options.query)
    table = linear.predict_to_table(
        model,
        source,
        options.destination_table,
        options.threshold,
        options.keep_columns,
    )
    return {"table": table, "result": get_table_location(spark, table)}


@command(NAMED_OUTPUT_OPTIONS)
def export_model(spark: SparkSession, options: Namespace) -> dict:
    """Export a saved linear model with its feature encoding."""
    return {
        "export": linear.export_model(build_workspace(spark, options), options.name)
    }


@command(
    NAMED_OUTPUT_OPTIONS,
    option("--folder", "the folder of an exported model", required=True),
    option("--replace", "supersede a model of the same name", action="store_true"),
)
def import_model(spark: SparkSession, options: Namespace) -> dict:
    """Import an exported linear model under the given name."""
    return {
        "model": linear.import_model(
            build_workspace(spark, options),
            options.folder,
            options.name,
            options.replace,
        )
    }


@command(
    NAMED_OUTPUT_OPTIONS,
    option("--sessions", "the folder of the session shards", required=True),
    option(
        "--monday",
        "the Monday to run, such as 20170703",
        type=date.fromisoformat,
        required=True,
    ),
    option("--until", "a later Monday to catch up to", type=date.fromisoformat),
    option("--train-from", "the first shard to train on", default=TRAIN_WINDOW[0]),
)
def retrain_weekly(spark: SparkSession, options: Namespace) -> dict:
    """Retrain the purchase model for each Monday in the range, exporting it if at least as good as the incumbent."""
    date_range = (options.monday, options.until or options.monday)
    shard_filter = weekly.is_required_shard(*date_range, options.train_from)
    sessions_df = read_shards(
        spark, options.sessions, SCHEMAS["web_sessions"], shard_filter
    )
    results_df = weekly.retrain_weekly(
        build_workspace(spark, options),
        sessions_df,
        *date_range,
        options.name,
        options.train_from,
    )
    return {"weeks": [row.asDict() for row in sorted(results_df.collect())]}

"""Jobs that train a model on the result of an SQL query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from modelmill import storage
from modelmill.errors import SettingsError, require_non_empty
from modelmill.learning.features import Features
from modelmill.learning.search import Budget, select_best_trial, build_leaderboard
from modelmill.learning.tabular import (
    REGRESSION,
    PredictionTask,
    held_out,
    search_tabular,
)
from modelmill.operators.splits import (
    TEST,
    TRAINING,
    Fractions,
    filter_split,
    predefined_split,
    random_split,
)
from modelmill.plans.imports import TABULAR
from modelmill.plans.workspace import Outcome, Run, Workspace
from modelmill.session import run_concurrently, create_local_df
from modelmill.sources.catalog import query_to_table
from modelmill.sources.datasets import DatasetInfo
from modelmill.sources.exports import ExportFormat, export_table, read_export

TRIALS_SCHEMA = """
    trial_id int, description string, train_rows bigint, validation_mse double, test_mse double, chosen boolean"""


def select_best_model(
    workspace: Workspace,
    name: str,
    query: str,
    task: PredictionTask,
    id_column: str | None = None,
    ignored: Sequence[str] = (),
    fractions: Fractions = Fractions(),
    budget: Budget = Budget(),
) -> Outcome:
    """Register a query result as a dataset, train several candidate models on it and save the best.

    Rows are split randomly by `id_column`, or by their features if it is not set, so duplicates
    never leak across splits. The result contains every example with its split and prediction.
    """
    require_non_empty(name=name, query=query)
    spark = workspace.spark
    run = workspace.new_run(name)
    features = Features.of(
        spark.sql(query), excluding=[task.target, *ignored, *filter(None, [id_column])]
    )
    table = query_to_table(spark, query, folder=run.path("table"))
    dataset = workspace.datasets.link(
        name, run.path("table"), spark.table(table).schema, DatasetInfo(name, TABULAR)
    )
    split_key = col(id_column) if id_column else struct(*features.names)
    examples = task.examples(dataset.rows).withColumn(
        "split_name", random_split(split_key, fractions)
    )

    trials = search_tabular(examples, task, features, task.candidates(), budget)
    best = select_best_trial(trials, task.is_classification)
    run.write("candidates", build_leaderboard(spark, trials, task.metric_name, best))
    model_folder = workspace.models.save(
        name, best.model, replace=True, evaluation={task.metric_name: best.metric}
    )
    predictions = best.model.predict(examples, f"predicted_{task.target}")
    return Outcome(
        predictions.withColumn("chosen_model", lit(best.description)),
        run,
        model_folder,
        table=table,
    )


def train_from_export(
    run: Run,
    name: str,
    data_uri: str,
    task: PredictionTask,
    split_column: str = "ml_use",
    ignored: Sequence[str] = (),
    candidate: str = "random forest",
) -> Outcome:
    """Train and save one candidate model using only the exported files, and return predictions for all rows."""
    require_non_empty(name=name, data_uri=data_uri)
    df = read_export(run.workspace.spark, data_uri)
    features = Features.of(df, excluding=[task.target, split_column, *ignored])
    split = predefined_split(col(split_column)).alias("split_name")
    # Checkpoint because training makes several passes over the data and text files are slow to parse.
    examples = storage.checkpoint(
        task.examples(df).select(task.target, *features.names, split)
    )
    (trial,) = search_tabular(
        examples, task, features, {candidate: task.candidates()[candidate]}
    )
    folder = run.workspace.models.save(
        name, trial.model, replace=True, evaluation={task.metric_name: trial.metric}
    )
    return Outcome(trial.model.predict(df, f"predicted_{task.target}"), run, folder)


def export_and_train(
    workspace: Workspace,
    name: str,
    query: str,
    task: PredictionTask,
    split_column: str = "ml_use",
    ignored: Sequence[str] = (),
    file_format: ExportFormat = ExportFormat("csv"),
) -> Outcome:
    """Save a query result as a table, export it, and train a model from the exported files."""
    spark = workspace.spark
    run = workspace.new_run(name)
    table = query_to_table(spark, query, folder=run.path("table"))
    data_uri = export_table(spark.table(table), run.path("export"), file_format)
    return train_from_export(run, name, data_uri, task, split_column, ignored)


def run_regression_trials(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    target: str,
    split_column: str = "ml_use",
    ignored: Sequence[str] = (),
    trial_id: int | None = None,
) -> Outcome:
    """Train all regression candidates and export the model for `trial_id`, defaulting to the best trial.

    The result lists every trial with its validation and test MSE.
    """
    spark = workspace.spark
    run = workspace.new_run(name)
    task = PredictionTask(target, REGRESSION)
    candidates = task.candidates()
    if trial_id is not None and trial_id not in range(len(candidates)):
        raise SettingsError(
            f"unknown trial id {trial_id}; the trials are 0 to {len(candidates) - 1}"
        )
    features = Features.of(df, excluding=[target, split_column, *ignored])
    examples = task.examples(df).withColumn(
        "split_name", predefined_split(col(split_column))
    )

    trials = search_tabular(examples, task, features, candidates)
    best = select_best_trial(trials, greater_is_better=False)
    test = held_out(examples, TEST, task, features)
    train_rows = filter_split(examples, TRAINING).count()
    test_errors = run_concurrently(
        spark, lambda trial: task.measure(trial.model, test), trials, len(trials)
    )
    trial_rows = [
        (
            trial.trial_id,
            trial.description,
            train_rows,
            trial.metric,
            test_error,
            trial is best,
        )
        for trial, test_error in zip(trials, test_errors, strict=True)
    ]

    selected = best if trial_id is None else trials[trial_id]
    evaluation = {"trial_id": selected.trial_id, task.metric_name: selected.metric}
    folder = workspace.models.save(
        name, selected.model, replace=True, evaluation=evaluation
    )
    return Outcome(
        run.write("trials", create_local_df(spark, trial_rows, TRIALS_SCHEMA)),
        run,
        folder,
        run.export(folder),
    )

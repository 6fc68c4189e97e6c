"""Queries that train and evaluate models on the seabird measurements."""

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.functions.numbers import is_finite
from modelmill.learning.features import Features
from modelmill.learning.linear import LINEAR, LinearModels
from modelmill.learning.tabular import CLASSIFICATION, PredictionTask
from modelmill.operators.splits import TEST, TRAINING
from modelmill.plans import linear, multiclass, tabular
from modelmill.plans.workspace import Run, Workspace
from modelmill.queries.tables import select_all_specimens
from modelmill.sources.catalog import Source
from modelmill.sources.tables import read_table

MEASUREMENT_COLUMNS = (
    "bill_length_mm",
    "bill_depth_mm",
    "flipper_length_mm",
    "body_mass_g",
)
NON_FEATURE_COLUMNS = ("specimen_id", "ml_use", "field_note")
SPECIES_TASK = PredictionTask("species", CLASSIFICATION)


def regression_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored body-mass models on specimens whose four measurements are all finite."""
    models = LinearModels(
        read_table(spark, data_dir, "model_weights"),
        LINEAR,
        Features(MEASUREMENT_COLUMNS, ("island", "sex")),
    )
    has_all_measurements = functools.reduce(
        operator.and_, [is_finite(col(name)) for name in MEASUREMENT_COLUMNS]
    )
    source = Source.of(
        read_table(spark, data_dir, "specimens").filter(has_all_measurements)
    )
    return linear.record_metrics(
        Run.scratch(spark, "evaluate"), models, source, "body_mass_g"
    )


def multiclass_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiclass logistic regression for species and return its wide-format confusion matrix on the test split."""
    specimens = read_table(spark, data_dir, "specimens")
    columns = (col("species").alias("label"), "island", "sex", *MEASUREMENT_COLUMNS)
    sources = (
        Source.of(specimens.filter(col("ml_use") == split).select(*columns))
        for split in (TRAINING, TEST)
    )
    return multiclass.train_and_evaluate(
        Workspace.scratch(spark), "species", *sources
    ).rows


def specimen_auto_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run model selection and return each labelled specimen with its random split and predicted species."""
    query = select_all_specimens(spark, data_dir)
    result = tabular.select_best_model(
        Workspace.scratch(spark),
        "species",
        query,
        SPECIES_TASK,
        "specimen_id",
        NON_FEATURE_COLUMNS,
    )
    return result.rows.select(
        "specimen_id", "species", "split_name", "predicted_species", "chosen_model"
    )


def specimen_export_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from a CSV export and return each specimen with its predicted species."""
    query = select_all_specimens(spark, data_dir)
    result = tabular.export_and_train(
        Workspace.scratch(spark),
        "species",
        query,
        SPECIES_TASK,
        ignored=NON_FEATURE_COLUMNS,
    )
    return result.rows.select("specimen_id", "species", "ml_use", "predicted_species")


def specimen_regression_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six body-mass models, from a mean baseline to a forest, returning their errors and the selected model."""
    workspace = Workspace.scratch(spark)
    specimens = read_table(spark, data_dir, "specimens")
    return tabular.run_regression_trials(
        workspace, "body-mass", specimens, "body_mass_g", ignored=NON_FEATURE_COLUMNS
    ).rows

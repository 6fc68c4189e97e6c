"""Tests for model selection and training on tabular data."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml.regression import LinearRegression

from modelmill.errors import EmptyTrainingSetError, SettingsError
from modelmill.learning.features import Features
from modelmill.learning.search import Budget, select_best_trial, search
from modelmill.learning.tabular import (
    CLASSIFICATION,
    REGRESSION,
    TabularModel,
    PredictionTask,
    make_tabular_fitter,
)
from modelmill.plans import tabular
from modelmill.queries import specimens
from modelmill.sources.models import load_metric
from tests.support import (
    accuracy,
    assert_proportions,
    index_by_key,
    collect_rows,
    read_table_rows,
)

LINEAR_DATA_QUERY = "SELECT id AS x, 3.0D * id AS y, array('training', 'validation', 'test')[id % 3] AS ml_use FROM range(150)"


def test_selected_classifier_predicts_held_out_species(spark, data_dir):
    rows = collect_rows(specimens.specimen_auto_model_job(spark, data_dir))
    labeled_rows = [
        row
        for row in read_table_rows(data_dir, "specimens")
        if row["species"] is not None
    ]
    actual, expected = (
        Counter((row["specimen_id"], row["species"]) for row in dataset)
        for dataset in (rows, labeled_rows)
    )
    assert actual == expected
    split_assignments = {(row["specimen_id"], row["split_name"]) for row in rows}
    assert (
        len(split_assignments) == len(dict(split_assignments))
        and len({row["chosen_model"] for row in rows}) == 1
    )
    assert_proportions(
        [split for _, split in split_assignments],
        training=0.8,
        validation=0.1,
        test=0.1,
    )
    training_labels = {
        row["species"] for row in rows if row["split_name"] == "training"
    }
    assert {row["predicted_species"] for row in rows} <= training_labels
    test_rows = [row for row in rows if row["split_name"] == "test"]
    assert (
        len(test_rows) < 100
        or accuracy(test_rows, "species", "predicted_species") >= 0.85
    )


def test_training_from_csv_export_preserves_rows(spark, data_dir):
    rows = collect_rows(specimens.specimen_export_train_job(spark, data_dir))
    datasets = (rows, read_table_rows(data_dir, "specimens"))
    actual, expected = (
        Counter((row["specimen_id"], row["species"], row["ml_use"]) for row in dataset)
        for dataset in datasets
    )
    assert actual == expected
    training_labels = {
        row["species"] for row in rows if row["ml_use"] == "training"
    } - {None}
    assert {row["predicted_species"] for row in rows} <= training_labels
    test_rows = [
        row for row in rows if row["ml_use"] == "test" and row["species"] is not None
    ]
    assert (
        len(test_rows) < 100
        or accuracy(test_rows, "species", "predicted_species") >= 0.85
    )


def test_best_regression_trial_outperforms_mean_baseline(spark, data_dir):
    trials = index_by_key(
        specimens.specimen_regression_trials(spark, data_dir), "trial_id"
    )
    labeled_rows = [
        row
        for row in read_table_rows(data_dir, "specimens")
        if row["body_mass_g"] is not None
    ]
    masses_by_split = {
        split: [
            row["body_mass_g"]
            for row in labeled_rows
            if row["ml_use"] == split and math.isfinite(row["body_mass_g"])
        ]
        for split in ("training", "validation", "test")
    }
    assert (
        sorted(trials) == list(range(6))
        and len({trial["description"] for trial in trials.values()}) == 6
    )
    assert {trial["train_rows"] for trial in trials.values()} == {
        len(masses_by_split["training"])
    }
    training_mean = fmean(masses_by_split["training"])
    for split in ("validation", "test"):
        assert trials[0][f"{split}_mse"] == pytest.approx(
            fmean((mass - training_mean) ** 2 for mass in masses_by_split[split])
        )
    (best_trial,) = (trial for trial in trials.values() if trial["chosen"])
    assert best_trial["validation_mse"] == min(
        trial["validation_mse"] for trial in trials.values()
    )
    assert (
        len(masses_by_split["training"]) < 1000
        or best_trial["test_mse"] <= 0.3 * trials[0]["test_mse"]
    )


def test_search_saves_table_dataset_candidates_and_model(spark, workspace):
    result = tabular.select_best_model(
        workspace,
        "line",
        LINEAR_DATA_QUERY,
        PredictionTask("y", REGRESSION),
        budget=Budget(trials=2),
    )
    assert (
        spark.table(result.table).count()
        == workspace.datasets.open("line").rows.count()
        == 150
    )
    candidates_df = spark.read.parquet(result.run.path("candidates")).select(
        "description", "chosen"
    )
    assert dict(candidates_df.collect()) == {
        "training mean": False,
        "linear regression, weak ridge": True,
    }
    unseen_df = spark.sql("SELECT 50L AS x, 'unheard of' AS ml_use")
    assert TabularModel.load(spark, result.model_folder).predict(
        unseen_df, "y"
    ).first().y == pytest.approx(150, abs=1)


def test_requested_trial_is_exported_and_unknown_trial_id_raises(spark, workspace):
    result = tabular.run_regression_trials(
        workspace,
        "line",
        spark.sql(LINEAR_DATA_QUERY).filter("ml_use != 'test'"),
        "y",
        trial_id=3,
    )
    assert load_metric(spark, result.export_folder, "trial_id") == 3
    assert {row.test_mse for row in result.rows.collect()} == {None}
    with pytest.raises(SettingsError, match="unknown trial id 6"):
        tabular.run_regression_trials(
            workspace, "line", spark.sql(LINEAR_DATA_QUERY), "y", trial_id=6
        )


def test_training_accepts_single_row_with_null_features_and_rejects_empty_input(
    workspace,
):
    query = "SELECT 'auk' AS species, double(NULL) AS mass, string(NULL) AS sex, 'training' AS ml_use"
    task = PredictionTask("species", CLASSIFICATION)
    assert (
        tabular.export_and_train(workspace, "birds", query, task)
        .rows.first()
        .predicted_species
        == "auk"
    )
    with pytest.raises(EmptyTrainingSetError):
        tabular.export_and_train(workspace, "birds", f"{query} LIMIT 0", task)


def test_high_cardinality_features_can_be_encoded(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS tag", "string(id % 2) AS side", "3.0D * (id % 2) AS y"
    )
    task = PredictionTask("y", REGRESSION)
    model = make_tabular_fitter(df, task, Features((), ("tag", "side")))(
        LinearRegression(solver="l-bfgs", maxIter=5)
    )
    assert task.measure(model, df.limit(1000)) < 0.01


@pytest.mark.parametrize(
    ("budget", "tried"),
    [
        (Budget(), 5),
        (Budget(trials=2), 2),
        (Budget(patience=2, at_once=1), 4),
        (Budget(seconds=1e-9, at_once=1), 1),
    ],
)
def test_search_stops_when_budget_is_exhausted(spark, budget, tried):
    metrics = {"a": 0.1, "b": 0.5, "c": None, "d": 0.5, "e": 0.9}
    trials = search(spark, metrics, lambda metric: (None, metric), budget=budget)
    assert [trial.description for trial in trials] == list(metrics)[:tried]
    assert (
        select_best_trial(trials).description == {1: "a", 2: "b", 4: "b", 5: "e"}[tried]
    )

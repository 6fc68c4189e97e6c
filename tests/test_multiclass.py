"""Test logistic regression with multiclass and other non-0/1 labels."""

from collections import Counter

import pytest

from modelmill.errors import EmptyTrainingSetError, NonBinaryLabelError
from modelmill.learning.linear_fit import count_labels_by_features
from modelmill.plans import linear, multiclass
from modelmill.queries import specimens
from modelmill.sources.catalog import Source
from modelmill.sources.models import load_evaluation
from tests.support import index_by_key, read_table_rows


@pytest.mark.parametrize("labels", [(1, 2), ("auk", "Auk ", "tern")])
def test_training_job_preserves_all_rows_for_arbitrary_labels(spark, workspace, labels):
    query = f"SELECT string(id % {len(labels)}) AS kind, array{labels}[id % {len(labels)}] AS label FROM range(90)"
    source = Source(query=query)
    result = linear.train_evaluate_predict(workspace, "m", source, source, source)
    assert [str(row.label) == row.predicted_label for row in result.rows.collect()] == [
        True
    ] * 90
    linear.import_model(workspace, linear.export_model(workspace, "m"), "copy")
    reports = linear.evaluate(
        workspace.new_run("again"), linear.load_saved_model(workspace, "copy"), source
    )
    assert reports["confusion_matrix"].first().categories == sorted(map(str, labels))
    metrics = linear.metrics_by_name(reports["metrics"])
    assert metrics == pytest.approx(load_evaluation(spark, result.model_folder))
    assert (metrics["examples"], metrics["accuracy"]) == (90, 1)


def test_unseen_class_counts_as_misclassification(spark, workspace):
    training = Source(
        query="SELECT string(id % 3) AS kind, 1.0D AS size, id % 3 AS label FROM range(30)"
    )
    values = (
        "('0', NULL, 0), ('1', double('nan'), 1), ('1', 1.0D, 7), ('2', 1.0D, NULL)"
    )
    holdout = Source(
        query=f"SELECT * FROM VALUES {values} AS held_out(kind, size, label)"
    )
    result = multiclass.train_and_evaluate(workspace, "m", training, holdout)
    assert result.rows.collect() == [
        ("0", 0, 10, 1, [1, 0, 0, 0]),
        ("1", 1, 10, 1, [0, 1, 0, 0]),
        ("2", 2, 10, 0, [0, 0, 0, 0]),
        ("7", 3, 0, 1, [0, 1, 0, 0]),
    ]
    metrics = load_evaluation(spark, result.model_folder)
    assert metrics.pop("log_loss") == pytest.approx(16.1 / 3, abs=0.1)
    expected = {
        "examples": 3,
        "precision": 0.5,
        "recall": 2 / 3,
        "accuracy": 2 / 3,
        "f1_score": 5 / 9,
    }
    assert metrics == pytest.approx(expected)


def test_count_labels_by_features_rejects_non_binary_labels(spark):
    with pytest.raises(NonBinaryLabelError):
        count_labels_by_features(
            spark.sql("SELECT 1 AS size, id AS label FROM range(3)"), ["size"]
        )


def test_confusion_matrix_has_one_row_per_species(spark, data_dir):
    matrix = index_by_key(
        specimens.multiclass_logistic_job(spark, data_dir), "expected_label"
    )
    split_counts = Counter(
        (row["species"], row["ml_use"])
        for row in read_table_rows(data_dir, "specimens")
    )
    species = sorted(
        {
            name
            for name, split in split_counts
            if name is not None and split in ("training", "test")
        }
    )
    assert [matrix[name]["class_index"] for name in species] == list(range(len(matrix)))
    for name, row in matrix.items():
        assert (row["train_rows"], row["test_rows"]) == (
            split_counts[name, "training"],
            split_counts[name, "test"],
        )
        assert (
            row["test_rows"] < 50
            or row["predicted"][row["class_index"]] >= 0.6 * row["test_rows"]
        )
    test_count = sum(row["test_rows"] for row in matrix.values())
    assert (
        test_count < 100
        or sum(row["predicted"][row["class_index"]] for row in matrix.values())
        >= 0.85 * test_count
    )


def test_empty_training_set_raises(spark, empty_dir):
    with pytest.raises(EmptyTrainingSetError):
        specimens.multiclass_logistic_job(spark, empty_dir)

"""Tests for the text classifier."""

import pytest

from modelmill.errors import EmptyTrainingSetError
from modelmill.operators.examples import QUESTION_CLASSES
from modelmill.queries import text
from modelmill.queries.text_sql import EXAMPLES
from modelmill.sources.tables import read_table
from tests.support import (
    accuracy,
    assert_same_rows,
    assert_predictions_match_scores,
    index_by_key,
    read_json,
    collect_rows,
    run_sql,
)


def test_every_example_is_scored(spark, awkward_dir):
    scored_df = text.text_classifier_job(spark, awkward_dir)
    expected_rows = run_sql(
        awkward_dir, f"WITH {EXAMPLES} SELECT line_id, ml_use, label FROM examples"
    )
    assert_same_rows(scored_df.select("line_id", "ml_use", "label"), expected_rows)
    assert_predictions_match_scores(collect_rows(scored_df), QUESTION_CLASSES)


def test_training_history_covers_all_epochs_and_loss_decreases(spark, sample_dir):
    history = index_by_key(text.text_training_history(spark, sample_dir), "epoch")
    splits = [
        row["ml_use"]
        for row in run_sql(sample_dir, f"WITH {EXAMPLES} SELECT ml_use FROM examples")
    ]
    assert (
        sorted(history) == list(range(1, 26))
        and 0 <= history[25]["loss"] < history[1]["loss"]
    )
    split_sizes = {
        (row["train_examples"], row["val_examples"]) for row in history.values()
    }
    assert split_sizes == {(splits.count("training"), splits.count("validation"))}


def test_empty_training_set_raises(spark, empty_dir):
    with pytest.raises(EmptyTrainingSetError):
        text.text_classifier_job(spark, empty_dir)

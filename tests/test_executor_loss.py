"""Tests that results are unchanged after executors lose their shuffle output and cached blocks."""

import pytest
from modelmill.queries import manifests, patches, scores
from tests.support import simulate_executor_loss


@pytest.mark.usefixtures("every_group_is_hot")
@pytest.mark.parametrize(
    "query",
    [
        manifests.shuffle_epoch_batches,
        patches.duplicate_masks,
        scores.approx_roc_curve,
        scores.predict_class_names,
    ],
)
def test_sliced_and_salted_queries_recompute_deterministically(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    expected = sorted(map(repr, result_df.collect()))
    simulate_executor_loss(spark)
    assert sorted(map(repr, result_df.collect())) == expected

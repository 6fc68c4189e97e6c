"""Tests that approximate results stay within their stated error bounds of the exact results."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from modelmill.operators import ranking
from modelmill.operators.text import approximate_vocabulary
from modelmill.queries import images, scores, scores_sql, text, text_sql
from modelmill.queries.images_sql import VALID_IMAGES
from tests.support import index_by_key, collect_rows, run_sql, read_table_rows, table


def _assert_auc_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert (row["positives"], row["negatives"]) == (
            exact[key]["positives"],
            exact[key]["negatives"],
        )
        assert row["au_roc"] == pytest.approx(exact[key]["au_roc"], abs=0.005)


def test_approx_roc_auc_is_close_to_exact(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, scores_sql.AUC_METRICS), "run_id")
    _assert_auc_close(
        index_by_key(scores.approx_roc_auc(spark, data_dir), "run_id"), exact
    )


def test_approx_roc_auc_handles_clustered_and_tied_scores(spark):
    distributions = (
        "array(0.5 + x * 1e-12, pow(x, 60), round(x, 1), if(x < 0.7, 0.25, x), 0.5)"
    )
    scores_df = (
        spark.range(100_000)
        .selectExpr(
            "id % 5 AS run_id",
            "int(rand(1) < 0.2) AS label",
            "(rand(2) + label * 0.4) / 1.4 AS x",
        )
        .selectExpr("run_id", "label", f"{distributions}[run_id] AS score")
    )
    cases_df = ranking.binary_cases(scores_df.checkpoint(), ["run_id"])
    exact = index_by_key(ranking.auc_metrics(cases_df, ["run_id"]), "run_id")
    _assert_auc_close(
        index_by_key(ranking.approximate_roc_auc(cases_df, ["run_id"]), "run_id"), exact
    )


def test_approx_roc_curve_is_exact_at_percentile_thresholds(spark, data_dir):
    cases_by_run = defaultdict(list)
    for row in read_table_rows(data_dir, "binary_scores"):
        if (
            row["label"] in (0, 1)
            and row["score"] is not None
            and 0 <= row["score"] <= 1
        ):
            cases_by_run[row["run_id"]].append((row["score"], row["label"]))
    points = index_by_key(scores.approx_roc_curve(spark, data_dir), "run_id", "step")
    assert points.keys() == set(itertools.product(cases_by_run, range(1, 101)))
    for (run_id, step), point in points.items():
        cases, threshold = cases_by_run[run_id], point["threshold"]
        num_below = sum(score < threshold for score, _ in cases)
        num_equal = sum(score == threshold for score, _ in cases)
        assert num_equal and point["examples"] == len(cases)
        assert (
            num_below / len(cases) - 0.005
            <= step / 100
            <= (num_below + num_equal) / len(cases) + 0.005
        )
        assert threshold >= points[run_id, max(step - 1, 1)]["threshold"]
        for metric, target_label in (("recall", 1), ("false_positive_rate", 0)):
            predicted_positive = [
                score >= threshold for score, label in cases if label == target_label
            ]
            assert point[metric] == sum(predicted_positive) / max(
                len(predicted_positive), 1
            )


def _assert_frequent_tokens(rows, counts, kept, counters):
    error_bound = counts.total() / counters
    ranked = sorted(rows, key=lambda row: (-row["estimated_count"], row["token"]))
    assert [row["token_id"] for row in ranked] == list(
        range(2, 2 + min(kept, len(counts)))
    )
    assert all(
        0 <= counts[row["token"]] - row["estimated_count"] <= error_bound
        for row in rows
    )
    vocabulary = index_by_key(rows, "token").keys()
    assert vocabulary <= counts.keys()
    max_excluded_count = max(
        (counts[token] for token in counts.keys() - vocabulary), default=0
    )
    assert (
        max_excluded_count
        <= min(counts[token] for token in vocabulary) + 2 * error_bound
    )


def test_approx_vocabulary_finds_frequent_tokens(spark, data_dir):
    counts = Counter(
        token
        for row in run_sql(data_dir, text_sql.TOKEN_LISTS)
        for token in row["tokens"]
    )
    _assert_frequent_tokens(
        collect_rows(text.approx_vocabulary(spark, data_dir)),
        counts,
        kept=9998,
        counters=100_000,
    )


def test_approx_vocabulary_handles_far_more_tokens_than_counters(spark):
    rng = random.Random(0)
    token_lists = [
        [f"w{int(rng.paretovariate(0.3))}" for _ in range(8)] for _ in range(30_000)
    ]
    texts_df = table(
        spark, "text_objects", [{"body": " ".join(tokens)} for tokens in token_lists]
    ).coalesce(2)
    rows = collect_rows(approximate_vocabulary(texts_df, size=22, counters=200))
    _assert_frequent_tokens(
        rows, Counter(itertools.chain(*token_lists)), kept=20, counters=200
    )


def test_approx_colour_counts_per_bucket(spark, data_dir):
    images_by_bucket = defaultdict(list)
    for image in run_sql(
        data_dir, f"WITH {VALID_IMAGES} SELECT uri, pixels FROM images"
    ):
        images_by_bucket[image["uri"].split("://", 1)[-1].split("/")[0]].append(
            list(itertools.batched(image["pixels"], 3))
        )
    actual = index_by_key(images.approx_colour_counts(spark, data_dir), "bucket")
    assert actual.keys() == images_by_bucket.keys()
    for bucket, bucket_images in images_by_bucket.items():
        assert (actual[bucket]["images"], actual[bucket]["pixels"]) == (
            len(bucket_images),
            sum(map(len, bucket_images)),
        )
        assert actual[bucket]["colours"] == pytest.approx(
            len(set(itertools.chain(*bucket_images))), rel=0.05, abs=2
        )

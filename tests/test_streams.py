"""Streaming jobs produce the same result regardless of input order, batch boundaries and restarts."""

import random
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from modelmill.queries import streams_sql
from modelmill.queries.sessions import read_stored_models
from modelmill.session import setting
from modelmill.sources.tables import stream_files
from modelmill.streaming import manifests, registers, sessions
from tests.support import (
    assert_same_rows,
    explain_plan,
    run_sql,
    read_table_rows,
    write_table_file,
)

NUM_BATCHES = 3
EXPORT_TIME = datetime(2017, 1, 2)


class StreamInputFeeder:
    """Feed test tables into streaming source directories as randomly ordered batches."""

    def __init__(self, spark, data_dir: str, root: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.job_folder = str(root / "job")

    def stream(self, table_name: str):
        return stream_files(self.spark, table_name, str(self.root / table_name))

    def deliver(self, table_name: str, batch_id: int, rows: list[dict]) -> None:
        write_table_file(
            self.root / table_name / f"{batch_id}.parquet", table_name, rows
        )

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = Path(self.job_folder, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)

    def run_with_restarts(self, build_job, *table_names: str):
        """Restart the job for each input batch, forcing a batch replay on the last restart."""
        for batch_id in range(NUM_BATCHES):
            for table_name in table_names:
                rows = read_table_rows(self.data_dir, table_name)
                self.deliver(
                    table_name,
                    batch_id,
                    random.Random(0).sample(rows, len(rows))[batch_id::NUM_BATCHES],
                )
            if batch_id == NUM_BATCHES - 1:
                self.lose_last_commit()
            result_df = build_job(
                *map(self.stream, table_names), self.job_folder
            ).catch_up()
        return result_df

    def assert_holds(self, result_df, expected_sql: str) -> None:
        assert_same_rows(result_df, run_sql(self.data_dir, expected_sql))


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return StreamInputFeeder(spark, awkward_dir, tmp_path)


def test_redelivered_sessions_are_written_once(inbox):
    features_df = inbox.run_with_restarts(sessions.feature_table, "web_sessions")
    inbox.assert_holds(
        sessions.compute_shard_totals(features_df), streams_sql.FEATURE_SHARD_TOTALS
    )


def _make_export_row(
    session_id: int | None, suffix: str | None = "20170101", **overrides
) -> dict:
    """Build a synthetic session export row."""
    return {
        "session_id": session_id,
        "suffix": suffix,
        "exported_at": EXPORT_TIME,
        **overrides,
    }


def _make_feature_row(
    session_id: int | None, suffix: str | None = "20170101", **overrides
) -> dict:
    defaults = {"label": 0, "os": "", "is_mobile": None, "country": "", "pageviews": 0}
    return {
        "session_id": session_id,
        "exported_at": EXPORT_TIME,
        **defaults,
        "suffix": suffix,
        **overrides,
    }


def _ingest_and_read_features(
    inbox: StreamInputFeeder, batch_id: int, export_rows: list[dict]
):
    inbox.deliver("web_sessions", batch_id, export_rows)
    features_df = sessions.feature_table(
        inbox.stream("web_sessions"), inbox.job_folder
    ).catch_up()
    return features_df.select(*_make_feature_row(None))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_session_deduplication_adds_no_extra_shuffle(spark, inbox, written_plans):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for batch_id in range(2):
            _ingest_and_read_features(inbox, batch_id, [_make_export_row(batch_id)] * 2)
    # The second batch also shuffles both sides of its join with the existing feature table.
    assert [len(re.findall(r"\) Exchange", plan)) for plan in written_plans] == [1, 3]
    assert not any("Aggregate" in plan for plan in written_plans)


@pytest.mark.usefixtures("every_group_is_hot")
def test_skewed_shard_is_split_and_hot_key_is_deduplicated_early(
    spark, inbox, written_plans
):
    skewed_shard_rows = [_make_export_row(i) for i in range(2000)]
    small_shard_rows = [_make_export_row(2000 + i, f"day{i % 50}") for i in range(200)]
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"):
        features_df = _ingest_and_read_features(
            inbox,
            0,
            skewed_shard_rows
            + skewed_shard_rows[::10]
            + small_shard_rows
            + [_make_export_row(7)] * 1000,
        )
    assert sorted(row.session_id for row in features_df.collect()) == list(range(2200))
    files = list(Path(inbox.job_folder, "features").glob("*/*.parquet"))
    assert max(pq.read_metadata(path).num_rows for path in files) < 250
    assert len(files) <= 51 + max(14, spark.sparkContext.defaultParallelism)
    assert "HashAggregate" in written_plans[0]


@pytest.mark.usefixtures("every_group_is_hot")
def test_duplicate_heavy_batch_is_deduplicated_early_and_joined_once(
    inbox, written_plans
):
    for batch_id in range(2):
        features_df = _ingest_and_read_features(
            inbox,
            batch_id,
            [_make_export_row(50 * batch_id + offset) for offset in range(100)] * 5,
        )
    assert sorted(row.session_id for row in features_df.collect()) == list(range(150))
    assert ["HashAggregate" in plan for plan in written_plans] == [True, True]
    assert written_plans[1].count("Join type: LeftAnti") == 1


@pytest.mark.parametrize("hot", [False, True])
def test_edge_case_session_exports_are_deduplicated_only_when_identical(
    request, inbox, hot
):
    if hot:
        request.getfixturevalue("every_group_is_hot")
    suffixes = ["20170101", "20170102", None, "", "a/b"]
    null_key_exports = [_make_export_row(None), _make_export_row(2, exported_at=None)]
    export_rows = [
        *(_make_export_row(1, suffix) for suffix in suffixes),
        _make_export_row(1, totals={"pageviews": 5}),
        *null_key_exports,
    ]
    null_key_rows = [_make_feature_row(None), _make_feature_row(2, exported_at=None)]
    expected_rows = [
        *(_make_feature_row(1, suffix) for suffix in suffixes),
        _make_feature_row(1, pageviews=5),
        *null_key_rows,
    ]
    assert_same_rows(
        _ingest_and_read_features(inbox, 0, export_rows * 3), expected_rows
    )
    # Rows with a null in any key column cannot be deduplicated across batches.
    assert_same_rows(
        _ingest_and_read_features(inbox, 1, export_rows * 3),
        expected_rows + null_key_rows,
    )


def test_empty_session_batches_add_no_rows(inbox):
    assert_same_rows(_ingest_and_read_features(inbox, 0, []), [])
    assert_same_rows(
        _ingest_and_read_features(inbox, 1, [_make_export_row(1)]),
        [_make_feature_row(1)],
    )
    assert_same_rows(_ingest_and_read_features(inbox, 2, []), [_make_feature_row(1)])


def test_stale_export_does_not_overwrite_prediction(spark, awkward_dir, inbox):
    def build_scoring_job(stream_df, job_dir):
        return sessions.upsert_latest_predictions(
            stream_df, read_stored_models(spark, awkward_dir), job_dir
        )

    inbox.assert_holds(
        inbox.run_with_restarts(build_scoring_job, "web_sessions"),
        streams_sql.LATEST_PREDICTIONS,
    )


def test_manifest_lines_are_imported_or_quarantined_once(inbox):
    imported_df = inbox.run_with_restarts(manifests.line_import, "manifest_lines")
    inbox.assert_holds(
        manifests.summarize_imports(imported_df), streams_sql.IMPORT_SUMMARY
    )


def test_manifest_lines_and_texts_join_regardless_of_arrival_order(inbox):
    examples_df = inbox.run_with_restarts(
        manifests.text_examples, "manifest_lines", "text_objects"
    )
    inbox.assert_holds(examples_df, streams_sql.COMPLETE_EXAMPLES)


def test_mask_checksums_handle_out_of_order_duplicates(inbox):
    inbox.assert_holds(
        inbox.run_with_restarts(registers.mask_checksums, "patch_records"),
        streams_sql.MASK_CHECKSUMS,
    )


def test_incumbent_selection_is_independent_of_arrival_order(inbox):
    inbox.assert_holds(
        inbox.run_with_restarts(registers.incumbents, "training_runs"),
        streams_sql.BEST_RUNS,
    )


def test_pixel_counts_accumulate_across_batches(inbox):
    inbox.assert_holds(
        inbox.run_with_restarts(registers.pixel_metrics, "pixel_scores"),
        streams_sql.PIXEL_METRICS,
    )


def test_pixel_metrics_are_published_by_running_job_and_can_be_reset(spark, inbox):
    def ingest_and_collect_metrics(batch_id, score):
        inbox.deliver(
            "pixel_scores",
            batch_id,
            [{"run_id": 1, "channels": 1, "truth": [1], "scores": [score]}],
        )
        job = registers.pixel_metrics(inbox.stream("pixel_scores"), inbox.job_folder)
        query = job.start(every="100 milliseconds")
        query.processAllAvailable()
        metrics = job.read().select("tiles", "accuracy").collect()
        query.stop()
        return metrics

    assert ingest_and_collect_metrics(0, 0.9) == [(1, 1.0)]
    assert ingest_and_collect_metrics(1, 0.1) == [(2, 0.5)]
    registers.reset_pixel_metrics(spark, inbox.job_folder)
    assert ingest_and_collect_metrics(2, 0.1) == [(1, 0.0)]

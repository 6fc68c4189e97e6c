"""Test publishing, versioning, upsert tables, datasets and saved models."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from modelmill import storage
from modelmill.errors import DataError, SettingsError, collect_bounded
from modelmill.plans.imports import import_table
from modelmill.plans.workspace import Workspace
from modelmill.scratch import SHUFFLE_FILE_CLEANUP_KEY, ScratchSpace
from modelmill.session import create_local_df
from modelmill.sources.datasets import DatasetInfo
from modelmill.sources.models import load_metric
from modelmill.sources.registers import UpsertTable
from tests.support import explain_plan

SCHEMA = "key string, stamp int, value string"


class StubModel:
    """Minimal model stub that implements only `save`."""

    def save(self, spark, folder):
        storage.write_json(spark, f"{folder}/note.json", "hello")


def test_failed_write_publishes_no_version(spark, tmp_path):
    versions = storage.VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), versions.publishing(1) as staging:
        StubModel().save(spark, staging)
        raise RuntimeError("stopped half-way")
    assert versions.latest() is None


def test_files_are_never_overwritten(spark, tmp_path):
    storage.write_json(spark, str(tmp_path / "a.json"), 1)
    with pytest.raises(FileExistsError):
        storage.write_json(spark, str(tmp_path / "a.json"), 2)
    assert storage.read_json(spark, str(tmp_path / "a.json")) == 1


def test_work_path_is_under_configured_checkpoint_dir(spark):
    assert storage.new_work_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "classes")) == 3
    with pytest.raises(DataError, match="more than 2 classes"):
        collect_bounded(spark.range(3), 2, "classes")


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["stamp"], fold_every=3)
    assert table.read().isEmpty()
    batches = [
        [("a", 2, "kept"), (None, 1, "old")],
        [("a", 1, "late")],
        [("b", 1, "old")],
        [("b", 1, "rewritten")],
    ]
    for batch in [*batches, [(None, 5, "new")]]:
        table.upsert(create_local_df(spark, batch, SCHEMA))
    assert {row.key: row.value for row in table.read().collect()} == {
        "a": "kept",
        "b": "rewritten",
        None: "new",
    }


def test_compaction_bounds_storage_without_rewriting_older_parts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=4)
    mtimes = {}
    max_parts = 0
    for batch_id in range(52):
        table.upsert(
            create_local_df(spark, [(str(batch_id % 30), batch_id, "")], SCHEMA),
            batch_id,
        )
        for part in tmp_path.iterdir():
            assert (
                mtimes.setdefault(part.name, part.stat().st_mtime_ns)
                == part.stat().st_mtime_ns
            )
        max_parts = max(max_parts, len(list(tmp_path.iterdir())))
    assert {"batch-0-15", "batch-16-31", "batch-32-47", "batch-48-51"} < {
        part.name for part in tmp_path.iterdir()
    }
    # Up to three active parts in each of three size tiers, plus the seven superseded by the last compaction.
    assert max_parts <= 3 * 3 + 7
    assert sorted(row.stamp for row in table.read().collect()) == list(range(22, 52))


def test_scratch_space_drops_tables_and_restores_session_on_exit(spark):
    initial_table_count = spark.sql("SHOW TABLES").count()
    with ScratchSpace(spark, "trial") as scratch:
        bucketed_df = scratch.store_bucketed(spark.range(100), "id", 8)
        assert bucketed_df.count() == 100 and "Exchange" not in explain_plan(
            bucketed_df.groupBy("id").count()
        )
        data_file = bucketed_df.inputFiles()[0]
    assert (
        not storage.exists(spark, data_file)
        and spark.sql("SHOW TABLES").count() == initial_table_count
    )
    assert spark.conf.get(SHUFFLE_FILE_CLEANUP_KEY) == "false"


def test_upsert_is_idempotent_per_batch_id(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in ("first", "replayed"):
        table.upsert(create_local_df(spark, [("a", 1, value)], SCHEMA), batch_id=0)
    assert table.read().collect() == [("a", 1, "first")]


def test_dataset_imported_from_files_has_metadata_and_splits(workspace, tmp_path):
    (tmp_path / "one.csv").write_text("id,use\n1,training\n2,Test\n")
    (tmp_path / "two.csv").write_text("id,use\r\n3,test\r\n4,\r\n")
    source = {"files": [f"{tmp_path}/*.csv"], "schema": "id int, use string"}
    import_table(
        workspace, "birds", **source, split_column="use", item_labels={"crew": "north"}
    )
    dataset = workspace.datasets.open("birds")
    assert dataset.info == DatasetInfo("birds", "tabular", {"crew": "north"}, "use")
    splits = {row.id: row.split_name for row in dataset.rows.collect()}
    assert splits == {1: "training", 2: "unassigned", 3: "test", 4: "unassigned"}
    assert [row.id for row in dataset.split("test").collect()] == [3]
    assert "PartitionFilters" in explain_plan(dataset.split("test"))


def test_dataset_requires_exactly_one_source(workspace):
    for source in (
        {},
        {"table": "birds", "files": ["birds.csv"]},
        {"files": ["without-schema.csv"]},
    ):
        with pytest.raises(SettingsError):
            import_table(workspace, "birds", **source)
    with pytest.raises(FileNotFoundError):
        workspace.datasets.open("birds")


def test_saving_existing_model_requires_replace(spark, workspace):
    first_path = workspace.models.save("note", StubModel())
    with pytest.raises(FileExistsError):
        workspace.models.save("note", StubModel())
    second_path = workspace.models.save(
        "note", StubModel(), replace=True, evaluation={"accuracy": 0.5}
    )
    assert workspace.models.locate("note") == second_path != first_path
    assert load_metric(spark, second_path, "accuracy") == 0.5


def test_export_requires_evaluated_model_at_least_as_good_as_incumbent(workspace):
    run = workspace.new_run("My Job!")
    with pytest.raises(DataError, match="no evaluation"):
        run.export_if_accepted(
            workspace.models.save("bare", StubModel()), "accuracy", 0.0
        )
    folder = workspace.models.save("judged", StubModel(), evaluation={"accuracy": 0.5})
    assert run.export_if_accepted(folder, "accuracy", 0.6) is None
    export_path = Path(run.export_if_accepted(folder, "accuracy", 0.5))
    assert (
        export_path.name.startswith("my-job-20")
        and (export_path / "note.json").exists()
    )


def test_each_run_loads_incumbent_from_workspace(spark, workspace):
    def save_and_export(job, metric, value):
        reopened = Workspace(spark, workspace.root)
        folder = reopened.models.save(
            job, StubModel(), replace=True, evaluation={metric: value}
        )
        return reopened.new_run(job).export_if_accepted(folder, metric)

    best_path = save_and_export("flowers", "accuracy", 0.987)
    assert (
        save_and_export("flowers", "accuracy", 0.897) is None
        and save_and_export("flowers", "accuracy", None) is None
    )
    assert (
        workspace.current_model("flowers") == best_path
        and len(list(Path(workspace.path("exports")).iterdir())) == 1
    )
    history = [
        (decision.value, decision.incumbent_value)
        for decision in workspace.decisions("flowers").latest_first()
    ]
    assert history == [(None, 0.987), (0.897, 0.987), (0.987, None)]
    assert save_and_export("leaves", "accuracy", 0.1) is not None
    assert (
        save_and_export("flowers", "accuracy", 0.987)
        == workspace.current_model("flowers")
        != best_path
    )

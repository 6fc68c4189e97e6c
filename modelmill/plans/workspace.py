"""Directory layout for job outputs.

ROOT/datasets/NAME/VERSION   registered datasets
ROOT/models/NAME/VERSION     saved models
ROOT/runs/RUN/...            reports, quarantined records and other outputs of one run
ROOT/exports/RUN             the model from a run that passed its quality gate
ROOT/decisions/JOB/NUMBER    each run's metric and decision; the latest accepted one identifies the job's current model
"""

import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelmill import storage
from modelmill.errors import require_non_empty
from modelmill.functions.naming import NON_SLUG_PATTERN
from modelmill.operators.gates import is_accepted
from modelmill.session import run_concurrently
from modelmill.sources.datasets import DatasetRegistry
from modelmill.sources.decisions import Decision, DecisionLog
from modelmill.sources.models import ModelStore, load_metric


@dataclass(frozen=True)
class Workspace:
    """The root output directory for a team's jobs."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        require_non_empty(output_root=self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared folder."""
        return cls(spark, storage.new_work_path(spark, "workspace"))

    @property
    def datasets(self) -> DatasetRegistry:
        """The workspace's dataset registry."""
        return DatasetRegistry(self.spark, self.path("datasets"))

    @property
    def models(self) -> ModelStore:
        """The workspace's model store."""
        return ModelStore(self.spark, self.path("models"))

    def decisions(self, job_name: str) -> DecisionLog:
        """Return the log of quality gate decisions for a job's runs."""
        return DecisionLog(
            storage.VersionedFolder(self.spark, self.path("decisions", job_name))
        )

    def current_model(self, job_name: str) -> str:
        """Return the folder of the job's most recently exported model."""
        incumbent = self.decisions(job_name).incumbent()
        if incumbent is None:
            raise FileNotFoundError(
                f"job {job_name!r} has exported no model in {self.root}"
            )
        return incumbent.export_folder

    def path(self, *parts: object) -> str:
        """Build a path under the workspace root."""
        return storage.join(self.root, *parts)

    def new_run(self, job_name: str) -> "Run":
        """Create a run named by job and start time. A random suffix avoids collisions within the same second."""
        require_non_empty(job_name=job_name)
        slug = re.sub(NON_SLUG_PATTERN, "-", job_name.lower()).strip("-")
        return Run(
            self,
            job_name,
            f"{slug}-{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}",
        )


@dataclass(frozen=True)
class Run:
    """A single execution of a job, with its own output folder."""

    workspace: Workspace
    job_name: str
    name: str

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> "Run":
        """Create a run in a new scratch workspace."""
        return Workspace.scratch(spark).new_run(job_name)

    def path(self, *parts: object) -> str:
        """Build a path under the run folder."""
        return self.workspace.path("runs", self.name, *parts)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back to avoid recomputation."""
        rows.write.parquet(self.path(name))
        return self.workspace.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_all(self, results: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent DataFrames concurrently and read them back."""
        written = run_concurrently(
            self.workspace.spark,
            lambda item: self.write(*item),
            results.items(),
            len(results),
        )
        return dict(zip(results, written, strict=True))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON document to the run folder."""
        storage.write_json(self.workspace.spark, self.path(name), value)

    def export(self, model_folder: str, subfolder: str = "exports") -> str:
        """Copy a saved model to a folder with this run's timestamped name, and return that folder."""
        return storage.copy_folder(
            self.workspace.spark,
            model_folder,
            self.workspace.path(subfolder, self.name),
        )

    def export_if_accepted(
        self,
        model_folder: str,
        metric: str,
        incumbent: float | None = None,
        greater_is_better: bool = True,
    ) -> str | None:
        """Export a saved model if its stored metric is at least as good as the incumbent's, and return the folder.

        `incumbent` defaults to the value from the job's latest exported run with this metric; the
        first run has no baseline and passes. The decision is logged even if the model is rejected.
        """
        spark = self.workspace.spark
        log = self.workspace.decisions(self.job_name)
        last_accepted = log.incumbent(metric) if incumbent is None else None
        incumbent_run, baseline = (
            (last_accepted.run, last_accepted.value)
            if last_accepted
            else (None, incumbent)
        )
        value = load_metric(spark, model_folder, metric)
        export_folder = (
            self.export(model_folder)
            if is_accepted(spark, value, baseline, greater_is_better)
            else None
        )
        log.record(
            Decision(
                self.name,
                metric,
                value,
                incumbent_run,
                baseline,
                model_folder,
                export_folder,
            )
        )
        return export_folder


@dataclass(frozen=True)
class Outcome:
    """The result of a training job: its main DataFrame and the locations of its model and other outputs."""

    rows: DataFrame
    run: Run
    model_folder: str
    export_folder: str | None = None
    table: str | None = None

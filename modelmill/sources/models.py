"""Versioned storage for models and their evaluations."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import SparkSession

from modelmill import storage
from modelmill.errors import DataError, require_non_empty

EVALUATION_FILE = "evaluation.json"


class Saveable(Protocol):
    """A model that can be saved to a new folder."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all artifacts needed to load the model."""


@dataclass(frozen=True)
class ModelStore:
    """Stores models under FOLDER/NAME/VERSION. Replacing a model publishes the next version."""

    spark: SparkSession
    folder: str

    def _versions(self, name: str) -> storage.VersionedFolder:
        require_non_empty(model_name=name)
        return storage.VersionedFolder(self.spark, storage.join(self.folder, name))

    def __contains__(self, name: str) -> bool:
        return self._versions(name).latest() is not None

    def save(
        self,
        name: str,
        model: Saveable,
        *,
        replace: bool = False,
        evaluation: Mapping[str, Any] | None = None,
    ) -> str:
        """Save a model and its optional evaluation, and return the new version's folder."""
        if not replace and name in self:
            raise FileExistsError(
                f"model {name!r} exists in {self.folder}; set replace to supersede it"
            )
        versions = self._versions(name)
        version = versions.next_number()
        with versions.publishing(version) as staging_path:
            model.save(self.spark, staging_path)
            if evaluation is not None:
                storage.write_json(
                    self.spark, storage.join(staging_path, EVALUATION_FILE), evaluation
                )
        return versions.path(version)

    def locate(self, name: str) -> str:
        """Return the folder of a model's latest version, whether or not it passed a quality gate."""
        latest_path = self._versions(name).latest()
        if latest_path is None:
            raise FileNotFoundError(f"no model {name!r} in {self.folder}")
        return latest_path


def load_evaluation(spark: SparkSession, model_folder: str) -> dict[str, Any]:
    """Load the evaluation saved with a model."""
    try:
        return storage.read_json(spark, storage.join(model_folder, EVALUATION_FILE))
    except FileNotFoundError as error:
        raise DataError(f"the model in {model_folder} has no evaluation") from error


def load_metric(spark: SparkSession, model_folder: str, metric: str) -> float | None:
    """Load a saved evaluation metric. Raise DataError if it is missing, as the model cannot be compared."""
    evaluation = load_evaluation(spark, model_folder)
    if metric not in evaluation:
        raise DataError(
            f"the evaluation of the model in {model_folder} has no {metric}"
        )
    return evaluation[metric]

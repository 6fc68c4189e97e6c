"""A registry of named datasets, imported once with their metadata and reusable by any job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelmill import storage
from modelmill.errors import SettingsError, require_non_empty
from modelmill.operators.splits import predefined_split

METADATA_FILE = "_dataset.json"


@dataclass(frozen=True)
class DatasetInfo:
    """Metadata stored with a dataset. `split_column` names the column holding predefined split assignments."""

    display_name: str
    import_schema: str
    item_labels: Mapping[str, str] = field(default_factory=dict)
    split_column: str | None = None


@dataclass(frozen=True)
class Dataset:
    """A registered dataset."""

    info: DatasetInfo
    location: str
    rows: DataFrame

    def split(self, name: str) -> DataFrame:
        """Return the rows of one predefined split; partition pruning skips the other splits' files."""
        if not self.info.split_column:
            raise SettingsError(
                f"dataset {self.info.display_name!r} has no predefined split"
            )
        return self.rows.filter(col("split_name") == name)


@dataclass(frozen=True)
class DatasetRegistry:
    """A registry of datasets under one folder. Re-registering a name adds a version that supersedes the previous one."""

    spark: SparkSession
    folder: str

    def _versions(self, name: str) -> storage.VersionedFolder:
        require_non_empty(dataset_name=name)
        return storage.VersionedFolder(self.spark, storage.join(self.folder, name))

    def __contains__(self, name: str) -> bool:
        return self._versions(name).latest() is not None

    def register(self, name: str, df: DataFrame, info: DatasetInfo) -> Dataset:
        """Write a DataFrame as a new dataset version. If a split column is set, add `split_name` and partition by it."""
        if info.split_column:
            df = df.withColumn("split_name", predefined_split(col(info.split_column)))
        with self._versions(name).publishing_next() as folder:
            df.write.parquet(
                folder, partitionBy="split_name" if info.split_column else None
            )
            self._describe(folder, df.schema, info)
        return self.open(name)

    def link(
        self, name: str, data_path: str, schema: StructType, info: DatasetInfo
    ) -> Dataset:
        """Register an existing folder of Parquet files in place, without copying it."""
        with self._versions(name).publishing_next() as folder:
            self._describe(
                folder, schema, info, storage.qualify_path(self.spark, data_path)
            )
        return self.open(name)

    def open(self, name: str) -> Dataset:
        """Load the latest version of a dataset without re-importing it."""
        location = self._versions(name).latest()
        if location is None:
            raise FileNotFoundError(f"no dataset {name!r} in {self.folder}")
        metadata = storage.read_json(self.spark, storage.join(location, METADATA_FILE))
        schema = StructType.fromJson(metadata["schema"])
        data_path = metadata["files"] or location
        return Dataset(
            DatasetInfo(**metadata["info"]),
            location,
            self.spark.read.schema(schema).parquet(data_path),
        )

    def _describe(
        self,
        folder: str,
        schema: StructType,
        info: DatasetInfo,
        data_path: str | None = None,
    ) -> None:
        metadata = {
            "info": vars(info),
            "schema": schema.jsonValue(),
            "files": data_path,
        }
        storage.write_json(self.spark, storage.join(folder, METADATA_FILE), metadata)

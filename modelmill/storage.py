"""Utilities for folders and small files on any Hadoop-compatible file system.

Nothing here deletes or overwrites. Output is staged and then published with a single rename, and
is replaced by publishing a newer version alongside it, so a job that fails midway leaves
readers with the last complete state.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelmill.errors import SettingsError

# Hadoop formats local URIs as file:/a, while manifests and other tools use file:///a.
SHORT_FILE_SCHEME = "^file:/+"
FILE_SCHEME = "file:///"


def join(root: str, *parts: object) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(root).removesuffix("/"), *map(str, parts)])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = resolve(spark, path)
    return re.sub(
        SHORT_FILE_SCHEME, FILE_SCHEME, fs.makeQualified(hadoop_path).toString()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    return (
        [child.getPath().getName() for child in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to `target` once the block succeeds."""
    fs, hadoop_path = resolve(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    staging_path = join(
        hadoop_path.getParent().toString(), f"_staging-{uuid.uuid4().hex}"
    )
    yield staging_path
    if fs.exists(hadoop_path) or not fs.rename(
        resolve(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"could not publish {staging_path} as {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = resolve(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document. The path must not already exist."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def copy_folder(spark: SparkSession, source: str, target: str) -> str:
    """Copy a small folder, such as a saved model, and return `target`, which must not already exist."""
    with publishing(spark, target) as staging_path:
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *resolve(spark, source),
            *resolve(spark, staging_path),
            False,
            spark._jsc.hadoopConfiguration(),
        )
    return target


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir. Only a local session may do without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="modelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return join(get_shared_folder(spark), "modelmill", f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered, immutable versions. The highest number is the latest version."""

    spark: SparkSession
    folder: str
    prefix: str = ""

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = list_child_names(self.spark, self.folder)
        suffixes = [
            name.removeprefix(self.prefix)
            for name in names
            if name.startswith(self.prefix)
        ]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def path(self, version: int) -> str:
        """Return the path of a version, whether or not it exists."""
        return join(self.folder, f"{self.prefix}{version}")

    def latest(self) -> str | None:
        """Return the path of the latest version, or None if there are no versions."""
        versions = self.numbers()
        return self.path(versions[-1]) if versions else None

    def next_number(self) -> int:
        """Return the next version number, starting at 1."""
        return max(self.numbers(), default=0) + 1

    def publishing(self, version: int) -> AbstractContextManager[str]:
        """Yield a staging path, and publish it as `version` once the block succeeds."""
        return publishing(self.spark, self.path(version))

    def publishing_next(self) -> AbstractContextManager[str]:
        """Like `publishing`, for the next version."""
        return self.publishing(self.next_number())

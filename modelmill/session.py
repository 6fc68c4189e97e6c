"""SparkSession setup and session utilities for the library's jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs hundreds of small queries, which would otherwise be dominated by codegen and class loading.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# The cluster configuration takes precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Checksums and unmatched texts never expire, so streaming state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    name: str = "modelmill",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(name).config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if key not in merged_settings and not spark.sparkContext.getConf().contains(
            key
        ):
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def repartition_small_scan(df: DataFrame, most_tasks: float = math.inf) -> DataFrame:
    """Repartition a scan to the default parallelism (capped at `most_tasks`) if that at least doubles its partitions.

    Intended for compute-heavy work on small inputs. Large inputs are not shuffled.
    """
    num_partitions = min(df.sparkSession.sparkContext.defaultParallelism, most_tasks)
    return (
        df.repartition(num_partitions)
        if 0 < 2 * df.rdd.getNumPartitions() <= num_partitions
        else df
    )


@contextmanager
def scan_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split file scans into at least `tasks` evenly sized partitions, and at least one per core."""
    min_partitions = max(tasks, spark.sparkContext.defaultParallelism)
    # The default open cost adds 4 MB per file, which gives small files as many tasks as large ones.
    with (
        setting(spark, "spark.sql.files.minPartitionNum", str(min_partitions)),
        setting(spark, "spark.sql.files.openCostInBytes", "16k"),
    ):
        yield


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics for the planner and needs no Python worker to read."""
    struct_type = to_struct_type(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> Iterator:
    """Run independent Spark jobs in a thread pool, calling `func` on each item, and yield the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so it gets its own copy of the job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()

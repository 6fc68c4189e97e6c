"""Test helpers for building small tables and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.sources.tables import SCHEMAS


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_table_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from the data directory without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key_cols: str) -> dict:
    """Index rows by the given columns, asserting that each key is unique."""
    records = rows if isinstance(rows, list) else collect_rows(rows)
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def read_json(path: str):
    return json.loads(Path(path).read_text())


def read_json_lines(folder: str | Path) -> list:
    return [
        json.loads(line)
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def explain_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        return left == right or (
            len(left) == len(right)
            and all(_values_match(*pair, tolerance) for pair in zip(left, right))
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[name], right[name], tolerance) for name in left
        )
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), [
        math.inf if math.isnan(value) else value
        for value in row.values()
        if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, including duplicates. Column names, order and types must also match."""
    actual_rows = actual if isinstance(actual, list) else collect_rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if not _values_match(actual_row, expected_row, tolerance):
            raise AssertionError(
                f"found {actual_row!r:.600}\nexpected {expected_row!r:.600}"
            )
    assert len(actual_rows) == len(expected)


def assert_proportions(values: list[str], **proportions: float) -> None:
    """Assert that each value occurs in its expected proportion, within sampling error."""
    assert set(values) <= proportions.keys()
    for value, proportion in proportions.items():
        assert abs(values.count(value) / len(values) - proportion) <= 2 / math.sqrt(
            len(values)
        )


def accuracy(
    rows: list[dict], label_col: str = "label", prediction_col: str = "predicted_label"
) -> float:
    return sum(row[label_col] == row[prediction_col] for row in rows) / len(rows)


def assert_predictions_match_scores(rows: list[dict], classes: tuple[str, ...]) -> None:
    """Assert that each row has one probability per class and that any predicted label is the argmax."""
    for row in rows:
        scores = row["scores"]
        assert (
            len(scores) == len(classes)
            and min(scores) >= 0
            and math.isclose(sum(scores), 1)
        )
        assert row.get("predicted_label") in (None, classes[scores.index(max(scores))])


def pairwise_roc_auc(cases: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC from (score, is_positive) pairs by comparing every positive with every negative."""
    negative_scores = np.array(
        [score for score, is_positive in cases if not is_positive]
    )
    return float(
        np.mean(
            [
                (np.sign(score - negative_scores).mean() + 1) / 2
                for score, is_positive in cases
                if is_positive
            ]
        )
    )


def average_precision(cases: list[tuple[float, bool]]) -> float:
    """Compute PR AUC as the mean precision, using each positive example's score as a threshold."""
    scores, is_positive = map(np.array, zip(*cases))
    return float(
        np.mean([is_positive[scores >= score].mean() for score in scores[is_positive]])
    )

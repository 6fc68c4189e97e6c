"""Jobs that register manifests and tables as datasets, quarantining invalid lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from modelmill import storage
from modelmill.errors import SettingsError, require_non_empty
from modelmill.operators import examples
from modelmill.operators.examples import FLOWER_CLASSES, OK, is_ok
from modelmill.plans.workspace import Run, Workspace
from modelmill.sources.datasets import Dataset, DatasetInfo
from modelmill.sources.exports import ExportFormat, read_formatted
from modelmill.sources.manifests import IMAGE_BOX, IMAGE_CLASS, IMAGE_MASK

TABULAR = "tabular"
ItemLabels = Mapping[str, str] | None


@dataclass(frozen=True)
class ImportResult:
    """A registered dataset, all lines with their `status`, and the quarantine table written to the run."""

    dataset: Dataset
    checked: DataFrame
    quarantine: DataFrame
    run: Run


def quarantine_invalid_lines(
    run: Run, validated: DataFrame, strict: bool = False
) -> DataFrame:
    """Write invalid lines to the run's quarantine table. In strict mode, raise afterwards if there are any."""
    quarantine = run.write("quarantine", examples.get_rejected_lines(validated))
    if strict:
        examples.require_all_ok(quarantine)
    return quarantine


def _register_dataset(
    workspace: Workspace,
    validated: DataFrame,
    items: DataFrame,
    info: DatasetInfo,
    strict: bool,
) -> ImportResult:
    run = workspace.new_run(f"import {info.display_name}")
    quarantine = quarantine_invalid_lines(run, validated, strict)
    return ImportResult(
        workspace.datasets.register(info.display_name, items, info),
        validated,
        quarantine,
        run,
    )


def import_image_classes(
    workspace: Workspace,
    name: str,
    lines: DataFrame,
    images: DataFrame,
    classes: Sequence[str] = FLOWER_CLASSES,
    item_labels: ItemLabels = None,
    strict: bool = False,
) -> ImportResult:
    """Register the lines that have a valid image and a label in `classes`."""
    validated = storage.checkpoint(
        examples.validate_image_class_lines(lines, images, classes)
    )
    items = validated.filter(is_ok()).select(
        "line_id", "uri", "label", "label_index", "one_hot"
    )
    return _register_dataset(
        workspace,
        validated,
        items,
        DatasetInfo(name, IMAGE_CLASS, dict(item_labels or {})),
        strict,
    )


def import_image_boxes(
    workspace: Workspace,
    name: str,
    lines: DataFrame,
    images: DataFrame,
    item_labels: ItemLabels = None,
    strict: bool = False,
) -> ImportResult:
    """Register the well-formed lines as a dataset with one row per bounding box."""
    validated = storage.checkpoint(examples.validate_image_box_lines(lines, images))
    info = DatasetInfo(name, IMAGE_BOX, dict(item_labels or {}))
    return _register_dataset(
        workspace, validated, examples.explode_boxes(validated), info, strict
    )


def import_masks(
    workspace: Workspace,
    name: str,
    lines: DataFrame,
    item_labels: ItemLabels = None,
    strict: bool = False,
) -> ImportResult:
    """Register the well-formed segmentation lines, using `ml_use` as the split column."""
    parsed = examples.parse_and_materialise(lines, IMAGE_MASK)
    validated = parsed.withColumn(
        "status", when(col("well_formed"), OK).otherwise("malformed")
    )
    items = validated.filter(is_ok()).select(
        "line_id", "ml_use", col("uri").alias("image_uri"), "mask_uri", "colours"
    )
    info = DatasetInfo(name, IMAGE_MASK, dict(item_labels or {}), split_column="ml_use")
    return _register_dataset(workspace, validated, items, info, strict)


def import_table(
    workspace: Workspace,
    name: str,
    *,
    table: str | None = None,
    files: Sequence[str] = (),
    schema: str | None = None,
    file_format: ExportFormat = ExportFormat(),
    split_column: str | None = None,
    item_labels: ItemLabels = None,
) -> Dataset:
    """Register a catalog table, or files with an explicit schema and format, as a tabular dataset."""
    if bool(table) == bool(files):
        raise SettingsError("give exactly one of a table and files")
    if table:
        df = workspace.spark.table(table)
    else:
        require_non_empty(schema=schema)
        df = read_formatted(workspace.spark, files, file_format, schema)
    return workspace.datasets.register(
        name, df, DatasetInfo(name, TABULAR, dict(item_labels or {}), split_column)
    )

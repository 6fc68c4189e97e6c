"""Commands for land-cover patches with two sets of labels."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelmill.cli.options import (
    NAMED_OUTPUT_OPTIONS,
    OUTPUT_ROOT_OPTION,
    STRICT_OPTION,
    Commands,
    option,
    combine_options,
    build_workspace,
)
from modelmill.operators.splits import DEFAULT_SEED, DEFAULT_TRAIN_SHARE
from modelmill.plans import patches
from modelmill.sources.tables import read_files

command = Commands()

PATCHES_OPTION = option(
    "--patches", "Parquet files of patches, compressed or not", nargs="+", required=True
)
FILE_SPLIT_OPTIONS = combine_options(
    option(
        "--train-share",
        "the share of the files that is for training",
        type=float,
        default=DEFAULT_TRAIN_SHARE,
    ),
    option("--seed", "decides which files those are", type=int, default=DEFAULT_SEED),
)
IMAGE_FOLDERS_OPTION = option(
    "--image-folders",
    "how many folders share the images",
    type=int,
    default=patches.IMAGE_FOLDERS,
)


def _read_patch_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_files(spark, "patch_records", *options.patches)


@command(OUTPUT_ROOT_OPTION, PATCHES_OPTION, STRICT_OPTION)
def check_patches(spark: SparkSession, options: Namespace) -> dict:
    """Count valid and invalid patches per file and quarantine the invalid ones."""
    run = build_workspace(spark, options).new_run("check patches")
    run.write(
        "files",
        patches.validate_files(
            run, _read_patch_records(spark, options), options.strict
        ),
    )
    return {name: run.path(name) for name in ("files", "quarantine")}


@command(OUTPUT_ROOT_OPTION, PATCHES_OPTION, FILE_SPLIT_OPTIONS)
def split_patches(spark: SparkSession, options: Namespace) -> dict:
    """Split patches into train and test sets by source file."""
    run = build_workspace(spark, options).new_run("split patches")
    patches.split_by_file(
        run, _read_patch_records(spark, options), options.train_share, options.seed
    )
    return {name: run.path(name) for name in ("files", "patches")}


@command(
    NAMED_OUTPUT_OPTIONS,
    PATCHES_OPTION,
    FILE_SPLIT_OPTIONS,
    IMAGE_FOLDERS_OPTION,
    STRICT_OPTION,
)
def convert_patches(spark: SparkSession, options: Namespace) -> dict:
    """Convert patches into PNG files, a manifest and a segmentation dataset."""
    result = patches.convert_patches(
        build_workspace(spark, options),
        _read_patch_records(spark, options),
        options.name,
        options.train_share,
        options.seed,
        options.strict,
        options.image_folders,
    )
    output_paths = {name: result.run.path(name) for name in ("manifest", "images")}
    return {
        "dataset": result.dataset.location,
        "run": result.run.path(),
        **output_paths,
    }

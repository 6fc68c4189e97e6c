"""Command registration helpers and shared CLI options."""

import argparse
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.naming import FALSE_STRINGS, TRUE_STRINGS
from modelmill.learning.epochs import Schedule
from modelmill.learning.search import Budget
from modelmill.operators.splits import SPLITS, Fractions
from modelmill.plans.workspace import Outcome, Workspace
from modelmill.sources.exports import COMPRESSIONS, ExportFormat
from modelmill.sources.manifests import read_manifests
from modelmill.sources.objects import read_image_objects
from modelmill.sources.tables import SCHEMAS, read_files
from modelmill.storage import checkpoint

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], dict]


class Commands:
    """Decorator that registers functions as subcommands, using each function's name and docstring."""

    def __init__(self) -> None:
        self._declared: list[tuple[Job, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._declared.append((job, options))
            return job

        return register

    def add_to(self, subparsers: argparse.Action) -> None:
        """Add a subparser for each registered command."""
        for job, options in self._declared:
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
            )
            parser.set_defaults(run=job)
            combine_options(*options)(parser)


def option(flag: str, description: str, **kwargs: object) -> Option:
    """Define a CLI option. Keyword arguments are passed to `ArgumentParser.add_argument`."""
    help_text = (
        description
        if kwargs.get("default") in (None, [])
        else f"{description} (default: %(default)s)"
    )
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def combine_options(*options: Option) -> Option:
    """Combine multiple options into a single `Option`."""
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option, required: bool = True) -> Option:
    """Combine options into a mutually exclusive group."""
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=required)
    )


def yes_or_no(word: str) -> bool:
    """Parse a case-insensitive boolean string such as "yes" or "no"."""
    if word.lower() not in (*TRUE_STRINGS, *FALSE_STRINGS):
        raise ValueError(word)
    return word.lower() in TRUE_STRINGS


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


OUTPUT_ROOT_OPTION = option(
    "--output-root", "the folder for datasets, models and results", required=True
)
NAMED_OUTPUT_OPTIONS = combine_options(
    OUTPUT_ROOT_OPTION,
    option("--name", "the name of the dataset or model", required=True),
)
STRICT_OPTION = option(
    "--strict",
    "fail on unusable input instead of setting it aside",
    action="store_true",
)
TEST_RUN_OPTION = option(
    "--test-run",
    "train for one epoch on each file's first line",
    type=yes_or_no,
    default=False,
)
INCUMBENT_OPTION = option(
    "--incumbent",
    "the metric to match, in place of that of the job's last exported model",
    type=float,
)
DESTINATION_TABLE_OPTION = option(
    "--destination-table", "a new or empty table; without one, a name is generated"
)
VIEWS_OPTION = option(
    "--view",
    "offer Parquet files to SQL as NAME=PATTERN",
    type=assignment,
    action="append",
    default=[],
)
MANIFESTS_OPTION = option(
    "--manifests",
    "CSV and JSON-lines manifest files or patterns",
    nargs="+",
    required=True,
)
SPLIT_MANIFEST_OPTIONS = combine_options(
    *[
        option(
            f"--{split}",
            f"the {split} split's manifest files",
            nargs="+",
            required=True,
        )
        for split in SPLITS
    ]
)
IMAGE_SOURCE_OPTIONS = mutually_exclusive(
    option("--images", "Parquet files of decoded images", nargs="+"),
    option("--image-files", "JPEG or PNG files, folders or patterns", nargs="+"),
)
FILE_FORMAT_OPTIONS = combine_options(
    option("--format", "the file format", choices=list(COMPRESSIONS), default="csv"),
    option("--compression", "the compression of the files", default="none"),
    option("--delimiter", "the field delimiter of CSV", default=","),
    option("--header", "whether CSV files have a header", type=yes_or_no, default=True),
    option(
        "--logical-types",
        "whether Avro keeps times as times rather than text",
        type=yes_or_no,
        default=True,
    ),
)
BUDGET_OPTIONS = combine_options(
    option("--max-trials", "stop the search after this many candidates", type=int),
    option("--max-seconds", "start no further candidates after this time", type=float),
)


def source_options(role: str = "", required: bool = True) -> Option:
    """Define mutually exclusive --ROLE-table and --ROLE-query options (--table and --query if `role` is empty)."""
    prefix, description = (
        (f"--{role}-", f"the {role} rows") if role else ("--", "the rows")
    )
    table_option = option(f"{prefix}table", f"the table with {description}")
    return mutually_exclusive(
        table_option,
        option(f"{prefix}query", f"SQL that selects {description}"),
        required=required,
    )


def fractions_option(defaults: Fractions = Fractions()) -> Option:
    """Define the --fractions option for a random training/validation/test split."""
    description = "the shares of training, validation and test"
    return option(
        "--fractions", description, type=float, nargs=3, default=astuple(defaults)
    )


def schedule_options(defaults: Schedule) -> Option:
    """Define the --epochs and --l2 options for a training schedule."""
    return combine_options(
        option(
            "--epochs",
            "the most passes over the training split",
            type=int,
            default=defaults.epochs,
        ),
        option(
            "--l2", "the strength of the ridge penalty", type=float, default=defaults.l2
        ),
    )


def build_schedule(options: Namespace, defaults: Schedule) -> Schedule:
    """Return the default schedule with the overrides from `schedule_options` applied."""
    return replace(defaults, epochs=options.epochs, l2=options.l2)


def build_search_budget(options: Namespace, defaults: Budget = Budget()) -> Budget:
    """Return the default search budget with the overrides from `BUDGET_OPTIONS` applied."""
    limits = {"trials": options.max_trials, "seconds": options.max_seconds}
    return replace(
        defaults, **{name: limit for name, limit in limits.items() if limit is not None}
    )


def build_export_format(options: Namespace) -> ExportFormat:
    """Build the export format specified by `FILE_FORMAT_OPTIONS`."""
    return ExportFormat(
        options.format,
        options.compression,
        options.delimiter,
        options.header,
        options.logical_types,
    )


def build_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    """Return the workspace rooted at --output-root."""
    return Workspace(spark, options.output_root)


def create_views(spark: SparkSession, options: Namespace) -> None:
    """Create a temporary view for each --view. Views named after a standard table use its declared schema."""
    for name, pattern in options.view:
        df = (
            read_files(spark, name, pattern)
            if name in SCHEMAS
            else spark.read.parquet(pattern)
        )
        df.createOrReplaceTempView(name)


def read_split_manifests(
    spark: SparkSession, options: Namespace, dataset: str
) -> DataFrame:
    """Read the lines of the manifests specified by `SPLIT_MANIFEST_OPTIONS`."""
    return read_manifests(
        spark, {split: getattr(options, split) for split in SPLITS}, dataset
    )


def load_images(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load images from --images or --image-files. Decoded files are checkpointed to avoid decoding them again."""
    if options.images:
        return read_files(spark, "image_objects", *options.images)
    return checkpoint(read_image_objects(spark, *options.image_files))


def summary(result: Outcome) -> dict:
    """Write the job's result table to its run directory and return the output paths."""
    result.run.write("result", result.rows)
    return {
        "result": result.run.path("result"),
        "run": result.run.path(),
        "model": result.model_folder,
        "export": result.export_folder,
    }

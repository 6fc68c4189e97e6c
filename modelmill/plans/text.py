"""The job that trains a text classifier from manifests and text files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from modelmill import storage
from modelmill.errors import require_positive
from modelmill.learning.encoders import TokenEncoder
from modelmill.learning.epochs import Schedule, Training, train_softmax
from modelmill.learning.shards import dealt_shards
from modelmill.learning.softmax import SoftmaxModel
from modelmill.operators import text
from modelmill.operators.class_scores import with_predicted_label
from modelmill.operators.examples import (
    QUESTION_CLASSES,
    is_ok,
    get_rejected_lines,
    require_all_ok,
    validate_text_class_lines,
    text_load_counts,
)
from modelmill.operators.splits import TRAINING, first_line_per_file
from modelmill.plans.workspace import Outcome, Run, Workspace

TEXT_SCHEDULE = Schedule(epochs=25)


def load_texts(
    run: Run,
    lines: DataFrame,
    texts: DataFrame,
    classes: Sequence[str] = QUESTION_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Return every line with its `status` and text, recording load counts and quarantining invalid lines.

    In strict mode, raise an error if any line is invalid.
    """
    validated = run.write("lines", validate_text_class_lines(lines, texts, classes))
    reports = run.write_all(
        {
            "counts": text_load_counts(validated),
            "quarantine": get_rejected_lines(validated),
        }
    )
    if strict:
        require_all_ok(reports["quarantine"])
    return validated


def fit(
    run: Run,
    examples: DataFrame,
    classes: Sequence[str] = QUESTION_CLASSES,
    schedule: Schedule = TEXT_SCHEDULE,
    progress_folder: str | None = None,
) -> Training:
    """Fit the vocabulary and classifier on the training split, and write the split summaries and training history.

    If `progress_folder` is set, interrupted training resumes from the last completed epoch.
    """
    training_texts = examples.filter(col("ml_use") == TRAINING).withColumn(
        "copies", lit(1)
    )
    encoder = TokenEncoder(
        text.tokens_in_id_order(text.learn_vocabulary(training_texts)),
        text.SEQUENCE_LENGTH,
    )
    encoded = {
        "split_name": col("ml_use"),
        "inputs": encoder.inputs(col("body")),
        "labels": array("label_index"),
    }
    with dealt_shards(
        examples.withColumns(encoded), "line_id", schedule.seed
    ) as shards:
        training = train_softmax(shards, encoder, classes, schedule, progress_folder)
    run.write_json("splits.json", training.split_summaries())
    run.write_json("model_history.json", training.history())
    return training


def classify_texts(model: SoftmaxModel, df: DataFrame, raw_text: Column) -> DataFrame:
    """Classify `raw_text` and add the `scores` and `predicted_label` columns."""
    scored_df = model.with_scores(
        df.withColumn("inputs", model.encoder.inputs(raw_text))
    )
    return with_predicted_label(scored_df, model.class_names)


def train_text_classifier(
    workspace: Workspace,
    lines: DataFrame,
    texts: DataFrame,
    name: str = "questions",
    classes: Sequence[str] = QUESTION_CLASSES,
    schedule: Schedule = TEXT_SCHEDULE,
    model_dir: str | None = None,
    model_version: int | None = None,
    progress_folder: str | None = None,
    test_run: bool = False,
) -> Outcome:
    """Train a classifier, save it with its vocabulary to `model_dir`/VERSION, and predict with the reloaded model.

    `lines` contains the manifests for all three splits, identified by `ml_use`. The version defaults
    to the next available number. A test run trains for one epoch using only the first line of each file.
    """
    spark = workspace.spark
    run = workspace.new_run(name)
    versions = storage.VersionedFolder(
        spark, model_dir or workspace.path("models", name)
    )
    version = versions.next_number() if model_version is None else model_version
    require_positive(model_version=version)
    if test_run:
        lines = first_line_per_file(lines)
        schedule = replace(schedule, epochs=1)

    with versions.publishing(version) as staging_folder:
        examples = load_texts(run, lines, texts, classes).filter(is_ok())
        fit(run, examples, classes, schedule, progress_folder).model.save(
            spark, staging_folder
        )

    reloaded_model = SoftmaxModel.load(spark, versions.path(version))
    predictions = classify_texts(
        reloaded_model,
        examples.select("line_id", "ml_use", "label", "body"),
        col("body"),
    )
    return Outcome(predictions.drop("body"), run, versions.path(version))

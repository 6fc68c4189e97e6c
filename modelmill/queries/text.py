"""Queries that load, tokenise, vectorise and classify forum questions."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import text
from modelmill.operators.examples import is_ok
from modelmill.operators.splits import TRAINING, VALIDATION
from modelmill.plans import text as text_jobs
from modelmill.plans.workspace import Run, Workspace
from modelmill.session import create_local_df
from modelmill.sources.tables import read_table


def _read_manifest_and_text_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "manifest_lines"), read_table(
        spark, data_dir, "text_objects"
    )


def text_examples_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text manifest line with its status and, if valid, its text and encoded label; record the counts."""
    validated_df = text_jobs.load_texts(
        Run.scratch(spark, "load texts"),
        *_read_manifest_and_text_tables(spark, data_dir),
    )
    return validated_df.select(
        "line_id", "ml_use", "status", "uri", "body", "label_index", "one_hot"
    )


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every stored text."""
    return text.tokenise_texts(read_table(spark, data_dir, "text_objects"))


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the most frequent training tokens and their IDs for downstream jobs, and return the saved vocabulary."""
    vocabulary = text.learn_vocabulary(
        text.training_texts(*_read_manifest_and_text_tables(spark, data_dir))
    )
    return Run.scratch(spark, "vocabulary").write("vocabulary", vocabulary)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tokens across all stored texts using bounded-size sketches."""
    return text.approximate_vocabulary(read_table(spark, data_dir, "text_objects"))


def text_vectorise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example as the sequence of 250 token IDs that the classifier expects."""
    return text.vectorise_examples(*_read_manifest_and_text_tables(spark, data_dir))


def class_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vocabulary token's term and document frequency per class in the training split."""
    training_df = text.training_texts(*_read_manifest_and_text_tables(spark, data_dir))
    return text.class_token_counts(
        training_df, text.tokens_in_id_order(text.learn_vocabulary(training_df))
    )


def text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the question classifier, and score every example with the reloaded model."""
    return text_jobs.train_text_classifier(
        Workspace.scratch(spark), *_read_manifest_and_text_tables(spark, data_dir)
    ).rows


def text_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question classifier's training and validation loss and accuracy after each of its 25 epochs."""
    run = Run.scratch(spark, "questions")
    examples = text_jobs.load_texts(
        run, *_read_manifest_and_text_tables(spark, data_dir)
    ).filter(is_ok())
    fit_result = text_jobs.fit(run, examples, progress_folder=run.path("progress"))
    history = fit_result.history()
    split_sizes = (fit_result.examples[TRAINING], fit_result.examples[VALIDATION])
    rows = [
        (epoch, *split_sizes, *values)
        for epoch, values in enumerate(zip(*history.values()), start=1)
    ]
    metrics_ddl = ", ".join(f"{name} double" for name in history)
    return create_local_df(
        spark,
        rows,
        f"epoch int, train_examples bigint, val_examples bigint, {metrics_ddl}",
    )

"""Jobs for linear models such as the purchase model: train, evaluate, predict, export and import.

A training source has the target in its `label` column, and every other column is a feature.
A logistic model with labels other than 0 and 1 is a `MulticlassModel`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from modelmill import storage
from modelmill.errors import NonBinaryLabelError, SettingsError, require_non_empty
from modelmill.functions.numbers import is_finite, sigmoid
from modelmill.learning.features import Features
from modelmill.learning.linear import DEFAULT_THRESHOLD, LINEAR, LOGISTIC, LinearModels
from modelmill.learning.linear_fit import (
    DEFAULT_L2,
    FitResult,
    count_labels_by_features,
    fit_linear,
    fit_logistic,
)
from modelmill.learning.multiclass import CLASSES_FILE, MulticlassModel
from modelmill.operators import evaluation, ranking
from modelmill.plans import multiclass
from modelmill.plans.workspace import Outcome, Run, Workspace
from modelmill.sources.catalog import Source, check_destination_empty, write_table
from modelmill.sources.models import ModelStore

MODEL = ["model_name"]
STAGES = ("training", "evaluation")
EXPORT_FOLDER = "exported_model"
FIT_FUNCTIONS = {LOGISTIC: fit_logistic, LINEAR: fit_linear}


def full_roc_curve(
    score_counts: DataFrame, keys: Sequence[str] = tuple(MODEL)
) -> DataFrame:
    """Build a ROC curve from cumulative counts by margin, using every distinct probability as a `threshold`."""
    return ranking.rescaled_roc_curve(score_counts, keys, sigmoid(col("score")))


def _prepare_examples(
    labelled: DataFrame,
    model_type: str,
    features: Features,
    label_column: str = "label",
) -> DataFrame:
    """Prepare examples in one scan: label counts by feature values for a classifier, else rows with a finite `label`."""
    if model_type == LOGISTIC:
        return count_labels_by_features(labelled, features.names, label_column)
    target = col(label_column).cast("double")
    return storage.checkpoint(
        labelled.filter(is_finite(target)).select(
            *features.names, target.alias("label")
        )
    )


def _score_examples(
    models: LinearModels, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return cumulative counts by margin for a classifier, otherwise the examples with their `margin`."""
    scored = models.with_margin(examples)
    return (
        ranking.cumulative_counts_by_score(
            scored.withColumn("score", col("margin")), keys
        )
        if models.is_classifier
        else scored
    )


def _compute_metrics(
    models: LinearModels, scored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if models.is_classifier:
        return evaluation.classifier_metrics(scored, keys)
    return evaluation.regression_metrics(scored, keys, col("label"), col("margin"))


def _build_threshold_reports(
    threshold_metrics: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    keys = [*keys, "step", "threshold"]
    categories = lit(["0", "1"]).alias("categories")
    return {
        "threshold_metrics": evaluation.unpivot_metrics(
            threshold_metrics.drop("matrix"), keys
        ),
        "threshold_matrices": threshold_metrics.select(*keys, categories, "matrix"),
    }


def _build_reports(
    models: LinearModels,
    examples: DataFrame,
    groups: DataFrame,
    thresholds: Sequence[float] | None = None,
) -> dict[str, DataFrame]:
    """Build long-format metrics for each key in `groups`, plus a confusion matrix and ROC curve for classifiers."""
    keys = groups.columns
    scored = _score_examples(models, examples, keys)
    reports = {
        "metrics": evaluation.unpivot_metrics(
            _compute_metrics(models, scored, keys), keys
        )
    }
    if models.is_classifier:
        reports["confusion_matrix"] = evaluation.to_matrix_records(
            evaluation.wide_confusion_matrix(scored, groups), keys
        )
        if thresholds:
            reports["roc_curve"] = ranking.roc_at_thresholds(
                evaluation.margins_to_probabilities(scored), groups, thresholds
            )
            reports |= _build_threshold_reports(
                evaluation.threshold_metrics(scored, groups, thresholds), keys
            )
        else:
            reports["roc_curve"] = full_roc_curve(scored, keys)
    return reports


def record_metrics(
    run: Run, models: LinearModels, source: Source, label_column: str = "label"
) -> DataFrame:
    """Write the metrics for the model type in long format, and return them with one row per model."""
    examples = _prepare_examples(
        source.read(run.workspace.spark),
        models.model_type,
        models.features,
        label_column,
    )
    metrics = storage.checkpoint(
        _compute_metrics(models, _score_examples(models, examples, MODEL), MODEL)
    )
    run.write("metrics", evaluation.unpivot_metrics(metrics, MODEL))
    return metrics


def evaluate_at_thresholds(
    run: Run,
    models: LinearModels,
    source: Source,
    thresholds: float | Sequence[float],
    label_column: str = "label",
) -> DataFrame:
    """Write and return the metrics and confusion matrix that `predict` would produce at each threshold.

    Pass a single threshold, a list, or `ranking.threshold_range(start, end, step)`.
    """
    threshold_list = (
        list(thresholds) if isinstance(thresholds, Sequence) else [thresholds]
    )
    if not models.is_classifier or not all(
        0 <= threshold <= 1 for threshold in threshold_list
    ):
        raise SettingsError(
            "thresholds apply only to classifiers, and must lie from 0 to 1"
        )
    label_counts = count_labels_by_features(
        source.read(run.workspace.spark), models.features.names, label_column
    )
    score_counts = _score_examples(models, label_counts, MODEL)
    results = storage.checkpoint(
        evaluation.threshold_metrics(score_counts, models.name_rows(), threshold_list)
    )
    run.write_all(_build_threshold_reports(results, MODEL))
    return results


def evaluate(
    run: Run,
    models: LinearModels | MulticlassModel,
    source: Source,
    label_column: str = "label",
    thresholds: Sequence[float] | None = None,
) -> dict[str, DataFrame]:
    """Write the models' metrics in long format, plus the confusion matrix and ROC curve for classifiers.

    The source is read and scored once for all reports. Without thresholds, the full ROC curve is written;
    with them, per-threshold metrics and matrices are written too. Multi-class models have no ROC curve.
    """
    if isinstance(models, MulticlassModel):
        if thresholds:
            raise SettingsError("thresholds apply only to models of the labels 0 and 1")
        return multiclass.evaluate(run, models, source, label_column)
    examples = _prepare_examples(
        source.read(run.workspace.spark),
        models.model_type,
        models.features,
        label_column,
    )
    return run.write_all(
        _build_reports(models, examples, models.name_rows(), thresholds)
    )


def metrics_by_name(metrics: DataFrame) -> dict[str, float | None]:
    """Collect a single model's metrics into a dict keyed by metric name."""
    return dict(metrics.select("metric", "metric_value").collect())


def predict_to_table(
    models: LinearModels | MulticlassModel,
    source: Source,
    destination_table: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    keep_columns: bool = True,
) -> str:
    """Score a source, write the predictions to a table and return its name."""
    df = source.read(models.spark)
    return write_table(models.predict(df, threshold, keep_columns), destination_table)


def _fit(
    run: Run,
    name: str,
    model_type: str,
    examples: DataFrame,
    features: Features,
    l2: float,
) -> FitResult:
    fit_result = FIT_FUNCTIONS[model_type](examples, features, name, l2)
    run.write_json("model_history.json", {"loss": fit_result.losses})
    return fit_result


def train_and_save(
    run: Run,
    name: str,
    label_counts: DataFrame,
    features: Features,
    l2: float = DEFAULT_L2,
) -> tuple[FitResult, str]:
    """Fit a logistic model, record its loss history and save it, replacing any model with the same name."""
    fit_result = _fit(run, name, LOGISTIC, label_counts, features, l2)
    return fit_result, run.workspace.models.save(name, fit_result.model, replace=True)


def _prepare_training_examples(
    workspace: Workspace, training_source: Source, model_type: str
) -> tuple[DataFrame, Features]:
    labelled = training_source.read(workspace.spark)
    features = Features.of(labelled, excluding=["label"])
    return _prepare_examples(labelled, model_type, features), features


def train_evaluate_predict(
    workspace: Workspace,
    model_name: str,
    training_source: Source,
    holdout_source: Source,
    prediction_source: Source,
    destination_table: str | None = None,
    model_type: str = LOGISTIC,
    l2: float = DEFAULT_L2,
) -> Outcome:
    """Train a model, evaluate it on training and holdout data by `stage`, save it, and write predictions to a table.

    A logistic model with labels other than 0 and 1 is trained and evaluated by
    `multiclass.train_and_evaluate` instead.
    """
    require_non_empty(
        model_name=model_name,
        training=training_source,
        held_out=holdout_source,
        prediction=prediction_source,
    )
    if model_type not in FIT_FUNCTIONS:
        raise SettingsError(
            f"unknown model type {model_type!r}; choose from {', '.join(FIT_FUNCTIONS)}"
        )
    spark = workspace.spark
    run = workspace.new_run(model_name)
    check_destination_empty(spark, destination_table)
    holdout_df = holdout_source.read(spark)
    inference_df = prediction_source.read(spark)
    try:
        examples, features = _prepare_training_examples(
            workspace, training_source, model_type
        )
    except NonBinaryLabelError:
        result = multiclass.train_and_evaluate(
            workspace, model_name, training_source, holdout_source, l2
        )
        predictions = _load_model(spark, result.model_folder).predict(inference_df)
        table = write_table(
            predictions, destination_table, result.run.path("predictions")
        )
        return Outcome(spark.table(table), result.run, result.model_folder, table=table)
    model = _fit(run, model_name, model_type, examples, features, l2).model

    examples_by_stage = zip(
        STAGES, (examples, _prepare_examples(holdout_df, model_type, features))
    )
    all_examples = DataFrame.union(
        *[df.withColumn("_stage", lit(stage)) for stage, df in examples_by_stage]
    )
    groups = model.name_rows().withColumn("_stage", explode(lit(list(STAGES))))
    reports = _build_reports(model, all_examples, groups)
    saved_reports = run.write_all(
        {name: df.withColumnRenamed("_stage", "stage") for name, df in reports.items()}
    )
    metrics = metrics_by_name(
        saved_reports["metrics"].filter(col("stage") == STAGES[-1])
    )
    model_folder = workspace.models.save(
        model_name, model, replace=True, evaluation=metrics
    )

    table = write_table(
        model.predict(inference_df), destination_table, run.path("predictions")
    )
    return Outcome(spark.table(table), run, model_folder, table=table)


def _load_model(spark: SparkSession, folder: str) -> LinearModels | MulticlassModel:
    is_multiclass = storage.exists(spark, storage.join(folder, CLASSES_FILE))
    return (MulticlassModel if is_multiclass else LinearModels).load(spark, folder)


def load_saved_model(workspace: Workspace, name: str) -> LinearModels | MulticlassModel:
    """Load the current version of a saved linear model."""
    return _load_model(workspace.spark, workspace.models.locate(name))


def export_model(workspace: Workspace, name: str) -> str:
    """Export a saved linear model with its feature encoding, and return the folder."""
    export_store = ModelStore(workspace.spark, workspace.path(EXPORT_FOLDER))
    return export_store.save(name, load_saved_model(workspace, name), replace=True)


def import_model(
    workspace: Workspace, folder: str, display_name: str, replace: bool = False
) -> str:
    """Import an exported model as `display_name`, and return its new folder.

    An existing model with that name is replaced only if `replace` is set.
    """
    model = _load_model(workspace.spark, folder).renamed(display_name)
    return workspace.models.save(display_name, model, replace=replace)


def train_export_import(
    workspace: Workspace,
    model_name: str,
    training_source: Source,
    display_name: str,
    replace: bool = False,
) -> Outcome:
    """Train a logistic model, export it and import the export under a display name.

    The result holds the training label counts with probabilities from both the trained and the
    imported model, so callers can verify that the round trip is lossless.
    """
    require_non_empty(
        model_name=model_name, training=training_source, display_name=display_name
    )
    run = workspace.new_run(model_name)
    label_counts, features = _prepare_training_examples(
        workspace, training_source, LOGISTIC
    )
    fit_result, model_folder = train_and_save(run, model_name, label_counts, features)
    export_folder = export_model(workspace, model_name)
    imported_model = LinearModels.load(
        workspace.spark, import_model(workspace, export_folder, display_name, replace)
    )
    for prefix, model in (("trained", fit_result.model), ("imported", imported_model)):
        label_counts = model.with_margin(label_counts).select(
            *label_counts.columns, sigmoid(col("margin")).alias(f"{prefix}_probability")
        )
    return Outcome(label_counts, run, model_folder, export_folder)

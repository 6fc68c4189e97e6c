"""Spark ML classifiers and regressors for tabular data with missing values and outliers."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, percentile_approx, when

from modelmill import limits, storage
from modelmill.errors import EmptyTrainingSetError, SettingsError
from modelmill.functions.arrays import constant_array, index_of
from modelmill.functions.numbers import is_finite
from modelmill.learning.features import Features
from modelmill.learning.search import Budget, Trial, search
from modelmill.operators.splits import DEFAULT_SEED, TRAINING, VALIDATION, filter_split
from modelmill.session import repartition_small_scan

CLASSIFICATION = "classification"
REGRESSION = "regression"
# Hash each categorical column into this many buckets to bound the model size regardless of cardinality.
CATEGORY_SLOTS_SETTING = "spark.modelmill.categorySlots"
DEFAULT_CATEGORY_SLOTS = 4096
# Below this many rows per task, scheduling overhead dominates an iterative fit.
MIN_TASK_ROWS = 5_000
# Clip values to this many IQRs beyond the quartiles to limit the effect of errors such as a misplaced decimal point.
OUTLIER_FENCE_MULTIPLIER = 3


def build_classifier_candidates(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return the candidate estimators for a classification search. A depth-0 tree is the baseline."""
    return {
        "logistic regression": LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30
        ),
        "random forest": RandomForestClassifier(numTrees=20, maxDepth=8, seed=seed),
        "decision tree": DecisionTreeClassifier(maxDepth=8, seed=seed),
        "most frequent class": DecisionTreeClassifier(maxDepth=0, seed=seed),
    }


def build_regressor_candidates(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return the candidate estimators for a regression search. A depth-0 tree is the baseline."""
    return {
        "training mean": DecisionTreeRegressor(maxDepth=0, seed=seed),
        "linear regression, weak ridge": LinearRegression(regParam=1e-3),
        "linear regression, strong ridge": LinearRegression(regParam=10.0),
        "decision tree, depth 5": DecisionTreeRegressor(maxDepth=5, seed=seed),
        "decision tree, depth 9": DecisionTreeRegressor(
            maxDepth=9, minInstancesPerNode=10, seed=seed
        ),
        "random forest": RandomForestRegressor(numTrees=20, maxDepth=8, seed=seed),
    }


def class_label(index: Column, class_count: int) -> Column:
    """Convert a class index to a Spark ML `label`, with the class count in metadata so absent classes are preserved."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_count, 2)}}
    return index.cast("double").alias("label", metadata=metadata)


@dataclass(frozen=True)
class TabularModel:
    """A fitted model together with its feature preprocessing stages."""

    stages: PipelineModel

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column called `name` with the predicted class label or numeric value."""
        return self.stages.transform(df).select(
            *df.columns, col("_prediction").alias(name)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder in Spark ML's native format."""
        self.stages.write().session(spark).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TabularModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.read().session(spark).load(folder))


@dataclass(frozen=True)
class PredictionTask:
    """A target column and its prediction type (classification or regression)."""

    target: str
    prediction_type: str

    def __post_init__(self) -> None:
        if not self.target or self.prediction_type not in (CLASSIFICATION, REGRESSION):
            raise SettingsError(
                f"give a target column and the prediction type {CLASSIFICATION} or {REGRESSION}"
            )

    @property
    def is_classification(self) -> bool:
        """Whether this is a classification task, and therefore whether a higher metric is better."""
        return self.prediction_type == CLASSIFICATION

    @property
    def metric_name(self) -> str:
        """The name of the metric computed by `measure`."""
        return "accuracy" if self.is_classification else "mean_squared_error"

    def candidates(self) -> dict[str, Estimator]:
        """Return the candidate estimators, keyed by description."""
        return (
            build_classifier_candidates()
            if self.is_classification
            else build_regressor_candidates()
        )

    def examples(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid target: non-null for classification, finite for regression."""
        label = col(self.target)
        return df.filter(
            label.isNotNull()
            if self.is_classification
            else is_finite(label.cast("double"))
        )

    def measure(self, model: TabularModel, examples_df: DataFrame) -> float | None:
        """Return the model's metric on the given examples, or None if there are none."""
        label = col(self.target)
        prediction = col("_guess")
        row_metric = (
            (label.cast("string") == prediction).cast("double")
            if self.is_classification
            else F.pow(label - prediction, 2)
        )
        return model.predict(examples_df, "_guess").agg(avg(row_metric)).first()[0]


def _build_impute_and_clip_sql(
    name: str, quantiles: Sequence[float] | None
) -> tuple[str, str]:
    """Return SQL for a median-imputed, outlier-clipped column and for a flag marking imputed or clipped values."""
    minimum, q1, median, q3, maximum = quantiles or [0.0] * 5
    margin = OUTLIER_FENCE_MULTIPLIER * (q3 - q1)
    lower_bound, upper_bound = (
        (max(minimum, q1 - margin), min(maximum, q3 + margin))
        if margin
        else (minimum, maximum)
    )
    value_sql = f"double(`{name}`)"
    clipped_sql = f"greatest(least({value_sql}, double('{upper_bound}')), double('{lower_bound}'))"
    cleaned_sql = (
        f"if(abs({value_sql}) < double('inf'), {clipped_sql}, double('{median}'))"
    )
    return cleaned_sql, f"double(NOT ({cleaned_sql} <=> {value_sql}))"


def _fit_feature_pipeline(
    train_df: DataFrame, features: Features
) -> tuple[PipelineModel, int]:
    """Fit the pipeline that builds the `_features` vector, and return it with the training row count."""
    numeric_cols = [col(name).cast("double") for name in features.numeric]
    row_count, quantiles = train_df.agg(
        count("*"),
        array(
            *[
                percentile_approx(
                    when(is_finite(x), x), [0.0, 0.25, 0.5, 0.75, 1.0], 1000
                )
                for x in numeric_cols
            ]
        ),
    ).first()
    if not row_count:
        raise EmptyTrainingSetError("the training split holds no row with a target")

    cleaning_exprs = [
        sql
        for pair in map(_build_impute_and_clip_sql, features.numeric, quantiles)
        for sql in pair
    ]
    numeric_exprs = {f"_number_{n}": sql for n, sql in enumerate(cleaning_exprs)}
    num_buckets = int(
        train_df.sparkSession.conf.get(
            CATEGORY_SLOTS_SETTING, str(DEFAULT_CATEGORY_SLOTS)
        )
    )
    hash_exprs = [
        f"string(pmod(xxhash64(string(`{name}`)), {num_buckets}))"
        for name in features.categorical
    ]
    # Only observed hash buckets become features, so trees do not search empty buckets for splits.
    categorical_exprs = {f"_text_{n}": sql for n, sql in enumerate(hash_exprs)}
    select_list = ", ".join(
        f"{sql} AS {name}"
        for name, sql in {**numeric_exprs, **categorical_exprs}.items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    index_cols, one_hot_cols = (
        [name + suffix for name in categorical_exprs]
        for suffix in ("_index", "_one_hot")
    )
    if categorical_exprs:
        stages.append(
            StringIndexer(
                inputCols=list(categorical_exprs),
                outputCols=index_cols,
                handleInvalid="keep",
            )
        )
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    stages.append(
        VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol="_features"
        )
    )
    return Pipeline(stages=stages).fit(train_df), row_count


def held_out(
    examples_df: DataFrame, split: str, task: PredictionTask, features: Features
) -> DataFrame:
    """Checkpoint one split to avoid rescanning all examples for each model evaluated on it."""
    return storage.checkpoint(
        filter_split(examples_df, split).select(task.target, *features.names)
    )


def make_tabular_fitter(
    train_df: DataFrame, task: PredictionTask, features: Features
) -> Callable[[Estimator], TabularModel]:
    """Preprocess the training examples once, and return a function that fits any estimator on them."""
    feature_pipeline, row_count = _fit_feature_pipeline(train_df, features)
    if task.is_classification:
        class_name = col(task.target).cast("string")
        classes = sorted(
            row[0]
            for row in limits.CLASS_LIMIT.collect(
                train_df.select(class_name).distinct(), "classes"
            )
        )
        label = class_label(
            index_of(constant_array(classes, "string"), class_name), len(classes)
        )
        output_cols = {
            "predictionCol": "_class",
            "rawPredictionCol": "_raw",
            "probabilityCol": "_probability",
        }
        decoding_stages = [
            IndexToString(inputCol="_class", outputCol="_prediction", labels=classes)
        ]
    else:
        label, output_cols, decoding_stages = (
            col(task.target).cast("double"),
            {"predictionCol": "_prediction"},
            [],
        )
    features_df = feature_pipeline.transform(
        repartition_small_scan(
            train_df, most_tasks=math.ceil(row_count / MIN_TASK_ROWS)
        )
    )
    # Clear the one-hot features' categorical metadata, or trees would reject a table with fewer rows than categories.
    no_metadata_df = features_df.withMetadata("_features", {})
    prepared_df = storage.checkpoint(
        no_metadata_df.select("_features", label).toDF("_features", "_label")
    )

    def fit(estimator: Estimator) -> TabularModel:
        model = (
            estimator.copy()
            .setParams(featuresCol="_features", labelCol="_label", **output_cols)
            .fit(prepared_df)
        )
        # Trials run in threads, so each takes its own copy of the shared stages.
        return TabularModel(
            PipelineModel([*feature_pipeline.stages, model, *decoding_stages]).copy()
        )

    return fit


def search_tabular(
    examples_df: DataFrame,
    task: PredictionTask,
    features: Features,
    candidates: dict[str, Estimator],
    budget: Budget = Budget(),
) -> list[Trial]:
    """Fit candidates on the training split and evaluate them on the validation split, as given by `split_name`."""
    validation_df = held_out(examples_df, VALIDATION, task, features)
    fit = make_tabular_fitter(filter_split(examples_df, TRAINING), task, features)

    def fit_and_evaluate(estimator: Estimator) -> tuple[TabularModel, float | None]:
        model = fit(estimator)
        return model, task.measure(model, validation_df)

    return search(
        examples_df.sparkSession,
        candidates,
        fit_and_evaluate,
        task.is_classification,
        budget,
    )

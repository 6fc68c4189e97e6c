"""Fit logistic and linear regression models with Spark ML and return them as weights tables.

Rows with identical features are first aggregated into weighted groups (`cells`). Fitting on these is equivalent
to fitting on the raw rows, and after the initial scan the cost scales only with the number of feature combinations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
)

from modelmill import limits, storage
from modelmill.errors import EmptyTrainingSetError, NonBinaryLabelError
from modelmill.functions.numbers import finite_or_default
from modelmill.learning.features import Features
from modelmill.learning.linear import INTERCEPT, LINEAR, LOGISTIC, LinearModels
from modelmill.session import create_local_df

# Enough L2 regularisation to prevent extreme weights for rare categories.
DEFAULT_L2 = 1e-3
MAX_ITERATIONS = 200
# Margin for single-class training data, large enough to saturate the clipped log loss.
SATURATION_MARGIN = 16.0


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its terms with their training row counts (`examples`), and the loss per iteration."""

    model: LinearModels
    terms: DataFrame
    losses: list[float]


class _DesignMatrix:
    """Aggregated training data with a `_label` and a row count `_rows`, plus the model terms derived from it.

    Each row's `_terms` contains the intercept and 'N=category' for the Nth categorical feature.
    """

    def __init__(
        self, cells: DataFrame, features: Features, name: str, model_type: str
    ) -> None:
        self.features = features
        self.name = name
        self.model_type = model_type
        category_terms = [
            concat(lit(f"{index}="), col(column).cast("string"))
            for index, column in enumerate(features.categorical)
        ]
        self.cells = cells.withColumn(
            "_terms", array_compact(array(lit(INTERCEPT), *category_terms))
        )
        term_stats_df = (
            self.cells.withColumn("_term", explode("_terms"))
            .groupBy("_term")
            .agg(
                F.sum("_rows").alias("examples"),
                F.min("_label").alias("lowest"),
                F.max("_label").alias("highest"),
            )
        )
        self.terms = {
            row["_term"]: row
            for row in sorted(limits.TERM_LIMIT.collect(term_stats_df, "model terms"))
        }
        if not self.terms:
            raise EmptyTrainingSetError(f"no labelled rows to fit {name!r} on")

    def fit(self, estimator: Estimator) -> FitResult:
        numeric_values = [
            finite_or_default(col(column).cast("double"), 0.0)
            for column in self.features.numeric
        ]
        numeric_columns = {
            f"_number_{index}": value for index, value in enumerate(numeric_values)
        }
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms), "_terms", "_one_hot"
        )
        assembler = VectorAssembler(
            inputCols=["_one_hot", *numeric_columns], outputCol="_vector"
        )
        train_df = assembler.transform(
            vectorizer.transform(self.cells.withColumns(numeric_columns))
        )
        model = estimator.setParams(
            featuresCol="_vector", labelCol="_label", weightCol="_rows"
        ).fit(train_df)
        return self._as_fit(
            model.intercept,
            model.coefficients.toArray().tolist(),
            model.summary.objectiveHistory,
        )

    def constant(self, margin: float, loss: float) -> FitResult:
        return self._as_fit(
            margin, [0.0] * (len(self.terms) + len(self.features.numeric)), [loss]
        )

    def _as_fit(
        self, intercept: float, coefficients: list[float], losses: Sequence[float]
    ) -> FitResult:
        num_examples = self.terms[INTERCEPT].examples
        rows = [
            (name, "", num_examples, coef)
            for name, coef in zip(
                self.features.numeric, coefficients[len(self.terms) :]
            )
        ]
        for (term, stats), coef in zip(self.terms.items(), coefficients):
            if term == INTERCEPT:
                rows.append((INTERCEPT, "", num_examples, intercept + coef))
            else:
                index, _, category = term.partition("=")
                rows.append(
                    (
                        self.features.categorical[int(index)],
                        category,
                        stats.examples,
                        coef,
                    )
                )
        schema = "feature string, category string, examples bigint, weight double"
        terms_df = create_local_df(self.cells.sparkSession, rows, schema)
        model_columns = (
            lit(self.name).alias("model_name"),
            lit(self.model_type).alias("model_type"),
        )
        weights_df = terms_df.select(*model_columns, "feature", "category", "weight")
        return FitResult(
            LinearModels(weights_df, self.model_type, self.features),
            terms_df,
            list(losses),
        )


def count_labels_by_features(
    rows: DataFrame, columns: Sequence[str], label_column: str = "label"
) -> DataFrame:
    """Group by `columns` and count labels 1 and 0 as `positives` and `negatives`.

    Rows with a null label are dropped. Any other label raises a NonBinaryLabelError.
    """
    numeric_label = col(label_column).try_cast("double")
    counts = [
        count_if(numeric_label == value).alias(name)
        for value, name in ((1, "positives"), (0, "negatives"))
    ]
    labelled_df = rows.filter(col(label_column).isNotNull())
    label_counts_df = storage.checkpoint(
        labelled_df.groupBy(*columns).agg(*counts, count("*").alias("_labelled"))
    )
    if not label_counts_df.filter(
        col("positives") + col("negatives") < col("_labelled")
    ).isEmpty():
        raise NonBinaryLabelError(
            f"the column {label_column} holds other labels than 0 and 1"
        )
    return label_counts_df.drop("_labelled")


def fit_logistic(
    cells: DataFrame, features: Features, name: str, l2: float = 0.0
) -> FitResult:
    """Fit a logistic regression on the output of `count_labels_by_features`. The weights apply to unscaled features."""
    per_label_df = cells.select(
        *features.names,
        posexplode(array("negatives", "positives")).alias("_label", "_rows"),
    )
    design_matrix = _DesignMatrix(
        per_label_df.filter(col("_rows") > 0), features, name, LOGISTIC
    )
    label_stats = design_matrix.terms[INTERCEPT]
    if label_stats.lowest == label_stats.highest:
        margin = SATURATION_MARGIN if label_stats.highest else -SATURATION_MARGIN
        return design_matrix.constant(
            margin, loss=math.log1p(math.exp(-SATURATION_MARGIN))
        )
    return design_matrix.fit(LogisticRegression(regParam=l2, maxIter=MAX_ITERATIONS))


def fit_linear(
    rows: DataFrame, features: Features, name: str, l2: float = 0.0
) -> FitResult:
    """Fit a linear regression on `label`, which must be finite. The weights apply to unscaled features."""
    aggregated_df = rows.groupBy(*features.names).agg(
        avg("label").alias("_label"), count("*").alias("_rows")
    )
    design_matrix = _DesignMatrix(
        storage.checkpoint(aggregated_df), features, name, LINEAR
    )
    return design_matrix.fit(
        LinearRegression(regParam=l2, maxIter=MAX_ITERATIONS, solver="l-bfgs")
    )

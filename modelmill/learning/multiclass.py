"""Multinomial logistic regression for any number of classes and any label type, such as species names."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, zip_with

from modelmill import storage
from modelmill.errors import SettingsError
from modelmill.functions.arrays import argmax, constant_array
from modelmill.learning.features import Features
from modelmill.learning.linear import DEFAULT_THRESHOLD
from modelmill.learning.tabular import (
    CLASSIFICATION,
    TabularModel,
    PredictionTask,
    make_tabular_fitter,
)

CLASSES_FILE = "classes.json"
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class MulticlassModel:
    """A fitted model and its classes, which are the training labels as strings, sorted by code point."""

    spark: SparkSession
    name: str
    classes: Sequence[str]
    fitted: TabularModel

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, features: Features, name: str, l2: float
    ) -> Self:
        """Fit on all rows with a non-null `label`, regardless of their feature values."""
        task = PredictionTask("label", CLASSIFICATION)
        estimator = LogisticRegression(
            family="multinomial", regParam=l2, maxIter=MAX_ITERATIONS
        )
        model = make_tabular_fitter(task.examples(labelled_df), task, features)(
            estimator
        )
        return cls(
            labelled_df.sparkSession, name, model.stages.stages[-1].getLabels(), model
        )

    def renamed(self, name: str) -> Self:
        """Return a copy of the model with a new name."""
        return replace(self, name=name)

    def predict(
        self,
        df: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        keep_columns: bool = True,
    ) -> DataFrame:
        """Predict each row's most probable class (first on ties), with all probabilities in `predicted_label_probs`."""
        if threshold != DEFAULT_THRESHOLD:
            raise SettingsError(
                "a threshold applies only to models of the labels 0 and 1"
            )
        classes = constant_array(self.classes, "string")
        probs = F.slice(vector_to_array("_probability"), 1, len(self.classes))
        label_probs = zip_with(
            classes,
            probs,
            lambda label, prob: struct(label.alias("label"), prob.alias("prob")),
        )
        return self.fitted.stages.transform(df).select(
            lit(self.name).alias("model_name"),
            *(df.columns if keep_columns else ()),
            classes[argmax(probs)].alias("predicted_label"),
            label_probs.alias("predicted_label_probs"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its class list to a new folder."""
        self.fitted.save(spark, folder)
        storage.write_json(
            spark,
            storage.join(folder, CLASSES_FILE),
            {"name": self.name, "classes": self.classes},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        metadata = storage.read_json(spark, storage.join(folder, CLASSES_FILE))
        return cls(
            spark,
            metadata["name"],
            metadata["classes"],
            TabularModel.load(spark, folder),
        )

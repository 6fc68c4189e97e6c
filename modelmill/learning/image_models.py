"""Spark ML image classifiers for automated model selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, lit, when

from modelmill import storage
from modelmill.learning.encoders import ImageEncoder
from modelmill.learning.softmax import SoftmaxModel
from modelmill.learning.tabular import class_label

ESTIMATOR_FOLDER = "estimator"


def build_image_candidates(seed: int) -> dict[str, Estimator]:
    """Return the candidate estimators for model selection, cheapest to train first."""
    return {
        "logistic regression, ridge 0.01": LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=25
        ),
        "logistic regression, ridge 0.1": LogisticRegression(
            family="multinomial", regParam=0.1, maxIter=25
        ),
        "decision tree": DecisionTreeClassifier(
            maxDepth=6, minInstancesPerNode=5, seed=seed
        ),
        "random forest, depth 6": RandomForestClassifier(
            numTrees=20, maxDepth=6, seed=seed
        ),
        "logistic regression, ridge 0.001": LogisticRegression(
            family="multinomial", regParam=0.001, maxIter=50
        ),
        "random forest, depth 10": RandomForestClassifier(
            numTrees=40, maxDepth=10, seed=seed
        ),
    }


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted Spark ML classifier with the encoder and class names used in training."""

    encoder: ImageEncoder
    class_names: Sequence[str]
    stages: PipelineModel

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        encoder: ImageEncoder,
        class_names: Sequence[str],
    ) -> "EstimatorModel":
        """Fit the estimator on a DataFrame with `inputs` and `label_index` columns."""
        label = class_label(col("label_index"), len(class_names))
        model = estimator.fit(
            train_df.select(array_to_vector("inputs").alias("features"), label)
        )
        return cls(encoder, list(class_names), PipelineModel([model]))

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Replace `inputs` with a `scores` column of class probabilities. Null inputs produce null scores."""
        filled_inputs = coalesce(
            "inputs", array_repeat(lit(0.0).cast("float"), self.encoder.width - 1)
        )
        scored_df = self.stages.transform(
            df.withColumn("features", array_to_vector(filled_inputs))
        )
        scores = when(
            col("inputs").isNotNull(),
            F.slice(vector_to_array("probability"), 1, len(self.class_names)),
        )
        return scored_df.select(*df.drop("inputs").columns, scores.alias("scores"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier, the image size and the class names to a new folder."""
        self.stages.write().session(spark).save(storage.join(folder, ESTIMATOR_FOLDER))
        metadata = {"settings": vars(self.encoder), "class_names": self.class_names}
        storage.write_json(spark, storage.join(folder, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EstimatorModel":
        """Load a model written by `save`."""
        metadata = storage.read_json(spark, storage.join(folder, "model.json"))
        stages = (
            PipelineModel.read()
            .session(spark)
            .load(storage.join(folder, ESTIMATOR_FOLDER))
        )
        return cls(
            ImageEncoder(**metadata["settings"]), metadata["class_names"], stages
        )


def load_image_model(spark: SparkSession, folder: str) -> SoftmaxModel | EstimatorModel:
    """Load an image classifier, detecting the model type from the folder contents."""
    has_estimator = storage.exists(spark, storage.join(folder, ESTIMATOR_FOLDER))
    return (EstimatorModel if has_estimator else SoftmaxModel).load(spark, folder)

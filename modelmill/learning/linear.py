"""Linear and logistic regression models stored in a weights table.

Each model consists of the rows sharing a `model_name`: an `intercept`, one weight per numeric feature
and one weight per category of each categorical feature. Imported and newly trained models share this
schema, so the same joins score both, in batch and streaming jobs.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from modelmill import limits, storage
from modelmill.errors import SettingsError
from modelmill.functions.arrays import constant_array
from modelmill.functions.numbers import finite_or_default, is_finite, sigmoid, total
from modelmill.learning.features import Features
from modelmill.operators.skew import salted_join
from modelmill.session import create_local_df
from modelmill.sources.tables import SCHEMAS

LOGISTIC, LINEAR = "logistic_reg", "linear_reg"
INTERCEPT = "intercept"
DEFAULT_THRESHOLD = 0.5
MAX_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class LinearModels:
    """All models of one type in a weights table, with their input features."""

    weights: DataFrame
    model_type: str
    features: Features

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the weights DataFrame."""
        return self.weights.sparkSession

    @property
    def is_classifier(self) -> bool:
        """Whether the models are classifiers, as required for probabilities, confusion matrices and ROC curves."""
        return self.model_type == LOGISTIC

    @property
    def terms(self) -> DataFrame:
        """The weights table filtered to this model type."""
        return self.weights.filter(col("model_type") == self.model_type)

    @cached_property
    def _heads(self) -> list[Row]:
        """Per-model summaries: the intercept, numeric weights and estimated bytes per categorical feature."""
        weight = finite_or_default(col("weight"), 0.0)
        coefficients = [
            total(when(col("feature") == name, weight))
            for name in (INTERCEPT, *self.features.numeric)
        ]
        term_bytes = octet_length("model_name") + octet_length("category") + 64
        sizes = array(
            *[
                total(when(col("feature") == name, term_bytes))
                for name in self.features.categorical
            ]
        )
        summary_df = self.terms.groupBy("model_name").agg(
            array(*coefficients).alias("slopes"), sizes.alias("bytes")
        )
        return sorted(limits.MODEL_LIMIT.collect(summary_df, "models to score at once"))

    @property
    def names(self) -> list[str]:
        """The model names in ascending order."""
        return [summary.model_name for summary in self._heads]

    def name_rows(self) -> DataFrame:
        """Return a DataFrame with one `model_name` row per model."""
        return create_local_df(
            self.spark, [(name,) for name in self.names], "model_name string"
        )

    def only(self, *names: str) -> "LinearModels":
        """Filter to the models with the given names."""
        return replace(
            self, weights=self.weights.filter(col("model_name").isin(list(names)))
        )

    def last_by_name(self) -> "LinearModels":
        """Select the model whose name sorts last. The model count limit does not apply."""
        return self.only(self.terms.agg(F.max("model_name")).first()[0])

    def renamed(self, name: str) -> "LinearModels":
        """Return a copy with a new model name. Requires exactly one model."""
        if len(self.names) != 1:
            raise SettingsError(f"only a single model can be renamed, not {self.names}")
        return replace(self, weights=self.terms.withColumn("model_name", lit(name)))

    def with_margin(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and model, adding `model_name` and the linear predictor `margin`.

        Nulls, unseen categories, and non-finite values or weights contribute 0.
        """
        models = [
            {"model_name": summary.model_name, "_slopes": summary.slopes}
            for summary in self._heads
        ]
        scored_df = rows.select(
            inline(
                constant_array(
                    models, "struct<model_name: string, _slopes: array<double>>"
                )
            ),
            "*",
        )
        coefficients = col("_slopes")
        numeric_values = [
            finite_or_default(col(name).cast("double"), 0.0)
            for name in self.features.numeric
        ]
        contributions = [
            coefficients[index] * value
            for index, value in enumerate(numeric_values, start=1)
        ]
        for index, name in enumerate(self.features.categorical):
            join_key = struct("model_name", col(name).cast("string").alias("category"))
            lookup_df = self.terms.filter(
                (col("feature") == name) & is_finite(col("weight"))
            ).dropna(subset="category")
            lookup_df = lookup_df.select(
                struct("model_name", "category"), "weight"
            ).toDF("_term", f"_weight_{index}")
            if (
                sum(summary.bytes[index] for summary in self._heads)
                <= MAX_BROADCAST_BYTES
            ):
                scored_df = scored_df.join(
                    broadcast(lookup_df), join_key == col("_term"), "left"
                )
            else:
                scored_df = salted_join(
                    scored_df.withColumn("_term", join_key),
                    lookup_df,
                    "_term",
                    rows.columns,
                )
            scored_df = scored_df.drop("_term")
            contributions.append(col(f"_weight_{index}"))
        margin = sum(
            (coalesce(contribution, lit(0.0)) for contribution in contributions),
            start=coefficients[0],
        )
        return scored_df.select("model_name", *rows.columns, margin.alias("margin"))

    def predict(
        self,
        rows: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        keep_columns: bool = True,
    ) -> DataFrame:
        """Return one row per input row and model, with its `predicted_label`.

        Classifiers predict 1 when the positive-class `probability` is at least `threshold`, and return both
        class probabilities in `predicted_label_probs`. Regression models predict the margin.
        """
        if not 0 <= threshold <= 1:
            raise SettingsError(f"the threshold must lie from 0 to 1, got {threshold}")
        scored_df = self.with_margin(rows)
        passthrough_columns = ["model_name", *(rows.columns if keep_columns else ())]
        if not self.is_classifier:
            return scored_df.select(
                *passthrough_columns, col("margin").alias("predicted_label")
            )
        probability = col("probability")
        label_probs = {1: probability, 0: 1 - probability}
        prob_structs = [
            struct(lit(label).alias("label"), prob.alias("prob"))
            for label, prob in label_probs.items()
        ]
        return scored_df.withColumn("probability", sigmoid(col("margin"))).select(
            *passthrough_columns,
            probability,
            (probability >= threshold).cast("int").alias("predicted_label"),
            array(*prob_structs).alias("predicted_label_probs"),
        )

    def margin_cases(self, label_counts_df: DataFrame) -> DataFrame:
        """Score aggregated label counts with each model for ranking metrics, using the margin as `score`."""
        return self.with_margin(label_counts_df).select(
            "model_name", col("margin").alias("score"), "positives", "negatives"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights and the feature encoding to a new folder."""
        self.terms.hint("rebalance").write.parquet(storage.join(folder, "weights"))
        metadata = {"model_type": self.model_type, **vars(self.features)}
        storage.write_json(spark, storage.join(folder, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModels":
        """Load models written by `save`."""
        metadata = storage.read_json(spark, storage.join(folder, "model.json"))
        weights_df = spark.read.schema(SCHEMAS["model_weights"]).parquet(
            storage.join(folder, "weights")
        )
        return cls(
            weights_df,
            metadata["model_type"],
            Features(tuple(metadata["numeric"]), tuple(metadata["categorical"])),
        )

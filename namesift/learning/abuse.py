"""Classify domains as tunnels, flood victims, malware or benign from their traffic features."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col, lit, struct

from namesift.learning.features import TRAFFIC_FEATURES
from namesift.shared_path import SharedPath, fail_if_exists

# Some verdicts are wrong, so use strong regularisation to avoid overfitting to label noise.
REG_PARAM = 0.03
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class AbuseModel:
    """A multinomial logistic regression over the output of ``build_traffic_features``.

    It is saved as readable JSON, so analysts can inspect the feature weights for each label.
    """

    intercepts: dict[str, float]
    weights: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, training_data: DataFrame) -> "AbuseModel":
        """Train on features with a ``label`` column, using balanced class weights."""
        label_counts = dict(sorted(training_data.groupBy("label").count().collect()))
        if len(label_counts) < 2:
            return cls(
                dict.fromkeys(label_counts, 0.0), {label: {} for label in label_counts}
            )
        label_index = (array_position(lit(list(label_counts)), col("label")) - 1).cast(
            "int"
        )
        examples = training_data.select(
            array_to_vector(array(*TRAFFIC_FEATURES)).alias("features"),
            label_index.alias("label"),
            (
                max(label_counts.values())
                / lit(list(label_counts.values()))[label_index]
            ).alias("weight"),
        )
        model = LogisticRegression(
            weightCol="weight",
            family="multinomial",
            regParam=REG_PARAM,
            maxIter=MAX_ITERATIONS,
        ).fit(examples)
        coefs = model.coefficientMatrix.toArray().tolist()
        return cls(
            dict(zip(label_counts, model.interceptVector.toArray().tolist())),
            {
                label: dict(zip(TRAFFIC_FEATURES, row))
                for label, row in zip(label_counts, coefs)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "AbuseModel":
        """Load a model written by ``save``."""
        return cls(
            **json.loads((SharedPath(spark, model_dir) / "model.json").read_text())
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model_dir``, which must not already exist."""
        fail_if_exists(spark, model_dir)
        model_json = json.dumps(asdict(self), indent=2)
        (SharedPath(spark, model_dir) / "model.json").create_with_text(model_json)

    def classify(self, features: DataFrame) -> DataFrame:
        """Add the ``predicted`` label, which is null if the training set was empty."""
        scores = array(*map(self._scored, self.intercepts))
        best = array_max(scores.cast("array<struct<score: double, label: string>>"))
        return features.withColumn("predicted", best["label"])

    def _scored(self, label: str) -> Column:
        terms = [
            weight * col(feature) for feature, weight in self.weights[label].items()
        ]
        return struct(sum(terms, lit(self.intercepts[label])), lit(label))

"""Unsupervised anomaly scoring of domains based on their traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, sqrt

from namesift.functions.information import round_score
from namesift.learning.features import standardise_features


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for each domain in the output of ``build_traffic_features``.

    The score is the L2 norm of the feature z-scores, standardised over all domains. Negative ones
    are clipped to zero, since fewer names or failures than usual pose no threat. Name entropy minus
    client entropy, and minus hour entropy, are included to distinguish abuse from popularity.
    """
    name_entropy = col("name_entropy")
    feature_cols = [
        name_entropy,
        name_entropy - col("client_entropy"),
        name_entropy - col("hour_entropy"),
        col("log_payload"),
        col("log_failing_names"),
        col("failure_share"),
        col("carrier_share") * col("log_names"),
    ]
    squared_z = [
        greatest(z, lit(0.0)) ** 2 for z in standardise_features(features, feature_cols)
    ]
    return features.select("domain", round_score(sqrt(sum(squared_z))).alias("score"))

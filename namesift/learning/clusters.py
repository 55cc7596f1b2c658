"""Cluster clients by query volume, name diversity and name length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, log2

from namesift.learning.features import standardise_features
from namesift.operators.entropy import count_frequencies, summarise_frequencies
from namesift.operators.traffic import filter_client_queries
from namesift.workspace import materialise

NUM_CLUSTERS = 6
MAX_ITERATIONS = 50
MAX_INITIALISATIONS = 4

# Fitting stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def build_client_profiles(packets: DataFrame) -> DataFrame:
    """Compute ``queries``, distinct ``names``, name ``entropy`` and ``mean_length`` per client."""
    counts = count_frequencies(filter_client_queries(packets), ["src", "dns_qname"])
    mean_length = F.sum(length("dns_qname") * col("packets")) / F.sum("packets")
    profiles = summarise_frequencies(
        counts, ["src"], "names", mean_length.alias("mean_length")
    )
    return profiles.withColumnRenamed("packets", "queries")


def cluster_clients(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` to ``build_client_profiles`` rows, using standardised features."""
    profiles = materialise(profiles, "client-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    feature_cols = [
        log2("queries"),
        col("entropy"),
        col("mean_length"),
        col("names") / col("queries"),
    ]
    feature_vector = array_to_vector(
        array(standardise_features(profiles, feature_cols))
    )
    features = profiles.withColumn("point", feature_vector)
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    # A poor initialisation can leave a cluster empty, so retry with a different seed.
    for attempt in range(MAX_INITIALISATIONS):
        model = k_means.setSeed(seed + attempt).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features).drop("point")

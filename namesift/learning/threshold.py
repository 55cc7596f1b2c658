"""Tuning of the entropy threshold at which a suffix triggers an alert."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, floor

from namesift.functions.information import round_score
from namesift.learning.labels import FLOOD, TUNNEL

# Entropy is always below 64 bits, so there are at most 64 * BINS_PER_BIT score bins.
BINS_PER_BIT = 32


def find_best_threshold(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the entropy ``threshold`` that maximises ``f1`` for detecting tunnels and floods.

    Returns one row, or none if no suffix is labelled; ties go to the highest threshold. Cumulative
    counts are partitioned by narrow score bins, so only the bin totals go through a single partition.
    """
    is_malicious = col("label").isin(TUNNEL, FLOOD)
    candidates = (
        scores.join(labels, scores.suffix == labels.domain)
        .groupBy(round_score("entropy").alias("threshold"))
        .agg(
            count_if(is_malicious).alias("abusive"),
            count_if(~is_malicious).alias("harmless"),
        )
        .withColumn("band", floor(col("threshold") * BINS_PER_BIT))
    )
    cross_bin_window = Window.orderBy(desc("band"))
    bin_offsets = candidates.groupBy("band").agg(
        (F.sum(F.sum("abusive")).over(cross_bin_window) - F.sum("abusive")).alias(
            "abusive_above"
        ),
        (F.sum(F.sum("harmless")).over(cross_bin_window) - F.sum("harmless")).alias(
            "harmless_above"
        ),
        F.sum(F.sum("abusive")).over(Window.partitionBy()).alias("all_abusive"),
    )

    bin_window = Window.partitionBy("band").orderBy(desc("threshold"))
    true_positives = col("abusive_above") + F.sum("abusive").over(bin_window)
    confusion_counts = candidates.join(broadcast(bin_offsets), "band").select(
        "threshold",
        true_positives.alias("hits"),
        (col("harmless_above") + F.sum("harmless").over(bin_window)).alias(
            "false_alarms"
        ),
        (col("all_abusive") - true_positives).alias("misses"),
    )
    f1 = 2 * col("hits") / (2 * col("hits") + col("false_alarms") + col("misses"))
    return (
        confusion_counts.withColumn("f1", f1)
        .orderBy(desc("f1"), desc("threshold"))
        .limit(1)
    )

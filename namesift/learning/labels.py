"""Training labels derived from analyst verdicts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from namesift.functions.clock import to_micros, micros_between

BENIGN = "benign"
TUNNEL = "tunnel"
FLOOD = "flood"
DGA = "dga"

HOLDOUT_PERIOD = timedelta(hours=72)


def build_domain_labels(
    verdicts: DataFrame, holdout_period: timedelta = HOLDOUT_PERIOD
) -> DataFrame:
    """Return each ``domain``'s latest non-null verdict as its ``label``, with a ``held_out`` flag.

    Labels from the last ``holdout_period`` are excluded from training. This time-based split
    mirrors production, where a model scores domains that analysts have not yet reviewed.
    """
    max_reviewed_at = verdicts.agg(F.max("reviewed_at")).scalar()
    latest_verdicts = (
        verdicts.filter(col("verdict").isNotNull())
        .groupBy(col("domain_name").alias("domain"))
        .agg(F.max(struct("reviewed_at", "verdict_id", "verdict")).alias("latest"))
    )
    held_out = micros_between("latest.reviewed_at", max_reviewed_at) <= to_micros(
        holdout_period
    )
    return latest_verdicts.select(
        "domain", col("latest.verdict").alias("label"), held_out.alias("held_out")
    )


def with_labels(domains: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join labels; unlabelled domains get a null ``label`` and ``held_out`` set to false."""
    return domains.join(labels, "domain", "left").fillna({"held_out": False})


def filter_training_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows that have a label and are not in the holdout set."""
    return labelled.filter(col("label").isNotNull() & ~col("held_out"))

"""Per-domain traffic features used as model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    stddev_pop,
    struct,
    when,
)

from namesift.functions.clock import HOUR, time_bucket
from namesift.functions.information import round_score, entropy_of_counts
from namesift.operators.entropy import compute_entropies
from namesift.operators.traffic import with_name_and_domain
from namesift.sources.dns_wire import SUCCESS

# Query types that can carry bulk data back to a tunnel's client: CNAME, NULL, MX and TXT.
PAYLOAD_RECORD_TYPES = (5, 10, 15, 16)

# Standard deviations up to this value are floating-point noise; the feature is treated as constant.
MIN_STDDEV = 1e-12

TRAFFIC_FEATURES = (
    "log_packets",
    "log_names",
    "log_clients",
    "name_entropy",
    "client_entropy",
    "hour_entropy",
    "log_payload",
    "log_failing_names",
    "failure_share",
    "bare_share",
    "carrier_share",
)


def build_traffic_features(packets: DataFrame) -> DataFrame:
    """Compute the ``TRAFFIC_FEATURES``, returning one row per ``domain``.

    Features are rounded to a fixed precision so that summation order cannot affect a model.
    """
    enriched = with_name_and_domain(packets).withColumns(
        {
            "client": when(F.col("dns_is_response"), F.col("dst")).otherwise(
                F.col("src")
            ),
            "hour": time_bucket("ts", HOUR),
        }
    )
    variables = {"client": ["client"], "hour": ["hour"]}
    entropies = compute_entropies(enriched, variables, ["domain"], skip_nulls=True)
    features = _compute_name_features(enriched).join(entropies, "domain")
    features = features.withColumn("log_clients", _log2_1p(F.col("client_values")))
    return features.select(
        "domain", *[round_score(name).alias(name) for name in TRAFFIC_FEATURES]
    )


def standardise_features(df: DataFrame, feature_cols: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``; constant features become 0."""
    moments = df.agg(
        *[struct(avg(col), stddev_pop(col)) for col in feature_cols]
    ).first()
    return [
        (col - mean) / stddev if (stddev or 0) > MIN_STDDEV else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, moments)
    ]


def _compute_name_features(packets: DataFrame) -> DataFrame:
    counts = packets.groupBy("domain", "name").agg(
        count("*").alias("packets"),
        count("dns_rcode").alias("responses"),
        count_if(F.col("dns_rcode") != SUCCESS).alias("failures"),
        count_if(F.col("dns_qtype").isin(*PAYLOAD_RECORD_TYPES)).alias("carriers"),
    )
    subdomain_len = length("name") - length("domain")
    total = F.sum("packets")
    return counts.groupBy("domain").agg(
        _log2_1p(total).alias("log_packets"),
        _log2_1p(count("*")).alias("log_names"),
        entropy_of_counts("packets").alias("name_entropy"),
        _log2_1p(avg(subdomain_len)).alias("log_payload"),
        _log2_1p(count_if((F.col("failures") > 0) & (subdomain_len > 0))).alias(
            "log_failing_names"
        ),
        (F.sum("failures") / greatest(F.sum("responses"), lit(1))).alias(
            "failure_share"
        ),
        (F.sum(when(subdomain_len == 0, F.col("packets")).otherwise(0)) / total).alias(
            "bare_share"
        ),
        (F.sum("carriers") / total).alias("carrier_share"),
    )


def _log2_1p(value: Column) -> Column:
    return log2(1 + value)

"""Analyses of full query names: their parts, frequencies and overall entropy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from namesift.functions import names
from namesift.functions.information import (
    entropy_of_counts,
    entropy_term,
    normalised_entropy,
    sum_or_zero,
)
from namesift.operators.entropy import count_frequencies
from namesift.operators.ranking import top
from namesift.operators.traffic import dns_packets

PREVIEW_LENGTH = 20


def preview_names(packets: DataFrame, limit: int = PREVIEW_LENGTH) -> DataFrame:
    """Return the first ``limit`` query names in capture order, with their ``position``."""
    query_names = dns_packets(packets).select("file_name", "packet_no", "dns_qname")
    return top(query_names, ["file_name", "packet_no"], limit, "position")


def with_name_parts(packets: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Return DNS packets with ``labels``, ``depth``, canonical ``name`` and ``suffix_<level>``."""
    return dns_packets(packets).withColumns(
        {
            "labels": names.labels("dns_qname"),
            "depth": names.depth("dns_qname"),
            "name": names.canonical("dns_qname"),
            **{f"suffix_{level}": names.suffix("dns_qname", level) for level in levels},
        }
    )


def name_shares(packets: DataFrame) -> DataFrame:
    """Compute each raw name's ``packets``, traffic ``share`` and entropy contribution (``bits``)."""
    counts = count_frequencies(dns_packets(packets), ["dns_qname"])
    total = counts.agg(F.sum("packets")).scalar()
    return counts.withColumns(
        {"share": col("packets") / total, "bits": entropy_term(col("packets"), total)}
    )


def overall_entropy(packets: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with packet totals and the count, entropy and evenness of raw query names."""
    dns_packet_count = when(col("dns_qname").isNotNull(), col("packets"))
    totals = count_frequencies(packets, ["dns_qname"], weight).agg(
        sum_or_zero("packets").alias("packets"),
        sum_or_zero(dns_packet_count).alias("dns_packets"),
        count(dns_packet_count).alias("names"),
        entropy_of_counts(dns_packet_count).alias("entropy"),
    )
    return totals.withColumn(
        "evenness", normalised_entropy(col("entropy"), col("names"))
    )


def depth_profile(packets: DataFrame) -> DataFrame:
    """Count packets and names at each depth, with cumulative totals for all greater depths."""
    counts = count_frequencies(with_name_parts(packets, levels=()), ["depth", "name"])
    depth_counts = counts.groupBy("depth").agg(
        F.sum("packets").alias("packets"), count("*").alias("names")
    )
    # With one row per depth, this unpartitioned window is bounded by the longest name's depth.
    deeper_window = Window.orderBy(desc("depth")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return depth_counts.withColumns(
        {
            f"deeper_{column}": coalesce(F.sum(column).over(deeper_window), lit(0))
            for column in ("packets", "names")
        }
    )

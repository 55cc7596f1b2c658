"""Bounded-memory aggregations: sketches, histograms and samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from namesift.functions.clock import utc_day
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators import entropy_sketch
from namesift.operators.entropy import count_frequencies
from namesift.operators.ranking import top_n_per_group
from namesift.operators.traffic import with_name_and_suffix, dns_packets

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, and 0.8% standard error.
DISTINCT_SKETCH_BITS = 14

# Per-task frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def daily_name_sketches(packets: DataFrame) -> DataFrame:
    """Build one entropy sketch of the raw query names per ``day``."""
    daily = dns_packets(packets).withColumn("day", utc_day("ts"))
    return entropy_sketch.build_sketches(daily, "dns_qname", ["day"])


def daily_and_overall_entropy(daily_sketches: DataFrame) -> DataFrame:
    """Estimate entropy from ``daily_name_sketches`` per day and overall (with a null ``day``)."""
    overall = entropy_sketch.estimate_entropy(entropy_sketch.merge(daily_sketches))
    daily = entropy_sketch.estimate_entropy(daily_sketches, ["day"])
    return daily.unionByName(overall, allowMissingColumns=True)


def estimated_suffix_entropy(
    packets: DataFrame, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Estimate suffix entropy from sketches of bounded size, regardless of name cardinality."""
    sketches = entropy_sketch.build_sketches(
        with_name_and_suffix(packets, level), "name", ["suffix"]
    )
    return entropy_sketch.estimate_entropy(sketches, ["suffix"])


def daily_distinct_sketches(
    packets: DataFrame, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Build HyperLogLog sketches of ``names`` and ``sources`` per suffix and day."""
    return (
        with_name_and_suffix(packets, level)
        .groupBy("suffix", utc_day("ts").alias("day"))
        .agg(
            hll_sketch_agg("name", DISTINCT_SKETCH_BITS).alias("names"),
            hll_sketch_agg("src", DISTINCT_SKETCH_BITS).alias("sources"),
        )
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_distinct_sketches`` to estimate distinct names and sources per suffix."""
    return daily_sketches.groupBy("suffix").agg(
        count("*").alias("days"),
        hll_sketch_estimate(hll_union_agg("names")).alias("names_estimate"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("sources_estimate"),
    )


def frequent_values(df: DataFrame, column: Column, k: int) -> DataFrame:
    """Return each ``value`` whose count ``estimate`` is at least ``1/k`` of the ``total`` rows.

    Runs in a single pass and shuffles only frequent-item sketches. With ``8 * k`` counters, counts
    are never underestimated, and are overestimated by less than ``total / (2 * k)``.
    """
    num_counters = lit(8 * k)
    partial_sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", column, num_counters).alias("seen"),
        count("*").alias("rows"),
    )
    # Group by a constant so empty input yields no rows, as Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "seen", num_counters).alias("seen"),
        F.sum("rows").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", "seen", lit(2 * k))
    estimates = merged.select(inline(top_items).alias("value", "estimate"), "total")
    return estimates.filter(col("estimate") * k >= col("total"))


def heavy_hitters(packets: DataFrame, k: int = 1000) -> DataFrame:
    """Return the raw query names estimated to account for at least ``1/k`` of DNS packets."""
    frequent = frequent_values(dns_packets(packets), col("dns_qname"), k)
    return frequent.toDF("dns_qname", "packets_estimate", "dns_packets")


def name_length_quantiles(
    packets: DataFrame,
    level: int = DEFAULT_LEVEL,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute name length percentiles per suffix, as ``p<percentile>`` columns.

    Names have few possible lengths, so a histogram is both exact and smaller than a sketch.
    """
    histogram = count_frequencies(
        with_name_and_suffix(packets, level), ["suffix", length("name").alias("length")]
    )
    suffix_window = Window.partitionBy("suffix")
    cumulative = histogram.withColumns(
        {
            "no_longer": F.sum("packets").over(suffix_window.orderBy("length")),
            "total": F.sum("packets").over(suffix_window),
        }
    )
    quantiles = [
        F.min(
            when(col("no_longer") * 100 >= col("total") * percentile, col("length"))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    return cumulative.groupBy("suffix").agg(
        F.sum("packets").alias("packets"),
        *quantiles,
        F.max("length").alias("max_length"),
    )


def sample_per_suffix(
    packets: DataFrame, level: int = DEFAULT_LEVEL, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample distinct packets per suffix uniformly and deterministically, by lowest hash."""
    columns = ["file_name", "packet_no", "suffix", "name", "ts"]
    distinct = with_name_and_suffix(packets, level).select(columns).distinct()
    hash_order = [
        xxhash64(lit(seed), "file_name", "packet_no"),
        "file_name",
        "packet_no",
    ]
    totals = distinct.groupBy("suffix").agg(count("*").alias("suffix_packets"))
    sampled = top_n_per_group(distinct, ["suffix"], hash_order, sample_size)
    return sampled.join(totals, "suffix").select(*columns, "suffix_packets")

"""Entropy time series.

Packets are aggregated to per-period scores before any window function is applied, so window size
depends on the time range rather than on traffic volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    least,
    lit,
    log2,
    sequence,
    stack,
    when,
)

from namesift.functions.clock import (
    DAY,
    HOUR,
    time_bucket,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from namesift.functions.information import round_score
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.entropy import compute_entropies, entropy
from namesift.operators.ranking import (
    RANKING_LENGTH,
    entropy_sort_order,
    top_n_per_group,
)
from namesift.operators.suffixes import name_counts, suffix_entropy
from namesift.operators.traffic import dns_packets


def hourly_feature_entropy(packets: DataFrame) -> DataFrame:
    """Compute the hourly entropy of names, sources, destinations and query types."""
    features = {
        "name": ["dns_qname"],
        "src": ["src"],
        "dst": ["dst"],
        "qtype": ["dns_qtype"],
    }
    hourly = dns_packets(packets).withColumn("hour_start", utc_hour("ts"))
    return compute_entropies(hourly, features, ["hour_start"]).select(
        "hour_start",
        col("name_packets").alias("packets"),
        *[f"{feature}_entropy" for feature in features],
    )


def daily_top_suffixes(
    packets: DataFrame, level: int = DEFAULT_LEVEL, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return each day's ``top_n`` suffixes, with their ``previous_rank`` from the day before."""
    scores = suffix_entropy(packets.withColumn("day", utc_day("ts")), level, by=["day"])
    ranked = top_n_per_group(scores, ["day"], entropy_sort_order(), top_n)
    suffix_window = Window.partitionBy("suffix").orderBy("day")
    ranked_previous_day = lag("day").over(suffix_window) == date_sub("day", 1)
    previous_rank = when(ranked_previous_day, lag("rank").over(suffix_window)).alias(
        "previous_rank"
    )
    return ranked.select("day", "rank", "suffix", "packets", "entropy", previous_rank)


def rolling_suffix_entropy(
    packets: DataFrame,
    level: int = DEFAULT_LEVEL,
    window_length: timedelta = DAY,
    step: timedelta = 6 * HOUR,
) -> DataFrame:
    """Compute suffix entropy over sliding windows of ``window_length`` that start every ``step``.

    Names are counted once per step. The counts are repartitioned by name before being exploded
    into their windows, so the exploded rows are never shuffled.
    """
    steps_per_window, remainder = divmod(window_length, step)
    if remainder or steps_per_window < 1:
        raise ValueError("the window length must be a positive multiple of the step")
    counts = name_counts(
        packets.withColumn("slot", time_bucket("ts", step)), level, by=["slot"]
    )
    start_slots = explode(sequence(col("slot") - steps_per_window + 1, "slot"))
    windows = counts.repartition("name").withColumn("first", start_slots)
    windows = windows.withColumn("window_start", time_bucket_start(col("first"), step))
    return entropy(windows, ["name"], ["window_start", "suffix"], weight="packets")


def entropy_spikes(
    packets: DataFrame,
    level: int = DEFAULT_LEVEL,
    baseline_hours: int = 24,
    min_increase: float = 2.0,
) -> DataFrame:
    """Find hours when a suffix's entropy is at least ``min_increase`` bits above its trailing mean.

    Hours without packets count as 0 in the mean.
    """
    hourly = suffix_entropy(
        packets.withColumn("hour", time_bucket("ts", HOUR)), level, by=["hour"]
    )
    baseline_window = (
        Window.partitionBy("suffix").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    baseline = (
        coalesce(F.sum("entropy").over(baseline_window), lit(0.0)) / baseline_hours
    )
    return hourly.select(
        "suffix",
        time_bucket_start(col("hour"), HOUR).alias("hour_start"),
        "packets",
        "entropy",
        baseline.alias("baseline"),
    ).filter(round_score(col("entropy") - col("baseline")) >= min_increase)


def daily_name_drift(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Compute the day-over-day Jensen-Shannon ``divergence`` of each suffix's name distribution.

    Names with the same pair of counts contribute equally, so they are grouped before the daily
    totals are added. This reduces any number of single-use names to one or two rows.
    """
    counts = name_counts(packets.withColumn("day", utc_day("ts")), level, by=["day"])
    zero = lit(0).cast("long")
    stacked = stack(lit(2), "day", "packets", zero, date_add("day", 1), zero, "packets")
    paired_counts = (
        counts.repartition("name")
        .select("suffix", "name", stacked.alias("day", "now", "before"))
        .groupBy("suffix", "day", "name")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current = col("now")
    previous = col("before")
    num_names = col("count")
    day_window = Window.partitionBy("suffix", "day")
    totals = {
        f"all_{column}": F.sum(col(column) * num_names).over(day_window)
        for column in ("now", "before")
    }
    histogram = (
        paired_counts.groupBy("suffix", "day", "now", "before")
        .count()
        .withColumns(totals)
    )

    current_total = col("all_now")
    previous_total = col("all_before")
    p = current / current_total
    q = previous / previous_total
    shared_term = when(
        (current > 0) & (previous > 0),
        p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q)),
    )
    # Names seen on only one day contribute their full probability mass. Summing their counts as
    # integers keeps divergences of 0 and 1 exact.
    twice_divergence = (
        F.sum(num_names * shared_term.otherwise(0.0))
        + F.sum(when(previous == 0, current * num_names).otherwise(0)) / current_total
        + F.sum(when(current == 0, previous * num_names).otherwise(0)) / previous_total
    )
    return (
        histogram.filter((current_total > 0) & (previous_total > 0))
        .groupBy("suffix", "day", *totals)
        .agg(
            F.sum(when(current > 0, num_names).otherwise(0)).alias("names"),
            F.sum(when(previous == 0, num_names).otherwise(0)).alias("new_names"),
            least(greatest(twice_divergence / 2, lit(0.0)), lit(1.0)).alias(
                "divergence"
            ),
        )
        .drop(*totals)
    )

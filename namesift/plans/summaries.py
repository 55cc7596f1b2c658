"""Jobs based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import summaries
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log
from namesift.workspace import new_output_path, write_and_reload


def approx_fqdn_entropy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and overall name entropy."""
    sketches = summaries.daily_name_sketches(read_packet_log(spark, data_dir))
    stored = write_and_reload(
        sketches, output or new_output_path(spark, "entropy-sketches")
    )
    return summaries.daily_and_overall_entropy(stored)


def approx_suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate suffix entropy using bounded state per suffix."""
    return summaries.estimated_suffix_entropy(read_packet_log(spark, data_dir))


def approx_distinct_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per suffix and day, and use them to estimate distinct names and sources."""
    sketches = summaries.daily_distinct_sketches(read_packet_log(spark, data_dir))
    stored = write_and_reload(
        sketches, output or new_output_path(spark, "distinct-sketches")
    )
    return summaries.estimate_distinct_counts(stored)


def heavy_hitter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that account for at least 0.1% of traffic without counting every name."""
    return summaries.heavy_hitters(read_packet_log(spark, data_dir))


def name_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of name length per suffix."""
    return summaries.name_length_quantiles(read_packet_log(spark, data_dir))


NAME_LENGTH_QUANTILES_SQL = f"""
SELECT suffix, packets, sorted[(50 * packets + 99) // 100] AS p50,
       sorted[(90 * packets + 99) // 100] AS p90, sorted[(99 * packets + 99) // 100] AS p99,
       sorted[packets] AS max_length
FROM (SELECT suffix, count(*) AS packets, list_sort(list(CAST(length(name) AS INT))) AS sorted
      FROM {sql.below_suffixes()} GROUP BY suffix)
"""


def suffix_packet_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of up to 20 packets per suffix."""
    return summaries.sample_per_suffix(read_packet_log(spark, data_dir))

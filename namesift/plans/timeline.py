"""Jobs that compute entropy time series."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import timeline
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log


def hourly_feature_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly entropy of names, addresses and query types."""
    return timeline.hourly_feature_entropy(read_packet_log(spark, data_dir))


HOURLY_FEATURE_ENTROPY_SQL = f"""
SELECT {sql.time_bucket_start("ts", 3600)} AS hour_start, count(*) AS packets,
       entropy(dns_qname) AS name_entropy, entropy([src]) AS src_entropy,
       entropy([dst]) AS dst_entropy, entropy([dns_qtype]) AS qtype_entropy
FROM packet_log WHERE dns_qname IS NOT NULL GROUP BY 1
"""


def daily_top_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suffixes per day, with their previous day's rank."""
    return timeline.daily_top_suffixes(read_packet_log(spark, data_dir))


DAILY_TOP_SUFFIXES_SQL = f"""
WITH scores AS (
    SELECT {sql.utc_day("ts")} AS day, suffix, count(*) AS packets, entropy(name) AS entropy
    FROM {sql.below_suffixes()} GROUP BY ALL),
ranked AS (
    SELECT day, {sql.rank_within("day")} AS rank, suffix, packets, entropy
    FROM scores QUALIFY rank <= 10)
SELECT today.*, yesterday.rank AS previous_rank
FROM ranked today LEFT JOIN ranked yesterday
    ON yesterday.suffix = today.suffix AND yesterday.day = today.day - 1
"""


def rolling_suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suffix entropy over 24-hour windows that slide every six hours."""
    return timeline.rolling_suffix_entropy(read_packet_log(spark, data_dir))


ROLLING_SUFFIX_ENTROPY_SQL = f"""
SELECT {sql.time_bucket_start("ts", 21600)} - to_hours(back) AS window_start, suffix,
       count(*) AS packets, count(DISTINCT name) AS names, entropy(name) AS entropy
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {sql.below_suffixes()}) GROUP BY ALL
"""


def suffix_entropy_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a suffix's entropy is at least two bits above its trailing 24-hour mean."""
    return timeline.entropy_spikes(read_packet_log(spark, data_dir))


SUFFIX_ENTROPY_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT suffix, {sql.time_bucket_start("ts", 3600)} AS hour_start, count(*) AS packets,
           entropy(name) AS entropy
    FROM {sql.below_suffixes()} GROUP BY ALL)
SELECT this.*, coalesce(sum(earlier.entropy), 0) / 24 AS baseline
FROM hourly this LEFT JOIN hourly earlier ON earlier.suffix = this.suffix
    AND epoch(this.hour_start) - epoch(earlier.hour_start) BETWEEN 3600 AND 86400
GROUP BY ALL HAVING round(this.entropy - baseline, 6) >= 2
"""


def daily_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day Jensen-Shannon divergence of each suffix's name distribution."""
    return timeline.daily_name_drift(read_packet_log(spark, data_dir))


DAILY_NAME_DRIFT_SQL = f"""
WITH shares AS (
    SELECT suffix, day, name, count(*) / sum(count(*)) OVER (PARTITION BY suffix, day) AS p
    FROM (SELECT *, {sql.utc_day("ts")} AS day FROM {sql.below_suffixes()})
    GROUP BY suffix, day, name),
paired AS (
    SELECT *, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS m
    FROM shares FULL JOIN (SELECT suffix, day + 1 AS day, name, p AS q FROM shares)
        USING (suffix, day, name))
SELECT suffix, day, count(p) AS names, count(*) FILTER (q IS NULL) AS new_names,
       (sum(p * log2(p / m)) + sum(q * log2(q / m))) / 2 AS divergence
FROM paired GROUP BY ALL HAVING count(p) > 0 AND count(q) > 0
"""

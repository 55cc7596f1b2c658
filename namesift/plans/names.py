"""Jobs that analyse fully qualified query names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from namesift.operators import names
from namesift.operators.traffic import with_name_and_suffix, dns_packets
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log

_PACKET = ["file_name", "packet_no"]


def qname_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every packet's query name, which is null for non-DNS traffic."""
    return read_packet_log(spark, data_dir).select("dns_qname")


QNAME_PROJECT_SQL = "SELECT dns_qname FROM packet_log"


def dns_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets that have a query name."""
    return dns_packets(read_packet_log(spark, data_dir)).select(*_PACKET, "dns_qname")


DNS_ONLY_SQL = (
    "SELECT file_name, packet_no, dns_qname FROM packet_log WHERE dns_qname IS NOT NULL"
)


def depth_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packets included in a second-level suffix report, with their name and suffix."""
    return with_name_and_suffix(read_packet_log(spark, data_dir)).select(
        *_PACKET, "name", "suffix"
    )


DEPTH_FILTER_SQL = (
    f"SELECT file_name, packet_no, name, suffix FROM {sql.below_suffixes()}"
)


def qname_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty query names as a sanity check before a long run."""
    return names.preview_names(read_packet_log(spark, data_dir))


QNAME_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name, packet_no) AS INT) AS position,
       file_name, packet_no, dns_qname
FROM packet_log WHERE dns_qname IS NOT NULL QUALIFY position <= 20
"""


def name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every DNS packet's query name into labels, canonical name and suffixes."""
    return names.with_name_parts(
        read_packet_log(spark, data_dir).select(*_PACKET, "dns_qname")
    )


NAME_LABELS_SQL = f"""
SELECT file_name, packet_no, dns_qname, string_split(name, '.')[:depth] AS labels, depth, name,
       CASE WHEN depth > 1 THEN {sql.last_labels("name", 1)} END AS suffix_1,
       CASE WHEN depth > 2 THEN {sql.last_labels("name", 2)} END AS suffix_2,
       CASE WHEN depth > 3 THEN {sql.last_labels("name", 3)} END AS suffix_3
FROM (SELECT *, rtrim(dns_qname, '.') AS name, {sql.DEPTH} AS depth FROM packet_log)
WHERE dns_qname IS NOT NULL
"""


def canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw query name to the canonical name used for suffix scoring."""
    distinct_names = read_packet_log(spark, data_dir).select("dns_qname").distinct()
    return names.with_name_parts(distinct_names).select("dns_qname", "name")


CANONICAL_NAME_SQL = f"SELECT DISTINCT dns_qname, name FROM ({NAME_LABELS_SQL})"


def domain_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw query name to the second-level suffix it is grouped under, if any."""
    distinct_names = read_packet_log(spark, data_dir).select("dns_qname").distinct()
    return names.with_name_parts(distinct_names).select(
        "dns_qname", col("suffix_2").alias("suffix")
    )


DOMAIN_SUFFIX_SQL = (
    f"SELECT DISTINCT dns_qname, suffix_2 AS suffix FROM ({NAME_LABELS_SQL})"
)


def name_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packets and names that a report includes at each suffix level."""
    return names.depth_profile(read_packet_log(spark, data_dir))


NAME_DEPTH_PROFILE_SQL = f"""
WITH depths AS (
    SELECT {sql.DEPTH} AS depth, count(*) AS packets, count(DISTINCT rtrim(dns_qname, '.')) AS names
    FROM packet_log WHERE dns_qname IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(packets) OVER downward - packets AS BIGINT) AS deeper_packets,
       CAST(sum(names) OVER downward - names AS BIGINT) AS deeper_names
FROM depths WINDOW downward AS (ORDER BY depth DESC)
"""


def qname_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets per query name, with each name's share of all DNS packets."""
    return names.name_shares(read_packet_log(spark, data_dir)).drop("bits")


QNAME_COUNTS_SQL = """
SELECT dns_qname, count(*) AS packets, count(*) / sum(count(*)) OVER () AS share
FROM packet_log WHERE dns_qname IS NOT NULL GROUP BY dns_qname
"""


def entropy_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query name's contribution to the overall entropy, in bits."""
    return names.name_shares(read_packet_log(spark, data_dir)).drop("share")


ENTROPY_TERM_SQL = f"""
SELECT dns_qname, packets, -share * log2(share) AS bits FROM ({QNAME_COUNTS_SQL})
"""


def dns_packet_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of packets with a query name, without counting each name."""
    return read_packet_log(spark, data_dir).agg(count("dns_qname").alias("dns_packets"))


DNS_PACKET_TOTAL_SQL = "SELECT count(dns_qname) AS dns_packets FROM packet_log"


def fqdn_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall entropy and evenness of query names, with packet and name counts."""
    return names.overall_entropy(read_packet_log(spark, data_dir))


FQDN_ENTROPY_SQL = """
SELECT *, CASE WHEN names > 1 THEN entropy / log2(names) ELSE 0 END AS evenness
FROM (SELECT count(*) AS packets, count(dns_qname) AS dns_packets,
             count(DISTINCT dns_qname) AS names, coalesce(entropy(dns_qname), 0) AS entropy
      FROM packet_log)
"""

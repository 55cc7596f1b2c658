"""Jobs that analyse DNS traffic by client."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import clients
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table


def src_qname_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select every packet's source address and query name, including nulls."""
    return read_packet_log(spark, data_dir).select("src", "dns_qname")


SRC_QNAME_PROJECT_SQL = "SELECT src, dns_qname FROM packet_log"


def src_qname_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets by source address and query name."""
    return clients.source_name_counts(read_packet_log(spark, data_dir))


SRC_QNAME_COUNTS_SQL = (
    "SELECT src, dns_qname, count(*) AS packets FROM packet_log GROUP BY ALL"
)


def source_name_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between source address and query name."""
    return clients.source_name_information(read_packet_log(spark, data_dir))


SOURCE_NAME_INFORMATION_SQL = """
SELECT *, joint_entropy - source_entropy AS name_given_source,
       name_entropy + source_entropy - joint_entropy AS mutual_information
FROM (SELECT count(*) AS packets, coalesce(entropy([src]), 0) AS source_entropy,
             coalesce(entropy([dns_qname]), 0) AS name_entropy,
             coalesce(entropy([src, dns_qname]), 0) AS joint_entropy
      FROM packet_log)
"""


def suffix_source_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name and client entropy per suffix. Few clients suggest a tunnel, many a flood."""
    return clients.suffix_source_entropy(read_packet_log(spark, data_dir))


SUFFIX_SOURCE_ENTROPY_SQL = f"""
SELECT suffix, count(*) AS queries, count(DISTINCT [src]) AS sources, entropy(name) AS name_entropy,
       entropy([src]) AS source_entropy, entropy([src, name]) AS joint_entropy
FROM {sql.below_suffixes()} WHERE NOT dns_is_response GROUP BY suffix
"""


def source_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name and port entropy per client to detect scanners and predictable source ports."""
    return clients.client_entropy(read_packet_log(spark, data_dir))


SOURCE_ENTROPY_SQL = """
SELECT src, count(*) AS queries, count(DISTINCT dns_qname) AS names,
       count(DISTINCT src_port) AS ports, entropy(dns_qname) AS name_entropy,
       CASE WHEN count(src_port) > 0 THEN entropy(src_port) END AS port_entropy
FROM packet_log WHERE NOT dns_is_response AND src IS NOT NULL AND dns_qname IS NOT NULL
GROUP BY src
"""


def sensor_entropy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy per sensor, per site and overall."""
    sensors = read_table(spark, data_dir, "sensors")
    return clients.sensor_rollup(read_packet_log(spark, data_dir), sensors)


SENSOR_ENTROPY_ROLLUP_SQL = """
SELECT CASE grouping(site, sensor_id) WHEN 0 THEN 'sensor' WHEN 1 THEN 'site' ELSE 'all' END
           AS scope,
       site, sensor_id, count(*) AS packets, count(DISTINCT dns_qname) AS names,
       entropy(dns_qname) AS entropy
FROM packet_log LEFT JOIN sensors USING (sensor_id) WHERE dns_qname IS NOT NULL
GROUP BY ROLLUP (site, sensor_id) HAVING count(*) > 0
"""


def network_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy for each address block and its owner."""
    networks = read_table(spark, data_dir, "networks")
    return clients.network_entropy(read_packet_log(spark, data_dir), networks)

"""Graph analysis jobs over names, addresses and clients."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import infrastructure, similarity, suspicion
from namesift.operators.traffic import client_domain_links
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table


def alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each observed CNAME alias to its final target."""
    aliases = infrastructure.get_latest_aliases(read_packet_log(spark, data_dir))
    return infrastructure.resolve_alias_chains(aliases)


ALIAS_CHAINS_SQL = f"""
WITH RECURSIVE seen AS (
    SELECT {sql.normalised("rname")} AS alias, {sql.normalised("rdata")} AS target, ts
    FROM {sql.ANSWER_RECORDS} WHERE rtype = 5 AND rname IS NOT NULL AND rdata IS NOT NULL),
aliases AS (
    SELECT alias, first(target ORDER BY ts DESC, target) AS target FROM seen GROUP BY alias),
walks AS (
    SELECT alias, target AS reached, [alias] AS path FROM aliases
    UNION ALL
    SELECT walks.alias, step.target, list_append(path, reached)
    FROM walks JOIN aliases step ON step.alias = reached WHERE NOT list_contains(path, reached)),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT alias FROM aliases))
SELECT alias, target, reached AS final_name, CAST(len(path) AS INT) AS hops,
       reached IS NULL AS loops
FROM aliases LEFT JOIN ends USING (alias)
"""


def shared_address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of domains that resolve to shared addresses."""
    return infrastructure.group_domains_by_shared_address(
        read_packet_log(spark, data_dir)
    )


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every domain by propagating suspicion from blocked domains through shared clients."""
    blocked = suspicion.blocked_names(read_table(spark, data_dir, "domain_lists"))
    edges = client_domain_links(read_packet_log(spark, data_dir))
    return suspicion.propagate_suspicion(edges, blocked)


def similar_domains_by_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains whose client sets have high Jaccard similarity."""
    return similarity.find_similar_domains(
        client_domain_links(read_packet_log(spark, data_dir))
    )


SIMILAR_DOMAINS_BY_CLIENTS_SQL = f"""
WITH links AS (
    SELECT src, domain, count(*) OVER (PARTITION BY domain) AS size
    FROM {sql.in_domains()} WHERE NOT dns_is_response AND src IS NOT NULL
    GROUP BY src, domain QUALIFY size >= 5)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b ON a.src = b.src AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size HAVING 5 * shared >= 3 * (a.size + b.size - shared)
"""

"""Jobs that detect specific types of DNS abuse."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import detectors, lookups
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log


def query_response_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each query to its response, with the latency and response code."""
    response_cols = ["response_file", "response_packet_no", "delay_us", "dns_rcode"]
    matched = lookups.match_responses(read_packet_log(spark, data_dir))
    return matched.select("file_name", "packet_no", "name", *response_cols)


QUERY_RESPONSE_MATCHING_SQL = f"""
SELECT q.file_name, q.packet_no, {sql.normalised("q.dns_qname")} AS name,
       r.file_name AS response_file, r.packet_no AS response_packet_no,
       epoch_us(r.ts) - epoch_us(q.ts) AS delay_us, r.dns_rcode
FROM packet_log q LEFT JOIN packet_log r ON {sql.RESPONSE_MATCH_CONDITION}
WHERE NOT q.dns_is_response AND q.dns_qname IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY q.file_name, q.packet_no ORDER BY r.ts, r.file_name, r.packet_no) = 1
"""


def resolver_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly name entropy, failures and latency per resolver to assess flood impact."""
    return lookups.resolver_health(
        lookups.match_responses(read_packet_log(spark, data_dir))
    )


RESOLVER_HEALTH_SQL = f"""
SELECT dst AS resolver, {sql.time_bucket_start("ts", 3600)} AS hour_start, count(*) AS queries,
       entropy(name) AS name_entropy, count(*) - count(delay_us) AS unanswered,
       count(*) FILTER (dns_rcode = 2) AS server_failures, avg(delay_us) AS mean_delay_us
FROM ({QUERY_RESPONSE_MATCHING_SQL})
JOIN (SELECT DISTINCT file_name, packet_no, ts, dst FROM packet_log) USING (file_name, packet_no)
WHERE dst IS NOT NULL GROUP BY ALL
"""


def tunnel_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that query many long names under one domain, and estimate the payload size."""
    return detectors.detect_tunnels(read_packet_log(spark, data_dir))


TUNNEL_SUSPECTS_SQL = f"""
SELECT src, domain, count(*) AS queries, count(DISTINCT name) AS names,
       length(string_agg(DISTINCT name, '')) - names * length(domain) AS payload_chars,
       entropy(name) AS entropy, min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.in_domains()} WHERE NOT dns_is_response AND src IS NOT NULL
GROUP BY src, domain HAVING names >= 5 AND payload_chars >= 30 * names
"""


def random_subdomain_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which many clients query many failing names under one domain."""
    return detectors.detect_subdomain_floods(read_packet_log(spark, data_dir))


RANDOM_SUBDOMAIN_FLOODS_SQL = f"""
WITH failures AS (
    SELECT domain, name, dst, {sql.time_bucket_start("ts", 600)} AS slot
    FROM {sql.in_domains()} WHERE dns_is_response AND dns_rcode IN (2, 3)),
flooded AS (
    SELECT domain, slot,
           epoch(slot) - 600 * row_number() OVER (PARTITION BY domain ORDER BY slot) AS episode
    FROM failures GROUP BY domain, slot
    HAVING count(DISTINCT name) >= 5 AND count(DISTINCT dst) >= 3)
SELECT domain, min(slot) AS episode_start, max(slot) + INTERVAL 10 MINUTES AS episode_end,
       count(*) AS responses, count(DISTINCT name) AS names, count(DISTINCT dst) AS clients,
       entropy(name) AS entropy
FROM failures JOIN flooded USING (domain, slot) GROUP BY domain, episode
"""


def dead_domain_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that query many never-resolving domains, as malware does to find a C2 server."""
    return detectors.detect_dead_domain_clients(read_packet_log(spark, data_dir))


DEAD_DOMAIN_CLIENTS_SQL = f"""
WITH responses AS (SELECT * FROM {sql.in_domains()} WHERE dns_is_response)
SELECT dst AS client, {sql.utc_day("ts")} AS day, count(*) AS misses,
       count(DISTINCT domain) AS domains, entropy(domain) AS entropy
FROM responses
WHERE dns_rcode = 3 AND dst IS NOT NULL
    AND domain NOT IN (SELECT domain FROM responses WHERE dns_rcode = 0)
GROUP BY ALL HAVING domains >= 3
"""


def beacon_gap_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that query a domain at regular intervals (beaconing)."""
    return detectors.detect_beacons(read_packet_log(spark, data_dir))


BEACON_GAP_ENTROPY_SQL = f"""
WITH spaced AS (
    SELECT src, domain,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY src, domain ORDER BY ts)) + 5000000)
               // 10000000 * 10 AS gap
    FROM {sql.in_domains()} WHERE NOT dns_is_response AND src IS NOT NULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY src, domain, gap) AS alike FROM spaced WHERE gap > 0)
SELECT src, domain, count(*) AS gaps, first(gap ORDER BY alike DESC, gap) AS period_s,
       entropy(gap) AS entropy
FROM counted GROUP BY ALL HAVING gaps >= 10 AND round(entropy(gap), 6) <= 1.5
"""


def answer_address_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each domain's resolved addresses to detect fast-flux hosting."""
    return detectors.answer_address_entropy(read_packet_log(spark, data_dir))


ANSWER_ADDRESS_ENTROPY_SQL = f"""
SELECT domain, count(*) AS records, count(DISTINCT rdata) AS addresses, entropy(rdata) AS entropy,
       min(ttl) AS min_ttl, avg(ttl) AS mean_ttl
FROM {sql.in_domains(sql.ANSWER_RECORDS)}
WHERE dns_is_response AND rtype IN (1, 28) AND rdata IS NOT NULL GROUP BY domain
"""

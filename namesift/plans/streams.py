"""Streaming jobs that replay stored traffic, with a restart between input batches."""

from pyspark.sql import DataFrame, SparkSession

from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table
from namesift.streaming.alerts import BlocklistHits, NameBurstAlerts, NewDomains
from namesift.streaming.capture_report import CaptureReport
from namesift.streaming.entropy import HourlySuffixEntropy, RunningSuffixEntropy
from namesift.streaming.packets import UnansweredQueries
from namesift.streaming.replay import (
    replay_captures,
    create_replay_folders,
    replay_packets,
)
from namesift.streaming.sessions import ClientSessions


def stream_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all capture files into a watched directory and return the final entropy report."""
    job = CaptureReport(spark, *create_replay_folders(spark))
    return replay_captures(read_table(spark, data_dir, "capture_files"), job)


def stream_suffix_entropy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running entropy into a table keyed by suffix and return its final state."""
    job = RunningSuffixEntropy(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_SUFFIX_ENTROPY_UPSERT_SQL = f"""
SELECT suffix, count(*) AS packets, count(DISTINCT name) AS names, entropy(name) AS entropy,
       max(arrived_at) AS updated_at
FROM {sql.below_suffixes()} GROUP BY suffix
"""


def stream_hourly_suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the entropy per suffix as each hourly window closes."""
    job = HourlySuffixEntropy(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_HOURLY_SUFFIX_ENTROPY_SQL = f"""
SELECT {sql.time_bucket_start("ts", 3600)} AS hour_start, suffix, count(*) AS packets,
       count(DISTINCT name) AS names, entropy(name) AS entropy
FROM {sql.below_suffixes(2, sql.ON_TIME_PACKETS)} GROUP BY ALL
"""


def stream_new_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first occurrence of each domain, by arrival time."""
    job = NewDomains(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_NEW_DOMAINS_SQL = f"""
SELECT domain, arrived_at, ts, src, name FROM {sql.in_domains()}
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY arrived_at, ts, file_name, packet_no) = 1
"""


def stream_name_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each domain and hour that reaches ten distinct names."""
    job = NameBurstAlerts(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_NAME_BURST_ALERTS_SQL = f"""
WITH firsts AS (
    SELECT domain, {sql.time_bucket_start("ts", 3600)} AS hour_start, name, min(arrived_at) AS seen_at
    FROM {sql.in_domains(sql.ON_TIME_PACKETS)} GROUP BY ALL),
alerts AS (
    SELECT domain, hour_start, list_sort(list(seen_at))[10] AS alert_at
    FROM firsts GROUP BY ALL HAVING count(*) >= 10)
SELECT domain, hour_start, alert_at, count(*) AS names
FROM alerts JOIN firsts USING (domain, hour_start) WHERE seen_at <= alert_at GROUP BY ALL
"""


def stream_blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per client and blocklisted name, with the first and last hit times."""
    domain_lists = read_table(spark, data_dir, "domain_lists")
    job = BlocklistHits(spark, *create_replay_folders(spark), domain_lists)
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_BLOCKLIST_HITS_SQL = f"""
WITH queries AS (
    SELECT row_number() OVER () AS query_no, src, ts, {sql.normalised("dns_qname")} AS name
    FROM packet_log WHERE NOT dns_is_response),
matched AS (
    SELECT src, ts, {sql.normalised("listed_name")} AS listed
    FROM queries JOIN domain_lists ON list_kind = 'block' AND {sql.matches_list_entry("name", "ts")}
    QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY length(listed) DESC) = 1)
SELECT src, listed, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts
FROM matched GROUP BY ALL
"""


def stream_unanswered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the queries that received no response within five seconds."""
    job = UnansweredQueries(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_UNANSWERED_QUERIES_SQL = f"""
SELECT DISTINCT file_name, packet_no, ts, src, dst, {sql.normalised("dns_qname")} AS name
FROM {sql.ON_TIME_PACKETS} q
WHERE NOT dns_is_response AND dns_qname IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {sql.ON_TIME_PACKETS} r WHERE {sql.RESPONSE_MATCH_CONDITION})
"""


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each client's queries and compute name entropy per session."""
    job = ClientSessions(spark, *create_replay_folders(spark))
    return replay_packets(read_packet_log(spark, data_dir), job)


STREAM_CLIENT_SESSIONS_SQL = f"""
WITH queries AS (
    SELECT src, ts, dns_qname,
           epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY src ORDER BY ts)) > 1800e6 AS opens
    FROM {sql.ON_TIME_PACKETS}
    WHERE NOT dns_is_response AND src IS NOT NULL AND dns_qname IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src ORDER BY ts) AS session FROM queries)
SELECT src, min(ts) AS session_start, max(ts) AS session_end, count(*) AS queries,
       count(DISTINCT dns_qname) AS names, entropy(dns_qname) AS entropy
FROM numbered GROUP BY src, session
"""

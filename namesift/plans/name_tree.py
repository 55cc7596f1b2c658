"""Jobs that determine suffix depth from rules or from the data."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import name_tree
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table


def next_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child label entropy for each name tree node with at least two children."""
    return name_tree.fan_out(read_packet_log(spark, data_dir))


NEXT_LABEL_ENTROPY_SQL = f"""
WITH below AS (
    SELECT {sql.last_labels("name", "level")} AS suffix, CAST(level AS INT) AS level,
           string_split(name, '.')[-level - 1] AS child
    FROM (SELECT name, unnest(range(1, {sql.label_count("name")})) AS level
          FROM {sql.below_suffixes(1)}))
SELECT suffix, level, count(*) AS packets, count(DISTINCT child) AS children,
       entropy(child) AS entropy
FROM below GROUP BY ALL HAVING children >= 2
"""


def heavy_suffix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: name tree nodes with at least 0.5% of the traffic each."""
    return name_tree.hierarchical_heavy_hitters(read_packet_log(spark, data_dir))


def registrable_domain_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy per registered domain, using the public suffix rules."""
    rules = read_table(spark, data_dir, "suffix_rules")
    return name_tree.registered_domain_entropy(read_packet_log(spark, data_dir), rules)


REGISTRABLE_DOMAIN_ENTROPY_SQL = f"""
WITH packets AS (SELECT {sql.normalised("dns_qname")} AS name FROM packet_log),
names AS (SELECT DISTINCT name, string_split(name, '.') AS labels FROM packets),
rules AS (
    SELECT starts_with(rule_text, '!') AS exception,
           string_split(ltrim(rule_text, '!'), '.') AS rule
    FROM suffix_rules),
matches AS (
    SELECT name, exception, len(rule) AS size FROM names JOIN rules
    ON len(rule) <= len(labels)
        AND list_bool_and([rule[-i] IN ('*', labels[-i]) FOR i IN generate_series(1, len(rule))])),
sizes AS (
    SELECT name, 1 + coalesce(max(size) FILTER (exception) - 1, max(size), 1) AS domain_labels
    FROM names LEFT JOIN matches USING (name) GROUP BY name)
SELECT {sql.last_labels("name", "domain_labels")} AS domain, count(*) AS packets,
       count(DISTINCT name) AS names, entropy(name) AS entropy
FROM packets JOIN sizes USING (name) WHERE {sql.label_count("name")} > domain_labels GROUP BY 1
"""

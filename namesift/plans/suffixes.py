"""Jobs that compute name entropy per domain suffix."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import lists, lookups, ranking, suffixes
from namesift.operators.entropy import count_frequencies
from namesift.operators.traffic import with_name_and_suffix
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table


def suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy per second-level suffix."""
    return suffixes.suffix_entropy(read_packet_log(spark, data_dir), level=2)


SUFFIX_ENTROPY_SQL = f"SELECT * FROM {sql.suffix_scores(2)}"


def top_level_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy per top-level domain."""
    return suffixes.suffix_entropy(read_packet_log(spark, data_dir), level=1)


TOP_LEVEL_ENTROPY_SQL = f"SELECT * FROM {sql.suffix_scores(1)}"


def third_level_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name entropy per third-level suffix."""
    return suffixes.suffix_entropy(read_packet_log(spark, data_dir), level=3)


THIRD_LEVEL_ENTROPY_SQL = f"SELECT * FROM {sql.suffix_scores(3)}"


def top_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten second-level suffixes with the highest name entropy."""
    return ranking.top_suffixes(suffix_entropy(spark, data_dir))


TOP_SUFFIXES_SQL = f"""
SELECT {sql.rank_within()} AS rank, * FROM {sql.suffix_scores()} QUALIFY rank <= 10
"""


def deep_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets per canonical name under each second-level suffix."""
    return suffixes.name_counts(read_packet_log(spark, data_dir))


DEEP_NAME_COUNTS_SQL = f"""
SELECT suffix, name, count(*) AS packets FROM {sql.below_suffixes()} GROUP BY ALL
"""


def suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packets for the names under each second-level suffix."""
    return count_frequencies(
        with_name_and_suffix(read_packet_log(spark, data_dir)), ["suffix"]
    )


SUFFIX_COUNTS_SQL = (
    f"SELECT suffix, count(*) AS packets FROM {sql.below_suffixes()} GROUP BY ALL"
)


def name_suffix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's packet count along with the total for its suffix."""
    return suffixes.with_suffix_totals(deep_name_counts(spark, data_dir))


NAME_SUFFIX_TOTALS_SQL = f"""
SELECT *, CAST(sum(packets) OVER (PARTITION BY suffix) AS BIGINT) AS suffix_packets
FROM ({DEEP_NAME_COUNTS_SQL})
"""


def name_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each name's contribution to suffix entropy in bits, with name and suffix counts."""
    return suffixes.entropy_contributions(read_packet_log(spark, data_dir))


NAME_CONTRIBUTIONS_SQL = f"""
SELECT name, suffix, packets, suffix_packets,
       -packets / suffix_packets * log2(packets / suffix_packets) AS bits
FROM ({NAME_SUFFIX_TOTALS_SQL})
"""


def suffix_entropy_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suffix entropy at levels 0 to 4 in a single pass over the packets."""
    return suffixes.suffix_entropy_at_levels(read_packet_log(spark, data_dir), range(5))


_AT_LEVELS = f"""(
    SELECT CAST(level AS INT) AS level, name, {sql.last_labels("name", "level")} AS suffix
    FROM (SELECT *, rtrim(dns_qname, '.') AS name, unnest(range(5)) AS level FROM packet_log)
    WHERE {sql.DEPTH} > level)"""

SUFFIX_ENTROPY_ALL_LEVELS_SQL = f"""
SELECT level, suffix, count(*) AS packets, count(DISTINCT name) AS names, entropy(name) AS entropy
FROM {_AT_LEVELS} GROUP BY ALL
"""


def conditional_entropy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional entropy of a name given its suffix, at levels 1 to 4."""
    return suffixes.conditional_entropy(read_packet_log(spark, data_dir), range(1, 5))


CONDITIONAL_ENTROPY_BY_LEVEL_SQL = f"""
SELECT level, count(*) AS packets, count(DISTINCT suffix) AS suffixes,
       entropy(name) AS name_entropy, entropy(suffix) AS suffix_entropy,
       entropy(name) - entropy(suffix) AS conditional_entropy
FROM {_AT_LEVELS} WHERE level > 0 GROUP BY level
"""


def top_suffixes_per_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-entropy suffixes per top-level domain."""
    return suffixes.top_per_tld(suffix_entropy(spark, data_dir))


TOP_SUFFIXES_PER_TLD_SQL = f"""
SELECT tld, {sql.rank_within("tld")} AS rank, suffix, packets, entropy
FROM (SELECT *, {sql.last_labels("suffix", 1)} AS tld FROM {sql.suffix_scores()})
QUALIFY rank <= 10
"""


def top_suffix_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five names and clients by packet count for each of the top ten suffixes."""
    return suffixes.drilldown(read_packet_log(spark, data_dir))


TOP_SUFFIX_DRILLDOWN_SQL = f"""
WITH items AS (
    SELECT suffix, 'name' AS kind, name AS item, count(*) AS packets
    FROM {sql.below_suffixes()} GROUP BY ALL
    UNION ALL
    SELECT suffix, 'client', src, count(*)
    FROM {sql.below_suffixes()} WHERE src IS NOT NULL AND NOT dns_is_response GROUP BY ALL)
SELECT rank, kind,
       CAST(row_number() OVER (PARTITION BY rank, kind ORDER BY items.packets DESC, item) AS INT)
           AS position,
       suffix, item, items.packets
FROM items JOIN ({TOP_SUFFIXES_SQL}) USING (suffix) QUALIFY position <= 5
"""


def top_suffixes_not_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suffixes after excluding allowlisted traffic."""
    allowlist = lists.build_validity_periods(
        read_table(spark, data_dir, "domain_lists"), "allow"
    )
    unlisted_packets = lists.exclude_listed_packets(
        read_packet_log(spark, data_dir), allowlist
    )
    return ranking.top_suffixes(suffixes.suffix_entropy(unlisted_packets)).drop("names")


_NOT_ALLOWED = f"""(
    SELECT * FROM (SELECT dns_qname, ts, {sql.normalised("dns_qname")} AS folded FROM packet_log)
    WHERE NOT EXISTS (
        SELECT 1 FROM domain_lists
        WHERE list_kind = 'allow' AND {sql.matches_list_entry("folded", "ts")}))"""

TOP_SUFFIXES_NOT_ALLOWED_SQL = f"""
SELECT {sql.rank_within()} AS rank, suffix, packets, entropy
FROM {sql.suffix_scores(2, _NOT_ALLOWED)} QUALIFY rank <= 10
"""


def case_fold_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive and case-insensitive name entropy per suffix."""
    return suffixes.case_fold_entropy(read_packet_log(spark, data_dir))


CASE_FOLD_ENTROPY_SQL = f"""
SELECT {sql.ascii_lower("suffix")} AS suffix, count(*) AS packets, count(DISTINCT name) AS spellings,
       count(DISTINCT {sql.ascii_lower("name")}) AS names, entropy(name) AS spelling_entropy,
       entropy({sql.ascii_lower("name")}) AS name_entropy
FROM {sql.below_suffixes()} GROUP BY 1
"""


def bias_corrected_suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suffix entropy corrected for small-sample bias, with its standard error."""
    return suffixes.bias_corrected_entropy(read_packet_log(spark, data_dir))


BIAS_CORRECTED_SUFFIX_ENTROPY_SQL = f"""
WITH shares AS (
    SELECT s.*, c.packets AS n, c.packets / s.packets AS p
    FROM ({DEEP_NAME_COUNTS_SQL}) c JOIN {sql.suffix_scores()} s USING (suffix))
SELECT suffix, packets, names, entropy, entropy + (names - 1) / (2 * packets * ln(2)) AS corrected,
       sqrt(sum(p * (log2(p) + entropy) ** 2) / packets) AS std_error,
       1 - count(*) FILTER (n = 1) / packets AS coverage
FROM shares GROUP BY suffix, packets, names, entropy
"""


def label_character_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character-level entropy of each suffix's subdomains."""
    return suffixes.subdomain_character_entropy(read_packet_log(spark, data_dir))


LABEL_CHARACTER_ENTROPY_SQL = f"""
WITH prefixes AS (
    SELECT suffix, array_to_string(string_split(name, '.')[:-3], '') AS prefix
    FROM ({DEEP_NAME_COUNTS_SQL})),
measured AS (
    SELECT *, coalesce(list_entropy(regexp_extract_all(prefix, '(?s).')), 0) AS bits FROM prefixes)
SELECT suffix, count(*) AS names, avg(length(prefix)) AS mean_length,
       avg(bits) AS mean_char_entropy, max(bits) AS max_char_entropy
FROM measured GROUP BY suffix
"""


def mirror_free_suffix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suffix entropy, excluding duplicates from overlapping sensors or repeated loads."""
    return lookups.deduplicated_suffix_entropy(read_packet_log(spark, data_dir))


MIRROR_FREE_SUFFIX_ENTROPY_SQL = f"""
WITH judged AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER alike) <= 2000, false) AS is_copy
    FROM {sql.below_suffixes()}
    WINDOW alike AS (
        PARTITION BY src, dst, src_port, dst_port, dns_txid, dns_is_response, dns_qtype, name
        ORDER BY ts))
SELECT suffix, count(*) FILTER (NOT is_copy) AS packets, count(*) FILTER (is_copy) AS copies,
       entropy(name) FILTER (NOT is_copy) AS entropy
FROM judged GROUP BY suffix
"""


def dominant_name_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suffix's residual counts and entropy after removing its dominant names."""
    return suffixes.remove_dominant_names(read_packet_log(spark, data_dir))


DOMINANT_NAME_PEELING_SQL = f"""
WITH states AS (
    SELECT suffix, count(*) OVER whole - count(*) OVER rest AS peeled_names,
           CAST(sum(packets) OVER whole - sum(packets) OVER rest AS BIGINT) AS peeled_packets,
           count(*) OVER rest AS rest_names, CAST(sum(packets) OVER rest AS BIGINT) AS rest_packets,
           log2(sum(packets) OVER rest)
               - sum(packets * log2(packets)) OVER rest / sum(packets) OVER rest AS rest_entropy
    FROM ({DEEP_NAME_COUNTS_SQL})
    WINDOW whole AS (PARTITION BY suffix), rest AS (PARTITION BY suffix ORDER BY packets, name))
SELECT * FROM states WHERE rest_names = 1 OR round(rest_entropy / log2(rest_names), 6) >= 0.9
QUALIFY row_number() OVER (PARTITION BY suffix ORDER BY peeled_names) = 1
"""

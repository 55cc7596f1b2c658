"""Jobs that build the entropy report and write scores as text."""

from pyspark.sql import DataFrame, SparkSession

from namesift.operators import ranking, suffixes
from namesift.plans import sql_terms as sql
from namesift.report import report_on_captures, report_on_table
from namesift.sources.archive import restore_capture_folder
from namesift.sources.score_text import read_scores, write_ranking, write_scores
from namesift.sources.tables import read_packet_log, table_path
from namesift.workspace import new_output_path


def entropy_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the second-level suffixes in the capture files, then print and save the ranking."""
    output = output or new_output_path(spark, "ranking")
    return report_on_captures(
        spark, restore_capture_folder(spark, data_dir), output
    ).to_table(spark)


def entropy_report_without_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the entropy report from deduplicated capture files."""
    output = output or new_output_path(spark, "ranking")
    report = report_on_captures(
        spark, restore_capture_folder(spark, data_dir), output, skip_copies=True
    )
    return report.to_table(spark)


def entropy_report_from_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the entropy report for top-level domains from the decoded packets."""
    output = output or new_output_path(spark, "ranking")
    report = report_on_table(spark, table_path(data_dir, "packet_log"), output, level=1)
    return report.to_table(spark)


ENTROPY_REPORT_FROM_TABLE_SQL = f"""
SELECT {sql.rank_within()} AS rank, suffix, entropy,
       (SELECT entropy(dns_qname) FROM packet_log) AS fqdn_entropy,
       (SELECT count(dns_qname) FROM packet_log) AS dns_packets
FROM {sql.suffix_scores(1)} QUALIFY rank <= 10
"""


def ranking_text_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top ten suffixes to a single text file and read it back."""
    output = output or new_output_path(spark, "ranking")
    scores = suffixes.suffix_entropy(read_packet_log(spark, data_dir))
    write_ranking(ranking.top_suffixes(scores), output)
    return read_scores(spark, output)


RANKING_TEXT_SINK_SQL = f"""
SELECT suffix, entropy FROM {sql.suffix_scores()}
QUALIFY {sql.rank_within()} <= 10 AND NOT regexp_matches(suffix, '[\\r\\n]')
"""


def suffix_scores_text_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every suffix's entropy as text and read the output back."""
    output = output or new_output_path(spark, "scores")
    write_scores(suffixes.suffix_entropy(read_packet_log(spark, data_dir)), output)
    return read_scores(spark, output)


SUFFIX_SCORES_TEXT_SINK_SQL = f"""
SELECT suffix, entropy FROM {sql.suffix_scores()} WHERE NOT regexp_matches(suffix, '[\\r\\n]')
"""

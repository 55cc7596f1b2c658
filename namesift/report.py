"""The entropy report: overall name entropy, the highest-entropy suffixes and the packet total."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from namesift.functions import names
from namesift.functions.information import entropy_from_sums, n_log_n, sum_or_zero
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.entropy import count_frequencies, summarise_frequencies
from namesift.operators.inventory import deduplicate_files
from namesift.operators.ranking import RANKING_LENGTH, top_suffixes
from namesift.operators.traffic import dns_packets
from namesift.shared_path import fail_if_exists
from namesift.sources.captures import scan, warn_corrupt_files
from namesift.sources.filesystem import Paths
from namesift.sources.listing import list_files
from namesift.sources.score_text import write_ranking
from namesift.sources.tables import read_with_schema
from namesift.workspace import cached

_TABLE_SCHEMA = pa.schema(
    {"rank": pa.int32(), "suffix": pa.string(), "entropy": pa.float64()}
)


class RankedSuffix(NamedTuple):
    """One entry in the suffix ranking."""

    rank: int
    suffix: str
    entropy: float


@dataclass(frozen=True)
class Report:
    """The metrics in an entropy report."""

    fqdn_entropy: float
    ranking: tuple[RankedSuffix, ...]
    dns_packets: int

    def __str__(self) -> str:
        # Keep the headings and line format stable because downstream scripts parse them.
        return "\n".join(
            [
                f"FQDN ENTROPY: {self.fqdn_entropy}",
                "CONDITIONAL ENTROPY:",
                *(f"({suffix},{entropy})" for _, suffix, entropy in self.ranking),
                f"TOTAL NUMBER OF PACKETS: {self.dns_packets}",
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ranked suffix, each with the overall entropy and packet count."""
        ranking_table = pa.Table.from_pylist(
            [row._asdict() for row in self.ranking], _TABLE_SCHEMA
        )
        return spark.createDataFrame(ranking_table).withColumns(
            {
                "fqdn_entropy": lit(self.fqdn_entropy),
                "dns_packets": lit(self.dns_packets).cast("long"),
            }
        )


def build_report(counts: DataFrame, level: int, length: int = RANKING_LENGTH) -> Report:
    """Build the report from ``packets`` counts per distinct ``dns_qname``.

    Partial sums for the overall entropy are computed in the per-suffix aggregation, where names
    with too few labels fall under a null suffix. The names are therefore scanned once, and only
    the per-suffix results are cached. If a ``damage`` column is present, it is used as an extra
    grouping key and a warning is logged for each corrupt file.
    """
    extra_keys = [name for name in counts.columns if name == "damage"]
    suffix = names.suffix("dns_qname", level).alias("suffix")
    canonical = counts.groupBy(suffix, names.canonical("dns_qname"), *extra_keys).agg(
        F.sum("packets").alias("packets"),
        count("*").alias("stored_names"),
        F.sum(n_log_n(col("packets"))).alias("stored_logs"),
    )
    extra_aggs = [F.sum(name).alias(name) for name in ("stored_names", "stored_logs")]
    with cached(
        summarise_frequencies(canonical, ["suffix", *extra_keys], "names", *extra_aggs)
    ) as scores:
        if extra_keys:
            warn_corrupt_files(scores)
            scores = scores.filter(col("damage").isNull())
        return build_report_from_scores(scores, "stored_names", "stored_logs", length)


def build_report_from_scores(
    scores: DataFrame,
    distinct_count_col: str,
    n_log_n_col: str,
    length: int = RANKING_LENGTH,
) -> Report:
    """Build the report from per-suffix scores; a null suffix groups names with too few labels.

    ``distinct_count_col`` and ``n_log_n_col`` name the columns holding each suffix's partial sums
    for the overall entropy.
    """
    entropy = entropy_from_sums(
        F.sum("packets"), F.sum(distinct_count_col), F.sum(n_log_n_col)
    )
    fqdn_entropy, total_packets = scores.agg(entropy, sum_or_zero("packets")).first()
    top_rows = top_suffixes(scores.dropna(subset="suffix"), length).collect()
    ranking = sorted(
        RankedSuffix(row.rank, row.suffix, row.entropy) for row in top_rows
    )
    return Report(fqdn_entropy, tuple(ranking), total_packets)


def report_on_captures(
    spark: SparkSession,
    paths: Paths,
    output: str,
    level: int = DEFAULT_LEVEL,
    *,
    length: int = RANKING_LENGTH,
    strict: bool = False,
    skip_copies: bool = False,
) -> Report:
    """Decode captures once, print the report and write its ranking to the new directory ``output``.

    Corrupt files are logged as warnings, or fail the job if ``strict`` is set. ``skip_copies``
    deduplicates captures delivered under multiple file names or compression codecs.
    """
    fail_if_exists(spark, output)
    files = list_files(spark, paths)
    rows = scan(
        deduplicate_files(files) if skip_copies else files,
        None,
        ["dns_qname"],
        strict=strict,
    )
    counts = count_frequencies(rows.dropna(how="all"), ["dns_qname", "damage"])
    return _publish_report(spark, build_report(counts, level, length), output)


def report_on_table(
    spark: SparkSession,
    path: str,
    output: str,
    level: int = DEFAULT_LEVEL,
    *,
    length: int = RANKING_LENGTH,
) -> Report:
    """Like ``report_on_captures``, for a Parquet table with a ``dns_qname`` column."""
    fail_if_exists(spark, output)
    packets = read_with_schema(spark, path, {"dns_qname": "string"})
    return report_on_packets(packets, output, level, length=length)


def report_on_packets(
    packets: DataFrame,
    output: str,
    level: int = DEFAULT_LEVEL,
    *,
    length: int = RANKING_LENGTH,
) -> Report:
    """Like ``report_on_captures``, for any DataFrame with a ``dns_qname`` column."""
    spark = packets.sparkSession
    fail_if_exists(spark, output)
    counts = count_frequencies(dns_packets(packets), ["dns_qname"])
    return _publish_report(spark, build_report(counts, level, length), output)


def _publish_report(spark: SparkSession, report: Report, output: str) -> Report:
    print(report)
    write_ranking(report.to_table(spark), output)
    return report

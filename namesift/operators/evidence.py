"""Export the packets of top-ranked suffixes for inspection in packet analysis tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, count, lit, regexp_extract

from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.ranking import RANKING_LENGTH, top_suffixes
from namesift.operators.suffixes import suffix_entropy
from namesift.operators.traffic import with_name_and_suffix
from namesift.shared_path import fail_if_exists
from namesift.sources.capture_sink import write_captures
from namesift.sources.captures import read_captures
from namesift.workspace import materialise

_RECORD_COLUMNS = ["ts", "link_type", "wire_len", "frame"]


def export_top_suffixes(
    spark: SparkSession,
    paths: str,
    output_dir: str,
    level: int = DEFAULT_LEVEL,
    limit: int = RANKING_LENGTH,
) -> None:
    """Write the packets of the highest-entropy suffixes to capture files in a new directory.

    Files are named by rank, since the suffix itself is untrusted network input.
    """
    fail_if_exists(spark, output_dir)
    scores = suffix_entropy(read_captures(spark, paths, "dns", ["dns_qname"]), level)
    ranking = top_suffixes(scores, limit).select("rank", "suffix")
    packets = with_name_and_suffix(
        read_captures(spark, paths, "dns", [*_RECORD_COLUMNS, "dns_qname"]), level
    )
    top_packets = packets.join(broadcast(ranking), "suffix").select(
        "rank", *_RECORD_COLUMNS
    )
    write_captures(
        materialise(top_packets, "evidence"), output_dir, concat(lit("rank"), "rank")
    )


def summarize_exported_captures(
    spark: SparkSession, export_dir: str, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Summarise the files written by ``export_top_suffixes`` per rank, link type and suffix."""
    columns = ["file_name", "ts", "link_type", "stored_len", "dns_qname"]
    packets = with_name_and_suffix(
        read_captures(spark, export_dir, "dns", columns, strict=True), level
    )
    rank = regexp_extract("file_name", r"\Arank(\d+)-", 1).cast("int").alias("rank")
    return packets.groupBy(rank, "link_type", "suffix").agg(
        count("*").alias("packets"),
        F.sum("stored_len").alias("frame_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )

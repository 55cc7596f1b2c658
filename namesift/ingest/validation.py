"""Validate decoded packets before analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit, when

from namesift.functions.clock import MAX_ARRIVAL_DELAY, arrived_within
from namesift.operators.entropy import count_frequencies
from namesift.operators.skew import repeat_rows
from namesift.shared_path import fail_if_exists
from namesift.sources.tables import PACKET_LOG_SCHEMA, read_with_schema

CLEAN, QUARANTINE = "clean", "quarantine"

# Excluding the trailing dot, a valid name has at most 253 printable characters, 1 to 63 per label.
MAX_NAME_LENGTH = 253
_LABEL_PATTERN = r"[!-~&&[^.]]{1,63}+"
_VALID_NAME_PATTERN = rf"\A{_LABEL_PATTERN}(?:\.{_LABEL_PATTERN})*\.?\z"


def with_validation_outcome(packets: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``clean``, or the first check that the row fails.

    Duplicates are counted before the shuffle and expanded again after it, so a row repeated many
    times by a faulty feed does not cause task skew.
    """
    row_counts = packets.groupBy(*packets.columns).agg(count("*").alias("copies"))
    duplicates = repeat_rows(row_counts, col("copies") - 1, "copy")
    # Referencing the count in both union branches lets them share one scan and shuffle.
    deduplicated = row_counts.filter(col("copies") > 0)
    return deduplicated.select(
        *packets.columns, _first_failed_check().alias("outcome")
    ).union(duplicates.select(*packets.columns, lit("repeat")))


def validate_packets(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Validate the packet table at ``path`` and return outcome counts per sensor.

    Writes ``<output>/table=clean`` and ``<output>/table=quarantine`` in a single pass.
    """
    fail_if_exists(spark, output)
    table = when(col("outcome") == CLEAN, CLEAN).otherwise(QUARANTINE)
    validated = with_validation_outcome(
        read_with_schema(spark, path, PACKET_LOG_SCHEMA)
    ).withColumn("table", table)
    validated.write.partitionBy("table").parquet(output)
    return count_frequencies(
        spark.read.schema(validated.schema).parquet(output), ["sensor_id", "outcome"]
    )


def _first_failed_check() -> Column:
    name = col("dns_qname")
    too_long = length(name) - name.endswith(".").cast("int") > MAX_NAME_LENGTH
    return (
        when(col("decode_error").isNotNull(), "undecodable")
        .when(name.isNull(), "not_dns")
        .when(~arrived_within(MAX_ARRIVAL_DELAY), "bad_clock")
        .when(col("src").isNull(), "no_source")
        .when((name != ".") & (too_long | ~name.rlike(_VALID_NAME_PATTERN)), "bad_name")
        .otherwise(CLEAN)
    )

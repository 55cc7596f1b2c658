"""Packet deduplication and matching of DNS queries to their responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from namesift.functions import names
from namesift.functions.clock import to_micros, micros_between, time_bucket, utc_hour
from namesift.functions.information import entropy_of_counts
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.skew import get_shuffle_partitions
from namesift.operators.traffic import with_name_and_suffix
from namesift.sources.dns_wire import SERVER_FAILURE
from namesift.workspace import materialise

RESPONSE_TIMEOUT = timedelta(seconds=5)
MIRROR_TOLERANCE = timedelta(milliseconds=2)

# Join key between a query and its response; see ``lookup_key_columns``. The transaction ID comes
# first because sorting is fastest when the leading column decides most comparisons.
LOOKUP_KEY = ["dns_txid", "client_port", "server_port", "client", "server", "name"]

_MIRROR_DEDUP_KEY = [
    "src",
    "dst",
    "src_port",
    "dst_port",
    "dns_txid",
    "dns_is_response",
    "dns_qtype",
]


def deduplicated_suffix_entropy(
    packets: DataFrame,
    level: int = DEFAULT_LEVEL,
    tolerance: timedelta = MIRROR_TOLERANCE,
) -> DataFrame:
    """Compute suffix entropy after removing duplicate packets, which are counted in ``copies``.

    A duplicate follows an identical packet within ``tolerance``. Packets are grouped into time
    buckets of that width. All but the first of a bucket's identical packets are duplicates, and so
    is the first if the previous bucket's last one is within the tolerance. This needs only an
    aggregation, so any number of duplicates of one packet are combined before the shuffle.
    """
    exploded = with_name_and_suffix(packets, level).withColumn(
        "ahead", explode(lit([0, 1]))
    )
    in_bucket = col("ahead") == 0
    buckets = exploded.groupBy(
        *_MIRROR_DEDUP_KEY, "name", time_bucket("ts", tolerance) + col("ahead")
    ).agg(
        count_if(in_bucket).alias("seen"),
        F.min(when(in_bucket, col("ts"))).alias("first"),
        F.max(when(~in_bucket, col("ts"))).alias("previous"),
    )
    is_original = col("previous").isNull() | (
        micros_between("previous", "first") > to_micros(tolerance)
    )
    counts = (
        buckets.filter(col("seen") > 0)
        .groupBy("name")
        .agg(count_if(is_original).alias("packets"), F.sum("seen").alias("seen"))
    )
    return counts.groupBy(names.last_labels("name", level).alias("suffix")).agg(
        F.sum("packets").alias("packets"),
        F.sum(col("seen") - col("packets")).alias("copies"),
        entropy_of_counts("packets").alias("entropy"),
    )


def lookup_key_columns() -> dict[str, Column]:
    """Return the derived ``LOOKUP_KEY`` columns, which are equal for a query and its response."""
    endpoint_sources = {
        "client": ("src", "dst"),
        "server": ("dst", "src"),
        "client_port": ("src_port", "dst_port"),
        "server_port": ("dst_port", "src_port"),
    }
    endpoint_cols = {
        endpoint: when(col("dns_is_response"), col(response_col)).otherwise(
            col(query_col)
        )
        for endpoint, (query_col, response_col) in endpoint_sources.items()
    }
    return {**endpoint_cols, "name": names.normalised("dns_qname")}


def is_matchable() -> Column:
    """Return whether a packet is a query or a response with a complete key; nulls never match."""
    is_complete_response = is_response = col("dns_is_response")
    for column in ("src", "dst", "src_port", "dst_port", "dns_txid"):
        is_complete_response &= col(column).isNotNull()
    return col("dns_qname").isNotNull() & (~is_response | is_complete_response)


def match_responses(
    packets: DataFrame, timeout: timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Return each distinct query with its timestamp, key and first response within ``timeout``.

    This is an as-of join that avoids generating candidate pairs: sorted by key and time, each query
    matches the next response. Rows are range-partitioned evenly regardless of key boundaries, so a
    hot key, or a single timestamp repeated by a stopped clock, does not cause skew. Each partition
    also receives a copy of the first response after its upper boundary.
    """
    is_response = col("dns_is_response")
    num_partitions = get_shuffle_partitions(packets)
    sort_cols = [
        *LOOKUP_KEY,
        "ts",
        "dns_is_response",
        "file_name",
        "packet_no",
        "dns_rcode",
    ]
    keyed_packets = (
        packets.filter(is_matchable())
        .withColumns(lookup_key_columns())
        .select(*sort_cols)
        .distinct()
    )
    range_partitioned = keyed_packets.repartitionByRange(num_partitions, *sort_cols)
    with_partition_id = materialise(
        range_partitioned.select(spark_partition_id().alias("stretch"), "*"), "lookups"
    )

    first_response = F.min(when(is_response, struct(*sort_cols)))
    later_partitions = Window.orderBy(desc("stretch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundaries = with_partition_id.groupBy("stretch").agg(
        F.min(first_response).over(later_partitions).alias("next")
    )
    with_boundaries = with_partition_id.union(
        boundaries.filter(col("next").isNotNull()).select("stretch", "next.*")
    )

    lookahead_window = (
        Window.partitionBy(*LOOKUP_KEY, "stretch")
        .orderBy(desc("ts"), is_response.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    response = struct("ts", "file_name", "packet_no", "dns_rcode")
    with_next_response = with_boundaries.repartitionById(
        num_partitions, "stretch"
    ).withColumn("next", F.min(when(is_response, response)).over(lookahead_window))
    matched_response = when(
        micros_between("ts", "next.ts") <= to_micros(timeout), col("next")
    )
    return with_next_response.filter(~is_response).select(
        "file_name",
        "packet_no",
        "ts",
        *LOOKUP_KEY,
        matched_response["file_name"].alias("response_file"),
        matched_response["packet_no"].alias("response_packet_no"),
        micros_between("ts", matched_response["ts"]).alias("delay_us"),
        matched_response["dns_rcode"].alias("dns_rcode"),
    )


def resolver_health(lookups: DataFrame) -> DataFrame:
    """Compute hourly load, name entropy and service metrics per resolver from ``match_responses``.

    A flood appears as rising entropy, and its impact as failures, unanswered queries and latency.
    """
    group_cols = [col("server").alias("resolver"), utc_hour("ts").alias("hour_start")]
    counts = (
        lookups.filter(col("server").isNotNull())
        .groupBy(*group_cols, "name")
        .agg(
            count("*").alias("packets"),
            count("delay_us").alias("answered"),
            count_if(col("dns_rcode") == SERVER_FAILURE).alias("failed"),
            F.sum("delay_us").alias("delay_us"),
        )
    )
    return counts.groupBy("resolver", "hour_start").agg(
        F.sum("packets").alias("queries"),
        entropy_of_counts("packets").alias("name_entropy"),
        F.sum(col("packets") - col("answered")).alias("unanswered"),
        F.sum("failed").alias("server_failures"),
        try_divide(F.sum("delay_us"), F.sum("answered")).alias("mean_delay_us"),
    )

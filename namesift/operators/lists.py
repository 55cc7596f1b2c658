"""Match packets against allowlists and blocklists.

An entry matches its name and all subdomains during its validity period. The lists grow with the
number of domains, so they are treated as large tables and joined on each ancestor of each
distinct name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from namesift.functions import names
from namesift.operators.name_tree import explode_nodes
from namesift.operators.skew import broadcast_or_salted_join
from namesift.operators.traffic import dns_packets
from namesift.workspace import materialise

# In microseconds: the sentinel offset from the epoch for open-ended periods, and one minute.
_OPEN_END_MICROS = 2**62
_MICROS_PER_MINUTE = 60_000_000


def build_validity_periods(domain_lists: DataFrame, list_kind: str) -> DataFrame:
    """Build ``[since, until)`` periods, in microseconds, for each normalised ``listed`` name.

    Duplicate and overlapping entries are merged, so the periods of one name are disjoint. Entries
    that start in the same minute and extend past its end always overlap. These are pre-aggregated,
    so that even a name with very many entries leaves few rows to sort.
    """
    since, until = col("since"), col("until")
    entries = domain_lists.filter(col("list_kind") == list_kind).select(
        names.normalised("listed_name").alias("listed"),
        coalesce(unix_micros("valid_from"), lit(-_OPEN_END_MICROS)).alias("since"),
        coalesce(unix_micros("valid_to"), lit(_OPEN_END_MICROS)).alias("until"),
    )
    next_minute = since - pmod(since, lit(_MICROS_PER_MINUTE)) + _MICROS_PER_MINUTE
    period_bounds = [F.min(since).alias("since"), F.max(until).alias("until")]
    merged = (
        entries.filter((col("listed") != "") & (since < until))
        .groupBy("listed", least(next_minute, until))
        .agg(*period_bounds)
    )

    name_window = Window.partitionBy("listed").orderBy(since, until)
    covered_until = F.max(until).over(
        name_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    period_start = when(since <= covered_until, None).otherwise(since)
    periods = (
        merged.withColumn("opens", period_start)
        .withColumn("period", F.max("opens").over(name_window))
        .groupBy("listed", "period")
        .agg(*period_bounds)
    )
    return materialise(periods.drop("period"), "periods")


def match_list_entries(packets: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each distinct normalised ``name`` to matching periods from ``build_validity_periods``.

    The matches are usually small enough to broadcast, which avoids shuffling the packets.
    """
    distinct_names = (
        dns_packets(packets)
        .select(names.normalised("dns_qname").alias("name"))
        .distinct()
    )
    nodes = explode_nodes(
        distinct_names, deepest=periods.agg(F.max(names.label_count("listed"))).scalar()
    )
    return broadcast_or_salted_join(
        nodes.withColumnRenamed("node", "listed"), periods, ["listed"], ["name"]
    )


def exclude_listed_packets(packets: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the DNS packets that match no entry in ``periods`` valid at their timestamp."""
    list_matches = materialise(match_list_entries(packets, periods), "listings")
    return _join_list_matches(packets, list_matches, "left_anti").select(
        packets.columns
    )


def count_list_hits(packets: DataFrame, list_matches: DataFrame) -> DataFrame:
    """Compute ``hits``, ``first_ts`` and ``last_ts`` for each source and ``listed`` name.

    Each packet is counted once, under the longest matching name that is listed at its timestamp.
    """
    matched_packets = _join_list_matches(packets, list_matches, "inner")
    counts = matched_packets.groupBy("src", "name", "ts", "level", "listed").count()
    longest_matches = counts.groupBy("src", "name", "ts").agg(
        F.max(struct("level", "listed", "count")).alias("match")
    )
    return longest_matches.groupBy("src", "match.listed").agg(
        F.sum("match.count").alias("hits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _join_list_matches(
    packets: DataFrame, list_matches: DataFrame, how: str
) -> DataFrame:
    named_packets = dns_packets(packets).withColumn(
        "name", names.normalised("dns_qname")
    )
    ts_micros = unix_micros("ts")
    in_period = (col("since") <= ts_micros) & (ts_micros < col("until"))
    return broadcast_or_salted_join(
        named_packets, list_matches, ["name"], ["ts", "packet_no"], how, in_period
    )

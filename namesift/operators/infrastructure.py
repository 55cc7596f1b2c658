"""Infrastructure analysis from DNS answers: CNAME chains and shared hosting."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    struct,
    substr,
    unix_micros,
    when,
)

from namesift.functions import names
from namesift.operators.components import connected_components
from namesift.operators.skew import salted_join, with_group_totals
from namesift.operators.traffic import explode_answer_records, with_name_and_domain
from namesift.sources.decoders import decode_frames
from namesift.sources.dns_wire import TYPE_A, TYPE_AAAA, TYPE_CNAME
from namesift.workspace import materialise

# Node ID prefixes that distinguish domains from addresses in the hosting graph.
_DOMAIN, _ADDRESS = "d", "a"


def extract_answers(frames: DataFrame) -> DataFrame:
    """Decode raw frames and return their deduplicated A, AAAA and CNAME answer records."""
    packets = decode_frames(
        frames, "dns", ["file_name", "packet_no", "dns_qname", "dns_answers"]
    )
    records = explode_answer_records(packets, TYPE_A, TYPE_AAAA, TYPE_CNAME)
    # Deduplicate after decoding, since the records are far smaller to shuffle than raw frames.
    return records.select(
        "file_name",
        "packet_no",
        "answer_no",
        "dns_qname",
        "rname",
        "rtype",
        "ttl",
        "rdata",
    ).distinct()


def get_latest_aliases(packets: DataFrame) -> DataFrame:
    """Return the latest ``target`` for each ``alias``, breaking ties by the smallest target."""
    cname_records = explode_answer_records(packets, TYPE_CNAME).filter(
        col("rname").isNotNull()
    )
    pairs = cname_records.groupBy(
        names.normalised("rname").alias("alias"),
        names.normalised("rdata").alias("target"),
    ).agg((-F.max(unix_micros("ts"))).alias("age"))
    return pairs.groupBy("alias").agg(
        F.min(struct("age", "target"))["target"].alias("target")
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its ``final_name``, or set ``loops`` if its chain reaches a cycle.

    Uses pointer jumping: each iteration joins the unresolved chains to the chains that start at
    their current endpoint, doubling their length. While an acyclic chain remains unresolved, every
    iteration resolves at least one of its aliases, so if an iteration resolves none, all remaining
    chains lead to cycles.
    """
    unresolved = materialise(aliases, "aliases").withColumns(
        {"final_name": col("target"), "hops": lit(1).cast("long"), "ended": lit(False)}
    )
    resolved_dfs = []
    while True:
        continuations = reduce(DataFrame.unionByName, resolved_dfs, unresolved).select(
            col("alias").alias("final_name"),
            struct("final_name", "hops", "ended").alias("rest"),
        )
        extended = salted_join(
            unresolved, continuations, ["final_name"], ["alias"], "left"
        ).select(
            "alias",
            "target",
            coalesce("rest.final_name", "final_name").alias("final_name"),
            (col("hops") + coalesce("rest.hops", lit(0))).alias("hops"),
            coalesce("rest.ended", lit(True)).alias("ended"),
        )
        extended = materialise(extended, "walks")
        resolved_dfs.append(extended.filter("ended"))
        unresolved = extended.filter(~col("ended"))
        any_resolved, all_resolved = extended.agg(
            bool_or("ended"), bool_and("ended")
        ).first()
        if all_resolved or not any_resolved:
            break

    is_resolved = col("ended")
    return reduce(DataFrame.unionByName, resolved_dfs, unresolved).select(
        "alias",
        "target",
        when(is_resolved, col("final_name")).alias("final_name"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("loops"),
    )


def group_domains_by_shared_address(packets: DataFrame) -> DataFrame:
    """Group domains that share a resolved address, directly or transitively.

    Each ``domain`` gets its group's smallest domain as ``component``, plus the group's domain and
    address counts.
    """
    records = with_name_and_domain(
        explode_answer_records(packets, TYPE_A, TYPE_AAAA), "rname"
    )
    edges = records.select(
        concat(lit(_DOMAIN), "domain").alias("a"),
        concat(lit(_ADDRESS), "rdata").alias("b"),
    ).distinct()
    is_domain = col("node").startswith(_DOMAIN)
    nodes = materialise(connected_components(edges), "components").withColumn(
        "domain", when(is_domain, substr("node", lit(2)))
    )
    grouped = with_group_totals(
        nodes,
        ["root"],
        ["node"],
        component=(F.min, "domain"),
        domains=(F.sum, is_domain.cast("long")),
        addresses=(F.sum, (~is_domain).cast("long")),
    )
    return grouped.filter(is_domain).select(
        "domain", "component", "domains", "addresses"
    )

"""Analyses of the DNS name tree, whose nodes are the suffixes of names at every depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from namesift.functions import names
from namesift.operators.entropy import count_frequencies, summarise_frequencies
from namesift.operators.skew import broadcast_or_salted_join
from namesift.operators.suffixes import name_counts


def explode_nodes(
    df: DataFrame, shallowest: int = 1, deepest: Column | None = None
) -> DataFrame:
    """Explode each row into one row per suffix of ``name``, adding ``node`` and ``level``.

    Names must have at least ``shallowest`` labels. If given, ``deepest`` caps the level.
    """
    depth = names.label_count("name")
    max_level = (
        depth if deepest is None else least(depth, greatest(deepest, lit(shallowest)))
    )
    exploded = df.withColumn("level", explode(sequence(lit(shallowest), max_level)))
    return exploded.withColumn("node", names.last_labels("name", col("level")))


def fan_out(packets: DataFrame) -> DataFrame:
    """Return each suffix with multiple ``children`` and the entropy of its child labels."""
    children = count_frequencies(
        explode_nodes(name_counts(packets, 1), shallowest=2), ["node"], "packets"
    )
    parents = summarise_frequencies(
        children, [names.parent("node").alias("suffix")], "children"
    )
    return parents.filter(col("children") > 1).select(
        "suffix",
        names.label_count("suffix").alias("level"),
        "packets",
        "children",
        "entropy",
    )


def hierarchical_heavy_hitters(
    packets: DataFrame, threshold_divisor: int = 200
) -> DataFrame:
    """Find nodes whose ``own_packets`` are at least ``1 / threshold_divisor`` of the traffic.

    A node's ``own_packets`` exclude those attributed to heavy hitters among its descendants. A node
    can qualify only if its total meets the threshold, which leaves at most ``threshold_divisor``
    candidates per level. These candidates are then evaluated bottom-up.
    """
    counts = _count_normalised_names(packets)
    total = counts.agg(F.sum("packets")).scalar()
    subtree_counts = count_frequencies(
        explode_nodes(counts), ["level", "node"], "packets"
    )
    candidates = subtree_counts.withColumn("total", total).filter(
        _is_heavy(col("packets"), threshold_divisor)
    )
    candidates_by_tld = candidates.groupBy(names.last_labels("node", 1), "total").agg(
        sort_array(collect_list(struct("level", "node", "packets")), asc=False).alias(
            "nodes"
        )
    )

    def append_if_heavy(hitters: Column, candidate: Column) -> Column:
        descendants = F.filter(
            hitters, lambda x: x.node.endswith(concat(lit("."), candidate.node))
        )
        own_packets = aggregate(
            descendants, candidate.packets, lambda acc, x: acc - x.own_packets
        )
        extended = array_append(
            hitters, candidate.withField("own_packets", own_packets)
        )
        return when(_is_heavy(own_packets, threshold_divisor), extended).otherwise(
            hitters
        )

    empty_array = array().cast(
        "array<struct<level:int,node:string,packets:bigint,own_packets:bigint>>"
    )
    heavy_hitters = candidates_by_tld.select(
        inline(aggregate("nodes", empty_array, append_if_heavy))
    )
    return heavy_hitters.select("node", "level", "own_packets", "packets")


def registered_domain_entropy(packets: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Compute name entropy per registered ``domain`` (a public suffix plus one label).

    Rules follow the Public Suffix List: ``*`` matches any single label, ``!`` marks an
    exception, the longest match wins, and an unknown top-level label is itself a public suffix.
    """
    rules = _parse_rules(suffix_rules)
    max_rule_depth = rules.agg(F.max("rule_labels")).scalar()
    nodes = explode_nodes(
        _count_normalised_names(packets), shallowest=0, deepest=max_rule_depth
    )
    candidates = broadcast_or_salted_join(nodes, rules, ["node"], ["name"], "left")

    suffix_labels = split(names.last_labels("name", col("rule_labels")), r"\.")
    label_matches = zip_with(
        "pattern", suffix_labels, lambda rule, label: (rule == "*") | (rule == label)
    )
    is_match = (col("rule_labels") <= names.label_count("name")) & array_min(
        label_matches
    )
    match_depth = when(is_match, col("rule_labels"))
    public_suffix_depth = coalesce(
        F.max(when(col("exception"), match_depth)) - 1, F.max(match_depth), lit(1)
    )
    with_domain_depth = candidates.groupBy("name", "packets").agg(
        (public_suffix_depth + 1).alias("domain_labels")
    )
    subdomains = with_domain_depth.filter(
        names.label_count("name") > col("domain_labels")
    )
    return summarise_frequencies(
        subdomains, [names.last_labels("name", col("domain_labels")).alias("domain")]
    )


def _parse_rules(suffix_rules: DataFrame) -> DataFrame:
    """Parse each rule into a label ``pattern`` and the ``node`` suffix after its last wildcard."""
    text = regexp_replace("rule_text", r"\A!", "")
    return suffix_rules.select(
        regexp_replace(text, r"(?s)\A(.*\.)?\*(\.|\z)", "").alias("node"),
        split(text, r"\.").alias("pattern"),
        names.label_count("rule_text").alias("rule_labels"),
        col("rule_text").startswith("!").alias("exception"),
    )


def _count_normalised_names(packets: DataFrame) -> DataFrame:
    named_packets = packets.filter(names.canonical("dns_qname") != "")
    return count_frequencies(
        named_packets, [names.normalised("dns_qname").alias("name")]
    )


def _is_heavy(packet_count: Column, threshold_divisor: int) -> Column:
    return packet_count * threshold_divisor >= col("total")

"""Entropy metrics by query source: clients, their networks and the sensors that capture them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from namesift.functions.addresses import (
    address_to_bits,
    cidr_address,
    cidr_prefix_length,
)
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.entropy import compute_entropies, entropy, count_frequencies
from namesift.operators.skew import broadcast_or_salted_join
from namesift.operators.traffic import (
    with_name_and_suffix,
    filter_client_queries,
    dns_packets,
    queries,
)
from namesift.workspace import materialise

# Entropy differences below this threshold are floating-point error.
ENTROPY_EPSILON = 1e-9


def source_name_counts(packets: DataFrame) -> DataFrame:
    """Count ``packets`` per source and stored query name, treating nulls as ordinary values."""
    return count_frequencies(packets, ["src", "dns_qname"])


def source_name_entropy(packets: DataFrame) -> DataFrame:
    """Return one row: ``packets``, distinct source-name ``pairs`` and their joint ``entropy``."""
    return entropy(packets, ["src", "dns_qname"], values="pairs")


def source_name_information(packets: DataFrame) -> DataFrame:
    """Return one row with marginal and joint entropies, H(name | source) and mutual information."""
    variables = {
        "source": ["src"],
        "name": ["dns_qname"],
        "joint": ["src", "dns_qname"],
    }
    entropies = compute_entropies(packets, variables).select(
        col("joint_packets").alias("packets"),
        "source_entropy",
        "name_entropy",
        "joint_entropy",
        _clamped_difference("joint_entropy", "source_entropy").alias(
            "name_given_source"
        ),
    )
    mutual_information = _clamped_difference("name_entropy", "name_given_source")
    return entropies.withColumn("mutual_information", mutual_information)


def suffix_source_entropy(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Compute the name, source and joint entropy of the queries for each suffix."""
    variables = {"source": ["src"], "name": ["name"], "joint": ["src", "name"]}
    return compute_entropies(
        with_name_and_suffix(queries(packets), level), variables, ["suffix"]
    ).select(
        "suffix",
        col("joint_packets").alias("queries"),
        col("source_values").alias("sources"),
        "name_entropy",
        "source_entropy",
        "joint_entropy",
    )


def client_entropy(packets: DataFrame) -> DataFrame:
    """Compute query name entropy and source port entropy for each client."""
    variables = {"name": ["dns_qname"], "port": ["src_port"]}
    return compute_entropies(
        filter_client_queries(packets), variables, ["src"], skip_nulls=True
    ).select(
        "src",
        col("name_packets").alias("queries"),
        col("name_values").alias("names"),
        col("port_values").alias("ports"),
        "name_entropy",
        when(col("port_values") > 0, col("port_entropy")).alias("port_entropy"),
    )


def sensor_rollup(packets: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute name entropy per sensor, per site and overall, with the rollup level in ``scope``."""
    # Co-locate each name's few counts so that summing them for the three scopes needs no shuffle.
    counts = count_frequencies(
        dns_packets(packets), ["sensor_id", "dns_qname"]
    ).repartition("dns_qname")
    sites = sensors.select("sensor_id", "site")
    with_sites = broadcast_or_salted_join(
        counts, sites, ["sensor_id"], ["dns_qname"], "left"
    )
    scope = col("scope")
    scoped_counts = with_sites.withColumn(
        "scope", explode(lit(["sensor", "site", "all"]))
    ).withColumns(
        {
            "site": when(scope != "all", col("site")),
            "sensor_id": when(scope == "sensor", col("sensor_id")),
        }
    )
    return entropy(
        scoped_counts, ["dns_qname"], ["scope", "site", "sensor_id"], weight="packets"
    )


def network_entropy(packets: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute query name entropy per CIDR block. Unmatched sources form a null group."""
    dns_queries = queries(packets)
    source_networks = materialise(
        _with_network(dns_queries.select("src").distinct(), networks), "located"
    )
    enriched = broadcast_or_salted_join(
        dns_queries, source_networks, ["src"], ["dns_qname", "ts"], "left"
    )
    group_keys = ["network_id", "cidr", "org_unit"]
    variables = {"name": ["dns_qname"], "source": ["src"]}
    return compute_entropies(enriched, variables, group_keys, skip_nulls=True).select(
        *group_keys,
        col("name_packets").alias("queries"),
        col("source_values").alias("sources"),
        col("name_entropy").alias("entropy"),
    )


def _with_network(sources: DataFrame, networks: DataFrame) -> DataFrame:
    """Find longest-prefix matches with an equi-join on each prefix length in use (at most 129)."""
    cidr_blocks = networks.select(
        "network_id",
        "cidr",
        "org_unit",
        address_to_bits(cidr_address("cidr")).alias("bits"),
        cidr_prefix_length("cidr").alias("length"),
    ).filter(col("length") <= length("bits"))
    prefix_lengths = cidr_blocks.agg(collect_set("length")).scalar()
    prefix = concat_ws("/", length("bits"), left("bits", "length"))

    addresses = sources.withColumns(
        {"bits": address_to_bits(col("src")), "lengths": prefix_lengths}
    )
    candidates = addresses.withColumn("length", explode("lengths"))
    matches = broadcast_or_salted_join(
        candidates.select("src", prefix.alias("prefix")),
        cidr_blocks.withColumn("prefix", prefix),
        ["prefix"],
        ["src"],
    )
    longest_match = F.min(
        struct((-col("length")).alias("order"), "network_id", "cidr", "org_unit")
    )
    best_matches = matches.groupBy("src").agg(longest_match.alias("best"))
    return best_matches.select("src", "best.network_id", "best.cidr", "best.org_unit")


def _clamped_difference(larger_col: str, smaller_col: str) -> Column:
    difference = col(larger_col) - col(smaller_col)
    return when(difference < ENTROPY_EPSILON, 0.0).otherwise(difference)

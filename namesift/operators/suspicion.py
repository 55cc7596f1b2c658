"""Propagate suspicion scores from blocked domains over the bipartite client-domain graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from namesift.functions import names
from namesift.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from namesift.workspace import cached, discard, materialise

# Approximate number of a node's links per shard. The node's score is replicated to each shard.
LINKS_PER_SHARD = 20_000

ITERATIONS_PER_TABLE = 2


def blocked_names(domain_lists: DataFrame) -> DataFrame:
    """Return every normalised name that has ever been on the block list, as ``domain``."""
    entries = domain_lists.filter(col("list_kind") == "block")
    return entries.select(names.normalised("listed_name").alias("domain")).distinct()


def propagate_suspicion(
    links: DataFrame,
    blocked_domains: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each domain in the distinct ``(src, domain)`` links.

    Blocked domains always score 1. In each iteration, every client gets the mean score of its
    domains, and every unblocked domain gets ``damping`` times the mean score of its clients.

    Links are mapped to node IDs, partitioned once per direction and cached. Iterations shuffle
    only the nonzero scores.
    """
    links = materialise(links, "links")
    domains = _assign_node_ids(links, "domain")
    clients = _assign_node_ids(links, "src")
    links = broadcast_or_salted_join(links, domains, ["domain"], ["src"])
    links = materialise(
        broadcast_or_salted_join(links, clients, ["src"], ["domain"]).drop(
            "src", "domain"
        ),
        "numbered-links",
    )
    domains = domains.join(
        blocked_domains.withColumn("blocked", lit(True)), "domain", "left"
    )
    seeds = domains.filter("blocked").select(
        "domain_id", "domain_links", lit(1.0).alias("score")
    )

    scores = seeds = materialise(seeds, "seeds")
    checkpoints = []
    with cached(_partition_by_sender(links, "domain")) as links_by_domain, cached(
        _partition_by_sender(links, "src")
    ) as links_by_client:
        for iteration in range(1, iterations + 1):
            client_scores = _sum_contributions(
                _compute_contributions(scores, links_by_domain, "domain", "src")
            )
            damped = client_scores.withColumn("score", damping * col("score"))
            # Each seed adds 1 and totals are capped at 1, so blocked domains always score 1.
            scores = _sum_contributions(
                _compute_contributions(
                    damped, links_by_client, "src", "domain"
                ).unionByName(seeds)
            )
            if iteration % ITERATIONS_PER_TABLE == 0 or iteration == iterations:
                scores = materialise(scores, "suspicion")
                discard(*checkpoints)
                checkpoints = [scores]
    discard(links)
    scored = domains.join(scores, ["domain_id", "domain_links"], "left")
    return scored.fillna({"blocked": False, "score": 0.0}).select(
        "domain", "blocked", col("domain_links").alias("sources"), "score"
    )


def _assign_node_ids(links: DataFrame, node_col: str) -> DataFrame:
    """Compute each node's degree and assign an ID, reserving consecutive IDs for its shards."""
    nodes = links.groupBy(node_col).agg(count("*").alias(f"{node_col}_links"))
    shards = nodes.withColumn(
        "shard", explode(sequence(lit(1), _shard_count(node_col)))
    )
    with_ids = shards.withColumn(f"{node_col}_id", monotonically_increasing_id())
    return materialise(with_ids.filter(col("shard") == 1).drop("shard"), "nodes")


def _partition_by_sender(links: DataFrame, sender: str) -> DataFrame:
    """Partition and sort the links by sender shard, the join key for the senders' scores."""
    shard = col(f"{sender}_id") + pmod(
        xxhash64("src_id", "domain_id"), _shard_count(sender)
    )
    # Spark doesn't coalesce a cached table's small partitions, and each adds cost to every join.
    num_partitions = min(
        get_shuffle_partitions(links), links.count() // LINKS_PER_SHARD + 1
    )
    sharded = links.withColumn("shard", shard).drop(f"{sender}_id", f"{sender}_links")
    return sharded.repartition(num_partitions, "shard").sortWithinPartitions("shard")


def _compute_contributions(
    scores: DataFrame, links: DataFrame, sender: str, receiver: str
) -> DataFrame:
    """Compute the contribution to the receiver's mean for each link from a scored sender."""
    first_shard = col(f"{sender}_id")
    shard = explode(
        sequence(first_shard, first_shard + _shard_count(sender) - 1)
    ).alias("shard")
    scored_links = links.join(scores.select(shard, "score"), "shard")
    contribution = col("score") / col(f"{receiver}_links")
    return scored_links.select(
        f"{receiver}_id", f"{receiver}_links", contribution.alias("score")
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    receiver_cols = contributions.drop("score").columns
    return contributions.groupBy(receiver_cols).agg(
        least(F.sum("score"), lit(1.0)).alias("score")
    )


def _shard_count(node_col: str) -> Column:
    return ceil(col(f"{node_col}_links") / LINKS_PER_SHARD)

"""Detectors that classify the DNS abuse causing or accompanying a high entropy score."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    floor,
    lag,
    length,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from namesift.functions.clock import (
    to_micros,
    micros_between,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from namesift.functions.information import round_score, entropy_of_counts
from namesift.operators.entropy import count_frequencies
from namesift.operators.skew import SALT, with_group_totals, with_salt
from namesift.operators.traffic import (
    explode_answer_records,
    filter_client_queries,
    with_name_and_domain,
    filter_responses,
)
from namesift.sources.dns_wire import (
    NO_SUCH_NAME,
    SERVER_FAILURE,
    SUCCESS,
    TYPE_A,
    TYPE_AAAA,
)


def detect_tunnels(
    packets: DataFrame, min_names: int = 5, min_mean_payload: int = 30
) -> DataFrame:
    """Find clients that query many long, distinct names under one domain.

    A name's payload is the number of characters to the left of the domain.
    """
    counts = (
        with_name_and_domain(filter_client_queries(packets))
        .groupBy("src", "domain", "name")
        .agg(
            count("*").alias("packets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    client_domain_stats = counts.groupBy("src", "domain").agg(
        F.sum("packets").alias("queries"),
        count("*").alias("names"),
        F.sum(length("name") - length("domain")).alias("payload_chars"),
        entropy_of_counts("packets").alias("entropy"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    name_count = col("names")
    return client_domain_stats.filter(
        (name_count >= min_names)
        & (col("payload_chars") >= min_mean_payload * name_count)
    )


def detect_subdomain_floods(
    packets: DataFrame,
    slot_duration: timedelta = timedelta(minutes=10),
    min_names: int = 5,
    min_clients: int = 3,
) -> DataFrame:
    """Find episodes of consecutive time slots in which many clients get failures for many names."""
    failures = with_name_and_domain(filter_responses(packets)).filter(
        col("dns_rcode").isin(SERVER_FAILURE, NO_SUCH_NAME)
    )
    unpivoted = failures.select(
        "domain",
        time_bucket("ts", slot_duration).alias("slot"),
        stack(lit(2), lit(True), "name", lit(False), "dst").alias("is_name", "item"),
    ).dropna(subset="item")
    # A flooded slot is a hot key by definition, so salt the join between items and episodes.
    items = with_salt(
        count_frequencies(unpivoted, ["domain", "slot", "is_name", "item"]), ["item"]
    )

    is_name = col("is_name")
    counts = (
        items.join(
            _assign_episodes(items, min_names, min_clients), ["domain", "slot", SALT]
        )
        .groupBy("domain", "episode", "is_name", "item")
        .agg(
            F.sum(when(is_name, col("packets"))).alias("responses"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )
    episode_stats = counts.groupBy("domain", "episode").agg(
        time_bucket_start(F.min("first_slot"), slot_duration).alias("episode_start"),
        time_bucket_start(F.max("last_slot") + 1, slot_duration).alias("episode_end"),
        F.sum("responses").alias("responses"),
        count_if(is_name).alias("names"),
        count_if(~is_name).alias("clients"),
        entropy_of_counts("responses").alias("entropy"),
    )
    return episode_stats.drop("episode")


def _assign_episodes(items: DataFrame, min_names: int, min_clients: int) -> DataFrame:
    """Return the salted keys of flooded slots, with one ``episode`` ID per consecutive run."""
    slot_window = Window.partitionBy("domain", "slot")
    salted_slots = items.groupBy("domain", "slot", SALT).agg(
        F.sum(count_if("is_name")).over(slot_window).alias("names"),
        F.sum(count_if(~col("is_name"))).over(slot_window).alias("clients"),
    )
    flooded = salted_slots.filter(
        (col("names") >= min_names) & (col("clients") >= min_clients)
    )
    episode = col("slot") - dense_rank().over(
        Window.partitionBy("domain").orderBy("slot")
    )
    return flooded.select("domain", "slot", SALT, episode.alias("episode"))


def detect_dead_domain_clients(packets: DataFrame, min_domains: int = 3) -> DataFrame:
    """Find clients that, within a day, query several domains that never resolve for any client."""
    is_nxdomain = (col("dns_rcode") == NO_SUCH_NAME) & col("dst").isNotNull()
    responses = with_name_and_domain(filter_responses(packets)).filter(
        is_nxdomain | (col("dns_rcode") == SUCCESS)
    )
    # All successful responses for a domain aggregate into a single row with a null client.
    client = when(is_nxdomain, col("dst"))
    day = when(is_nxdomain, utc_day("ts"))
    counts = count_frequencies(
        responses, ["domain", client.alias("client"), day.alias("day")]
    )
    successes = when(col("client").isNull(), col("packets")).otherwise(0)
    with_totals = with_group_totals(
        counts, ["domain"], ["client", "day"], successes=(F.sum, successes)
    )
    daily_stats = (
        with_totals.filter(col("successes") == 0)
        .groupBy("client", "day")
        .agg(
            F.sum("packets").alias("misses"),
            count("*").alias("domains"),
            entropy_of_counts("packets").alias("entropy"),
        )
    )
    return daily_stats.filter(col("domains") >= min_domains)


def detect_beacons(
    packets: DataFrame,
    precision_s: int = 10,
    min_gaps: int = 10,
    max_entropy: float = 1.5,
) -> DataFrame:
    """Find clients that query a domain at regular intervals, using the entropy of the gaps.

    Gaps are rounded to the nearest ``precision_s`` seconds and dropped if they round to zero, so
    only the first and last query matter in each time bucket of half that length. The rows sorted
    per client and domain are therefore bounded by the time range, regardless of query volume.
    """
    bucket_width = timedelta(seconds=precision_s) / 2
    buckets = (
        with_name_and_domain(filter_client_queries(packets))
        .groupBy("src", "domain", time_bucket("ts", bucket_width))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    previous_ts = lag("last").over(Window.partitionBy("src", "domain").orderBy("first"))
    gap_units = floor(
        (micros_between(previous_ts, "first") + to_micros(bucket_width))
        / to_micros(2 * bucket_width)
    )
    gaps = buckets.withColumn("gap_s", gap_units * precision_s).filter(col("gap_s") > 0)
    most_common_gap = F.min(struct(-col("packets"), "gap_s"))["gap_s"]
    gap_stats = (
        count_frequencies(gaps, ["src", "domain", "gap_s"])
        .groupBy("src", "domain")
        .agg(
            F.sum("packets").alias("gaps"),
            most_common_gap.alias("period_s"),
            entropy_of_counts("packets").alias("entropy"),
        )
    )
    return gap_stats.filter(
        (col("gaps") >= min_gaps) & (round_score("entropy") <= max_entropy)
    )


def answer_address_entropy(packets: DataFrame) -> DataFrame:
    """Compute the entropy and TTL statistics of the addresses each domain resolves to."""
    records = explode_answer_records(
        with_name_and_domain(filter_responses(packets)), TYPE_A, TYPE_AAAA
    )
    counts = records.groupBy("domain", "rdata").agg(
        count("*").alias("records"),
        F.min("ttl").alias("min_ttl"),
        F.sum(col("ttl").cast("double")).alias("ttl_sum"),
        count("ttl").alias("ttls"),
    )
    return counts.groupBy("domain").agg(
        F.sum("records").alias("records"),
        count("*").alias("addresses"),
        entropy_of_counts("records").alias("entropy"),
        F.min("min_ttl").alias("min_ttl"),
        try_divide(F.sum("ttl_sum"), F.sum("ttls")).alias("mean_ttl"),
    )

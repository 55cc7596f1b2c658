"""Name entropy per suffix, and related metrics.

DNS tunnels and random-subdomain attacks generate many unique names under one domain, which drives
its entropy far above that of ordinary domains.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    log2,
    replace,
    size,
    split,
    sqrt,
    stack,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from namesift.functions import names
from namesift.functions.information import (
    round_score,
    entropy_from_sums,
    entropy_of_counts,
    entropy_term,
    normalised_entropy,
    n_log_n,
)
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.entropy import count_frequencies, summarise_frequencies
from namesift.operators.ranking import (
    RANKING_LENGTH,
    entropy_sort_order,
    top_n_per_group,
    top_suffixes,
)
from namesift.operators.skew import repeat_rows, with_group_totals
from namesift.operators.traffic import with_name_and_suffix


def name_counts(
    df: DataFrame,
    level: int = DEFAULT_LEVEL,
    *,
    column: str = "dns_qname",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``packets`` per canonical ``name`` deeper than ``level`` labels, with its ``suffix``.

    Args:
        column: Column containing the names, as strings or arrays of labels.
        by: Additional grouping columns.
        weight: Column containing the number of packets each row represents.
    """
    raw_name = col(column)
    if isinstance(df.schema[column].dataType, ArrayType):
        raw_name = when(size(column) == 0, ".").otherwise(array_join(column, "."))
    subdomains = df.filter(names.is_deeper_than(raw_name, level))
    counts = count_frequencies(
        subdomains, [*by, names.canonical(raw_name).alias("name")], weight
    )
    return counts.select(
        *by, names.last_labels("name", level).alias("suffix"), "name", "packets"
    )


def suffix_entropy(
    df: DataFrame,
    level: int = DEFAULT_LEVEL,
    *,
    column: str = "dns_qname",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``packets``, ``names`` and ``entropy`` under each ``suffix`` of ``level`` labels.

    Level 1 scores top-level domains, level 2 domains such as ``example.com``, and level 0 all names
    together. See ``name_counts`` for the other arguments.
    """
    counts = name_counts(df, level, column=column, by=by, weight=weight)
    return summarise_frequencies(counts, [*by, "suffix"])


def with_suffix_totals(counts: DataFrame) -> DataFrame:
    """Add the per-suffix packet total, ``suffix_packets``, to the output of ``name_counts``."""
    return with_group_totals(
        counts, ["suffix"], ["name"], suffix_packets=(F.sum, "packets")
    )


def entropy_contributions(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Compute the ``bits`` that each name contributes to its suffix's entropy."""
    bits = entropy_term(col("packets"), col("suffix_packets"))
    return with_suffix_totals(name_counts(packets, level)).select(
        "name", "suffix", "packets", "suffix_packets", bits.alias("bits")
    )


def suffix_entropy_at_levels(packets: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Compute ``suffix_entropy`` at multiple levels, counting the names only once."""
    levels = sorted({names.validate_level(level) for level in levels})
    counts = name_counts(packets, levels[0]).withColumn("level", explode(lit(levels)))
    subdomains = counts.filter(names.label_count("name") > col("level"))
    return summarise_frequencies(
        subdomains, ["level", names.last_labels("name", col("level")).alias("suffix")]
    )


def conditional_entropy(packets: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Decompose H(name) into H(suffix) and H(name | suffix) at each level."""
    per_level = (
        suffix_entropy_at_levels(packets, levels)
        .groupBy("level")
        .agg(
            F.sum("packets").alias("packets"),
            F.count("*").alias("suffixes"),
            entropy_of_counts("packets").alias("suffix_entropy"),
            (F.sum(col("packets") * col("entropy")) / F.sum("packets")).alias("left"),
        )
    )
    return per_level.select(
        "level",
        "packets",
        "suffixes",
        (col("suffix_entropy") + col("left")).alias("name_entropy"),
        "suffix_entropy",
        col("left").alias("conditional_entropy"),
    )


def top_per_tld(scores: DataFrame, top_n: int = RANKING_LENGTH) -> DataFrame:
    """Return the ``top_n`` suffixes by entropy within each top-level domain, ``tld``."""
    with_tld = scores.withColumn("tld", names.last_labels("suffix", 1))
    ranked = top_n_per_group(with_tld, ["tld"], entropy_sort_order(), top_n)
    return ranked.select("tld", "rank", "suffix", "packets", "entropy")


def drilldown(
    packets: DataFrame,
    level: int = DEFAULT_LEVEL,
    max_suffixes: int = RANKING_LENGTH,
    max_items: int = 5,
) -> DataFrame:
    """Return the most frequent names and most active clients for each top-ranked suffix."""
    ranking = top_suffixes(suffix_entropy(packets, level), max_suffixes).select(
        "rank", "suffix"
    )
    client = when(~col("dns_is_response"), col("src"))
    unpivoted = (
        with_name_and_suffix(packets, level)
        .join(broadcast(ranking), "suffix")
        .select(
            "rank",
            "suffix",
            stack(lit(2), lit("name"), "name", lit("client"), client).alias(
                "kind", "item"
            ),
        )
    )
    counts = count_frequencies(
        unpivoted.dropna(subset="item"), ["rank", "suffix", "kind", "item"]
    )
    top_items = top_n_per_group(
        counts, ["rank", "kind"], [desc("packets"), "item"], max_items, "position"
    )
    return top_items.select("rank", "kind", "position", "suffix", "item", "packets")


def case_fold_entropy(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Compute suffix entropy before and after case folding, as some resolvers randomise case."""
    variant_counts = name_counts(packets, level)
    folded = variant_counts.groupBy(names.fold_case("name").alias("name")).agg(
        F.sum("packets").alias("packets"),
        F.count("*").alias("spellings"),
        F.sum(n_log_n(col("packets"))).alias("spelling_sum"),
    )
    variant_entropy = entropy_from_sums(
        F.sum("packets"), F.sum("spellings"), F.sum("spelling_sum")
    )
    return folded.groupBy(names.last_labels("name", level).alias("suffix")).agg(
        F.sum("packets").alias("packets"),
        F.sum("spellings").alias("spellings"),
        F.count("*").alias("names"),
        variant_entropy.alias("spelling_entropy"),
        entropy_of_counts("packets").alias("name_entropy"),
    )


def bias_corrected_entropy(packets: DataFrame, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Compute Miller-Madow corrected suffix entropy, standard error and Good-Turing coverage."""
    count = col("packets")
    total = F.sum(count)
    correction = (F.count("*") - 1) / (2 * math.log(2) * total)
    # Var(log2(p)) equals Var(log2(count)), which avoids joining the total onto each name.
    mean_log = F.sum(n_log_n(count)) / total
    variance = greatest(F.sum(count * log2(count) ** 2) / total - mean_log**2, lit(0.0))
    std_error = when(F.min(count) == F.max(count), 0.0).otherwise(
        sqrt(variance / total)
    )
    return summarise_frequencies(
        name_counts(packets, level),
        ["suffix"],
        "names",
        (entropy_of_counts(count) + correction).alias("corrected"),
        std_error.alias("std_error"),
        (1 - count_if(count == 1) / total).alias("coverage"),
    )


def subdomain_character_entropy(
    packets: DataFrame, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Summarise subdomain length and character entropy over each suffix's distinct names."""
    text = replace(names.subdomain("name", "suffix"), lit("."))
    length = col("length")
    bits = entropy_term(col("occurrences"), length)
    # The data is already partitioned by name, so regrouping the characters needs no shuffle.
    name_stats = (
        name_counts(packets, level)
        .withColumn("text", text)
        .withColumn("length", F.length("text"))
        .withColumn("character", explode_outer(array_distinct(split("text", ""))))
        .withColumn("occurrences", length - F.length(replace("text", "character")))
        .groupBy("name", "length")
        .agg(F.sum(bits).alias("bits"))
    )
    return name_stats.groupBy(names.last_labels("name", level).alias("suffix")).agg(
        F.count("*").alias("names"),
        avg("length").alias("mean_length"),
        avg("bits").alias("mean_char_entropy"),
        F.max("bits").alias("max_char_entropy"),
    )


def remove_dominant_names(
    packets: DataFrame, level: int = DEFAULT_LEVEL, min_evenness: float = 0.9
) -> DataFrame:
    """Remove each suffix's most frequent names until the remaining distribution is nearly uniform.

    No iteration is needed. Names with the same frequency form a *tier*, and a suffix with N packets
    has at most sqrt(2N) tiers, so cumulative sums over the tiers describe every reachable state.
    Only tiers that removal may reach are expanded to one row per step. The result is the first step
    whose normalised entropy reaches ``min_evenness`` or that leaves a single name.
    """
    tiers = _build_frequency_tiers(name_counts(packets, level))
    frequency = col("each")
    tier_size = col("tier_names")
    suffix_window = Window.partitionBy("suffix")
    num_removed = col("peeled_from_tier")
    remaining_names = col("names") - num_removed
    remaining_packets = col("packets") - num_removed * frequency
    remaining_n_log_n = col("logs") - num_removed * n_log_n(frequency)
    remaining_entropy = entropy_from_sums(
        remaining_packets, remaining_names, remaining_n_log_n
    )
    should_stop = (remaining_names == 1) | (
        round_score(normalised_entropy(remaining_entropy, remaining_names))
        >= min_evenness
    )

    initial_states = tiers.withColumn("peeled_from_tier", lit(0))
    with_cutoff = initial_states.withColumn(
        "last_tier", F.max(when(should_stop, frequency)).over(suffix_window)
    )
    num_steps = when(frequency > col("last_tier"), tier_size).when(
        frequency == col("last_tier"), 1
    )
    state = struct(
        (col("all_names") - remaining_names).alias("peeled_names"),
        (col("all_packets") - remaining_packets).alias("peeled_packets"),
        remaining_names.alias("rest_names"),
        remaining_packets.alias("rest_packets"),
        remaining_entropy.alias("rest_entropy"),
    )
    stop_states = repeat_rows(with_cutoff, num_steps, "peeled_from_tier").filter(
        should_stop
    )
    return (
        stop_states.groupBy("suffix")
        .agg(F.min(state).alias("first"))
        .select("suffix", "first.*")
    )


def _build_frequency_tiers(counts: DataFrame) -> DataFrame:
    """Build tiers with cumulative ``names``, ``packets`` and ``logs`` by ascending frequency."""
    tiers = counts.groupBy("suffix", col("packets").alias("each")).agg(
        F.count("*").alias("tier_names")
    )
    frequency = col("each")
    tier_size = col("tier_names")
    suffix_window = Window.partitionBy("suffix")
    cumulative_window = suffix_window.orderBy("each")
    return tiers.withColumns(
        {
            "all_names": F.sum(tier_size).over(suffix_window),
            "all_packets": F.sum(tier_size * frequency).over(suffix_window),
            "names": F.sum(tier_size).over(cumulative_window),
            "packets": F.sum(tier_size * frequency).over(cumulative_window),
            "logs": F.sum(tier_size * n_log_n(frequency)).over(cumulative_window),
        }
    )

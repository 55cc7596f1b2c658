"""Find domain pairs with similar client sets using a MinHash LSH set-similarity join.

A self-join on client is quadratic when the clients are a few busy resolvers. With LSH banding, two
domains become a candidate pair only if all MinHash values in a band match, which is rare for
dissimilar sets regardless of how popular their members are. Identical signatures are deduplicated
before bucketing. Candidate pairs are then verified with exact counts.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from namesift.operators.skew import salted_join, with_group_totals
from namesift.workspace import materialise

MISS_RATE = 1e-3

# Use the longest band that a pair at the threshold still matches with at least this probability.
LEAST_BAND_AGREEMENT = 0.07
LONGEST_BAND = 16

# Approximate shard sizes for hashing a domain's clients and comparing a bucket's members.
CLIENTS_PER_SHARD = 100_000
DOMAINS_PER_SHARD = 2_000


def find_similar_domains(
    links: DataFrame,
    min_jaccard: float = 0.6,
    min_clients: int = 5,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return domain pairs whose client sets have a Jaccard similarity of at least ``min_jaccard``.

    ``links`` must contain distinct ``(src, domain)`` rows. There are no false positives, and the
    reported metrics are exact. The false negative rate is ``miss_rate`` for pairs at the threshold
    and much lower for more similar pairs.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("the least Jaccard similarity must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    sized_links = with_group_totals(links, ["domain"], ["src"], size=(F.sum, lit(1)))
    links = materialise(sized_links.filter(col("size") >= min_clients), "links")

    bands, rows = _choose_lsh_params(min_jaccard, miss_rate)
    signatures = materialise(
        _compute_minhash_signatures(links, bands, rows), "signatures"
    )
    candidates = _build_candidate_pairs(
        signatures,
        materialise(_find_bucket_collisions(signatures).distinct(), "meetings"),
    )
    candidates = candidates.filter(
        _meets_min_ratio(col("size"), threshold, col("larger_size"))
    )

    domain_clients = links.select("domain", "src")
    candidate_clients = salted_join(domain_clients, candidates, ["domain"], ["src"])
    shared_clients = candidate_clients.join(
        domain_clients.toDF("larger", "src"), ["larger", "src"]
    )
    pairs = shared_clients.groupBy(*candidates.columns).agg(count("*").alias("shared"))
    intersection_size = col("shared")
    union_size = col("size") + col("larger_size") - col("shared")
    return pairs.filter(
        _meets_min_ratio(intersection_size, threshold, union_size)
    ).select(
        least("domain", "larger").alias("domain_a"),
        greatest("domain", "larger").alias("domain_b"),
        "shared",
        (intersection_size / union_size).alias("jaccard"),
    )


def _choose_lsh_params(min_jaccard: float, miss_rate: float) -> tuple[int, int]:
    band_sizes = range(1, LONGEST_BAND + 1)
    rows = max(
        (size for size in band_sizes if min_jaccard**size >= LEAST_BAND_AGREEMENT),
        default=1,
    )
    match_prob = min_jaccard**rows
    return (
        1
        if match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-match_prob))
    ), rows


def _compute_minhash_signatures(links: DataFrame, bands: int, rows: int) -> DataFrame:
    """Compute the LSH ``buckets`` and their hash, ``signature``, per ``domain`` and ``size``."""
    shard = pmod(xxhash64("src"), ceil(col("size") / CLIENTS_PER_SHARD))
    shards = links.groupBy("domain", "size", shard).agg(
        collect_list(xxhash64("src")).alias("clients")
    )
    minhashes = transform(
        sequence(lit(1), lit(bands * rows)),
        lambda seed: array_min(
            transform("clients", lambda client: xxhash64(seed, client))
        ),
    )
    partials = shards.groupBy("domain", "size").agg(
        collect_list(minhashes).alias("parts")
    )

    def hash_bands(values: Column) -> Column:
        starts = sequence(lit(1), lit(bands * rows), lit(rows))
        return transform(starts, lambda start: xxhash64(F.slice(values, start, rows)))

    def merge_minhashes(acc: Column, partial: Column) -> Column:
        return zip_with(acc, partial, lambda x, y: least(x, y))

    buckets = aggregate("parts", col("parts")[0], merge_minhashes, hash_bands).alias(
        "buckets"
    )
    return partials.select("domain", "size", buckets).withColumn(
        "signature", xxhash64("buckets")
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return one signature pair per bucket collision, with ``signature`` less than ``other``."""
    distinct = signatures.select("signature", "buckets").distinct()
    members = distinct.select("signature", explode("buckets").alias("bucket"))
    with_bucket_size = with_group_totals(
        members, ["bucket"], ["signature"], crowd=(F.sum, lit(1))
    )
    colliding = with_bucket_size.filter(col("crowd") > 1)
    num_shards = ceil(col("crowd") / DOMAINS_PER_SHARD)
    sharded = colliding.select(
        "bucket", pmod("signature", num_shards).alias("shard"), "signature"
    )
    all_shards = explode(sequence(lit(0), num_shards - 1)).alias("shard")
    replicated = colliding.select("bucket", all_shards, col("signature").alias("other"))
    collisions = sharded.join(replicated, ["bucket", "shard"]).filter(
        col("signature") < col("other")
    )
    return collisions.select("signature", "other")


def _build_candidate_pairs(signatures: DataFrame, collisions: DataFrame) -> DataFrame:
    """Pair domains whose signatures are identical or share a bucket.

    The output columns are ``domain``, ``size``, ``larger`` and ``larger_size``.
    """
    domains = signatures.select("signature", struct("size", "domain").alias("one"))
    duplicates = domains.groupBy("signature").count().filter(col("count") > 1)
    signature_pairs = collisions.union(duplicates.select("signature", "signature"))
    with_first_domain = salted_join(domains, signature_pairs, ["signature"], ["one"])
    pairs = salted_join(
        domains.toDF("other", "two"), with_first_domain, ["other"], ["two"]
    )
    unique_pairs = pairs.filter(
        (col("signature") != col("other")) | (col("one") < col("two"))
    )
    smaller = least("one", "two")
    larger = greatest("one", "two")
    columns = [smaller["domain"], smaller["size"], larger["domain"], larger["size"]]
    return unique_pairs.select(columns).toDF("domain", "size", "larger", "larger_size")


def _meets_min_ratio(part: Column, share: Fraction, total: Column) -> Column:
    return part * share.denominator >= total * share.numerator

"""Template mining for the names under high-entropy suffixes.

The subdomain part of a name is split into *tokens* on dots and hyphens, and the sequence of these
separators is its *shape*. Among names with the same suffix and shape, a token is *fixed* if it is
frequent at its position, *typical* if it matches the alphabet and approximate length of nearly all
tokens there, and a *stray* (outlier) otherwise, such as ``www`` among random labels. Names with the
same shape and token roles form one template, so every name under a mined suffix has exactly one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from namesift.functions import names
from namesift.functions.information import round_score, entropy_from_sums, n_log_n
from namesift.operators.entropy import count_frequencies
from namesift.operators.ranking import top_n_per_group
from namesift.operators.skew import broadcast_or_salted_join, with_group_totals
from namesift.operators.traffic import with_name_and_domain
from namesift.workspace import materialise

# Alphabets for variable tokens, most specific first. The last one matches every token.
ALPHABETS = {
    "digits": "[0-9]",
    "hex": "[0-9a-f]",
    "letters": "[a-z]",
    "base32": "[a-z2-7]",
    "alphanumeric": "[a-z0-9]",
    "any": "[^.-]",
}

TYPICAL_SHARE = 0.9

# Tokens never contain separators, so these sentinels cannot collide with a fixed token.
_TYPICAL, _STRAY = ".", "-"

_SHAPE_KEYS = ["suffix", "shape"]
_POSITION_KEYS = [*_SHAPE_KEYS, "position"]
_TEMPLATE_KEYS = [*_SHAPE_KEYS, "roles", "suffix_names"]


def mine_templates(
    packets: DataFrame,
    min_entropy: float = 3.0,
    min_fixed_share: float = 0.3,
    min_names: int = 3,
) -> DataFrame:
    """Mine templates for each domain whose case-insensitive name entropy is at least ``min_entropy`` bits.

    Each row has a readable ``template`` such as ``<hex:32>.sig.example.com``, a regex ``pattern``
    that matches all of its normalised names, counts of ``names`` and ``packets``, its
    ``name_share`` within the suffix, and an ``example``.

    A token is fixed if it occurs at the same position in at least ``min_fixed_share`` of its
    shape's names, and in at least ``min_names`` names.
    """
    tokenised = materialise(_tokenise_names(packets, min_entropy), "tokens")
    profiles = materialise(
        _build_shape_profiles(tokenised, min_fixed_share, min_names), "profiles"
    )
    profiled = broadcast_or_salted_join(tokenised, profiles, _SHAPE_KEYS, ["name"])
    slots = _describe_slots(
        profiled.withColumn("roles", zip_with("tokens", "profile", _classify_token))
    )

    sorted_slots = sort_array(collect_list(struct("position", "template", "pattern")))
    templates = slots.groupBy(*_TEMPLATE_KEYS, "names", "packets", "example").agg(
        sorted_slots.alias("all")
    )
    pattern = concat(
        lit("^"), array_join("all.pattern", ""), _escape_regex("suffix"), lit("$")
    )
    return templates.select(
        "suffix",
        concat(array_join("all.template", ""), "suffix").alias("template"),
        pattern.alias("pattern"),
        "names",
        "packets",
        (col("names") / col("suffix_names")).alias("name_share"),
        "example",
    )


def _tokenise_names(packets: DataFrame, min_entropy: float) -> DataFrame:
    subdomain_packets = with_name_and_domain(
        packets.filter(names.is_deeper_than("dns_qname", 2))
    )
    counts = with_group_totals(
        count_frequencies(subdomain_packets, [col("domain").alias("suffix"), "name"]),
        ["suffix"],
        ["name"],
        total=(F.sum, "packets"),
        suffix_names=(F.sum, lit(1)),
        logs=(F.sum, n_log_n(col("packets"))),
    )
    entropy = entropy_from_sums(col("total"), col("suffix_names"), col("logs"))
    subdomain = names.subdomain("name", "suffix")
    return counts.filter(round_score(entropy) >= min_entropy).select(
        "suffix",
        "suffix_names",
        "name",
        "packets",
        split(subdomain, "[.-]").alias("tokens"),
        concat(regexp_replace(subdomain, "[^.-]+", ""), lit(".")).alias("shape"),
    )


def _build_shape_profiles(
    tokenised: DataFrame, min_fixed_share: float, min_names: int
) -> DataFrame:
    """Build a ``profile`` per shape with each position's fixed tokens, typical alphabet and length range."""
    counts = _explode_tokens(tokenised).groupBy(*_POSITION_KEYS, "token").count()
    token, count = col("token"), col("count")
    alphabet_conditions = [
        avg(_matches_alphabet(token, name).cast("int")) >= TYPICAL_SHARE
        for name in ALPHABETS
    ]
    position_stats = counts.groupBy(*_POSITION_KEYS).agg(
        F.sum(count).alias("shape_names"),
        _first_matching_alphabet(alphabet_conditions).alias("alphabet"),
        percentile(F.length(token), [1 - TYPICAL_SHARE, TYPICAL_SHARE]).alias(
            "lengths"
        ),
    )

    frequent_tokens = counts.filter(count >= min_names)
    top_tokens = top_n_per_group(
        frequent_tokens, _POSITION_KEYS, [count.desc(), token], int(1 / min_fixed_share)
    )
    fixed_tokens = collect_list(
        when(count >= min_fixed_share * col("shape_names"), token)
    )
    positions = (
        position_stats.join(top_tokens, _POSITION_KEYS, "left")
        .groupBy(*_POSITION_KEYS, "alphabet", "lengths")
        .agg(fixed_tokens.alias("fixed"))
    )
    profile = sort_array(
        collect_list(struct("position", "fixed", "alphabet", "lengths"))
    )
    return positions.groupBy(*_SHAPE_KEYS).agg(profile.alias("profile"))


def _classify_token(token: Column, profile: Column) -> Column:
    lower = profile["lengths"][0]
    upper = profile["lengths"][1]
    tolerance = ceil((upper - lower) / 2)
    has_typical_length = F.length(token).between(lower - tolerance, upper + tolerance)
    has_typical_alphabet = coalesce(
        *[
            when(profile["alphabet"] == name, _matches_alphabet(token, name))
            for name in ALPHABETS
        ]
    )
    return (
        when(array_contains(profile["fixed"], token), token)
        .when(has_typical_length & has_typical_alphabet, _TYPICAL)
        .otherwise(_STRAY)
    )


def _describe_slots(with_roles: DataFrame) -> DataFrame:
    """Render each template position as readable text and as a regex, with its trailing separator."""
    token = col("token")
    stem = regexp_extract(token, r"\A([a-z]+)[0-9]+\z", 1)
    slots = (
        _explode_tokens(with_roles)
        .groupBy(*_TEMPLATE_KEYS, "position")
        .agg(
            when(F.min(token) == F.max(token), F.min(token)).alias("constant"),
            when(F.min(stem) == F.max(stem), F.min(stem)).otherwise("").alias("stem"),
            _first_matching_alphabet(
                [bool_and(_matches_alphabet(token, name)) for name in ALPHABETS]
            ).alias("alphabet"),
            array(F.min(F.length(token)), F.max(F.length(token))).alias("lengths"),
            F.count("*").alias("names"),
            F.sum("packets").alias("packets"),
            F.min("name").alias("example"),
        )
    )
    # If every token is the same stem followed by digits, such as node17, keep the stem as a literal.
    stem = col("stem")
    alphabet = when(stem == "", col("alphabet")).otherwise("digits")
    char_class = map_from_arrays(lit([*ALPHABETS]), lit([*ALPHABETS.values()]))[
        alphabet
    ]
    lengths = array_distinct(
        transform("lengths", lambda length: length - F.length(stem))
    )
    lengths = lengths.cast("array<string>")
    placeholder = format_string("%s<%s:%s>", stem, alphabet, array_join(lengths, "-"))
    regex = format_string("%s%s{%s}", stem, char_class, array_join(lengths, ","))
    separator = substr("shape", col("position") + 1, lit(1))
    return slots.withColumns(
        {
            "template": concat(coalesce("constant", placeholder), separator),
            "pattern": concat(
                coalesce(_escape_regex("constant"), regex), _escape_regex(separator)
            ),
        }
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.select("*", posexplode("tokens").alias("position", "token"))


def _matches_alphabet(token: Column, alphabet: str) -> Column:
    return token.rlike(rf"\A{ALPHABETS[alphabet]}*+\z")


def _first_matching_alphabet(conditions: list[Column]) -> Column:
    """Return the name of the first alphabet whose condition is true."""
    return coalesce(
        *[when(condition, name) for condition, name in zip(conditions, ALPHABETS)]
    )


def _escape_regex(text: Column | str) -> Column:
    return regexp_replace(text, r"[\\.^$*+?()\[\]{}|]", r"\\$0")

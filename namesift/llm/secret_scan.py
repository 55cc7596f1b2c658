"""Detect credentials in text using known patterns and statistical randomness tests.

Keys are randomly generated, unlike almost all other text, so every long token is tested for
randomness and reported unless the tests detect structure. The tests have less statistical power on
short tokens, so the false discovery rate is controlled with the Benjamini-Hochberg procedure within
each *family*: the distinct tokens in the corpus with the same encoding and a similar length.

All logic uses DataFrame expressions. The text column is read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from namesift.llm.columns import let, or_empty, prefix_sums
from namesift.llm.randomness import run_randomness_tests
from namesift.workspace import materialise

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

MIN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.02

_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"

# Extract candidate keys from tokens that match no encoding alphabet, such as paths. A candidate is
# either a segment between separators, or spans separators that are valid base64 or base64url
# characters, excluding any surrounding lowercase words.
_SUBTOKEN_PATTERNS = (
    "[A-Za-z0-9+]+=?=?",
    "(?<![A-Za-z0-9+])(?=[a-z]*+[A-Z0-9+])[A-Za-z0-9+/]*[A-Z0-9+][a-z]*=?=?",
    "(?<![A-Za-z0-9])(?=[a-z]*+[A-Z0-9])[A-Za-z0-9_-]*[A-Z0-9][a-z]*=?=?",
)

# Numbers and lowercase, uppercase or capitalised words are not treated as encoded tokens.
_PLAIN_TOKEN_PATTERN = r"^([^A-Za-z]*|[^a-z0-9]*|[A-Z]?[^A-Z0-9]*)$"

# P-values are bucketed on a log10 scale. Values below 10 ** -_DECADES share the last bucket.
_STEPS_PER_DECADE = 20
_DECADES = 20


def scan_secrets(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Scan each document for secrets and return ``doc_id`` and a ``secrets`` array.

    Each secret is a struct of ``kind``, ``start`` and ``end`` (exclusive), with offsets in code
    points. A pattern span covers the full regex match, and spans of different kinds may overlap.
    Spans are sorted by start, then in ``SECRET_KINDS`` order. Null text produces no spans.

    A random-looking token of at least ``min_length`` characters produces a ``random`` span, unless
    a pattern match ends at the same offset. ``false_discovery_rate`` is the approximate upper bound
    on the fraction of tokens classified as structured that are actually random. Tokens that match
    no encoding alphabet are tested as subtokens, and overlapping random subtokens are merged.
    """
    text = or_empty("text")
    pattern_spans = concat(
        *[_find_pattern_spans(text, kind) for kind in SECRET_PATTERNS]
    )
    candidates_df = materialise(
        docs.select(
            "doc_id",
            pattern_spans.alias("known"),
            _score_tokens(text, min_length).alias("tokens"),
        ),
        "secret-candidates",
    )
    # Safe to collect: at most one cutoff per encoding and power-of-two length bucket.
    cutoffs = _compute_fdr_cutoffs(candidates_df, false_discovery_rate).collect()
    cutoff_by_family = create_map(
        *[lit(value) for row in cutoffs for value in row]
    ).cast("map<string, long>")

    def is_random(token: Column) -> Column:
        return coalesce(
            token.step < try_element_at(cutoff_by_family, token.family), lit(True)
        )

    merged_spans = let(F.filter("tokens", is_random), _merge_overlapping_spans)
    random_spans = transform(merged_spans, lambda span: _make_span("random", span))
    by_end = sort_array(concat("known", random_spans))
    return candidates_df.select(
        "doc_id", let(by_end, _sort_spans_by_start).alias("secrets")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start``, ``end`` structs."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            when(size(values) > 0, ends).otherwise(array().cast("array<long>")),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _make_span(kind: str, match: Column) -> Column:
    rank = lit(SECRET_KINDS.index(kind))
    return struct(
        match.end.alias("end"), rank.alias("rank"), match.start.alias("start")
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]
    valid_matches = F.filter(
        _find_matches(text, pattern),
        lambda match: length(regexp_extract(match.value, pattern, group)) >= min_length,
    )
    return transform(valid_matches, lambda match: _make_span(kind, match))


def _score_tokens(text: Column, min_length: int) -> Column:
    """Run randomness tests on each encoded token.

    Return each token's span, hash (``identity``), ``family`` and p-value bucket (``step``).
    """

    def build_scored_token(match: Column, result: Column) -> Column:
        length_bucket = floor(log2(match.end - match.start))
        neg_log10_p = -log10(greatest(result.p, lit(10.0**-_DECADES)))
        return struct(
            match.start.alias("start"),
            match.end.alias("end"),
            xxhash64(match.value).alias("identity"),
            concat(result.encoding, lit("/"), length_bucket.cast("string")).alias(
                "family"
            ),
            floor(_STEPS_PER_DECADE * neg_log10_p).alias("step"),
        )

    def score_token(match: Column) -> Column:
        return let(
            run_randomness_tests(rtrim(match.value, lit("="))),
            lambda result: build_scored_token(match, result),
        )

    effective_min_length = max(min_length, 2)
    tokens = _find_matches(
        text, f"(?<!{_TOKEN_SYMBOL}){_TOKEN_SYMBOL}{{{effective_min_length},}}=?=?"
    )
    candidates = flatten(
        transform(
            tokens, lambda token: _extract_candidates(token, effective_min_length)
        )
    )
    encoded_tokens = F.filter(
        candidates, lambda token: ~token.value.rlike(_PLAIN_TOKEN_PATTERN)
    )
    return transform(encoded_tokens, score_token)


def _extract_candidates(token: Column, min_length: int) -> Column:
    """Return the token if it matches an encoding alphabet, otherwise its subtokens.

    Subtokens shorter than ``min_length``, excluding padding, are dropped.
    """

    def to_absolute_offsets(subtoken: Column) -> Column:
        offsets = [
            (token.start + subtoken[name]).alias(name) for name in ("start", "end")
        ]
        return struct(subtoken.value.alias("value"), *offsets)

    subtokens = concat(
        *[_find_matches(token.value, pattern) for pattern in _SUBTOKEN_PATTERNS]
    )
    valid_subtokens = F.filter(
        subtokens,
        lambda subtoken: length(rtrim(subtoken.value, lit("="))) >= min_length,
    )
    has_mixed_alphabets = token.value.rlike("[+/]") & token.value.rlike("[_-]")
    return when(
        has_mixed_alphabets, transform(valid_subtokens, to_absolute_offsets)
    ).otherwise(array(token))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into disjoint ``start``, ``end`` intervals."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        last_index = size(ends) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start >= get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (end <= get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge_intervals(sorted_starts, sorted_ends)
        ),
    )


def _compute_fdr_cutoffs(candidates_df: DataFrame, fdr: float) -> DataFrame:
    """Compute the Benjamini-Hochberg cutoff for each family with at least one discovery.

    Tokens whose ``step`` is at or above the cutoff are classified as structured.
    """
    tokens_df = (
        candidates_df.select(inline("tokens"))
        .select("family", "step", "identity")
        .distinct()
    )
    histogram_df = tokens_df.groupBy("family", "step").agg(count("*").alias("n"))
    family_window = Window.partitionBy("family")
    cumulative_count = F.sum("n").over(family_window.orderBy(desc("step")))
    max_p_value = F.pow(10, -col("step") / _STEPS_PER_DECADE)
    significance_df = histogram_df.withColumn(
        "passes", max_p_value <= fdr * cumulative_count / F.sum("n").over(family_window)
    )
    return significance_df.filter("passes").groupBy("family").agg(F.min("step"))


def _sort_spans_by_start(by_end: Column) -> Column:
    def should_keep_span(span: Column, index: Column) -> Column:
        return (span["rank"] < len(SECRET_PATTERNS)) | ~span.end.eqNullSafe(
            get(by_end, index - 1).end
        )

    def to_output_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    sortable_spans = transform(
        F.filter(by_end, should_keep_span),
        lambda span: struct(
            *[span[name].alias(name) for name in ("start", "rank", "end")]
        ),
    )
    return transform(sort_array(sortable_spans), to_output_span)

"""Line-level cleaning: remove lines that violate a rule, then flag documents that lost too much.

All rules are row-local column expressions, so no shuffle or Python UDF is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from namesift.llm.columns import (
    WORD_PATTERN,
    indices,
    let,
    or_empty,
    total,
    with_struct_fields,
    words,
)

VIOLATION_TYPES = ("navigation", "boilerplate", "punctuation")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOL = r"[#*$%&|<>]"
MARK_CLUSTER = r"[#*$%&<>=~^@!?]{2,}"
MENU_SEPARATOR = r"[|>»›•·]"

# Terminal punctuation, a colon or a semicolon, with any closing quotes; or a non-Latin terminator.
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？।؟]"""

# Link and button labels. A line consisting only of one of these is classified as navigation.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "skip to main content",
)

# Phrases from legal, cookie and sharing notices. A short line containing one is boilerplate.
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "licensed under",
    "general public license",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "share this",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Line-level ratios are relative to the line's word count."""

    mark_cluster_share: float = 0.3
    separator_share: float = 0.2
    stutter_share: float = 0.5
    longest_notice_words: int = 30
    shortest_shout_words: int = 5
    lost_share: float = 0.4
    fewest_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that violate a rule from ``text``, and flag whether each document is ``kept``.

    Adds ``text_statistics`` for the original text, ``n_<violation>_lines`` for each of
    ``VIOLATION_TYPES``, and ``lost_share``, the fraction of characters in removed lines.
    ``base_failed`` marks documents that are too short or too repetitive. A document is kept unless
    that flag is set or ``lost_share`` exceeds its threshold. Blank lines are preserved. Null text
    is treated as empty, and is therefore too short.

    Other columns pass through unless their name matches an output column.
    """
    text = or_empty("text")

    def build_result(statistics: Column, lines: Column) -> Column:
        def count_chars(entries: Column) -> Column:
            return total(transform(entries, lambda x: length(x.line)))

        def count_violations(violation: str) -> Column:
            return size(F.filter(lines, lambda x: x.fault == violation)).cast("long")

        removed_chars = count_chars(F.filter(lines, lambda x: x.fault.isNotNull()))
        removed_ratio = removed_chars / greatest(count_chars(lines), lit(1))
        base_failed = (statistics.n_words < thresholds.fewest_words) | (
            100 * statistics.n_repeat_words
            > thresholds.repeat_percent * statistics.n_words
        )
        return struct(
            array_join(F.filter(lines, lambda x: x.fault.isNull()).line, "\n").alias(
                "text"
            ),
            *[statistics[name].alias(name) for name in STATISTICS],
            base_failed.alias("base_failed"),
            (~base_failed & (removed_ratio <= thresholds.lost_share)).alias("kept"),
            *[
                count_violations(violation).alias(f"n_{violation}_lines")
                for violation in VIOLATION_TYPES
            ],
            removed_ratio.alias("lost_share"),
        )

    classified = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), first_line_violation(line, thresholds).alias("fault")
        ),
    )
    text_stats = text_statistics(text, thresholds.repeat_window)
    return with_struct_fields(
        docs,
        let(
            text_stats,
            lambda stats: let(classified, lambda lines: build_result(stats, lines)),
        ),
    )


def first_line_violation(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first of ``VIOLATION_TYPES`` that applies to a line, or null.

    - navigation: a list of delimited menu items, or a link label;
    - boilerplate: a short notice, all-caps text, or mostly consecutive duplicate words;
    - punctuation: no sentence terminator, or too many clusters such as ``!!`` or ``$$$``.
    """

    def classify_line(tokens: Column) -> Column:
        n_words = size(tokens)

        def has_frequent_matches(
            pattern: str, min_ratio: float, min_count: int
        ) -> Column:
            return regexp_count(line, lit(pattern)) >= greatest(
                min_ratio * n_words, lit(min_count)
            )

        def is_repetitive() -> Column:
            adjacent_repeats = F.filter(
                tokens, lambda word, i: word == get(tokens, i - 1)
            )
            return size(adjacent_repeats) > thresholds.stutter_share * n_words

        is_short = n_words <= thresholds.longest_notice_words
        is_label = is_short & line.rlike(
            rf"(?iU)^\W*({'|'.join(NAVIGATION_LABELS)})\W*$"
        )
        is_notice = is_short & line.rlike(f"(?i){'|'.join(NOTICE_PHRASES)}")
        is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
        is_long_all_caps = (n_words >= thresholds.shortest_shout_words) & is_all_caps
        is_symbol_heavy = has_frequent_matches(
            MARK_CLUSTER, thresholds.mark_cluster_share, 1
        )
        return (
            when(n_words == 0, None)
            .when(
                is_label
                | has_frequent_matches(MENU_SEPARATOR, thresholds.separator_share, 2),
                "navigation",
            )
            .when(is_notice | is_long_all_caps | is_repetitive(), "boilerplate")
            .when(~line.rlike(SENTENCE_END) | is_symbol_heavy, "punctuation")
        )

    return let(words(line), classify_line)


def text_statistics(text: Column, window: int) -> Column:
    """Compute a struct of ``STATISTICS`` for a text.

    The fields count words, word characters, symbols, non-blank lines that duplicate an earlier
    line, and words covered by any n-gram of ``window`` words that repeats within the text.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(tokens: Column) -> Column:
        values = [
            size(tokens),
            length(array_join(tokens, "")),
            regexp_count(text, lit(SYMBOL)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(tokens, window),
        ]
        return struct(
            *[value.cast("long").alias(name) for name, value in zip(STATISTICS, values)]
        )

    return let(words(text), compute_statistics)


def _count_repeated_words(tokens: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams, comparing n-grams by their 64-bit hashes."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            return (ngram.run == get(sorted_ngrams, i - 1).run) | (
                ngram.run == get(sorted_ngrams, i + 1).run
            )

        return sort_array(F.filter(sorted_ngrams, equals_neighbour).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return least(get(repeat_starts, i + 1) - start, lit(window))

        return total(transform(repeat_starts, count_until_next))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("run"), i.alias("start"))
        )
        n_covered = let(
            let(sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        # Skip the sort in the common case where no n-gram repeats.
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    starts = indices(size(tokens) - window + 1)
    return let(
        transform(starts, lambda i: xxhash64(F.slice(tokens, i + 1, window))),
        count_from_hashes,
    )

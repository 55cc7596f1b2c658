"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A *window* is the shortest run starting at a given line that is long enough to remove. Its minimum
line hash is its *fingerprint*. Two copies of a qualifying run contain the same windows, so they are
guaranteed to share fingerprints. Only positions with a repeated fingerprint become candidates.

Candidates are extended line by line in both directions, up to the maximum window size. Identical
extensions are grouped, and each is compared only with the group's first occurrence. This avoids
pairwise comparisons even for very frequent lines. Overlapping extensions cover the full run.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from namesift.llm.columns import (
    WORD_PATTERN,
    indices,
    let,
    or_empty,
    row_key,
    total,
    unique_column_name,
    with_struct_fields,
    words,
)
from namesift.operators.skew import with_group_totals
from namesift.workspace import materialise

MIN_LINES = 3

# A sequence of this many words is unlikely to repeat by chance.
MIN_WORDS = 20


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate runs of at least ``min_lines`` lines or ``min_words`` words, keeping the first.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the text. Texts that
    share an id are ordered by hash. Identical rows count as one document and get the same result.
    Lines are compared by a 64-bit hash of their words; blank lines neither count nor end a run.

    Replaces ``text`` with the remaining lines and adds ``removed_runs`` (zero-based ``first`` and
    ``last`` line), ``n_removed_lines`` and ``emptied`` (true if removal left no words). Null text
    becomes empty. Other columns pass through unless their name matches an output column.
    """
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    duplicates = _find_duplicate_runs(docs, min_lines, min_words).groupBy(
        col("document").alias(key_col)
    )
    spans_by_doc = duplicates.agg(collect_set(struct("first", "last")).alias(spans_col))
    joined = docs.join(spans_by_doc, row_key("doc_id", "text") == col(key_col), "left")

    line_numbers = flatten(
        transform(spans_col, lambda span: sequence(span["first"], span["last"]))
    )
    to_remove = coalesce(
        sort_array(array_distinct(line_numbers)), array().cast("array<int>")
    )
    lines = split(or_empty("text"), "\n")
    result = let(
        lines,
        lambda all_lines: let(
            to_remove, lambda numbers: _remove_lines(all_lines, numbers)
        ),
    )
    return with_struct_fields(joined, result).drop(key_col, spans_col)


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the ``document``, ``first`` and ``last`` line of each repeat of an earlier run."""
    if min_lines < 1:
        raise ValueError("a run has at least one line")

    def meets_min_length(run: Column) -> Column:
        return (size(run) >= min_lines) | (total(run.words) >= min_words)

    # Extensions must overlap to cover the blank lines between them, so allow at least two lines.
    max_lines = max(min_lines, 2)
    keyed = docs.select(row_key("doc_id", "text").alias("document"), "text")
    fingerprints = let(
        _hash_lines(or_empty("text")),
        lambda x: _winnow_fingerprints(x, max_lines, meets_min_length),
    )
    positions = materialise(
        keyed.select("document", inline(fingerprints)), "fingerprints"
    )
    counted = with_group_totals(
        positions, ["fingerprint"], ["document", "at"], places=(F.sum, lit(1))
    )
    extensions = inline(_extend_fingerprints(max_lines, meets_min_length))
    candidates = materialise(
        counted.filter(col("places") > 1).select("document", extensions), "extensions"
    )
    position = struct("document", "first")
    with_earliest = with_group_totals(
        candidates, ["run"], ["document", "first"], earliest=(F.min, position)
    )
    return with_earliest.filter(position > col("earliest"))


def _hash_lines(text: Column) -> Column:
    """Return the ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def hash_line(line: Column, number: Column) -> Column:
        return let(
            words(line),
            lambda tokens: struct(
                number.alias("number"),
                xxhash64(tokens).alias("hash"),
                size(tokens).alias("words"),
            ),
        )

    return F.filter(
        transform(split(text, "\n"), hash_line), lambda line: line.words > 0
    )


def _winnow_fingerprints(
    lines: Column, max_lines: int, meets_min_length: Callable
) -> Column:
    """Return each window's minimum hash, with its index (``at``) and context lines (``around``)."""
    radius = max_lines - 1

    def find_min_hash_index(start: Column) -> Column:
        runs = array(
            *[F.slice(lines, start + 1, length + 1) for length in range(max_lines)]
        )
        hashes = get(F.filter(runs, meets_min_length), 0)["hash"]
        return let(
            hashes, lambda x: start + array_position(x, array_min(x)).cast("int") - 1
        )

    def build_fingerprint(index: Column) -> Column:
        context = F.slice(
            lines, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
        ).alias("around")
        return struct(
            lines[index]["hash"].alias("fingerprint"), index.alias("at"), context
        )

    min_indices = array_distinct(transform(indices(size(lines)), find_min_hash_index))
    return transform(F.filter(min_indices, lambda i: i.isNotNull()), build_fingerprint)


def _extend_fingerprints(max_lines: int, meets_min_length: Callable) -> Column:
    """Return the hash (``run``) and span of each qualifying run around a fingerprint's line."""
    anchor_index = least(col("at"), lit(max_lines - 1))
    runs = [
        F.slice(
            "around",
            greatest(anchor_index - n_before, lit(0)) + 1,
            n_before + 1 + n_after,
        )
        for n_before in range(max_lines)
        for n_after in range(max_lines - n_before)
    ]
    return transform(
        F.filter(array(*runs), meets_min_length),
        lambda run: struct(
            xxhash64(run["hash"]).alias("run"),
            array_min(run.number).alias("first"),
            array_max(run.number).alias("last"),
        ),
    )


def _remove_lines(lines: Column, to_remove: Column) -> Column:
    starts = array_except(to_remove, transform(to_remove, lambda number: number + 1))
    ends = array_except(to_remove, transform(to_remove, lambda number: number - 1))
    runs = zip_with(
        starts, ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
    )
    remaining = transform(
        array_except(indices(size(lines)), to_remove), lambda i: lines[i]
    )
    return let(
        array_join(remaining, "\n"),
        lambda text: struct(
            text.alias("text"),
            runs.alias("removed_runs"),
            size(to_remove).cast("long").alias("n_removed_lines"),
            ((size(to_remove) > 0) & ~text.rlike(WORD_PATTERN)).alias("emptied"),
        ),
    )

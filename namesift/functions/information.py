"""Shannon entropy, in bits, as column expressions.

With ``n`` the count of each value and ``N`` their total,

    H = -sum(n/N * log2(n/N)) = log2(N) - sum(n * log2(n)) / N

The right-hand side uses only sums, which allow partial aggregation before the shuffle and need no
join with the total. Even for billions of values, a group's final task only merges partial sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log2, try_divide, when

# Scores are compared at this precision, so that the order of summation cannot change a ranking.
SCORE_DECIMALS = 6


def n_log_n(count: Column) -> Column:
    """Return ``count * log2(count)``, or 0 if the count is zero."""
    return count * log2(greatest(count, lit(1)))


def entropy_from_sums(
    total: Column, distinct_count: Column, n_log_n_sum: Column
) -> Column:
    """Compute entropy from a group's total count, distinct count and sum of ``n_log_n``.

    Returns exactly 0 for fewer than two distinct values, avoiding floating-point error.
    """
    entropy = greatest(log2(total) - try_divide(n_log_n_sum, total), lit(0.0))
    return when(distinct_count > 1, entropy).otherwise(0.0)


def entropy_of_counts(count: Column | str) -> Column:
    """Aggregate counts, one row per distinct value, into an entropy. Null counts are skipped."""
    count = col(count) if isinstance(count, str) else count
    return entropy_from_sums(F.sum(count), F.count(count), F.sum(n_log_n(count)))


def sum_or_zero(count: Column | str) -> Column:
    """Sum the counts in a group, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def entropy_term(count: Column, total: Column) -> Column:
    """Return one value's entropy term, ``-p * log2(p)``, or 0 if its count or the total is 0."""
    p = try_divide(count, total)
    # Subtract from zero instead of negating to avoid -0.0 when p is 1.
    return when((count == 0) | (total == 0), 0.0).otherwise(0.0 - p * log2(p))


def normalised_entropy(entropy: Column, distinct_count: Column) -> Column:
    """Divide entropy by its maximum, ``log2(distinct_count)``; 0 for fewer than two values."""
    return when(
        distinct_count > 1, try_divide(entropy, log2(distinct_count))
    ).otherwise(0.0)


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and threshold comparisons."""
    return F.round(score, SCORE_DECIMALS)

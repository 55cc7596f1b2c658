"""Statistical tests of whether a string was drawn uniformly from the alphabet of its encoding.

Implements tests from Knuth's "Seminumerical Algorithms", section 3.3.2, as column expressions.
Each returns a z-score that is high for non-random strings: words and identifiers have skewed symbol
frequencies, long runs of one character class, and correlation between consecutive symbols.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    cbrt,
    coalesce,
    exp,
    length,
    lit,
    log,
    log1p,
    pi,
    position,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from namesift.llm.columns import indices, let, total

# RFC 4648 and other common alphabets, split by character class, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column) -> Column:
    """Test a string of at least two symbols against the smallest alphabet that contains them all.

    Returns a struct of the ``encoding``, the z-scores ``uniformity``, ``runs`` and ``serial``, and
    ``p``, their combined p-value by Fisher's method. Returns null if no alphabet matches.
    """

    def compute_scores(encoding: Column, values: Column) -> Column:
        alphabet_size = length(encoding.alphabet)
        return struct(
            _uniformity_score(values, alphabet_size).alias("uniformity"),
            _runs_score(values, encoding).alias("runs"),
            _serial_correlation_score(values, alphabet_size).alias("serial"),
        )

    def combine_scores(encoding: Column, scores: Column) -> Column:
        scores_by_name = {
            name: scores[name] for name in ("uniformity", "runs", "serial")
        }
        neg_log_p_sum = -sum(
            let(score, _normal_log_sf) for score in scores_by_name.values()
        )
        p_value = let(neg_log_p_sum, lambda x: exp(-x) * (1 + x + x * x / 2))
        score_fields = [score.alias(name) for name, score in scores_by_name.items()]
        return struct(
            encoding.label.alias("encoding"), *score_fields, p_value.alias("p")
        )

    def run_tests(encoding: Column) -> Column:
        values = transform(
            split(token, ""), lambda ch: position(ch, encoding.alphabet) - 1
        )
        scores = let(values, lambda x: compute_scores(encoding, x))
        return when(
            encoding.isNotNull(), let(scores, lambda x: combine_scores(encoding, x))
        )

    return let(_infer_encoding(token), run_tests)


def _infer_encoding(token: Column) -> Column:
    candidates = []
    for label, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        class_probs = [len(symbols) / len(alphabet) for symbols in classes]
        class_ids = "".join(str(i) * len(symbols) for i, symbols in enumerate(classes))
        encoding = struct(
            lit(label).alias("label"),
            lit(alphabet).alias("alphabet"),
            split(lit(class_ids), "").alias("class_of"),
            lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )
        candidates.append(when(~token.rlike(rf"[^\Q{alphabet}\E]"), encoding))
    return coalesce(*candidates)


def _uniformity_score(values: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared over the alphabet as a z-score (Wilson-Hilferty transform)."""
    n = size(values)
    squared_counts = transform(
        array_distinct(values), lambda x: F.pow(n - size(array_remove(values, x)), 2)
    )
    chi_squared = total(squared_counts, "double") * alphabet_size / n - n
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _runs_score(values: Column, encoding: Column) -> Column:
    """Return a z-score that is high when there are fewer character-class runs than expected."""
    num_pairs = size(values) - 1
    p_same = encoding.two_alike
    same_class_pairs = F.filter(
        indices(num_pairs),
        lambda i: encoding.class_of[values[i]] == encoding.class_of[values[i + 1]],
    )
    covariance = 2 * (num_pairs - 1) * (encoding.three_alike - p_same * p_same)
    return (size(same_class_pairs) - num_pairs * p_same) / sqrt(
        num_pairs * p_same * (1 - p_same) + covariance
    )


def _serial_correlation_score(values: Column, alphabet_size: Column) -> Column:
    num_pairs = size(values) - 1
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = transform(
        indices(num_pairs), lambda i: (values[i] - mean) * (values[i + 1] - mean)
    )
    return total(products, "double") / variance / sqrt(num_pairs)


def _normal_log_sf(score: Column) -> Column:
    """Return the log probability that a standard normal variable exceeds ``score``."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(score))
    polynomial = lit(0.0)
    for coefficient in reversed(_TAIL_POLYNOMIAL):
        polynomial = (polynomial + coefficient) * t
    log_tail = log(polynomial / sqrt(2 * pi())) - score * score / 2
    return let(log_tail, lambda x: when(score >= 0, x).otherwise(log1p(-exp(x))))

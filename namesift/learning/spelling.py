"""Character-level models of domain names. Both are count-based, so they are exact and deterministic."""

from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    least,
    left,
    lit,
    log,
    log2,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
)

from namesift.learning.labels import DGA

# Domain label characters, plus an out-of-vocabulary placeholder and start/end markers.
DOMAIN_CHARS = ascii_lowercase + digits + "-"
OTHER, START, END = "?", "^", "$"
VOCAB_SIZE = len(DOMAIN_CHARS + OTHER + END)

# Character classes: vowel, digit and consonant. All other characters are left unchanged.
_CHAR_CLASSES = "".join(
    "v" if c in "aeiou" else "0" if c in digits else "c" for c in DOMAIN_CHARS[:-1]
)

# Cap on the length feature. Longer labels are not truncated when extracting n-grams.
MAX_LABEL_LENGTH = 63


def extract_first_label(domain: Column | str) -> Column:
    """Return the domain's first label, replacing out-of-vocabulary characters with ``OTHER``."""
    return regexp_replace(substring_index(domain, ".", 1), f"[^{DOMAIN_CHARS}]", OTHER)


def fit_bigram_model(domains: DataFrame) -> DataFrame:
    """Count character bigrams in the first labels of ``domains``, as ``pair`` and ``seen``.

    The result has at most ``VOCAB_SIZE ** 2`` rows, regardless of the number of domains.
    """
    bigrams = domains.select(
        _add_boundary_markers(extract_first_label("domain")).alias("word")
    )
    bigrams = bigrams.select(explode(_char_ngrams(col("word"), 2)).alias("pair"))
    return bigrams.groupBy("pair").agg(count("*").alias("seen"))


def compute_surprisal(domains: DataFrame, bigram_model: DataFrame) -> DataFrame:
    """Compute each domain's mean surprisal (``surprise``) in bits per bigram, with add-one smoothing."""
    first_char = left("pair", lit(1)).alias("first")
    context_counts = bigram_model.groupBy(first_char).agg(
        F.sum("seen").alias("started")
    )
    first_labels = domains.select(
        "domain", _add_boundary_markers(extract_first_label("domain")).alias("word")
    )
    bigrams = first_labels.select(
        "domain", explode(_char_ngrams(col("word"), 2)).alias("pair")
    )
    with_counts = (
        bigrams.select("*", first_char)
        .join(broadcast(bigram_model), "pair", "left")
        .join(broadcast(context_counts), "first", "left")
        .fillna(0, ["seen", "started"])
    )
    surprisal = log2((col("started") + VOCAB_SIZE) / (col("seen") + 1))
    return with_counts.groupBy("domain").agg(
        (count("*") - 1).cast("int").alias("length"), avg(surprisal).alias("surprise")
    )


@dataclass(frozen=True)
class MadeUpNameModel:
    """Naive Bayes classifier that detects algorithmically generated (DGA) domains from lexical features.

    The features (``trait``) are the first label's length, its character unigrams and bigrams, and
    the 3- and 4-grams of its character classes (vowel, consonant, digit). ``weights`` stores each
    feature's log-odds as an integer scaled by one million, so sums are independent of order. The
    alphabet size bounds the table to a few thousand rows.
    """

    weights: DataFrame

    _SCHEMA = "trait string, weight bigint"
    _UNIT = 1_000_000

    @classmethod
    def fit(cls, training_df: DataFrame) -> "MadeUpNameModel":
        """Fit the model on a DataFrame with ``domain`` and ``label`` columns."""
        is_dga = col("label") == DGA
        counts = (
            _with_lexical_features(training_df)
            .groupBy("trait")
            .agg(count_if(is_dga).alias("made_up"), count_if(~is_dga).alias("other"))
        )
        # Add two pseudocounts per feature, split by class totals, to shrink the weights of rare features.
        global_window = Window.partitionBy()
        dga_total, other_total = (
            F.sum(column).over(global_window) + 1 for column in ("made_up", "other")
        )
        smoothing = 2 / (dga_total + other_total)
        odds = (col("made_up") / dga_total + smoothing) / (
            col("other") / other_total + smoothing
        )
        return cls(
            counts.select("trait", (log(odds) * cls._UNIT).cast("long").alias("weight"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MadeUpNameModel":
        """Load a model written by ``save``."""
        return cls(spark.read.schema(cls._SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Write the weights as a new Parquet table."""
        self.weights.write.parquet(path)

    def score(self, domains: DataFrame) -> DataFrame:
        """Return a ``score`` from 0 to 1 for each distinct ``domain``; higher means more likely DGA."""
        weighted_features = _with_lexical_features(domains).join(
            broadcast(self.weights), "trait", "left"
        )
        # Features are highly correlated, so dampen the sum by the square root of the feature count.
        logit = F.sum(coalesce("weight", lit(0))) / self._UNIT / sqrt(count("*"))
        return weighted_features.groupBy("domain").agg(
            (1 / (1 + exp(-logit))).alias("score")
        )


def _with_lexical_features(domains: DataFrame) -> DataFrame:
    first_label = col("word")
    char_classes = col("outline")
    with_char_classes = domains.withColumn(
        "word", _add_boundary_markers(extract_first_label("domain"))
    ).withColumn("outline", translate(first_label, DOMAIN_CHARS[:-1], _CHAR_CLASSES))
    length = concat(
        lit("length "), least(F.length(first_label) - 2, lit(MAX_LABEL_LENGTH))
    )
    features = concat(
        array(length),
        _char_ngrams(first_label, 1),
        _char_ngrams(first_label, 2),
        _char_ngrams(char_classes, 3),
        _char_ngrams(char_classes, 4),
    )
    return with_char_classes.select(*domains.columns, explode(features).alias("trait"))


def _add_boundary_markers(label: Column) -> Column:
    return concat(lit(START), label, lit(END))


def _char_ngrams(text: Column, size: int) -> Column:
    """Return all overlapping character n-grams of length ``size``."""
    return regexp_extract_all(text, lit(f"(?=(.{{{size}}}))"), 1)

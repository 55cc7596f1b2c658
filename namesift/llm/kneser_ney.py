"""Score text by its perplexity under an n-gram model trained on trusted text.

Each language has an interpolated, modified Kneser-Ney model (Chen and Goodman, 1998). It operates
on UTF-8 bytes, so it needs no tokenizer and has no out-of-vocabulary words. A context has at most
256 continuations, so training aggregations have no hot keys.

The model is stored as a table and can be any size. For scoring, documents are bucketed into blocks,
each block's distinct n-grams are joined to the model, and the matches are cogrouped with the block.
Even the most frequent n-gram therefore produces only one row per block.

An n-gram's *key* is a 1 followed by its bytes, so dropping the last byte gives its context's key.
The model stores an n-gram's discounted probability under its key, and a context's backoff weight
under the negated context key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    inline,
    least,
    lit,
    log2,
    octet_length,
    percentile,
    pmod,
    shiftright,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from namesift.llm.columns import or_empty
from namesift.llm.tasks import packed, iter_slices, unpack_texts
from namesift.operators.skew import (
    broadcast_if_small,
    broadcast_or_salted_join,
    get_shuffle_partitions,
)
from namesift.workspace import discard, materialise, ship_package

ORDER = 5
LONGEST_ORDER = 7

# Fraction of held-out trusted documents that should pass the filter.
KEEP_QUANTILE = 0.98

BLOCK_BYTES = 32 << 20
STEP_BYTES = 2 << 20

# Start and end markers for a text. These bytes never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"
SYMBOLS = 256

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model's order, weights (``lang``, ``key``, ``weight``) and training documents."""

    order: int
    weights: DataFrame
    trusted: DataFrame


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents with a ``quality`` label of 1 and no lower-quality or ``toxic`` label."""
    is_approved = (F.min("quality") == 1) & (coalesce(F.max("toxic"), lit(0)) == 0)
    reviews = labels.groupBy("doc_id").agg(is_approved.alias("approved"))
    trusted_ids = materialise(reviews.filter("approved").select("doc_id"), "trusted")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def train(trusted_docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Train a model for each ``lang`` on all of its ``text``, treating null as a language."""
    if not 1 <= order <= LONGEST_ORDER:
        raise ValueError(f"the order must be from 1 to {LONGEST_ORDER}")
    counts = materialise(_adjusted_counts(trusted_docs, order), "ngram-counts")
    discounts = materialise(
        counts.groupBy("lang", "length").agg(_discounts(col("n")).alias("discounts")),
        "discounts",
    )
    discount = element_at("discounts", least("n", lit(3)).cast("int"))
    contexts = (
        broadcast_or_salted_join(counts, discounts, ["lang", "length"], ["key"])
        .groupBy("lang", shiftright("key", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            F.sum(discount).alias("freed"),
            collect_list(struct("key", (col("n") - discount).alias("mass"))).alias(
                "seen"
            ),
        )
    )
    backoff = struct((-col("context")).alias("key"), col("freed").alias("mass"))
    masses = contexts.select("lang", "total", inline(concat("seen", array(backoff))))
    weight = (col("mass") / col("total")).cast("float").alias("weight")
    weights = materialise(masses.select("lang", "key", weight), "ngram-model")
    discard(counts, discounts)
    return NgramModel(order, weights, trusted_docs)


def perplexities(
    docs: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes`` and per-byte ``perplexity`` (end marker included).

    A null language is returned as an empty string. An empty text has a null perplexity. For a
    language missing from the model, the byte distribution is uniform and the perplexity is 256.
    """
    order = model.order
    texts = docs.select(col("doc_id").cast("long"), *_language_and_text())
    n_blocks = ceil(F.sum(octet_length("text") + 64) / block_bytes).alias("blocks")
    running_window = Window.orderBy("lang").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        texts.groupBy("lang")
        .agg(n_blocks)
        .withColumn("end", F.sum("blocks").over(running_window))
    )
    block_id = col("end") - pmod(xxhash64("doc_id", "text"), col("blocks"))
    blocks = _group_by_block(
        broadcast_or_salted_join(
            texts, materialise(offsets, "blocks"), ["lang"], ["doc_id", "text"]
        ).select(
            "lang",
            block_id.cast("int").alias("block"),
            "doc_id",
            packed(col("text")).alias("text"),
        )
    )

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        keys = _required_model_keys(_distinct_ngrams(block["text"], order), order)
        block_columns = {
            name: pa.repeat(block[name][0], len(keys)) for name in ("lang", "block")
        }
        return pa.table({**block_columns, "key": keys})

    def score_block(block: pa.Table, weights: pa.Table) -> pa.Table:
        sizes, bits = _score_texts(block["text"], weights.sort_by("key"), order)
        perplexity = pa.array(np.exp2(bits / (sizes + 1)), mask=sizes == 0)
        columns = [block["doc_id"], block["lang"], sizes, perplexity]
        return pa.table(columns, names=["doc_id", "lang", "n_bytes", "perplexity"])

    lookup_keys = blocks.applyInArrow(
        build_lookup_keys, "lang string, block int, key long"
    )
    matches = _group_by_block(
        lookup_keys.join(model.weights, ["lang", "key"]).drop("lang")
    )
    return blocks.cogroup(matches).applyInArrow(
        score_block, "doc_id long, lang string, n_bytes long, perplexity double"
    )


def held_out_perplexities(trusted_docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Compute ``perplexities`` for all trusted documents using two-fold cross-validation.

    Duplicate texts share a fold, since leaking them into training would understate perplexity.
    """
    texts = trusted_docs.select("doc_id", *_language_and_text())
    doc_fold = pmod(xxhash64("text"), lit(2))

    def with_fold_prefix(fold: Column) -> DataFrame:
        return texts.withColumn("lang", concat(fold.cast("string"), "lang"))

    scores = perplexities(
        with_fold_prefix(doc_fold), train(with_fold_prefix(1 - doc_fold), order)
    )
    return scores.withColumn("lang", substr("lang", lit(2)))


def classify(
    docs: DataFrame, model: NgramModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return ``perplexities`` with a per-language ``threshold`` and a per-document ``kept`` flag.

    The threshold is the ``keep_quantile`` of the language's ``held_out_perplexities``, so
    low-quality text in ``docs`` cannot affect it. Log perplexities are quantised to 0.001 bits to
    bound the memory used by the exact quantile. Unless both folds have trusted text, the threshold
    is 256, the uniform baseline. Documents that tie with the threshold are kept, including those
    in languages missing from the model. Empty texts are never kept.
    """
    millibits = F.round(1000 * log2("perplexity"))
    quantile = ceil(percentile(millibits, keep_quantile)).alias("limit")
    held_out = held_out_perplexities(model.trusted, model.order)
    thresholds = materialise(held_out.groupBy("lang").agg(quantile), "limits")
    scores = materialise(perplexities(docs, model), "perplexities")
    threshold = coalesce("limit", F.round(1000 * log2(lit(SYMBOLS))))
    return broadcast_or_salted_join(
        scores, thresholds, ["lang"], ["doc_id", "perplexity"], "left"
    ).select(
        *scores.columns,
        F.pow(2, (threshold + 0.5) / 1000).alias("threshold"),
        coalesce(millibits <= threshold, lit(False)).alias("kept"),
    )


def _group_by_block(rows: DataFrame) -> GroupedData:
    """Group by block, partitioning blocks round-robin to avoid the skew of hash partitioning."""
    return rows.repartitionById(get_shuffle_partitions(rows), "block").groupBy("block")


def _language_and_text() -> list[Column]:
    return [or_empty("lang").alias("lang"), or_empty("text").alias("text")]


def _adjusted_counts(trusted_docs: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest-order n-grams and continuation counts for lower orders."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = (
                    batch["text"]
                    .filter(pc.equal(batch["lang"], lang))
                    .cast(pa.binary())
                )
                for chunk in iter_slices(texts, STEP_BYTES):
                    for ngrams in _iter_ngram_batches(texts[chunk].to_pylist(), order):
                        keys, n = np.unique(
                            ngrams[_is_predicted(ngrams)], return_counts=True
                        )
                        langs = pa.repeat(lang, len(keys))
                        yield pa.record_batch({"lang": langs, "key": keys, "n": n})

    ship_package()
    partials = trusted_docs.select(*_language_and_text()).mapInArrow(
        count_ngrams, "lang string, key long, n long"
    )
    counts = materialise(
        partials.groupBy("lang", "key").agg(F.sum("n").alias("n")), "longest-ngrams"
    )
    counts_by_order = [counts.withColumn("length", lit(order))]
    for length in reversed(range(1, order)):
        marker = 1 << 8 * length
        suffix_key = (col("key") % marker + marker).alias("key")
        counts = counts.groupBy("lang", suffix_key).agg(F.count("*").alias("n"))
        counts_by_order.append(counts.withColumn("length", lit(length)))
    return reduce(DataFrame.union, counts_by_order)


def _discounts(n: Column) -> Column:
    """Build an aggregate that estimates the three discounts from the counts of counts 1 to 4."""
    count_freqs = {count: count_if(n == count) for count in range(1, 5)}
    base = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    discounts = []
    for count, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = count - (count + 1) * base * try_divide(
            count_freqs[count + 1], count_freqs[count]
        )
        discounts.append(
            when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return array(*discounts)


def _iter_ngram_batches(texts: Iterable[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram key at every position of the concatenated texts, in bounded batches.

    With padding, each text occupies its byte length plus ``order`` positions.
    """
    data = b"".join(START * (order - 1) + text + END for text in texts) + START * 8
    windows = np.ndarray(len(data) - 8, ">u8", data, strides=(1,))
    for offset in range(0, len(windows), STEP_BYTES):
        ngrams = windows[offset : offset + STEP_BYTES] >> (64 - 8 * order)
        yield ngrams.view(np.int64) | 1 << 8 * order


def _is_predicted(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & 0xFF != START[0]


def _iter_suffix_keys(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    for length in range(1, order + 1):
        marker = 1 << 8 * length
        yield ngrams & marker - 1 | marker


def _distinct(keys: np.ndarray) -> np.ndarray:
    return pc.unique(keys).to_numpy()


def _distinct_ngrams(texts: pa.ChunkedArray, order: int) -> np.ndarray:
    unique_ngrams = np.empty(0, np.int64)
    for chunk in iter_slices(texts, STEP_BYTES):
        for ngrams in _iter_ngram_batches(unpack_texts(texts[chunk]), order):
            unique_ngrams = _distinct(np.concatenate([unique_ngrams, ngrams]))
    return unique_ngrams[_is_predicted(unique_ngrams)]


def _required_model_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    keys = np.concatenate(
        [_distinct(suffixes) for suffixes in _iter_suffix_keys(ngrams, order)]
    )
    return np.sort(np.concatenate([keys, -_distinct(keys >> 8)]))


def _score_texts(
    texts: pa.ChunkedArray, model: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte length and total surprisal in bits, given the relevant model rows."""
    keys = np.append(model["key"].to_numpy(), np.iinfo(np.int64).max)
    weights = np.append(model["weight"].to_numpy().astype(float), 0)

    def get_weights(lookup_keys: np.ndarray, default: float) -> np.ndarray:
        positions = np.searchsorted(keys, lookup_keys)
        return np.where(keys[positions] == lookup_keys, weights[positions], default)

    def compute_surprisal(ngrams: np.ndarray) -> np.ndarray:
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        probability = 1 / SYMBOLS
        for suffixes in _iter_suffix_keys(distinct, order):
            probability = (
                get_weights(suffixes, 0)
                + get_weights(-(suffixes >> 8), 1) * probability
            )
        return (-np.log2(probability) * _is_predicted(distinct))[
            encoded.indices.to_numpy()
        ]

    sizes = np.zeros(len(texts), np.int64)
    bits = np.zeros(len(texts))
    for chunk in iter_slices(texts, STEP_BYTES):
        unpacked = list(unpack_texts(texts[chunk]))
        sizes[chunk] = [len(text) for text in unpacked]
        offsets = np.cumsum([0, *(sizes[chunk] + order)])
        for ngrams in _iter_ngram_batches(unpacked, order):
            cumulative_bits = np.concatenate([[0], compute_surprisal(ngrams).cumsum()])
            bits[chunk] += np.diff(cumulative_bits[offsets.clip(0, len(ngrams))])
            offsets -= len(ngrams)
    return sizes, bits

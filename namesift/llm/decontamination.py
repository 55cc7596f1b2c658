"""Detection of benchmark contamination in training text, including edited or reworded items.

Rare word n-grams from the items serve as *seeds*. The passage around each seed hit in a document is
aligned with the item word by word (Smith and Waterman, 1981). Case and punctuation are ignored.

An n-gram is rare if its words are unlikely to co-occur by chance. Its actual corpus frequency is
deliberately ignored, since filtering on it would hide the items that have leaked most.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    lower,
    median,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from namesift.llm.columns import indices, let, or_empty, row_key, unique_column_name
from namesift.llm.tasks import arrow_function
from namesift.operators.skew import broadcast_if_small, broadcast_or_salted_join
from namesift.workspace import materialise

MATCH, MISMATCH, GAP = 2, -1, -1

# Approximate number of seeds per broadcast block. Each seed is a row of four numbers.
BLOCK_SEEDS = 2_000_000

# Match a word, or a single character in scripts written without spaces.
_UNSPACED = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_WORD = rf"[{_UNSPACED}]|[\pL\pM\pN&&[^{_UNSPACED}]]+"

# Discount word counts: a word seen once in the benchmark is usually far rarer than its count implies.
_COUNT_DISCOUNT = 0.9


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for seed selection and matching.

    Seeds are n-grams of ``seed_words`` words whose probability, estimated from benchmark word
    frequencies, is at most ``seed_chance``. The rarer half of each item's n-grams always qualifies.

    A match must score at least as high as an exact match of ``copied_share`` of the item's words.
    That word count is clamped between ``fewest_words`` and ``enough_words``, then capped at the
    item's length. Items shorter than a seed never match.
    """

    seed_words: int = 3
    seed_chance: float = 1e-7
    copied_share: float = 0.5
    fewest_words: int = 8
    enough_words: int = 13


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Flag whether each document is ``contaminated``, and count its matching items (``n_items``).

    The best match is described by ``item_id``, ``score``, ``similarity`` (1 for an exact match of
    the whole item) and ``end_word``, its exclusive end offset in the document's words; all are
    null for a clean document. Items (``item_id``, ``text``) with the same words are deduplicated,
    keeping the smallest id. Ties between matches also go to the smallest id.
    """
    sort_key = struct(
        "similarity", "score", bitwise_not("item_id"), "end_word", "item_id"
    )
    matches_by_doc = (
        _find_benchmark_matches(docs, benchmark, config)
        .groupBy("document")
        .agg(count_distinct("item").alias("n_items"), F.max(sort_key).alias("best"))
    )
    keyed_docs = docs.select("doc_id", row_key("doc_id", "text").alias("document"))
    return keyed_docs.join(matches_by_doc, "document", "left").select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *[f"best.{name}" for name in ("item_id", "score", "similarity", "end_word")],
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain a match for any benchmark item, preserving all input columns."""
    join_key = unique_column_name(docs, "document")
    matches = _find_benchmark_matches(docs, benchmark, config).select(
        col("document").alias(join_key)
    )
    contaminated_keys = broadcast_if_small(
        materialise(matches.distinct(), "contaminated")
    )
    return docs.join(
        contaminated_keys, row_key("doc_id", "text") == col(join_key), "left_anti"
    )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best Smith-Waterman score and the alignment's exclusive end offset in the passage."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_costs)
    best_scores = np.zeros_like(gap_costs)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so one cumulative maximum handles all horizontal gaps.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return one row per ``document`` passage whose alignment with an ``item`` meets the score threshold."""
    items = materialise(
        benchmark.groupBy(_words(or_empty("text")).alias("words"))
        .agg(F.min(col("item_id").cast("long")).alias("item_id"))
        .withColumn("item", xxhash64("words")),
        "items",
    )
    texts = docs.select(
        row_key("doc_id", "text").alias("document"), or_empty("text").alias("text")
    )
    hits = _find_seed_hits(
        texts, materialise(_select_rare_seeds(items, config), "seeds"), config
    )
    pairs = broadcast_or_salted_join(
        _extract_candidate_passages(texts, hits), items, ["item"], ["document", "start"]
    )

    length = size("words")
    target_words = least(config.copied_share * length, lit(config.enough_words))
    required_words = least(length, greatest(target_words, lit(config.fewest_words)))
    candidates = pairs.filter(
        length - size(array_except("words", "passage")) >= required_words
    )
    aligned = candidates.select(
        "*", inline(array(_align_passage(col("words"), col("passage"))))
    )
    return aligned.filter(col("score") >= MATCH * required_words).select(
        "document",
        "item",
        "item_id",
        "score",
        (col("score") / (MATCH * length)).alias("similarity"),
        (col("start") + col("end")).alias("end_word"),
    )


def _words(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _select_rare_seeds(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each rare n-gram's hash (``seed``), its ``item``, the item's ``length`` and its ``offset``."""
    total_words = items.agg(F.sum(size("words"))).first()[0] or 1
    words = items.select(
        "item",
        size("words").alias("length"),
        posexplode("words").alias("offset", "word"),
    )
    word_counts = materialise(
        words.groupBy("word").agg(count("*").alias("n")), "word-counts"
    )
    with_counts = broadcast_or_salted_join(
        words, word_counts, ["word"], ["item", "offset"]
    )

    item_window = Window.partitionBy("item")
    ordered_window = item_window.orderBy("offset")
    ngram_words = [
        lead("word", step).over(ordered_window) for step in range(config.seed_words)
    ]
    word_log_prob = log((col("n") - _COUNT_DISCOUNT) / total_words)
    ngrams = with_counts.withColumns(
        {
            "seed": xxhash64(*ngram_words),
            "log_chance": F.sum(word_log_prob).over(
                ordered_window.rowsBetween(0, config.seed_words - 1)
            ),
        }
    ).filter(col("offset") + config.seed_words <= col("length"))
    max_log_prob = greatest(
        median("log_chance").over(item_window), lit(math.log(config.seed_chance))
    )
    rare_ngrams = ngrams.withColumn("limit", max_log_prob).filter(
        col("log_chance") <= col("limit")
    )
    return rare_ngrams.select("seed", "item", "length", "offset")


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, config: SearchConfig
) -> DataFrame:
    """Find the ``document`` and position (``at``) of each seed hit without shuffling the n-grams."""

    def hash_ngrams(words: Column) -> Column:
        return transform(
            indices(size(words) - config.seed_words + 1),
            lambda start: xxhash64(
                *[words[start + step] for step in range(config.seed_words)]
            ),
        )

    ngrams = texts.select(
        "document", let(_words(col("text")), hash_ngrams).alias("grams")
    )
    exploded = ngrams.select("document", posexplode_outer("grams").alias("at", "seed"))
    num_blocks = seeds.count() // BLOCK_SEEDS + 1
    block_id = pmod(xxhash64("item", "offset"), lit(num_blocks))
    block_hits = [
        exploded.join(broadcast(seeds.filter(block_id == i)), "seed")
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_hits)


def _extract_candidate_passages(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Group hits on nearby diagonals and extract the span the item would cover, padded on both sides."""
    diagonal = col("at") - col("offset")
    length = col("length")
    start = greatest(F.min(diagonal) - length, lit(0))
    spans = hits.groupBy("document", "item", "length", floor(diagonal / length)).agg(
        start.alias("start"), (F.max(diagonal) + 2 * length - start).alias("size")
    )
    spans_by_doc = spans.groupBy("document").agg(
        collect_set(struct("item", "start", "size")).alias("stretches")
    )

    def slice_passages(words: Column) -> Column:
        return transform(
            "stretches",
            lambda span: span.withField(
                "passage", F.slice(words, span.start + 1, span["size"])
            ),
        )

    passages = inline(let(_words(col("text")), slice_passages))
    return texts.join(materialise(spans_by_doc, "stretches"), "document").select(
        "document", passages
    )


def _align_passage(item: Column, passage: Column) -> Column:
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            local_alignment(
                item_words.values.to_numpy(), passage_words.values.to_numpy()
            )
            for item_words, passage_words in zip(items, passages)
        ]
        return pa.array(alignments, pa.struct({"score": pa.int64(), "end": pa.int64()}))

    return arrow_function(align, "score long, end long")(item, passage)

"""Predefined jobs that run each operator with standard settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from namesift.llm import kneser_ney
from namesift.llm.bpe import BytePairEncoding
from namesift.llm.decontamination import detect_contamination
from namesift.llm.line_dedup import remove_repeated_runs
from namesift.llm.line_rules import clean_lines
from namesift.llm.near_duplicates import find_near_duplicate_groups
from namesift.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from namesift.llm.style_tree import extract_main_text
from namesift.llm.token_shards import TokenShards, write_token_shards
from namesift.llm.warc import build_page_index, read_archives, write_archives
from namesift.sources.tables import table_path
from namesift.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on those labelled only high-quality and non-toxic."""
    docs = read(spark, data_dir, "documents", "doc_id", "lang", "text")
    labels = read(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    return kneser_ney.classify(
        docs, kneser_ney.train(kneser_ney.filter_trusted_documents(docs, labels))
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back and checksum each document's ids."""
    shard_dir = new_scratch_path(spark, "token-shards")
    write_token_shards(
        _texts(spark, data_dir),
        shard_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    stored_docs = TokenShards(spark, shard_dir).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, with a digest of spans matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    return find_near_duplicate_groups(_texts(spark, data_dir), shingle_words=2)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level cleaning metrics for each document, and whether it is kept."""
    return clean_lines(_texts(spark, data_dir)).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    encoding = BytePairEncoding(spark, get_tokenizer_path(BYTE_TOKENIZER))
    encoded = _texts(spark, data_dir).select(
        "doc_id", encoding.encode(col("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(encoding.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_runs(_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and identify the matching item."""
    benchmark = read(spark, data_dir, "benchmark", "item_id", "text")
    return detect_contamination(_texts(spark, data_dir), benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(_read_pages(spark, data_dir)).withColumn(
        "n_chars", length("text").cast("long")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back and build a page index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(_read_pages(spark, data_dir), archive_dir)
    return build_page_index(read_archives(spark, archive_dir, strict=True))


JOBS = (
    perplexity_filter,
    token_shards,
    secret_spans,
    near_duplicates,
    line_quality,
    bpe_round_trip,
    repeated_lines,
    benchmark_contamination,
    page_texts,
    page_archives,
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents", "doc_id", "text")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "pages", "page_id", "url", "html")

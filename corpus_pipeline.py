"""From raw documents to token ids: clean, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last return ``COLUMNS``; extra input columns are ignored. Null ids, languages and sources pass
through, null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from namesift.llm.bpe import BytePairEncoding
from namesift.llm.decontamination import decontaminate
from namesift.llm.jobs import BYTE_TOKENIZER, read, get_tokenizer_path
from namesift.llm.line_dedup import remove_repeated_runs
from namesift.llm.line_rules import clean_lines
from namesift.llm.near_duplicates import drop_near_duplicates
from namesift.shared_path import fail_if_exists
from namesift.workspace import discard, materialise

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, repetitive or heavily filtered."""
    return _recompute_n_chars(clean_lines(docs.select(*COLUMNS)).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop the documents this leaves empty."""
    return _recompute_n_chars(
        remove_repeated_runs(docs.select(*COLUMNS)).filter(~col("emptied"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(
        docs.select(*COLUMNS), read(spark, sf_dir, "benchmark", "item_id", "text")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``; ``round_trip`` is true if they decode to the original."""
    tokenizer = BytePairEncoding(spark, get_tokenizer_path(BYTE_TOKENIZER))
    encoded = docs.select(*COLUMNS).withColumn("ids", tokenizer.encode(col("text")))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (tokenizer.decode(col("ids")) == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output."""
    docs = read(spark, sf_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialise(stage(spark, docs, sf_dir), name)
        discard(previous_docs)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    fail_if_exists(spark, args.output)
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Read and write suffix scores as text files of ``(suffix,entropy)`` lines."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
)

from namesift.shared_path import fail_if_exists
from namesift.workspace import cached

logger = logging.getLogger(__name__)

# The last comma is the field delimiter, so a suffix can contain commas and parentheses.
_LINE_PATTERN = r"(?s)\A\((.*),([^,]+)\)\z"


def write_scores(scores_df: DataFrame, output_dir: str) -> None:
    """Write scores in parallel to a directory that must not already exist.

    Suffixes containing a line break cannot be written as a single line and are dropped.
    """
    fail_if_exists(scores_df.sparkSession, output_dir)
    scores_df.filter(_is_single_line()).select(_format_line()).write.text(output_dir)


def write_ranking(ranking_df: DataFrame, output_dir: str) -> None:
    """Write a small ranking to a single file, sorted by ``rank``.

    Log a warning for each suffix dropped because it contains a line break.
    """
    with cached(ranking_df.coalesce(1)) as coalesced_df:
        write_scores(coalesced_df.sortWithinPartitions("rank"), output_dir)
        for row in coalesced_df.filter(~_is_single_line()).collect():
            logger.warning(
                "rank %d is not saved: %r holds a line break", row.rank, row.suffix
            )


def read_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read scores into ``suffix`` and ``entropy`` columns. Malformed lines raise an error."""
    line = col("value")
    entropy = regexp_extract(line, _LINE_PATTERN, 2).try_cast("double")
    parse_error = raise_error(concat(lit("not a (suffix,entropy) line: "), line))
    return spark.read.text(input_dir).select(
        regexp_extract(line, _LINE_PATTERN, 1).alias("suffix"),
        coalesce(entropy, parse_error).alias("entropy"),
    )


def _is_single_line() -> Column:
    return ~col("suffix").contains("\n") & ~col("suffix").contains("\r")


def _format_line() -> Column:
    return concat(lit("("), "suffix", lit(","), col("entropy").cast("string"), lit(")"))

"""Top-N rankings, overall and per group. Neither sorts all rows in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from namesift.functions.information import round_score

RANKING_LENGTH = 10

Order = Sequence[Column | str]


def top(
    df: DataFrame, sort_cols: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows by ``sort_cols``, numbered from 1 in a leading ``rank_col``."""
    top_rows = df.orderBy(*sort_cols).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so skewed groups are not a problem.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def entropy_sort_order() -> Order:
    """Return the sort order for suffix rankings: entropy descending, then suffix in byte order."""
    return [round_score("entropy").desc(), col("suffix")]


def top_suffixes(scores: DataFrame, limit: int = RANKING_LENGTH) -> DataFrame:
    """Return the suffixes with the highest entropy, with their ``rank``."""
    return top(scores, entropy_sort_order(), limit)

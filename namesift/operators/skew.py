"""Utilities for joins and aggregations on skewed keys.

DNS traffic is heavily skewed: a single name, suffix or gateway often dominates. Window functions
and regular joins send all rows for a key to one task. These helpers instead add a *salt*, a hash of
the columns that distinguish rows within a key, and shuffle on key and salt. Only the (key, salt)
pairs present in the data are generated, so rare keys add no overhead. Salts are deterministic per
row, so task retries produce the same result. Exact duplicates therefore share a salt: pre-aggregate
them before the join, or rely on skew handling in adaptive query execution (AQE).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

SALT = "salt"

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 4
MIN_SALTS = 128

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20

ROWS_PER_CHUNK = 50_000

Aggregate = Callable[[Column | str], Column]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a ``SALT`` column that can distribute one key across all shuffle partitions."""
    salt_bits = (
        max(MIN_SALTS, SALTS_PER_PARTITION * get_shuffle_partitions(rows)) - 1
    ).bit_length()
    return rows.withColumn(SALT, xxhash64(*salt_cols).bitwiseAND((1 << salt_bits) - 1))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregations: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null ``keys``.

    Each aggregation is a (function, input column) pair. The function must be able to merge its
    own partial results, as ``sum``, ``min`` and ``max`` can.
    """
    salted = with_salt(rows, salt_cols)
    partial_totals = salted.groupBy(*keys, SALT).agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [*keys, SALT]).drop(SALT)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, with a table that may be too large to broadcast.

    ``how`` must be ``inner`` or a left join type. ``condition`` is an additional join predicate.
    """
    salted = with_salt(rows, salt_cols)
    replicated = salted.select(*keys, SALT).distinct().join(other, [*keys])
    return _join(salted, replicated, [*keys, SALT], how, condition).drop(SALT)


def broadcast_or_salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Broadcast join the materialised table ``other`` if it fits, else use ``salted_join``."""
    if fits_broadcast(other):
        return _join(rows, broadcast(other), keys, how, condition)
    return salted_join(rows, other, keys, salt_cols, how, condition)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it fits. Use for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Eagerly check whether the row count and size as text are within the broadcast limits."""
    size_bytes = coalesce(F.sum(octet_length(struct("*").cast("string"))), lit(0))
    return (
        df.count() <= MAX_BROADCAST_ROWS
        and df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES
    )


def repeat_rows(rows: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times, adding a zero-based index in ``index_col``.

    Copies are generated in chunks so that expanding a single row can span multiple tasks.
    """
    rows = rows.withColumn("times", times.cast("long")).filter(col("times") > 0)
    last_index = col("times") - 1
    chunks = rows.withColumn(
        "stretch", explode(sequence(lit(0), last_index, lit(ROWS_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    indices = sequence(
        "stretch", least(col("stretch") + ROWS_PER_CHUNK - 1, last_index)
    )
    return repartitioned.withColumn(index_col, explode(indices)).drop(
        "times", "stretch"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, [*keys], how)
    key_aliases = {key: f"other_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())

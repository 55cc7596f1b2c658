"""Frequency tables and entropy of arbitrary columns, overall or per group.

Entropy is computed in two aggregations, first by value and then by group. Both use partial
aggregation before the shuffle, so neither a skewed value nor a skewed group overloads a task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from namesift.functions.information import entropy_of_counts, sum_or_zero

Keys = Sequence[Column | str]


def count_frequencies(
    df: DataFrame, keys: Keys, weight: str | None = None
) -> DataFrame:
    """Count ``packets`` for each distinct value of ``keys``, including null.

    If ``weight`` is given, sum that column instead of counting rows.
    """
    packet_count = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(packet_count.alias("packets"))


def summarise_frequencies(
    counts: DataFrame, group_cols: Keys = (), values: str = "names", *extra_aggs: Column
) -> DataFrame:
    """Aggregate a frequency table into ``packets``, a distinct count and ``entropy`` per group.

    ``values`` names the distinct count column. Without ``group_cols`` the result has exactly one
    row, which holds zeros if the table is empty.
    """
    return counts.groupBy(*group_cols).agg(
        sum_or_zero("packets").alias("packets"),
        F.count("*").alias(values),
        entropy_of_counts("packets").alias("entropy"),
        *extra_aggs,
    )


def entropy(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    values: str = "names",
    weight: str | None = None,
) -> DataFrame:
    """Compute the joint entropy of ``value_cols`` per group; see ``summarise_frequencies``."""
    return summarise_frequencies(
        count_frequencies(df, [*group_cols, *value_cols], weight), group_cols, values
    )


def compute_entropies(
    df: DataFrame,
    variables: Mapping[str, Sequence[str]],
    group_cols: Sequence[str] = (),
    *,
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute the entropies of several variables, each of one or more columns, in a single pass.

    Returns ``<variable>_packets``, ``<variable>_values`` and ``<variable>_entropy`` per group.
    With ``skip_nulls``, each variable ignores rows in which any of its columns is null.
    """
    columns = list(
        dict.fromkeys(name for value_cols in variables.values() for name in value_cols)
    )
    counts = df.groupingSets(
        [[*group_cols, *value_cols] for value_cols in variables.values()],
        *group_cols,
        *columns,
    ).agg(F.count("*").alias("packets"), F.grouping_id().alias("left_out"))
    aggs = []
    for variable, value_cols in variables.items():
        grouping_id = sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in value_cols
        )
        is_included = col("left_out") == grouping_id
        for name in value_cols if skip_nulls else ():
            is_included &= col(name).isNotNull()
        count = when(is_included, col("packets"))
        aggs += [
            sum_or_zero(count).alias(f"{variable}_packets"),
            F.count(count).alias(f"{variable}_values"),
            entropy_of_counts(count).alias(f"{variable}_entropy"),
        ]
    return counts.groupBy(*group_cols).agg(*aggs)

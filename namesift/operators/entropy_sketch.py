"""A fixed-size, mergeable sketch for estimating entropy.

Names are hashed to the interval [0, 1). Level 0 is a histogram of that whole interval, level 1 a
histogram of its lower half with cells half as wide, level 2 of its lowest quarter, and so on. A
name is counted only in its deepest level, since the coarser levels can be derived by summing.

Level 0 underestimates the true entropy because of hash collisions. Each further level measures,
on a sample of the cells, how much of the lost entropy is recovered by splitting cells in half, and
is scaled by its inverse sampling rate (a recursive sketch; Braverman and Ostrovsky, 2010).
Splitting a cell with one dominant name recovers almost nothing, so heavy hitters add no sampling
noise.

Two dominant names collide with probability 1 in 16,384, which would lose up to one bit. A sketch
therefore holds three independently hashed replicas, and the estimate is their median. The error is
typically within 0.05 bits, and such a pair affects the median about once in a hundred million.

A sketch is a list of counters. It is built by an ordinary aggregation, merged by addition, and
does not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    median,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from namesift.functions.information import entropy_from_sums, n_log_n, sum_or_zero
from namesift.operators.entropy import count_frequencies

COUNTERS_PER_LEVEL = 8192
NUM_LEVELS = 32
NUM_REPLICAS = 3
MAX_COUNTERS = NUM_REPLICAS * NUM_LEVELS * COUNTERS_PER_LEVEL

# A level with fewer occupied cells corrects under 0.02 bits and would add more noise than that.
MIN_SAMPLED_CELLS = 128


def build_sketches(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one sketch of ``value_col`` per group, stored in the ``counters`` column."""
    replicated = df.withColumn("copy", explode(lit(list(range(NUM_REPLICAS)))))
    hashed = xxhash64("copy", value_col)
    level_bits = shiftrightunsigned(hashed, 32).bitwiseOR(1 << NUM_LEVELS - 1)
    level = bit_count(level_bits.bitwiseAND(-level_bits) - 1)
    cell = level * COUNTERS_PER_LEVEL + pmod(hashed, lit(COUNTERS_PER_LEVEL))
    return _collect_counters(
        count_frequencies(
            replicated, [*group_cols, "copy", cell.cast("int").alias("cell")]
        ),
        group_cols,
    )


def merge(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group, giving the same result as sketching their combined input rows."""
    counters = sketches.select(*group_cols, inline("counters"))
    return _collect_counters(
        count_frequencies(counters, [*group_cols, "copy", "cell"], "packets"),
        group_cols,
    )


def estimate_entropy(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``packets`` count and ``entropy_estimate`` from each group's sketches."""
    deepest_level = floor(col("cell") / COUNTERS_PER_LEVEL).cast("int")
    counters = sketches.select(*group_cols, inline("counters")).withColumn(
        "level", explode(sequence(lit(0), deepest_level))
    )
    level = col("level")
    deepest_position = COUNTERS_PER_LEVEL + col("cell") % COUNTERS_PER_LEVEL
    position = call_function("shiftright", deepest_position, deepest_level - level)
    split_cells = counters.groupBy(
        *group_cols, "copy", "level", shiftright(position, 1)
    ).agg(
        sum_or_zero(when(position % 2 == 0, col("packets"))).alias("lower"),
        sum_or_zero(when(position % 2 == 1, col("packets"))).alias("upper"),
        count("*").alias("counters"),
    )

    lower = col("lower")
    upper = col("upper")
    is_base_level = level == 0
    unsplit_term = when(is_base_level, 0.0).otherwise(n_log_n(lower + upper))
    level_stats = split_cells.groupBy(*group_cols, "copy", "level").agg(
        F.sum(when(is_base_level, lower + upper)).alias("packets"),
        F.sum("counters").alias("counters"),
        F.sum(n_log_n(lower) + n_log_n(upper) - unsplit_term).alias("logs"),
        count("*").alias("cells"),
    )
    total = sum_or_zero("packets")
    n_log_n_sum = greatest(F.sum(col("logs") * F.pow(2.0, level)), lit(0.0))
    replica_estimates = (
        level_stats.filter(is_base_level | (col("cells") >= MIN_SAMPLED_CELLS))
        .groupBy(*group_cols, "copy")
        .agg(
            total.alias("packets"),
            entropy_from_sums(total, F.max("counters"), n_log_n_sum).alias("bits"),
        )
    )
    return replica_estimates.groupBy(*group_cols).agg(
        coalesce(F.max("packets"), lit(0)).alias("packets"),
        coalesce(median("bits"), lit(0.0)).alias("entropy_estimate"),
    )


def _collect_counters(counters: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sorted_counters = sort_array(collect_list(struct("copy", "cell", "packets")))
    return counters.groupBy(*group_cols).agg(sorted_counters.alias("counters"))

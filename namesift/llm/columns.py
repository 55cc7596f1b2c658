"""Column expressions for processing a text's words and lines within a single row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(column: str) -> Column:
    """Replace nulls in a text column with an empty string."""
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(*columns: str) -> Column:
    """Build a non-null join key that sorts by the first column and includes a hash of the others.

    Used to join results back to rows with null or duplicate ids.
    """
    return struct(
        col(columns[0]).cast("long").alias("id"),
        xxhash64(*map(or_empty, columns[1:])).alias("content"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    empty_array = array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array.

    Appending to an array copies it, which would take quadratic time. Instead, use square-root
    decomposition: each sum combines the totals of the preceding blocks with one partial block.
    """

    def compute_sums(values: Column) -> Column:
        block_size = ceil(sqrt(size(values) + 1)).cast("int")

        def prefix_sum_at(index: Column, block_sums: Column) -> Column:
            full_blocks = (index / block_size).cast("int")
            partial_block = F.slice(
                values, full_blocks * block_size + 1, index % block_size + 1
            )
            return total(F.slice(block_sums, 1, full_blocks)) + total(partial_block)

        return let(
            transform(
                indices(block_size),
                lambda i: total(F.slice(values, i * block_size + 1, block_size)),
            ),
            lambda block_sums: transform(
                values, lambda _, index: prefix_sum_at(index, block_sums)
            ),
        )

    return let(numbers, compute_sums)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of how many downstream filters use its fields.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct_col)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

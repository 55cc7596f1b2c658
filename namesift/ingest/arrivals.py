"""Split a table into daily batches by arrival date."""

from collections.abc import Iterator
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from namesift.functions.clock import DAY, utc_day


def split_by_arrival_date(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield a ``(date, batch)`` pair for each UTC date of ``arrived_at``, in ascending order."""
    days = df.select(utc_day("arrived_at")).distinct().collect()
    for (day,) in sorted(days):
        start = datetime.combine(day, time(), UTC)
        yield day, df.filter(
            (col("arrived_at") >= start) & (col("arrived_at") < start + DAY)
        )

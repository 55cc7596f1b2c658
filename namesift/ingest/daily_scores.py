"""Maintain a table of daily suffix entropy, recomputing past days for late-arriving captures.

Entropy is not additive, so each day's name counts are stored alongside its scores.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from namesift.functions.clock import utc_day
from namesift.operators.entropy import summarise_frequencies
from namesift.operators.suffixes import name_counts
from namesift.sources.store import Store, Table

DAILY_NAME_COUNTS = Table(
    "daily_names",
    {
        "day": "date",
        "suffix": "string",
        "name": "string",
        "packets": "bigint",
        "load": "date",
    },
    partition="day",
)
DAILY_SCORES = Table(
    "daily_scores",
    {
        "day": "date",
        "suffix": "string",
        "packets": "bigint",
        "names": "bigint",
        "entropy": "double",
        "last_load": "date",
    },
    partition="day",
)


def apply_daily_load(packets: DataFrame, store_dir: str, load_date: date) -> bool:
    """Load the packets that arrived on ``load_date`` and rescore only the affected days.

    Idempotent: returns True if the store was updated, or False if the load was already applied.
    """
    store = Store(packets.sparkSession, store_dir)
    if store.has(load_date):
        return False
    new_counts = name_counts(packets.withColumn("day", utc_day("ts")), by=["day"])
    affected_days = store.append(
        DAILY_NAME_COUNTS, new_counts.withColumn("load", lit(load_date))
    )
    counts = (
        store.read(DAILY_NAME_COUNTS, affected_days)
        .groupBy("day", "suffix", "name")
        .agg(F.sum("packets").alias("packets"), F.max("load").alias("load"))
    )
    last_load = F.max("load").alias("last_load")
    store.replace(
        DAILY_SCORES,
        summarise_frequencies(counts, ["day", "suffix"], "names", last_load),
    )
    store.commit(load_date)
    return True

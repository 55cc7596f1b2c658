"""Persist name frequencies so that entropy can be computed without rescanning old packets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from namesift.operators.traffic import with_name_and_suffix
from namesift.sources.store import Store, Table

NAME_COUNTS = Table(
    "name_counts",
    {
        "name": "string",
        "suffix": "string",
        "packets": "bigint",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "batches": "bigint",
    },
    merge={"packets": F.sum, "first_ts": F.min, "last_ts": F.max, "batches": F.sum},
)


def aggregate_name_counts(packets: DataFrame) -> DataFrame:
    """Aggregate a batch of packets into rows matching the ``NAME_COUNTS`` schema."""
    return (
        with_name_and_suffix(packets)
        .groupBy("name", "suffix")
        .agg(
            count("*").alias("packets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            lit(1).cast("long").alias("batches"),
        )
    )


def merge_name_counts(packets: DataFrame, store_dir: str, batch_id: object) -> bool:
    """Upsert a batch's name counts into the store, unless ``batch_id`` is already committed.

    Returns whether the store was updated. Batches can be merged in any order.
    """
    store = Store(packets.sparkSession, store_dir)
    if store.has(batch_id):
        return False
    store.upsert(NAME_COUNTS, aggregate_name_counts(packets))
    store.commit(batch_id)
    return True

"""Sessionize client queries and score each session by the entropy of its query names.

Spark's session windows would collect all names of a session in one state row, and a gateway's
session never ends. This job instead uses time buckets (the ``cell`` column) as wide as the session
gap. A bucket cannot span two sessions, so sessionization needs only each bucket's first and last
timestamps, and the name counts stay distributed until their session closes. The counts are
partitioned by period, and a batch reads only the partitions that overlap the sessions it closes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, floor, lag, unix_micros, when

from namesift.functions.clock import to_micros, micros_between, time_bucket
from namesift.operators.entropy import entropy
from namesift.operators.skew import broadcast_or_salted_join
from namesift.operators.traffic import filter_client_queries
from namesift.sources.store import Store, Table
from namesift.streaming.job import StoreJob, earliest_on_time_micros, is_on_time
from namesift.workspace import cached

SESSION_GAP = timedelta(minutes=30)

_BUCKETS_PER_PERIOD = 12

_BUCKET_KEY = ["src", "cell"]
_SESSION_KEY = ["src", "session_start", "session_end"]

TIME_BUCKETS = Table(
    "cells",
    {
        "src": "string",
        "cell": "bigint",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "is_open": "boolean",
    },
)
BUCKET_NAME_COUNTS = Table(
    "cell_names",
    {
        "src": "string",
        "cell": "bigint",
        "dns_qname": "string",
        "packets": "bigint",
        "period": "int",
    },
    partition="period",
)
SESSIONS = Table(
    "sessions",
    {
        "src": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "queries": "bigint",
        "names": "bigint",
        "entropy": "double",
    },
)


class ClientSessions(StoreJob):
    """Appends each session and evicts its state once no on-time query can extend it."""

    columns = ("src", "dns_is_response", "dns_qname")

    def apply(self, batch: DataFrame, store: Store) -> None:
        watermark = earliest_on_time_micros(batch)
        if watermark is None:
            return
        queries = filter_client_queries(batch.filter(is_on_time()))
        batch_counts = queries.groupBy(
            "src", time_bucket("ts", SESSION_GAP).alias("cell"), "dns_qname"
        ).agg(
            count("*").alias("packets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        with cached(batch_counts):
            closed_buckets = _update_session_cells(
                store, batch_counts, watermark
            ).filter(~col("is_open"))
            period = floor(col("cell") / _BUCKETS_PER_PERIOD).cast("int")
            periods = closed_buckets.agg(collect_set(period)).first()[0]
            new_counts = batch_counts.withColumn("period", period).select(
                *BUCKET_NAME_COUNTS.columns
            )
            name_counts = store.take(
                BUCKET_NAME_COUNTS, set(map(BUCKET_NAME_COUNTS.partition_of, periods))
            ).union(new_counts)
            with cached(
                broadcast_or_salted_join(
                    name_counts, closed_buckets, _BUCKET_KEY, ["dns_qname"], "left"
                )
            ) as joined:
                is_closed = col("session_start").isNotNull()
                scores = entropy(
                    joined.filter(is_closed),
                    ["dns_qname"],
                    _SESSION_KEY,
                    weight="packets",
                )
                store.append(SESSIONS, scores.withColumnRenamed("packets", "queries"))
                store.append(
                    BUCKET_NAME_COUNTS,
                    joined.filter(~is_closed).hint("rebalance", "period"),
                )

    def result(self) -> DataFrame:
        return self.store().read(SESSIONS)


def _update_session_cells(
    store: Store, batch_counts: DataFrame, watermark: int
) -> DataFrame:
    """Store and return the time buckets of sessions that are open or close in this batch."""
    span_columns = [*_BUCKET_KEY, "first_ts", "last_ts"]
    spans = (
        store.read(TIME_BUCKETS)
        .filter("is_open")
        .select(span_columns)
        .union(batch_counts.select(span_columns))
    )
    is_open = unix_micros("session_end") + to_micros(SESSION_GAP) >= watermark
    store.replace(
        TIME_BUCKETS, _with_session_bounds(spans).withColumn("is_open", is_open)
    )
    return store.read(TIME_BUCKETS)


def _with_session_bounds(spans: DataFrame) -> DataFrame:
    """Merge the time spans in each bucket and add the session's start and end timestamps."""
    buckets = spans.groupBy(*_BUCKET_KEY).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    client_window = Window.partitionBy("src").orderBy("cell")
    session_window = Window.partitionBy("src", "session_start")
    within_gap = micros_between(
        lag("last_ts").over(client_window), "first_ts"
    ) <= to_micros(SESSION_GAP)
    return (
        buckets.withColumn("opens", when(within_gap, None).otherwise(col("first_ts")))
        .withColumn("session_start", F.max("opens").over(client_window))
        .withColumn("session_end", F.max("last_ts").over(session_window))
    )

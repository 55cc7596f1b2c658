"""Packet-level streaming jobs: deduplication and unanswered query detection."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from namesift.functions.clock import HOUR, to_micros, micros_between, time_bucket
from namesift.operators.lookups import (
    LOOKUP_KEY,
    RESPONSE_TIMEOUT,
    lookup_key_columns,
    is_matchable,
)
from namesift.operators.skew import with_group_totals
from namesift.sources.store import Store, Table
from namesift.sources.tables import to_ddl
from namesift.streaming.job import (
    StoreJob,
    WatermarkJob,
    after_watermark,
    earliest_on_time_micros,
    is_on_time,
)
from namesift.workspace import cached, ship_package

_PACKET_SCHEMA = {"file_name": "string", "packet_no": "bigint", "ts": "timestamp"}
_LOOKUP_KEY_SCHEMA = dict(zip(LOOKUP_KEY, ["int"] * 3 + ["string"] * 3))

# Each row is either one query or the timestamps of responses that may answer the queries in a time
# bucket (`cell`).
PENDING = Table(
    "pending",
    {
        "lookup": f"struct<{to_ddl(_LOOKUP_KEY_SCHEMA)}>",
        "cell": "bigint",
        **_PACKET_SCHEMA,
        "last_early": "timestamp",
        "first_late": "timestamp",
        "hour": "int",
    },
    partition="hour",
)
UNANSWERED = Table(
    "unanswered", {**_PACKET_SCHEMA, "src": "string", "dst": "string", "name": "string"}
)

_BUCKETS_PER_HOUR = HOUR // RESPONSE_TIMEOUT


class PacketDeduplication(WatermarkJob):
    """Deduplicates on-time DNS packets, appending each once even if the feed redelivers it."""

    columns = ("file_name", "packet_no", "src", "dns_qname")

    def packets(self) -> DataFrame:
        # Streaming deduplication has no map-side step, so all copies would shuffle to one task.
        df = super().packets()
        ship_package()
        return df.mapInArrow(_deduplicate_within_batches, df.schema)

    def transform(self, packets: DataFrame) -> DataFrame:
        dns_packets = packets.filter(after_watermark(col("dns_qname").isNotNull()))
        # Duplicates share an event time, and including it in the key lets Spark evict old state.
        deduplicated = dns_packets.dropDuplicates(["file_name", "packet_no", "ts"])
        return deduplicated.select("file_name", "packet_no", "ts", "src", "dns_qname")


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


class UnansweredQueries(StoreJob):
    """Appends each query once it is certain that no response followed it within the timeout.

    Event time is split into buckets as wide as the timeout. A query is answered if and only if the
    last response in its bucket does not precede it, or the first response in the next bucket is
    within the timeout. Responses are therefore aggregated to two timestamps per lookup key and
    bucket, while each pending query has its own row so that a hot key is spread across the cluster.
    A batch reads only the hourly partitions that contain closed buckets.
    """

    columns = (
        "file_name",
        "packet_no",
        "src",
        "dst",
        "src_port",
        "dst_port",
        "dns_txid",
        "dns_is_response",
        "dns_qname",
    )

    def apply(self, batch: DataFrame, store: Store) -> None:
        watermark = earliest_on_time_micros(batch)
        if watermark is None:
            return
        first_open = watermark // to_micros(RESPONSE_TIMEOUT) - 1
        partitions = {part.partition for part in store.parts(PENDING)}
        ready = [
            p
            for p in partitions
            if int(p.partition("=")[2]) * _BUCKETS_PER_HOUR < first_open
        ]
        is_closed = col("cell") < first_open
        with cached(
            store.take(PENDING, ready).unionByName(_build_pending_rows(batch))
        ) as pending:
            store.append(
                UNANSWERED, _find_unanswered_queries(pending.filter(is_closed))
            )
            store.append(PENDING, pending.filter(~is_closed).hint("rebalance", "hour"))

    def result(self) -> DataFrame:
        return self.store().read(UNANSWERED)


def _build_pending_rows(batch: DataFrame) -> DataFrame:
    is_response = col("dns_is_response")
    bucket_offset = col("back")
    keyed = batch.filter(is_on_time() & is_matchable()).withColumns(
        lookup_key_columns()
    )
    exploded = keyed.withColumn(
        "back", explode(sequence(lit(0), is_response.cast("int")))
    )
    pending = exploded.groupBy(
        struct(*LOOKUP_KEY).alias("lookup"),
        (time_bucket("ts", RESPONSE_TIMEOUT) - bucket_offset).alias("cell"),
        *[when(~is_response, col(name)).alias(name) for name in _PACKET_SCHEMA],
    ).agg(
        F.max(when(is_response & (bucket_offset == 0), col("ts"))).alias("last_early"),
        F.min(when(bucket_offset == 1, col("ts"))).alias("first_late"),
    )
    return pending.withColumn(
        "hour", floor(col("cell") / _BUCKETS_PER_HOUR).cast("int")
    )


def _find_unanswered_queries(closed_rows: DataFrame) -> DataFrame:
    response_aggs = {"early": (F.max, "last_early"), "late": (F.min, "first_late")}
    df = with_group_totals(
        closed_rows, ["lookup", "cell"], list(_PACKET_SCHEMA), **response_aggs
    )
    within_timeout = micros_between("ts", "late") <= to_micros(RESPONSE_TIMEOUT)
    is_answered = coalesce((col("early") >= col("ts")) | within_timeout, lit(False))
    endpoint_cols = [
        col("lookup.client").alias("src"),
        col("lookup.server").alias("dst"),
    ]
    unanswered = df.filter(col("ts").isNotNull() & ~is_answered)
    return unanswered.select(*_PACKET_SCHEMA, *endpoint_cols, "lookup.name").distinct()

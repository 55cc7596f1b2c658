"""Base classes for streaming jobs: input, event-time handling and query lifecycle.

A *feed* is a folder to which Parquet files of packets are added in arrival order.

Sensor clocks are unreliable. Jobs that evict old state therefore process only *on-time* rows,
those that arrived at most ``ALLOWED_LATENESS`` after their event time, and only these rows advance
the watermark. A clock that runs ahead can then never cause valid rows to be treated as late.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from namesift.functions.clock import HOUR, arrived_within, to_micros, add_duration
from namesift.operators.skew import Aggregate
from namesift.sources.store import Store
from namesift.sources.tables import PACKET_LOG_SCHEMA, to_ddl
from namesift.workspace import cached, is_local

ALLOWED_LATENESS = 6 * HOUR

# Add a margin: Spark drops rows exactly at the watermark, which has only millisecond precision.
_WATERMARK_DELAY = ALLOWED_LATENESS + timedelta(seconds=1)

# The watermark starts at the Unix epoch and would drop rows at or before it, as in traces rebased
# to zero. Timestamps are therefore shifted 400 years ahead, which preserves dates and hours.
_CALENDAR_CYCLE = timedelta(days=146_097)

# Maximum bytes read from the feed per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES_SETTING = "spark.namesift.stream.batchBytes"
BATCH_BYTES = 32 << 30

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Six hours of state exceeds the executor heap. RocksDB keeps it on disk and checkpoints deltas.
_ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_on_time() -> Column:
    """Return whether a row arrived within ``ALLOWED_LATENESS`` after its event time."""
    return arrived_within(ALLOWED_LATENESS)


def earliest_on_time_micros(batch: DataFrame) -> int | None:
    """Return the earliest ``ts`` still on time after this batch; ``None`` for an empty batch."""
    (latest_arrival,) = batch.agg(F.max(unix_micros("arrived_at"))).first()
    return (
        None if latest_arrival is None else latest_arrival - to_micros(ALLOWED_LATENESS)
    )


def after_watermark(condition: Column) -> Column:
    """Wrap ``condition`` so that the rows it filters out still advance the watermark.

    Spark pushes a predicate that doesn't reference ``ts`` down below the watermark. The watermark
    would then stall whenever the feed contains only other traffic or heartbeats.
    """
    return condition | col("ts").isNull()


class StreamJob(ABC):
    """A streaming job that reads ``feed`` and stores checkpoints and results under ``folder``."""

    columns: Sequence[str] = ()
    """The packet columns that the job reads in addition to ``ts`` and ``arrived_at``."""

    def __init__(self, spark: SparkSession, feed: str, folder: str):
        self.spark = spark
        self.feed = feed
        self.folder = folder

    def default_settings(self) -> dict[str, str]:
        """Return the job's default Spark settings. The caller's session takes precedence."""
        return {}

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> None:
        """Process all data currently available in the feed, then stop."""
        self.run(availableNow=True)

    def run(self, **trigger) -> None:
        """Start the job and await termination. If any query fails, all are stopped."""
        queries = self.start(**trigger)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in queries:
                query.stop()

    @property
    def feed_columns(self) -> dict[str, str]:
        """The feed schema, as a mapping of column name to type."""
        return {
            name: PACKET_LOG_SCHEMA[name]
            for name in ("ts", "arrived_at", *self.columns)
        }

    def packets(self) -> DataFrame:
        """Read the feed as a stream with an explicit schema."""
        return self.reader().schema(to_ddl(self.feed_columns)).parquet(self.feed)

    def reader(self) -> DataStreamReader:
        """Return a file stream reader with its batch size limited by ``BATCH_BYTES_SETTING``."""
        max_bytes = self.stream_session.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
        return self.stream_session.readStream.option("maxBytesPerTrigger", max_bytes)

    @cached_property
    def stream_session(self) -> SparkSession:
        """An isolated session, so that the job's settings don't leak into the caller's."""
        session = self.spark.newSession()
        for key, value in {**self.default_settings(), **self.spark.conf.getAll}.items():
            if session.conf.isModifiable(key) or key.startswith("spark.namesift."):
                session.conf.set(key, value)
        return session


class WatermarkJob(StreamJob):
    """A job that appends finalized rows to a table, with state managed and evicted by Spark."""

    @abstractmethod
    def transform(self, packets: DataFrame) -> DataFrame:
        """Transform the stream of on-time packets, watermarked on ``ts``, into result rows."""

    def default_settings(self) -> dict[str, str]:
        return _state_settings(self.spark)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"result": self.appender(self._rows(), "result")}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._rows().schema).parquet(
            f"{self.folder}/result"
        )

    def appender(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends a stream to one of the job's tables, exactly once."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{table}")

    def _rows(self) -> DataFrame:
        delay = f"{_WATERMARK_DELAY.total_seconds():.0f} seconds"
        on_time = self.packets().filter(is_on_time())
        df = self.transform(
            _shift_timestamps(on_time, _CALENDAR_CYCLE).withWatermark("ts", delay)
        )
        return _shift_timestamps(df, -_CALENDAR_CYCLE)


class StoreJob(StreamJob):
    """A job that keeps its state in tables, so that a hot key can be spread across many tasks."""

    _open_store: Store | None = None

    @abstractmethod
    def apply(self, batch: DataFrame, store: Store) -> None:
        """Apply one micro-batch to the store's tables."""

    def batches(self) -> DataStreamWriter:
        """Return the stream writer whose micro-batches are passed to ``apply``."""
        return self.packets().writeStream

    def writers(self) -> dict[str, DataStreamWriter]:
        self._open_store = None
        return {"store": self.batches().foreachBatch(self.apply_once)}

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a batch idempotently, skipping retries of an already committed batch."""
        store = self._open_store = self._open_store or Store(
            batch.sparkSession, self.folder
        )
        if not store.has(batch_id):
            self.apply(batch, store)
            store.commit(batch_id)
            store.expire()

    def store(self) -> Store:
        """Open the job's store at the latest committed batch."""
        return Store(self.spark, self.folder)


class CountingJob(StoreJob):
    """A store job that needs the prior cumulative count of each key in a batch.

    A table lookup would scan the full history in every batch. The counts are kept in Spark's state
    store instead, where a batch touches only its own keys. The state provides the updated totals,
    and a second pass over the batch counts its contribution to them.

    ``apply`` receives one row per key, with its count in the batch (``packets``), its prior count
    (``before``), and the batch's ``measures``.
    """

    keys: Sequence[str]

    @abstractmethod
    def counted(self) -> DataFrame:
        """Return the stream of rows to count."""

    def measures(self) -> dict[str, tuple[Aggregate, Column]]:
        """Return extra per-key batch aggregations, as ``{name: (function, input column)}``."""
        return {}

    def default_settings(self) -> dict[str, str]:
        return _state_settings(self.spark)

    def batches(self) -> DataStreamWriter:
        measure_cols = [
            column.alias(name) for name, (_, column) in self.measures().items()
        ]
        df = self.counted().select(*self.keys, *measure_cols)
        totals = df.groupBy(*self.keys).agg(count("*").alias("total"))
        return totals.unionByName(df, allowMissingColumns=True).writeStream.outputMode(
            "update"
        )

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        increment = count_if(col("total").isNull())
        changes = batch.groupBy(*self.keys).agg(
            increment.alias("packets"),
            (F.max("total") - increment).alias("before"),
            *[
                agg_func(name).alias(name)
                for name, (agg_func, _) in self.measures().items()
            ],
        )
        with cached(changes):
            # Spark commits its state only when the batch is fully consumed, even on a retry.
            if changes.count():
                super().apply_once(changes, batch_id)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store settings, with one shuffle partition per core in local mode.

    A single machine gains nothing from checkpointing Spark's default of 200 state stores per batch.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _ROCKSDB_STATE_SETTINGS | (local_conf if is_local(spark) else {})


def _shift_timestamps(df: DataFrame, offset: timedelta) -> DataFrame:
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns({name: add_duration(name, offset) for name in timestamp_cols})

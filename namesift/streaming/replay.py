"""Replay historical traffic through a streaming job, to backfill it or to test its settings.

History is split into a few deliveries in arrival order. The job processes each delivery, stops,
and resumes from its checkpoint for the next, just as a scheduled job does.
"""

import sys
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, unix_micros

from namesift.functions.clock import DAY
from namesift.shared_path import SharedPath
from namesift.sources.archive import restore_folder
from namesift.streaming.capture_report import CaptureReport
from namesift.streaming.job import BATCH_BYTES_SETTING, ALLOWED_LATENESS, StreamJob
from namesift.workspace import new_output_path, new_scratch_path

# Each delivery is one batch. State is only evicted between batches, so a long history needs many.
MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 2_000_000_000

# Small row groups let all cores read a single delivery in parallel.
_ROW_GROUP_BYTES = 8 << 20

# Long enough after the last arrival to close every open window in any job.
_FINAL_HEARTBEAT_DELAY = ALLOWED_LATENESS + DAY


@dataclass(frozen=True)
class History:
    """Historical rows, each assigned a zero-based ``delivery`` index."""

    rows: DataFrame
    deliveries: int
    last_arrival: datetime

    @classmethod
    def by_arrival(cls, df: DataFrame, num_deliveries: int | None = None) -> "History":
        """Assign rows to deliveries by splitting the arrival time range into equal intervals."""
        arrival = unix_micros("arrived_at")
        start, end, count = (
            df.agg(F.min(arrival), F.max(arrival), F.count("*")).fillna(0).first()
        )
        num_deliveries = num_deliveries or max(
            MIN_DELIVERIES, count // ROWS_PER_DELIVERY
        )
        index = call_function(
            "div", arrival - start, lit((end - start) // num_deliveries + 1)
        )
        last_arrival = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=end)
        return cls(df.withColumn("delivery", index), num_deliveries, last_arrival)


def create_replay_folders(spark: SparkSession) -> tuple[str, str]:
    """Return new feed and output paths for a job."""
    return new_scratch_path(spark, "feed"), new_output_path(spark, "stream")


def replay_packets(
    packets: DataFrame, job: StreamJob, num_deliveries: int | None = None
) -> DataFrame:
    """Replay a packet table through a job, flush its open windows, and return its result."""
    return replay_history(History.by_arrival(packets, num_deliveries), job)


def replay_history(history: History, job: StreamJob) -> DataFrame:
    """Like ``replay_packets``, but for packets that are already assigned to deliveries.

    The packets are written once to a staging folder, then moved to the feed one delivery at a time.
    """
    feed = SharedPath(job.spark, job.feed)
    staging_dir = SharedPath(job.spark, f"{feed}-waiting")
    writer = history.rows.select(*job.feed_columns, "delivery").write.partitionBy(
        "delivery"
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(staging_dir))
    # A delivery's files are not in arrival order, so they must all be read in the same batch.
    job.stream_session.conf.set(BATCH_BYTES_SETTING, sys.maxsize)

    feed.make_folder()
    for index in range(history.deliveries):
        delivery_dir = staging_dir / f"delivery={index}"
        for name in delivery_dir.names("*.parquet"):
            (delivery_dir / name).move_to(feed / f"{index}-{name}")
        is_last = index == history.deliveries - 1
        # Closed windows are emitted with the next delivery, so only the last needs a no-data batch.
        job.stream_session.conf.set(
            "spark.sql.streaming.noDataMicroBatches.enabled", is_last
        )
        if is_last:
            send_heartbeat(
                job.spark, job.feed, history.last_arrival + _FINAL_HEARTBEAT_DELAY
            )
        job.catch_up()
    return job.result()


def replay_captures(
    archive: DataFrame, job: CaptureReport, num_deliveries: int | None = None
) -> DataFrame:
    """Replay archived capture files into a job's watched folder and return its result."""
    history = History.by_arrival(archive, num_deliveries)
    for index in range(history.deliveries):
        restore_folder(history.rows.filter(col("delivery") == index), job.feed)
        job.catch_up()
    return job.result()


def send_heartbeat(spark: SparkSession, feed: str, now: datetime) -> None:
    """Append a heartbeat row that advances event time to ``now`` on an idle feed.

    A heartbeat has only ``ts`` and ``arrived_at``. No job counts it, but it closes the hourly
    windows, sessions and lookups that would otherwise stay open until the next packet.
    """
    df = (
        spark.range(1, numPartitions=1)
        .select(lit(now), lit(now))
        .toDF("ts", "arrived_at")
    )
    df.write.parquet(feed, mode="append")

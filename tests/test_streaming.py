"""Tests for the streaming jobs: output timing, state eviction and failure recovery."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from namesift.streaming.alerts import WATCHED_NAMES, NameBurstAlerts, NewDomains
from namesift.streaming.capture_report import CaptureReport
from namesift.streaming.entropy import HourlySuffixEntropy, RunningSuffixEntropy
from namesift.streaming.job import BATCH_BYTES_SETTING, StreamJob
from namesift.streaming.packets import PENDING, PacketDeduplication, UnansweredQueries
from namesift.streaming.replay import send_heartbeat
from namesift.streaming.sessions import BUCKET_NAME_COUNTS, ClientSessions
from tests.support.compare import collect_sorted_rows
from tests.support.frames import build_query_capture
from tests.support.tables import timestamp_at, query, build_response, to_spark

SIX_HOURS = timedelta(hours=6)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def new_job(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "feed").mkdir()
    return lambda job_cls, **options: job_cls(
        spark, f"{tmp_path}/feed", f"{tmp_path}/job", **options
    )


def run_micro_batch(job: StreamJob, *rows: dict) -> list[tuple]:
    """Append one batch to the feed, restart the job to process it, and return all output so far."""
    to_spark(job.spark, list(rows)).coalesce(1).write.parquet(job.feed, mode="append")
    job.catch_up()
    return collect_sorted_rows(job.result())


def state_rows_after_heartbeat(job: StreamJob, now) -> int:
    send_heartbeat(job.spark, job.feed, now)
    streams = job.start(availableNow=True)
    for stream in streams:
        stream.awaitTermination()
    return sum(
        state.numRowsTotal
        for stream in streams
        for state in stream.lastProgress.stateOperators
    )


def test_batch_retried_after_failure_is_applied_exactly_once(new_job):
    class FailsAfterCommitting(RunningSuffixEntropy):
        def apply_once(self, batch, batch_id):
            super().apply_once(batch, batch_id)
            raise RuntimeError("made-up crash")

    class FailsBeforeCommitting(RunningSuffixEntropy):
        def apply(self, batch, store):
            super().apply(batch, store)
            raise RuntimeError("made-up crash")

    for job_cls, name in (
        (FailsAfterCommitting, "a.x.test"),
        (FailsBeforeCommitting, "b.x.test"),
    ):
        with pytest.raises(Exception, match="made-up crash"):
            run_micro_batch(new_job(job_cls), query(name))

    result = run_micro_batch(
        new_job(RunningSuffixEntropy), query("a.x.test"), query("b.x.test")
    )
    assert result == [("x.test", 4, 2, 1.0, timestamp_at(minutes=1))]


def test_hourly_window_accepts_last_on_time_row_despite_clock_skew(new_job):
    job = new_job(HourlySuffixEntropy)
    window_max_ts = timestamp_at(hours=1) - MICROSECOND
    now = window_max_ts + SIX_HOURS
    future_row = query("ahead.x.test", timestamp_at(days=30), arrived_at=now)
    late_row = query("late.x.test", window_max_ts - MICROSECOND, arrived_at=now)

    assert (
        run_micro_batch(
            job,
            query("a.x.test"),
            future_row,
            late_row,
            query(None, now, arrived_at=now),
        )
        == []
    )
    assert run_micro_batch(job, query("b.x.test", window_max_ts, arrived_at=now)) == []
    assert state_rows_after_heartbeat(job, timestamp_at(hours=8)) == 0

    assert collect_sorted_rows(job.result()) == [(timestamp_at(), "x.test", 2, 2, 1.0)]
    assert collect_sorted_rows(job.untimely().select("dns_qname")) == [
        ("ahead.x.test",),
        ("late.x.test",),
    ]


def test_redelivered_packets_are_deduplicated_and_state_is_evicted(new_job):
    job = new_job(PacketDeduplication)
    first = query("", src=None)
    second = query("b.test", timestamp_at(hours=1))
    dropped_rows = [
        query(None),
        query("late.test", timestamp_at(days=-1), arrived_at=timestamp_at()),
    ]

    assert len(run_micro_batch(job, first, first, *dropped_rows)) == 1
    assert len(run_micro_batch(job, first, second)) == 2
    assert state_rows_after_heartbeat(job, timestamp_at(hours=6, minutes=30)) == 1
    assert run_micro_batch(job, first, second) == collect_sorted_rows(
        ("log", row["packet_no"], row["ts"], row["src"], row["dns_qname"])
        for row in (first, second)
    )


def test_queries_match_responses_from_earlier_and_later_batches(new_job):
    job = new_job(UnansweredQueries)
    timeout = timedelta(seconds=5)
    later_arrival = {"arrived_at": timestamp_at(hours=2)}
    answered_query, timed_out_query, early_response_query = (
        query(f"{host}.test", timestamp_at(seconds=3)) for host in "abc"
    )
    out_of_order_query = query("D.test.", **later_arrival)

    assert (
        run_micro_batch(
            job,
            answered_query,
            timed_out_query,
            early_response_query,
            build_response(out_of_order_query, dns_qname="d.test"),
        )
        == []
    )
    responses = [
        build_response(answered_query, timeout, **later_arrival),
        build_response(timed_out_query, timeout + MICROSECOND, **later_arrival),
        build_response(early_response_query, -MICROSECOND, **later_arrival),
    ]
    assert run_micro_batch(job, out_of_order_query, *responses) == []
    assert job.store().read(PENDING).filter("packet_no IS NOT NULL").count() == 4
    assert (
        state_rows_after_heartbeat(job, timestamp_at(hours=7))
        == job.store().read(PENDING).count()
        == 0
    )

    assert sorted(row.name for row in job.result().collect()) == ["b.test", "c.test"]


def test_new_domain_alert_is_not_updated_by_late_data(new_job):
    job = new_job(NewDomains)
    initial_alerts = run_micro_batch(
        job,
        query("B.x.test", timestamp_at(hours=2)),
        query("a.x.test", timestamp_at(hours=3)),
    )
    assert initial_alerts == [
        (
            "x.test",
            timestamp_at(hours=2, minutes=1),
            timestamp_at(hours=2),
            "10.0.0.1",
            "b.x.test",
        )
    ]
    assert (
        run_micro_batch(
            job, query("older.x.test", timestamp_at(), arrived_at=timestamp_at(days=1))
        )
        == initial_alerts
    )


def test_burst_alert_fires_once_in_batch_that_crosses_threshold(new_job):
    job = new_job(NameBurstAlerts, least_names=3)

    def build_queries(hosts: str, hour: int) -> list[dict]:
        return [
            query(f"{host}.x.test", arrived_at=timestamp_at(hours=hour))
            for host in hosts
        ]

    def read_watched_names() -> list[tuple]:
        return collect_sorted_rows(job.store().read(WATCHED_NAMES).select("name"))

    expected_alerts = [("x.test", timestamp_at(), timestamp_at(hours=3), 4)]
    assert run_micro_batch(job, *build_queries("abA", 1), query("quiet.test")) == []
    assert (
        run_micro_batch(
            job, *build_queries("b", 2), *build_queries("cd", 3), *build_queries("e", 4)
        )
        == expected_alerts
    )
    assert run_micro_batch(job, *build_queries("fghi", 5)) == expected_alerts
    assert read_watched_names() == [("quiet.test",)]
    assert run_micro_batch(job, query(None, timestamp_at(hours=7))) == expected_alerts
    assert read_watched_names() == []


def test_late_query_merges_two_sessions(new_job):
    job = new_job(ClientSessions)
    assert (
        run_micro_batch(
            job,
            query("a"),
            query("a", timestamp_at(hours=1)),
            query("b", timestamp_at(hours=1)),
        )
        == []
    )
    assert (
        run_micro_batch(
            job,
            query(
                "b",
                timestamp_at(minutes=30),
                arrived_at=timestamp_at(minutes=30) + SIX_HOURS,
            ),
        )
        == []
    )
    assert (
        run_micro_batch(job, query(None, arrived_at=timestamp_at(hours=7, minutes=30)))
        == []
    )
    assert run_micro_batch(job, query("c", timestamp_at(hours=8))) == [
        ("10.0.0.1", timestamp_at(), timestamp_at(hours=1), 4, 2, 1.0)
    ]
    assert collect_sorted_rows(
        job.store().read(BUCKET_NAME_COUNTS).select("dns_qname")
    ) == [("c",)]


def test_session_state_is_evicted_in_closing_batch(new_job):
    job = new_job(ClientSessions)
    for name, hour, retained_names in (
        ("a", 0, "a"),
        ("b", 1, "ab"),
        ("c", 7, "bc"),
        ("d", 30, "d"),
    ):
        run_micro_batch(job, query(name, timestamp_at(hours=hour)))
        assert collect_sorted_rows(
            job.store().read(BUCKET_NAME_COUNTS).select("dns_qname")
        ) == list(zip(retained_names))


def test_backlog_is_split_into_batches_containing_only_their_own_keys(
    new_job, settings
):
    recorded_batches = []

    class BatchRecordingJob(RunningSuffixEntropy):
        def apply(self, batch, store):
            recorded_batches.append(
                collect_sorted_rows(batch.select("name", "packets", "before"))
            )
            super().apply(batch, store)

    settings({BATCH_BYTES_SETTING: "1"})
    job = new_job(BatchRecordingJob)
    for hosts in ("ab", "aa", "c"):
        queries_df = to_spark(job.spark, [query(f"{host}.x.test") for host in hosts])
        queries_df.coalesce(1).write.parquet(job.feed, mode="append")
    job.catch_up()
    assert recorded_batches[1:] == [[("a.x.test", 2, 1)], [("c.x.test", 1, 0)]]
    assert collect_sorted_rows(job.result().select("packets", "names")) == [(5, 3)]


def test_streaming_report_does_not_reprocess_captures(new_job, caplog):
    job = new_job(CaptureReport)
    feed_dir = Path(job.feed)
    (feed_dir / "first.pcap").write_bytes(build_query_capture("a.x.test"))
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [(1, "x.test", 0.0, 0.0, 1)]

    # Overwrite the already processed file and add two intentionally corrupt files.
    (feed_dir / "first.pcap").write_bytes(build_query_capture("never.read.test"))
    (feed_dir / "junk.gz").write_bytes(b"junk")
    (feed_dir / "empty.pcap").touch()
    (feed_dir / "old.pcap").write_bytes(build_query_capture("b.x.test"))
    os.utime(feed_dir / "old.pcap", (1_000_000, 1_000_000))
    job.catch_up()

    assert collect_sorted_rows(job.result()) == [(1, "x.test", 1.0, 1.0, 2)]
    assert "junk.gz is unreadable" in caplog.text
    assert "empty.pcap is unreadable" in caplog.text

"""Tests for stored tables and ingestion jobs, including idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from namesift.ingest import packets
from namesift.ingest.arrivals import split_by_arrival_date
from namesift.ingest.daily_scores import DAILY_SCORES, apply_daily_load
from namesift.ingest.name_counts import NAME_COUNTS, merge_name_counts
from namesift.ingest.validation import validate_packets
from namesift.operators.detectors import answer_address_entropy
from namesift.sources.store import Store, Table
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import START_EPOCH_SECONDS, build_query_capture
from tests.support.tables import timestamp_at, query, to_spark, write_data_dir

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def list_paths_recursively(directory) -> set:
    return set(directory.rglob("*"))


def test_upsert_compacts_keyed_table_parts(spark, tmp_path):
    table = Table(
        "totals", {"key": "bigint", "total": "bigint"}, merge={"total": F.sum}
    )
    for batch_id in range(7):
        store = Store(spark, str(tmp_path))
        batch_df = spark.createDataFrame(
            [(None, 1), (batch_id % 2, 1)], "key long, total long"
        )
        store.upsert(table, batch_df)
        store.commit(f"batch/{batch_id}")

    store = Store(spark, str(tmp_path))
    assert_same_rows(store.read(table), [(None, 7), (0, 4), (1, 3)])
    assert [part.batches for part in store.parts(table)] == [4, 2, 1]
    assert store.has("batch/6")
    assert not store.has("6")
    assert len(store.unused_folders()) == 4
    assert not any(
        part.path in "".join(store.unused_folders()) for part in store.parts(table)
    )


def test_store_supports_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    store_dir = "viewfs://cluster/data/scores"
    assert apply_daily_load(to_spark(spark, [query("a.x.test")]), store_dir, MONDAY)
    assert collect_sorted_rows(Store(spark, store_dir).read(DAILY_SCORES)) == [
        (MONDAY, "x.test", 1, 1, 0, MONDAY)
    ]


def test_commit_detects_concurrent_writer(spark, tmp_path):
    stale_writer = Store(spark, str(tmp_path))
    first_writer = Store(spark, str(tmp_path))
    first_writer.commit("first")
    with pytest.raises(RuntimeError, match="another job has changed the store"):
        stale_writer.commit("second")


def test_writer_expires_only_its_own_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("namesift.sources.store.KEPT_STATES", 2)
    table = Table("latest", {"id": "bigint"})
    for batch_ids in ([0], [1, 2, 3, 4]):
        store = Store(spark, str(tmp_path))
        for batch_id in batch_ids:
            store.replace(table, spark.range(batch_id))
            store.commit(batch_id)
            store.expire()
    assert [store.has(batch_id) for batch_id in range(5)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert len(list((tmp_path / "latest").iterdir())) == 3
    assert Store(spark, str(tmp_path)).read(table).count() == 4


def test_append_compacts_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("namesift.sources.store.POOLED_PARTS", 2)
    table = Table("log", {"id": "bigint"})
    store = Store(spark, str(tmp_path))
    for _ in range(5):
        store.append(table, spark.range(1))
    assert collect_sorted_rows(store.read(table)) == [(0,)] * 5
    assert [part.batches for part in store.parts(table)] == [4, 1]


def test_merge_name_counts_is_order_independent_idempotent_and_atomic(spark, tmp_path):
    first_df = to_spark(
        spark,
        [query("a.x.test.", timestamp_at(hours=5)), query("a.x.test"), query("x.test")],
    )
    second_df = to_spark(
        spark,
        [
            query("a.x.test.", timestamp_at(hours=2)),
            query("b.x.test", timestamp_at(hours=9)),
        ],
    )
    failing_df = second_df.withColumn(
        "ts", raise_error("executor lost").cast("timestamp")
    )
    store_dir = str(tmp_path)

    assert merge_name_counts(second_df, store_dir, TUESDAY)
    rows_before = collect_sorted_rows(Store(spark, store_dir).read(NAME_COUNTS))
    with pytest.raises(PySparkException, match="executor lost"):
        merge_name_counts(failing_df, store_dir, MONDAY)
    assert collect_sorted_rows(Store(spark, store_dir).read(NAME_COUNTS)) == rows_before
    assert merge_name_counts(first_df, store_dir, MONDAY)
    assert not merge_name_counts(second_df, store_dir, TUESDAY)

    assert collect_sorted_rows(Store(spark, store_dir).read(NAME_COUNTS)) == [
        ("a.x.test", "x.test", 3, timestamp_at(), timestamp_at(hours=5), 2),
        ("b.x.test", "x.test", 1, timestamp_at(hours=9), timestamp_at(hours=9), 1),
    ]


def test_late_load_rewrites_only_affected_partitions(spark, tmp_path):
    on_time_rows = [
        query("a.x.test", timestamp_at()),
        query("a.x.test", timestamp_at(days=1)),
    ]
    late_rows = [
        query("b.x.test", timestamp_at(), arrived_at=timestamp_at(days=2)),
        query(None, timestamp_at(days=3)),
    ]
    loads = list(split_by_arrival_date(to_spark(spark, on_time_rows + late_rows)))
    store_dir = str(tmp_path)

    for day, load_df in loads[:2]:
        apply_daily_load(load_df, store_dir, day)
    parts_before = set(Store(spark, store_dir).parts(DAILY_SCORES))
    for day, load_df in loads[2:]:
        apply_daily_load(load_df, store_dir, day)
    written_paths = list_paths_recursively(tmp_path)
    assert not apply_daily_load(loads[2][1], store_dir, WEDNESDAY)

    store = Store(spark, store_dir)
    assert list_paths_recursively(tmp_path) == written_paths
    unchanged_parts = parts_before & set(store.parts(DAILY_SCORES))
    assert [part.partition for part in unchanged_parts] == [f"day={TUESDAY}"]
    assert collect_sorted_rows(store.read(DAILY_SCORES)) == [
        (MONDAY, "x.test", 2, 2, 1.0, WEDNESDAY),
        (TUESDAY, "x.test", 1, 1, 0.0, TUESDAY),
    ]


def test_ingest_resumes_after_crash_without_loss_or_duplicates(spark, tmp_path):
    capture_dir = tmp_path / "captures"
    store_dir = str(tmp_path / "store")
    capture_dir.mkdir()
    (capture_dir / "first.pcap").write_bytes(build_query_capture("a.test"))
    assert packets.ingest_captures(spark, str(capture_dir), store_dir) == 1

    midnight_capture = build_query_capture(
        "b.test", "c.test", "x", first_second=START_EPOCH_SECONDS + 86_399
    )
    (capture_dir / "second.pcap").write_bytes(midnight_capture[:-1])
    uncommitted_store = Store(spark, store_dir)
    packets.write_packets(
        packets.list_new_files(spark, str(capture_dir), uncommitted_store),
        uncommitted_store,
    )
    assert Store(spark, store_dir).read(packets.PACKETS).count() == 1

    assert packets.ingest_captures(spark, str(capture_dir), store_dir) == 1
    written_paths = list_paths_recursively(tmp_path)
    assert packets.ingest_captures(spark, str(capture_dir), store_dir) == 0
    assert list_paths_recursively(tmp_path) == written_paths

    store = Store(spark, store_dir)
    totals_df = packets.compute_daily_totals(store.read(packets.PACKETS))
    assert collect_sorted_rows(totals_df) == [
        (MONDAY, 2, 2, 2, 1.0),
        (TUESDAY, 1, 1, 1, 0.0),
    ]
    assert collect_sorted_rows(store.read(packets.QUARANTINE)) == [
        (f"file:{capture_dir}/second.pcap", "cut_off", "it ends inside a record")
    ]


def test_ingest_loads_same_file_name_from_different_directories(spark, tmp_path):
    for tap in ("tap1", "tap2"):
        (tmp_path / tap).mkdir()
        (tmp_path / tap / "00.pcap").write_bytes(build_query_capture(tap))
        assert (
            packets.ingest_captures(spark, f"{tmp_path}/tap*", str(tmp_path / "store"))
            == 1
        )
    status_df = packets.get_load_status(
        spark, f"{tmp_path}/tap*", str(tmp_path / "store")
    )
    assert (
        collect_sorted_rows(status_df.select("file_name", "packets"))
        == [("00.pcap", 1)] * 2
    )


def test_ingested_packets_support_answer_address_entropy(spark, tmp_path):
    address_records = [frames.record(1, bytes([10, 0, 0, host])) for host in (1, 2)]
    response = frames.dns("a.x.test", answers=address_records)
    (tmp_path / "a.pcap").write_bytes(
        frames.capture(
            [frames.build_ipv4_packet(frames.build_udp_datagram(response))], 101
        )
    )
    packets.ingest_captures(spark, str(tmp_path), str(tmp_path / "store"))
    stored_df = Store(spark, str(tmp_path / "store")).read(packets.PACKETS)
    assert collect_sorted_rows(answer_address_entropy(stored_df)) == [
        ("x.test", 2, 2, 1.0, 60, 60.0)
    ]


def test_ingest_when_all_files_are_corrupt(spark, tmp_path):
    (tmp_path / "empty.pcap").touch()
    packets.ingest_captures(spark, str(tmp_path), str(tmp_path / "store"))
    status_df = packets.get_load_status(spark, str(tmp_path), str(tmp_path / "store"))
    assert collect_sorted_rows(status_df) == [
        ("empty.pcap", "unreadable", 0, 0, None, None)
    ]


def test_validation_routes_every_row_to_clean_or_quarantine(spark, tmp_path):
    max_length_name = ".".join(["x" * 63] * 4)[:253]
    valid_rows = [
        query(name) for name in ("a.test", ".", f"{max_length_name}.", "a\\.b.")
    ]
    invalid_rows = [
        query(name)
        for name in ("", "a..", f"{max_length_name}x", "a b.test", "a.test\n")
    ]
    write_data_dir(
        tmp_path, packet_log=[*valid_rows, *invalid_rows, valid_rows[0], valid_rows[0]]
    )

    validate_packets(spark, str(tmp_path / "packet_log.parquet"), str(tmp_path / "out"))

    def read_output(table: str):
        return spark.read.parquet(f"{tmp_path}/out/table={table}").select(
            "packet_no", "outcome"
        )

    assert_same_rows(
        read_output("clean"), [(row["packet_no"], "clean") for row in valid_rows]
    )
    duplicates = [(valid_rows[0]["packet_no"], "repeat")] * 2
    bad_names = [(row["packet_no"], "bad_name") for row in invalid_rows]
    assert_same_rows(read_output("quarantine"), duplicates + bad_names)


def test_validation_fails_on_missing_columns(spark, tmp_path):
    to_spark(spark, [query("a.test")]).drop("src", "ts").write.parquet(
        str(tmp_path / "in")
    )
    with pytest.raises(ValueError, match="lacks the columns ts, src"):
        validate_packets(spark, str(tmp_path / "in"), str(tmp_path / "out"))

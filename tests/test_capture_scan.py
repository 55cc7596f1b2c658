"""Test listing, splitting and reading capture files. The corrupt files are synthetic."""

import gzip
import tracemalloc

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from namesift import read_captures, register_pcap
from namesift.operators.inventory import compute_file_stats
from namesift.sources import captures, filesystem
from namesift.sources.archive import restore_folder
from namesift.sources.decoders import DECODER_SETTING, DecoderError, Decoding
from namesift.sources.filesystem import create_whole
from namesift.sources.listing import list_files
from namesift.sources.pieces import Piece
from tests.support import frames, plain_decoder
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import capture, build_query_capture, query_frame


@pytest.fixture
def folder(tmp_path):
    for name in (
        "mon/a.pcap",
        "mon/b.pcap",
        "mon/.c.pcap",
        "mon/deeper/d.pcap",
        "tue/e.pcap",
    ):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(build_query_capture(path.stem))
    return tmp_path


def concat_qnames(packets_df) -> str:
    return "".join(
        qname for (qname,) in collect_sorted_rows(packets_df.select("dns_qname"))
    )


@pytest.mark.parametrize(
    ("paths", "names"),
    [
        ("@/mon/a.pcap", "a."),
        ("@/mon", "a.b."),
        ("file://@/mon/", "a.b."),
        ("@/mon/[^a]*.pcap", "b."),
        ("@/*", "a.b.e."),
        ("@/{mon,tue}/{a,e}.pca?", "a.e."),
        ("@/{mon/a.pcap,mon}", "a.b."),
        ("@/tue,@/mon/a.pcap,@/m*/a.*", "a.e."),
    ],
)
def test_reads_files_directories_and_globs(spark, folder, paths, names):
    assert concat_qnames(read_captures(spark, paths.replace("@", str(folder)))) == names


def test_accepts_path_objects_and_lists(spark, folder):
    assert concat_qnames(read_captures(spark, folder / "tue")) == "e."
    assert (
        concat_qnames(read_captures(spark, [folder / "mon", f"{folder}/tue"]))
        == "a.b.e."
    )


@pytest.mark.parametrize("path", ["wed", "mon/*.gz"])
def test_unmatched_path_raises_file_not_found(spark, folder, path):
    with pytest.raises(FileNotFoundError, match="no file or folder matches"):
        read_captures(spark, f"{folder}/mon,{folder}/{path}")


def test_config_selects_decoder(spark, folder, settings):
    monday_dir = str(folder / "mon")
    assert "dns_qname" in read_captures(spark, monday_dir).columns
    settings({DECODER_SETTING: "ip"})
    assert read_captures(spark, monday_dir).columns[-1] == "dst_port"
    settings({DECODER_SETTING: "namesift.sources.ntp.NtpDecoder"})
    assert read_captures(spark, monday_dir).columns[-1] == "stratum"
    settings({DECODER_SETTING: "nonsense"})
    with pytest.raises(DecoderError, match="unknown decoder 'nonsense'"):
        read_captures(spark, monday_dir)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"\n\r\r\n" + bytes(40), "unreadable"),
        (build_query_capture("x")[:-1], "cut off"),
    ],
    ids=["unreadable", "cut off"],
)
def test_corrupt_file_raises_only_in_strict_mode(spark, folder, content, complaint):
    (folder / "mon/bad.pcap").write_bytes(content)
    assert concat_qnames(read_captures(spark, str(folder / "mon"))) == "a.b."
    with pytest.raises(PythonException, match=f"bad.pcap is {complaint}"):
        read_captures(spark, str(folder / "mon"), strict=True).collect()


def test_reads_block_compressed_files(spark, tmp_path):
    (tmp_path / "a.snappy").write_bytes(
        frames.compress_hadoop_blocks(build_query_capture(*"ab"), "snappy", 50)
    )
    (tmp_path / "b.lz4").write_bytes(
        frames.compress_hadoop_blocks(build_query_capture(*"cd"), "lz4_raw", 50, 7)
    )
    assert concat_qnames(read_captures(spark, str(tmp_path), strict=True)) == "a.b.c.d."


def test_reads_via_pcap_data_source(spark, folder):
    register_pcap(spark)
    reader = spark.read.format("pcap").option("columns", "file_name, dns_qname")
    assert collect_sorted_rows(reader.load(str(folder / "mon"))) == [
        ("a.pcap", "a."),
        ("b.pcap", "b."),
    ]
    assert collect_sorted_rows(reader.load(str(folder))) == []
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW tuesday USING pcap OPTIONS (path '{folder}/tue')"
    )
    assert concat_qnames(spark.table("tuesday")) == "e."


def test_config_selects_data_source_decoder_after_reregistering(
    spark, folder, settings
):
    register_pcap(spark)
    settings({DECODER_SETTING: "ip"})
    with pytest.raises(PythonException, match="call register_pcap again"):
        spark.read.format("pcap").load(str(folder / "tue")).collect()
    register_pcap(spark)
    assert (
        spark.read.format("pcap").load(str(folder / "tue")).first().__fields__[-1]
        == "dst_port"
    )


def test_same_name_files_in_different_directories_are_distinct(spark, folder):
    (folder / "tue/a.pcap").write_bytes(build_query_capture("x", "y", "z")[:-1])
    stats_df = compute_file_stats(list_files(spark, f"{folder}/*/a.pcap"))
    assert collect_sorted_rows(stats_df.select("packets", "status")) == [
        (1, "ok"),
        (2, "cut_off"),
    ]


def test_reads_via_viewfs_mount_table(spark, folder):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.sensors.link./data", folder.as_uri())
    assert (
        concat_qnames(read_captures(spark, "viewfs://sensors/data/*", strict=True))
        == "a.b.e."
    )


def test_resolve_filesystem_applies_config_and_rejects_unknown_scheme(spark, settings):
    settings({"spark.hadoop.fs.s3a.endpoint.region": "eu-north-1"})
    arrow_fs, path = filesystem.resolve_filesystem("s3a://made-up-bucket/a.pcap")
    assert (arrow_fs.region, path) == ("eu-north-1", "made-up-bucket/a.pcap")
    with pytest.raises(OSError, match="cannot open tape://robot/"):
        filesystem.resolve_filesystem("tape://robot/a.pcap")


STANDARD_CAPTURE = capture(
    query_frame(f"{'x' * (n % 50)}n{n}.test") for n in range(900)
)

# Frames with embedded pcap records cause false positives in record boundary detection.
NESTED_CAPTURE = capture(
    [STANDARD_CAPTURE[24 : 24 + size] for size in (3000, 9, 25_000, 0, 7000) * 4],
    order="<",
)

LARGE_FILES = {
    "plain.pcap": STANDARD_CAPTURE,
    "big-endian.pcap": capture(
        [query_frame("a.test")] * 900, order=">", nanoseconds=True
    ),
    "nested.pcap": NESTED_CAPTURE,
    "cut.pcap": NESTED_CAPTURE[:-20_000],
    "wild-length.pcap": build_query_capture("a") + b"\xff" * 16 + STANDARD_CAPTURE[24:],
    "packed.gz": gzip.compress(STANDARD_CAPTURE),
    "bad-checksum.gz": gzip.compress(STANDARD_CAPTURE)[:-8] + bytes(8),
    "no-header.pcap": STANDARD_CAPTURE[24:],
}


@pytest.mark.parametrize("name", LARGE_FILES)
def test_splitting_large_file_preserves_results(spark, tmp_path, name):
    (tmp_path / name).write_bytes(LARGE_FILES[name])
    status, expected = plain_decoder.read_file(name, LARGE_FILES[name])
    columns = ["file_name", "packet_no", "ts", "frame"]

    scan_df = captures.scan(
        list_files(spark, str(tmp_path)), "frame", columns, task_bytes=10_000
    )

    packets_df = scan_df.filter("damage IS NULL").drop("damage")
    errors_df = scan_df.select("damage.*").dropna()
    assert_same_rows(
        packets_df,
        [(name, packet.packet_no, packet.ts, packet.frame) for packet in expected],
    )
    assert [row[:2] for row in collect_sorted_rows(errors_df)] == (
        [] if status == "ok" else [(name, status)]
    )
    if len(expected) > 100 and spark.sparkContext.defaultParallelism > 1:
        assert packets_df.select(spark_partition_id()).distinct().count() > 1


def test_memory_usage_is_bounded_for_large_files(tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "CHECKED_IN_MEMORY_BYTES", 1 << 20)
    pcap_bytes = capture([query_frame("a.test") + bytes(1400)] * 1000)
    path = tmp_path / "large.gz"
    path.write_bytes(gzip.compress(pcap_bytes) + gzip.compress(pcap_bytes[24:]) * 149)

    tracemalloc.start()
    split = Piece(path.name, str(path), path.stat().st_size)
    batches = captures.read_splits(
        [split], Decoding("dns", ["dns_qname"]), captures.fail_on
    )
    batch_sizes = list(map(len, batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert sum(batch_sizes) == 150_000
    assert max(batch_sizes) < 5000
    assert peak_bytes < len(pcap_bytes) * 150 / 10


def read_packet_sizes(path, errors: list) -> list[int]:
    split = Piece(path.name, str(path), path.stat().st_size)
    batches = captures.read_splits(
        [split], Decoding("frame", ["stored_len"]), errors.append
    )
    return [size for batch in batches for size in batch["stored_len"].to_pylist()]


def test_reads_very_large_record(tmp_path):
    path, errors = tmp_path / "huge.pcap", []
    path.write_bytes(capture([b"a", bytes(129 << 20), b"bc", b"def"]))
    assert (read_packet_sizes(path, errors), errors) == ([1, 129 << 20, 2, 3], [])


def test_record_with_invalid_length_is_not_buffered(tmp_path):
    path, errors = tmp_path / "false.pcap", []
    path.write_bytes(capture([b"a"]) + b"\x10" * 16 + bytes(100 << 20))
    tracemalloc.start()
    packet_sizes = read_packet_sizes(path, errors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (packet_sizes, errors[0].status) == ([1], "cut_off")
    assert peak_bytes < 10 << 20


def test_interrupted_write_leaves_no_visible_file(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), create_whole(
        str(tmp_path / "a.pcap")
    ) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert list_files(spark, str(tmp_path)).collect() == []


def test_archive_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../escaped", b"")], "file_name string, file_bytes binary"
    )
    with pytest.raises(PythonException, match="not the name of a file"):
        restore_folder(archive_df, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped").exists()

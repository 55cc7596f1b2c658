"""Test the capture and frame jobs against a packet-by-packet reference decoder."""

from operator import attrgetter

import pytest

from namesift.operators import tcp
from namesift.plans import captures, ingest, reports, streams
from tests.support import plain, plain_decoder
from tests.support.compare import assert_same_rows
from tests.support.plain_decoder import DecodeError, Packet
from tests.support.tables import read_rows

CODECS = {"gz": "gzip", "bz2": "bzip2", "deflate": "deflate"}


@pytest.fixture
def files(data_dir) -> list[dict]:
    rows = read_rows(data_dir, "capture_files")
    for row in rows:
        row["status"], row["packets"] = plain_decoder.read_file(
            row["file_name"], row["file_bytes"]
        )
    return rows


@pytest.fixture
def captured(files) -> list[Packet]:
    return [packet for file in files for packet in file["packets"]]


@pytest.fixture
def framed(data_dir) -> list[Packet]:
    return [Packet(**row) for row in read_rows(data_dir, "raw_frames")]


def extract_qnames(packets: list[Packet]) -> list[str]:
    return [packet.dns_qname for packet in packets if packet.dns_qname]


def content(file: dict) -> bytes | None:
    return plain_decoder.decompress_capture(file["file_name"], file["file_bytes"])


def build_expected_report(qnames: list[str]) -> list[tuple]:
    return [(*row, plain.entropy(qnames), len(qnames)) for row in plain.ranking(qnames)]


def get_time_range(packets: list[Packet]) -> tuple:
    timestamps = [packet.ts for packet in packets]
    return min(timestamps, default=None), max(timestamps, default=None)


def sum_frame_bytes(packets: list[Packet]) -> int:
    return sum(len(packet.frame) for packet in packets)


@pytest.mark.parametrize("job", [reports.entropy_report, streams.stream_capture_report])
def test_entropy_report(spark, data_dir, captured, job):
    assert_same_rows(
        job(spark, data_dir), build_expected_report(extract_qnames(captured))
    )


def test_entropy_report_deduplicates_files(spark, data_dir, files):
    unique_files = [group[0] for group in plain.group_by_key(files, content).values()]
    qnames = extract_qnames(
        [packet for file in unique_files for packet in file["packets"]]
    )
    assert_same_rows(
        reports.entropy_report_without_copies(spark, data_dir),
        build_expected_report(qnames),
    )


def test_joint_entropy_counts_nulls(spark, data_dir, captured):
    pairs = [(packet.src, packet.dns_qname) for packet in captured]
    expected = [(len(pairs), len(set(pairs)), plain.entropy(pairs))]
    assert_same_rows(captures.src_qname_entropy(spark, data_dir), expected)


def test_frame_scan(spark, data_dir, captured):
    expected = [
        (p.file_name, p.packet_no, p.ts, p.link_type, p.wire_len, p.frame.hex())
        for p in captured
    ]
    assert_same_rows(captures.capture_scan(spark, data_dir), expected)


def test_ip_scan(spark, data_dir, captured):
    actual_df = captures.capture_scan_ip(spark, data_dir)
    assert_same_rows(actual_df, map(attrgetter(*actual_df.columns), captured))


def test_scan_with_custom_ntp_decoder(spark, data_dir, captured):
    expected = [
        (
            p.file_name,
            p.packet_no,
            p.ts,
            p.src,
            p.dst,
            *divmod(p.payload[0] % 64, 8),
            p.payload[1],
        )
        for p in captured
        if p.protocol == "UDP"
        and 123 in (p.src_port, p.dst_port)
        and len(p.payload) >= 48
    ]
    assert expected
    assert_same_rows(captures.capture_scan_custom_decoder(spark, data_dir), expected)


def test_codec_totals(spark, data_dir, files):
    visible_files = [file for file in files if file["status"] != "hidden"]
    files_by_codec = plain.group_by_key(
        visible_files, lambda file: CODECS.get(file["file_name"].split(".")[-1], "none")
    )
    expected = []
    for codec, group in files_by_codec.items():
        packets = [packet for file in group for packet in file["packets"]]
        unreadable_count = sum(file["status"] == "unreadable" for file in group)
        stored_bytes = sum(len(file["file_bytes"]) for file in group)
        packet_stats = (
            len(packets),
            sum_frame_bytes(packets),
            len(extract_qnames(packets)),
        )
        expected.append(
            (codec, len(group), unreadable_count, stored_bytes, *packet_stats)
        )
    assert_same_rows(captures.capture_scan_compressed(spark, data_dir), expected)


def test_ingest_reports_every_file(spark, data_dir, files):
    expected = [
        (
            file["file_name"],
            file["status"],
            len(packets),
            len(extract_qnames(packets)),
            *get_time_range(packets),
        )
        for file in files
        for packets in [file["packets"]]
    ]
    assert_same_rows(ingest.capture_ingest(spark, data_dir), expected)


def test_detects_duplicate_files(spark, data_dir, files):
    expected = []
    for data, group in plain.group_by_key(files, content).items():
        _, original_name = min(
            (file["arrived_at"], file["file_name"]) for file in group
        )
        expected += [
            (file["file_name"], len(data), len(group), original_name) for file in group
        ]
    assert any(copy_count > 1 for _, _, copy_count, _ in expected)
    assert_same_rows(captures.capture_copies(spark, data_dir), expected)


def test_top_suffix_export(spark, data_dir, captured, tmp_path, as_on_a_cluster):
    actual_df = captures.top_suffix_capture_export(
        spark, data_dir, str(tmp_path / "out")
    )

    ranks = {
        suffix: rank for rank, suffix, _ in plain.ranking(extract_qnames(captured))
    }
    top_suffix_packets = [
        packet for packet in captured if plain.suffix(packet.dns_qname) in ranks
    ]
    groups = plain.group_by_key(
        top_suffix_packets,
        lambda packet: (plain.suffix(packet.dns_qname), packet.link_type),
    )
    assert_same_rows(
        actual_df,
        [
            (
                ranks[suffix],
                link_type,
                suffix,
                len(group),
                sum_frame_bytes(group),
                *get_time_range(group),
            )
            for (suffix, link_type), group in groups.items()
        ],
    )

    exported_packets = []
    for path in (tmp_path / "out").glob("*.pcap"):
        status, packets = plain_decoder.read_file(path.name, path.read_bytes())
        assert status == "ok"
        assert len({plain.suffix(packet.dns_qname) for packet in packets}) == 1
        assert packets == sorted(packets, key=attrgetter("ts"))
        exported_packets += packets
    get_preserved_fields = attrgetter("ts", "link_type", "wire_len", "frame")
    assert sorted(map(get_preserved_fields, exported_packets)) == sorted(
        map(get_preserved_fields, top_suffix_packets)
    )


def test_dns_question_extraction(spark, data_dir, framed):
    actual_df = captures.dns_extract(spark, data_dir).drop("decode_error")
    assert_same_rows(actual_df, map(attrgetter(*actual_df.columns), framed))


def test_dns_answer_extraction(spark, data_dir, framed):
    expected = {
        (packet.file_name, packet.packet_no, answer_no, packet.dns_qname, *record)
        for packet in framed
        if packet.dns_is_response
        for answer_no, *record in plain_decoder.parse_answers(packet.message)
    }
    assert expected
    assert_same_rows(captures.dns_answer_extract(spark, data_dir), expected)


@pytest.mark.parametrize("page_bytes", [tcp.PAGE_BYTES, 16])
def test_tcp_reassembly(
    spark, data_dir, framed, as_on_a_cluster, monkeypatch, page_bytes
):
    monkeypatch.setattr(tcp, "PAGE_BYTES", page_bytes)
    monkeypatch.setattr(tcp, "STEP_BYTES", 3 * page_bytes)
    expected = []
    for stream_key, bytes_by_offset in reassemble_tcp_streams(framed).items():
        data = bytearray()
        while len(data) in bytes_by_offset:
            data.append(bytes_by_offset[len(data)])
        message_no = 0
        while len(data) >= 2 + (size := int.from_bytes(data[:2])):
            message = bytes(data[2 : 2 + size])
            data = data[2 + size :]
            message_no = message_no + 1
            try:
                qname, qtype = plain_decoder.parse_question(message)
            except DecodeError:
                qname = qtype = None
            expected.append((*stream_key, message_no, size, qtype, qname))
    assert len(expected) > 50
    assert_same_rows(captures.tcp_dns_reassembly(spark, data_dir), expected)


def reassemble_tcp_streams(packets: list[Packet]) -> dict[tuple, dict[int, int]]:
    """Return an offset-to-byte mapping for each TCP stream, built one byte at a time."""

    def get_sequence_number(packet: Packet) -> int:
        return int.from_bytes(packet.segment[4:8])

    segments = [
        packet
        for packet in sorted(packets, key=attrgetter("ts", "file_name", "packet_no"))
        if packet.protocol == "TCP" and 53 in (packet.src_port, packet.dst_port)
        if len(packet.segment) >= 14
    ]
    tcp_streams = {}
    get_flow_key = attrgetter("src", "src_port", "dst", "dst_port")
    for flow_key, group in plain.group_by_key(segments, get_flow_key).items():
        syns = [
            (packet.ts, get_sequence_number(packet))
            for packet in group
            if packet.segment[13] & 2
        ]
        for packet in group:
            prior_syns = [syn for syn in syns if syn[0] <= packet.ts]
            if prior_syns and not packet.segment[13] & 2:
                _, isn = max(prior_syns)
                bytes_by_offset = tcp_streams.setdefault((*flow_key, isn), {})
                for offset, byte in enumerate(
                    packet.payload, (get_sequence_number(packet) - isn - 1) % 2**32
                ):
                    bytes_by_offset.setdefault(offset, byte)
    return tcp_streams

"""Test the batch decoders without Spark. All frames are synthetic, some deliberately malformed."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesift.sources import pcap
from namesift.sources.decoders import (
    DecoderError,
    Decoding,
    DnsDecoder,
    IpDecoder,
    extend_schema,
)
from tests.support import frames, plain_decoder
from tests.support.frames import (
    dns,
    ethernet,
    build_ipv4_packet,
    build_ipv6_packet,
    query_frame,
    record,
    build_tcp_segment,
    build_udp_datagram,
)

FIELDS = (
    "src dst protocol src_port dst_port dns_is_response dns_qtype dns_qname".split()
)

QUERY = dns("www.Example.test")
ANSWERS = [
    record(5, b"\3cdn" + frames.QNAME_POINTER),
    record(1, bytes(4), "a.b"),
    record(28, bytes(10) + b"\xff\xff\1\2\3\4"),
]
RESPONSE = dns("www.Example.test", frames.QNAME_POINTER, answers=ANSWERS)

ENCAPSULATIONS = {
    "ethernet": (1, ethernet(build_ipv4_packet(build_udp_datagram(QUERY)))),
    "padded": (1, ethernet(build_ipv4_packet(build_udp_datagram(QUERY))) + bytes(20)),
    "two tags": (
        1,
        ethernet(build_ipv4_packet(build_udp_datagram(QUERY)), [0x88A8, 0x8100]),
    ),
    "raw": (101, build_ipv4_packet(build_udp_datagram(QUERY))),
    "loopback": (0, b"\2\0\0\0" + build_ipv6_packet(build_udp_datagram(QUERY))),
    "cooked": (113, bytes(2) + ethernet(build_ipv4_packet(build_udp_datagram(QUERY)))),
    "options": (101, build_ipv4_packet(build_udp_datagram(QUERY), options=bytes(12))),
    "first fragment": (
        101,
        build_ipv4_packet(build_udp_datagram(QUERY), fragment=0x2000),
    ),
    "extensions": (
        101,
        build_ipv6_packet(
            b"\x2c\1"
            + bytes(14)
            + b"\x11\0\0\1"
            + bytes(4)
            + build_udp_datagram(QUERY),
            0,
        ),
    ),
    "tcp": (
        101,
        build_ipv4_packet(build_tcp_segment(frames.add_length_prefix(QUERY)), 6),
    ),
    "response": (101, build_ipv4_packet(build_udp_datagram(RESPONSE, 53, 9))),
}


def build_frame_batch(link_frame_pairs: list[tuple[int, bytes]]) -> pa.RecordBatch:
    rows = [
        {"link_type": link_type, "frame": frame}
        for link_type, frame in link_frame_pairs
    ]
    return pa.RecordBatch.from_pylist(rows, pcap.FRAME_SCHEMA)


def decode(frame: bytes, link_type: int = 1) -> dict:
    (row,) = Decoding("dns")(build_frame_batch([(link_type, frame)])).to_pylist()
    return row


def test_decodes_handcrafted_capture():
    pcap_bytes = bytes.fromhex(
        "d4c3b2a1020004000000000000000000ffff000001000000"
        "80009265000000004900000049000000"
        "0200000000020200000000010800"
        "4500003b000100004011f67ac0000201c0000235"
        "9c40003500270000"
        "1234010000010000000000000161076578616d706c6503636f6d0000010001"
    )
    layout, chunks = pcap.read_header(bytes([byte]) for byte in pcap_bytes)
    (block,) = pcap.iter_record_blocks(
        chunks, layout, len(pcap_bytes) - pcap.FILE_HEADER_BYTES
    )
    batch = pcap.blocks_to_frames([pcap.NumberedBlock("one", layout, 1, block)])
    (row,) = Decoding("dns")(batch).to_pylist()

    assert row["ts"].isoformat() == "2024-01-01T00:00:00+00:00"
    assert (row["packet_no"], row["link_type"], row["wire_len"]) == (1, 1, 73)
    assert (row["src"], row["dst"], row["src_port"]) == (
        "192.0.2.1",
        "192.0.2.53",
        40000,
    )
    assert (row["dns_txid"], row["dns_qtype"], row["dns_qname"]) == (
        0x1234,
        1,
        "a.example.com.",
    )
    assert (row["dns_is_response"], row["dns_rcode"], row["decode_error"]) == (
        False,
        None,
        None,
    )


@pytest.mark.parametrize("carrier", ENCAPSULATIONS)
def test_decodes_qname_for_each_encapsulation(carrier):
    link_type, frame = ENCAPSULATIONS[carrier]
    assert decode(frame, link_type)["dns_qname"] == "www.Example.test."


@pytest.mark.parametrize(
    ("wire", "text"),
    [
        (b"\0", "."),
        (b'\x08.\\"();@$\0', r"\.\\\"\(\)\;\@\$."),
        (b"\4 \0\x7f\xff\2!~\0", r"\032\000\127\255.!~."),
        (b"\1a\xc0\x10\1b\0", "a.b."),
        (b"\1a" * 127 + b"\0", "a." * 127),
    ],
)
def test_converts_qname_to_presentation_format(wire, text):
    assert decode(query_frame(wire))["dns_qname"] == text


@pytest.mark.parametrize(
    ("message", "error"),
    [
        (QUERY[:11], "short header"),
        (QUERY[:20], "name cut off"),
        (QUERY[:-1], "name cut off"),
        (dns(b"\xc0\xff"), "name cut off"),
        (dns(b"\x40" + bytes(70)), "bad label length"),
        (dns(frames.QNAME_POINTER), "pointer loop"),
        (dns(b"\1a\1b\xc0\x0e"), "pointer loop"),
        (dns(b"\1a" * 126 + b"\2aa\0"), "name too long"),
        (dns(), None),
    ],
)
def test_malformed_message_keeps_row_and_reports_error(message, error):
    row = decode(ethernet(build_ipv4_packet(build_udp_datagram(message))) + bytes(30))
    assert (row["dst_port"], row["dns_qname"], row["dns_qtype"]) == (53, None, None)
    assert row["decode_error"] == error


@pytest.mark.parametrize(
    ("link_type", "frame", "protocol", "port"),
    [
        (101, build_ipv4_packet(build_udp_datagram(QUERY, 5353, 5353)), "UDP", 5353),
        (101, build_ipv4_packet(build_tcp_segment(b""), 6), "TCP", 53),
        (101, build_ipv4_packet(build_udp_datagram(QUERY), fragment=1), "UDP", None),
        (
            101,
            build_ipv6_packet(
                b"\x11\0\0\x08" + bytes(4) + build_udp_datagram(QUERY), 44
            ),
            "UDP",
            None,
        ),
        (
            101,
            build_ipv4_packet(
                bytes(8) + build_ipv4_packet(build_udp_datagram(QUERY)), 1
            ),
            "ICMP",
            None,
        ),
        (
            101,
            build_ipv4_packet(build_ipv4_packet(build_udp_datagram(QUERY)), 4),
            "4",
            None,
        ),
        (101, build_ipv4_packet(b"")[:19], None, None),
        (147, build_ipv4_packet(build_udp_datagram(QUERY)), None, None),
        (
            1,
            bytes(12) + b"\x08\x06" + build_ipv4_packet(build_udp_datagram(QUERY)),
            None,
            None,
        ),
        (1, b"", None, None),
    ],
)
def test_non_dns_traffic_has_no_qname_or_error(link_type, frame, protocol, port):
    row = decode(frame, link_type)
    assert (row["protocol"], row["dst_port"]) == (protocol, port)
    assert (row["dns_qname"], row["decode_error"]) == (None, None)


@st.composite
def damaged_frames(draw) -> tuple[int, bytes]:
    link_type, frame = draw(
        st.sampled_from([*ENCAPSULATIONS.values(), *[ENCAPSULATIONS["response"]] * 4])
    )
    data = bytearray(frame)
    edge_case_bytes = st.sampled_from([0, 1, 5, 12, 44, 46, 63, 64, 0xC0])
    for _ in range(draw(st.integers(0, 3))):
        data[-draw(st.integers(1, len(data)))] = draw(
            edge_case_bytes | st.integers(0, 255)
        )
    return link_type, bytes(data[: draw(st.none() | st.integers(0, len(data)))])


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_frames(), min_size=2, max_size=30))
def test_batch_decoding_matches_reference_decoder(link_frame_pairs):
    batch = build_frame_batch(link_frame_pairs)[1:]
    reference_packets = [
        plain_decoder.Packet("", 0, None, link_type, 0, frame)
        for link_type, frame in link_frame_pairs[1:]
    ]

    decoded = Decoding("dns", FIELDS)(batch)
    decoded.validate(full=True)
    assert decoded.to_pylist() == [
        {field: getattr(packet, field) for field in FIELDS}
        for packet in reference_packets
    ]

    for packet, answers in zip(
        reference_packets, DnsDecoder(batch).dns_answers().to_pylist(), strict=True
    ):
        expected = (
            plain_decoder.parse_answers(packet.message)
            if packet.dns_is_response
            else None
        )
        assert (answers and [tuple(answer.values()) for answer in answers]) == expected


def test_large_binary_decodes_same_as_binary():
    batch = build_frame_batch(list(ENCAPSULATIONS.values()))
    large_binary_batch = batch.set_column(
        5, "frame", batch["frame"].cast(pa.large_binary())
    )
    assert Decoding("dns")(large_binary_batch) == Decoding("dns")(batch)


class IncompleteDecoder(IpDecoder):
    schema = extend_schema(IpDecoder.schema, forgotten=pa.int32())


@pytest.mark.parametrize(
    ("decoder", "columns", "complaint"),
    [
        ("http", None, "unknown decoder 'http': choose frame, ip, dns"),
        ("collections.Counter", None, "no subclass"),
        ("ip", ["dns_qname"], "has no column dns_qname"),
        (IncompleteDecoder, None, "cannot be set up"),
    ],
)
def test_invalid_decoder_config_raises_descriptive_error(decoder, columns, complaint):
    with pytest.raises(DecoderError, match=complaint):
        Decoding(decoder, columns)

"""Builders for synthetic DNS messages, frames and capture files used in tests."""

import ipaddress
import struct
from collections.abc import Iterable, Sequence

import pyarrow as pa

CLIENT, SERVER = "10.0.0.1", "192.0.2.53"
START_EPOCH_SECONDS = 1_709_510_400

QNAME_POINTER = b"\xc0\x0c"


def encode_dns_name(name: str | bytes) -> bytes:
    """Encode a dotted name in DNS wire format. Bytes are assumed to be encoded already."""
    if isinstance(name, bytes):
        return name
    labels = [label.encode() for label in name.split(".") if label]
    return b"".join(bytes([len(label)]) + label for label in labels) + b"\0"


def record(
    rtype: int, rdata: bytes, owner: str | bytes = QNAME_POINTER, ttl: int = 60
) -> bytes:
    return (
        encode_dns_name(owner) + struct.pack(">HHIH", rtype, 1, ttl, len(rdata)) + rdata
    )


def dns(
    *names: str | bytes, qtype: int = 1, answers: Sequence[bytes] | None = None
) -> bytes:
    """Build a DNS query, or a response if ``answers`` is provided."""
    flags = 0x0100 if answers is None else 0x8180
    header = struct.pack(">4H4x", 0x1234, flags, len(names), len(answers or ()))
    questions = b"".join(
        encode_dns_name(name) + struct.pack(">HH", qtype, 1) for name in names
    )
    return header + questions + b"".join(answers or ())


def build_udp_datagram(
    payload: bytes, src_port: int = 40000, dst_port: int = 53
) -> bytes:
    return struct.pack(">3H2x", src_port, dst_port, 8 + len(payload)) + payload


def build_tcp_segment(
    payload: bytes, sequence: int = 1, syn: bool = False, src_port: int = 40000
) -> bytes:
    flags = 0x02 if syn else 0x18
    return (
        struct.pack(">HHI4xBB6x", src_port, 53, sequence % 2**32, 5 << 4, flags)
        + payload
    )


def add_length_prefix(message: bytes) -> bytes:
    return len(message).to_bytes(2) + message


def build_ipv4_packet(
    segment: bytes,
    protocol: int = 17,
    src: str = CLIENT,
    options: bytes = b"",
    fragment: int = 0,
) -> bytes:
    header_len = 20 + len(options)
    total_len = header_len + len(segment)
    header_prefix = struct.pack(
        ">BxH2xHBB2x", 0x40 + header_len // 4, total_len, fragment, 64, protocol
    )
    return (
        header_prefix + _pack_address(src) + _pack_address(SERVER) + options + segment
    )


def build_ipv6_packet(
    segment: bytes, protocol: int = 17, src: str = "2001:db8::1"
) -> bytes:
    header_prefix = struct.pack(">B3xHBB", 0x60, len(segment), protocol, 64)
    return header_prefix + _pack_address(src) + _pack_address("2001:db8::35") + segment


def ethernet(packet: bytes, tags: Sequence[int] = ()) -> bytes:
    ethertype = 0x86DD if packet[0] >> 4 == 6 else 0x0800
    vlan_headers = b"".join(tag.to_bytes(2) + b"\0\7" for tag in tags)
    return bytes(12) + vlan_headers + ethertype.to_bytes(2) + packet


def query_frame(name: str | bytes) -> bytes:
    return ethernet(build_ipv4_packet(build_udp_datagram(dns(name))))


def capture(
    frames: Iterable[bytes],
    link_type: int = 1,
    order: str = "<",
    nanoseconds: bool = False,
    first_second: int = START_EPOCH_SECONDS,
) -> bytes:
    """Build a pcap file with one frame per second, each offset by 123,456 microseconds."""
    magic, fraction = (
        (0xA1B23C4D, 123_456_789) if nanoseconds else (0xA1B2C3D4, 123_456)
    )
    records = [
        struct.pack(f"{order}4I", second, fraction, len(frame), len(frame) + 4) + frame
        for second, frame in enumerate(frames, start=first_second)
    ]
    return struct.pack(f"{order}I2H8x2I", magic, 2, 4, 65535, link_type) + b"".join(
        records
    )


def build_query_capture(*names: str, **options) -> bytes:
    return capture(map(query_frame, names), **options)


def compress_hadoop_blocks(
    data: bytes, codec: str, block_size: int, chunk_size: int | None = None
) -> bytes:
    """Compress ``data`` in Hadoop's block format, optionally with multiple chunks per block."""
    output = b""
    for block in _split_into_chunks(data, block_size):
        output += len(block).to_bytes(4)
        for chunk in _split_into_chunks(block, chunk_size or block_size):
            compressed = pa.compress(chunk, codec, asbytes=True)
            output += len(compressed).to_bytes(4) + compressed
    return output


def _split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _pack_address(address: str) -> bytes:
    return ipaddress.ip_address(address).packed

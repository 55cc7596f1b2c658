"""A slow per-packet reference decoder that shares no code with the library's batch decoder."""

import bz2
import gzip
import ipaddress
import struct
import zlib
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

EPOCH = datetime.fromtimestamp(0, UTC)
DECOMPRESSORS = {
    "gz": gzip.decompress,
    "bz2": bz2.decompress,
    "deflate": zlib.decompress,
}
MAGIC = {
    "a1b2c3d4": (">", 1),
    "d4c3b2a1": ("<", 1),
    "a1b23c4d": (">", 1000),
    "4d3cb2a1": ("<", 1000),
}


class DecodeError(Exception):
    pass


@dataclass
class Packet:
    file_name: str
    packet_no: int
    ts: datetime
    link_type: int
    wire_len: int
    frame: bytes
    src: str | None = None
    dst: str | None = None
    protocol: str | None = None
    src_port: int | None = None
    dst_port: int | None = None
    dns_is_response: bool | None = None
    dns_qtype: int | None = None
    dns_qname: str | None = None
    segment: bytes = b""
    payload: bytes = b""
    message: bytes = b""

    def __post_init__(self):
        with suppress(DecodeError):
            self._read_ip(self._strip_link())
            self._read_transport()
            self.dns_qname, self.dns_qtype = parse_question(self.message)
            self.dns_is_response = self.message[2] >= 128

    def _strip_link(self) -> bytes:
        if self.link_type in (0, 101):
            return self.frame[4 if self.link_type == 0 else 0 :]
        remaining = self.frame[12 if self.link_type == 1 else 14 :]
        while self.link_type == 1 and remaining[:2].hex() in ("8100", "88a8"):
            remaining = remaining[4:]
        if self.link_type not in (1, 113) or remaining[:2].hex() not in (
            "0800",
            "86dd",
        ):
            raise DecodeError
        return remaining[2:]

    def _read_ip(self, ip: bytes) -> None:
        version = number(ip, 0) >> 4
        if version == 4 and len(ip) >= 20:
            self.src, self.dst = format_address(ip[12:16]), format_address(ip[16:20])
            protocol, header_len = ip[9], (ip[0] & 15) * 4
            is_first_fragment = number(ip, 6, 2) & 0x1FFF == 0 and header_len >= 20
            payload = ip[header_len : number(ip, 2, 2)]
        elif version == 6 and len(ip) >= 40:
            self.src, self.dst = format_address(ip[8:24]), format_address(ip[24:40])
            protocol = ip[6]
            is_first_fragment = True
            payload = ip[40 : 40 + number(ip, 4, 2)]
            while is_first_fragment and protocol in (0, 43, 44, 60):
                next_header = number(payload, 0)
                ext_len = 8 + 8 * int.from_bytes(payload[1:2])
                if protocol == 44:
                    is_first_fragment = len(payload) < 4 or number(payload, 2, 2) < 8
                    ext_len = 8
                protocol, payload = next_header, payload[ext_len:]
        else:
            raise DecodeError
        self.protocol = {1: "ICMP", 6: "TCP", 17: "UDP", 58: "ICMPv6"}.get(
            protocol, str(protocol)
        )
        self.segment = payload if is_first_fragment and protocol in (6, 17) else b""

    def _read_transport(self) -> None:
        self.src_port = number(self.segment, 0, 2)
        self.dst_port = number(self.segment, 2, 2)
        is_tcp = self.protocol == "TCP"
        header_len = (number(self.segment, 12) >> 4) * 4 if is_tcp else 8
        self.payload = b"" if is_tcp and header_len < 20 else self.segment[header_len:]
        if 53 in (self.src_port, self.dst_port):
            self.message = self.payload[2 if is_tcp else 0 :]


def number(data: bytes, offset: int, size: int = 1) -> int:
    if offset + size > len(data):
        raise DecodeError
    return int.from_bytes(data[offset : offset + size])


def format_address(packed: bytes) -> str:
    parsed = ipaddress.ip_address(packed)
    mapped = getattr(parsed, "ipv4_mapped", None)
    return str(parsed) if mapped is None else f"::ffff:{mapped}"


def name(message: bytes, offset: int) -> tuple[str, int]:
    """Decode a DNS name and return its text and the offset of the next field."""
    labels, visited, next_offset = [], set(), None
    while size := number(message, offset):
        if offset in visited or 64 <= size < 192:
            raise DecodeError
        visited.add(offset)
        if size >= 192:
            next_offset = next_offset or offset + 2
            offset = number(message, offset, 2) & 0x3FFF
        else:
            labels.append(message[offset + 1 : offset + 1 + size])
            offset += 1 + size
    if sum(map(len, labels)) + len(labels) + 1 > 255:
        raise DecodeError
    text = "".join("".join(map(_escape, label)) + "." for label in labels)
    return text or ".", next_offset or offset + 1


def _escape(byte: int) -> str:
    if byte < 33 or byte > 126:
        return "\\%03d" % byte
    return "\\" * (byte in b'.\\"();@$') + chr(byte)


def parse_question(message: bytes) -> tuple[str, int]:
    """Return the name and type of the first question."""
    if number(message, 4, 2) == 0:
        raise DecodeError
    qname, offset = name(message, 12)
    return qname, number(message, offset, 4) >> 16


def parse_answers(message: bytes) -> list[tuple]:
    """Return (position, owner, type, TTL, value) for each A, AAAA or CNAME answer."""
    answers, offset = [], 12
    with suppress(DecodeError):
        for _ in range(number(message, 4, 2)):
            offset = name(message, offset)[1] + 4
        for position in range(1, number(message, 6, 2) + 1):
            owner, offset = name(message, offset)
            rtype, ttl, rdlength = (
                number(message, offset + o, n) for o, n in ((0, 2), (4, 4), (8, 2))
            )
            rdata = number(message, offset + 10, rdlength).to_bytes(rdlength)
            if (rtype, rdlength) in ((1, 4), (28, 16)):
                answers.append((position, owner, rtype, ttl, format_address(rdata)))
            elif rtype == 5:
                target, _ = name(message if rdlength else b"", offset + 10)
                answers.append((position, owner, rtype, ttl, target))
            offset += 10 + rdlength
    return answers


def decompress_capture(file_name: str, file_bytes: bytes) -> bytes | None:
    """Return a capture's decompressed bytes, or ``None`` if the file is hidden or unreadable."""
    try:
        data = DECOMPRESSORS.get(file_name.rpartition(".")[2], bytes)(file_bytes)
    except (OSError, EOFError, ValueError, zlib.error):
        return None
    has_header = len(data) >= 24 and data[:4].hex() in MAGIC
    return data if has_header and file_name[0] not in "._" else None


def read_file(file_name: str, file_bytes: bytes) -> tuple[str, list[Packet]]:
    """Parse a capture file and return its status and packets."""
    data = decompress_capture(file_name, file_bytes)
    if data is None:
        return "hidden" if file_name[0] in "._" else "unreadable", []
    byte_order, ticks_per_us = MAGIC[data[:4].hex()]
    (link_type,) = struct.unpack_from(byte_order + "I", data, 20)
    packets, offset = [], 24
    while offset + 16 <= len(data):
        seconds, fraction, captured_len, wire_len = struct.unpack_from(
            byte_order + "4I", data, offset
        )
        frame = data[offset + 16 : offset + 16 + captured_len]
        if len(frame) < captured_len:
            break
        ts = EPOCH + timedelta(seconds=seconds, microseconds=fraction // ticks_per_us)
        packets.append(
            Packet(file_name, len(packets) + 1, ts, link_type, wire_len, frame)
        )
        offset += 16 + captured_len
    return "ok" if offset == len(data) else "cut_off", packets

"""Parse link-layer, IPv4 (RFC 791), IPv6 (RFC 8200), UDP and TCP headers to extract payloads."""

import ipaddress
import socket

import numpy as np
import pyarrow as pa

from namesift.sources.spans import Offsets, Spans

# pcap link-layer header types.
LOOPBACK = 0
ETHERNET = 1
RAW_IP = 101
LINUX_COOKED = 113

# EtherTypes for IPv4, IPv6 and the VLAN tags that can precede them.
IP_ETHERTYPES = (0x0800, 0x86DD)
VLAN_ETHERTYPES = (0x8100, 0x88A8)

# IP protocol numbers, including IPv6 extension headers.
ICMP, TCP, UDP, ICMPV6 = 1, 6, 17, 58
HOP_BY_HOP = 0
ROUTING = 43
FRAGMENT = 44
DESTINATION_OPTIONS = 60
EXTENSION_HEADERS = (HOP_BY_HOP, ROUTING, FRAGMENT, DESTINATION_OPTIONS)
PROTOCOL_NAMES = {ICMP: "ICMP", TCP: "TCP", UDP: "UDP", ICMPV6: "ICMPv6"}

NO_PROTOCOL = -1


def network_layer(frames: Spans, link_type: np.ndarray) -> tuple[Spans, np.ndarray]:
    """Return each frame's outer IP packet and IP version (0 without a complete fixed header)."""
    type_offset = np.where(link_type == ETHERNET, 12, 14)
    tagged_rows = np.flatnonzero(link_type == ETHERNET)
    while tagged_rows.size:
        tag = frames[tagged_rows].skip(type_offset[tagged_rows])
        tagged_rows = tagged_rows[
            tag.has(2) & np.isin(tag.number(0, 2), VLAN_ETHERTYPES)
        ]
        type_offset[tagged_rows] += 4

    has_ip_type = np.isin(link_type, (ETHERNET, LINUX_COOKED))
    has_ip_type &= np.isin(frames.number(type_offset, 2), IP_ETHERTYPES)
    packets = frames.skip(
        np.select([has_ip_type, link_type == LOOPBACK], [type_offset + 2, 4])
    )
    packets = packets.only(has_ip_type | np.isin(link_type, (LOOPBACK, RAW_IP)))
    version = packets.number(0) >> 4
    has_fixed_header = (version == 4) & packets.has(20) | (version == 6) & packets.has(
        40
    )
    return packets, version * has_fixed_header


def transport_layer(packets: Spans, version: np.ndarray) -> tuple[Spans, np.ndarray]:
    """Return each packet's transport segment, bounded by the IP length, and protocol number.

    Non-initial fragments have a protocol but no transport header, so their span is empty.
    """
    is_ipv4 = version == 4
    protocol = np.select(
        [is_ipv4, version == 6], [packets.number(9), packets.number(6)], NO_PROTOCOL
    )
    header_len = np.where(is_ipv4, (packets.number(0) & 0xF) * 4, 40)
    later_fragment = is_ipv4 & (packets.number(6, 2) & 0x1FFF > 0)
    packets = packets.first(
        np.where(is_ipv4, packets.number(2, 2), 40 + packets.number(4, 2))
    )

    rows = np.flatnonzero(version == 6)
    while (
        rows := rows[np.isin(protocol[rows], EXTENSION_HEADERS) & ~later_fragment[rows]]
    ).size:
        extension = packets[rows].skip(header_len[rows])
        is_fragment = protocol[rows] == FRAGMENT
        later_fragment[rows] = is_fragment & (extension.number(2, 2) >> 3 > 0)
        header_len[rows] += np.where(is_fragment, 8, 8 + 8 * extension.number(1))
        protocol[rows] = np.where(extension.has(1), extension.number(0), NO_PROTOCOL)

    return (
        packets.skip(header_len).only(
            (version > 0) & (header_len >= 20) & ~later_fragment
        ),
        protocol,
    )


def transport_payload(segments: Spans, protocol: np.ndarray) -> Spans:
    """Return UDP and TCP payloads, with empty spans for other protocols."""
    tcp_header_len = (segments.number(12) >> 4) * 4
    is_udp = protocol == UDP
    is_tcp = (protocol == TCP) & (tcp_header_len >= 20)
    return segments.skip(np.where(is_udp, 8, tcp_header_len)).only(is_udp | is_tcp)


def format_addresses(spans: Spans, offset: Offsets, size: np.ndarray) -> pa.Array:
    """Format 4- or 16-byte addresses at ``offset`` as dotted decimal or RFC 5952 text, else null.

    Addresses repeat often within a batch, so dictionary encoding is used to format each only once.
    """
    spans = spans.skip(offset)
    addresses = [None]
    indices = np.zeros(len(spans), np.int64)
    for width, formatter in ((4, socket.inet_ntoa), (16, _format_ipv6)):
        rows = np.flatnonzero(size == width)
        packed = pa.py_buffer(spans[rows].fixed(0, width).tobytes())
        encoded = pa.Array.from_buffers(pa.binary(width), len(rows), [None, packed])
        encoded = encoded.dictionary_encode()
        indices[rows] = len(addresses) + encoded.indices.to_numpy()
        addresses += map(formatter, encoded.dictionary.to_pylist())
    return pa.array(addresses, pa.string()).take(indices)


def _format_ipv6(packed: bytes) -> str:
    # inet_ntop is faster, but formats ::/96 in the deprecated IPv4-compatible notation.
    if packed.startswith(bytes(12)):
        return str(ipaddress.IPv6Address(packed))
    return socket.inet_ntop(socket.AF_INET6, packed)

"""Synthetic low-cardinality tables in which ties, boundary values and nulls often coincide.

The corrupt captures, invalid names and malformed addresses here are all synthetic test data.
"""

import bz2
import gzip
import random
import zlib
from datetime import UTC, datetime, timedelta

from tests.support import frames
from tests.support.tables import timestamp_at, query, build_response

EDGE_CASE_NAMES = [
    None,
    "",
    ".",
    "...",
    "localhost.",
    "one.test",
    ".one.test.",
    "a..test.",
    "..test",
    "a\\.b.one.test.",
    "www.x,(y).test.",
    "www.line\nbreak.test.",
    "www. blank .test. ",
    "É.Ünï.test.",
    "é.ünï.test.",
    "İl.例🌐.one.test..",
    "*.one.test.",
    "www.town.wild.",
    "www.shop.any.wild.",
    "a.b.co.example.",
    "a." * 300 + "one.test.",
    "x" * 2000 + ".two.test.",
    "x" * 64 + ".two.test.",
]
DOMAINS = ["one.test", "ONE.test", "two.test", "three.example", "co.example"]
CLIENTS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.1",
    "10.9.9.9",
    "2001:db8::1",
    "::ffff:10.0.0.1",
]
INVALID_CLIENTS = [None, "", "10.0.0.256", "gateway"]
GAPS_US = [
    0,
    0,
    1,
    1999,
    2000,
    2001,
    4_999_999,
    5_000_000,
    5_000_001,
    15_000_000,
    1_800_000_000,
]
DELAYS = [
    timedelta(minutes=m) for m in (0, 1, 20, 20, 45, 200, 360, 361, -1, 3000, 44_000)
]


def build_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    packets = _build_dense_packets(rng) + _build_attack_traffic()
    packets += rng.choices(packets, k=120)
    rng.shuffle(packets)
    return {
        "packet_log": packets,
        "capture_files": _build_capture_files(),
        "raw_frames": _build_raw_frames(rng),
        "domain_lists": _build_domain_lists(packets),
        "domain_verdicts": _build_verdicts(),
        "sensors": _build_rows_with_ids(
            "sensor_id sensor_name site", [("a", "n"), ("b", "n"), ("c", None)]
        ),
        "networks": _build_networks(),
        "suffix_rules": [
            {"rule_text": rule}
            for rule in ("test", "co.example", "*.wild", "!town.wild", "*.b.one.test")
        ],
    }


def _build_dense_packets(rng: random.Random) -> list[dict]:
    def generate_name() -> str | None:
        host = rng.choice(["www", "WWW", "a", "a.b", "c.a.b", f"h{rng.randrange(40)}"])
        valid_name = f"{host}.{rng.choice(DOMAINS)}{rng.choice(['.', '.', ''])}"
        return rng.choice(EDGE_CASE_NAMES) if rng.random() < 0.25 else valid_name

    def generate_answer() -> dict | None:
        rtype = rng.choice([1, 1, 5, 5, 16, 28, None])
        rdata = (
            generate_name()
            if rtype == 5
            else rng.choice([None, f"192.0.2.{rng.randrange(250)}"])
        )
        answer = {
            "rname": generate_name(),
            "rtype": rtype,
            "ttl": rng.choice([None, 0, 60]),
            "rdata": rdata,
        }
        return answer if rng.random() < 0.95 else None

    packets = []
    for _ in range(260):
        ts = rng.choice(
            [
                timestamp_at(hours=rng.randrange(60)),
                timestamp_at(days=1, microseconds=-1000),
            ]
        )
        ts = rng.choices([ts, datetime.fromtimestamp(-2, UTC)], [30, 1])[0]
        query_row = query(
            generate_name(),
            ts,
            src=rng.choice(CLIENTS * 4 + INVALID_CLIENTS),
            src_port=rng.choice([1, 1, 1, 2, None]),
            dns_txid=rng.choice([1, 1, 1, 2, None]),
        )
        for _ in range(rng.randrange(1, 6)):
            answers = rng.choice(
                [None, [], [generate_answer()], [generate_answer(), generate_answer()]]
            )
            response_row = build_response(
                query_row, dns_rcode=rng.choice([0, 2, 3, 3, None]), dns_answers=answers
            )
            overrides = {
                "packet_no": len(packets),
                "file_name": rng.choice(["a", "B", "é"]),
                "sensor_id": rng.choice([1, 2, 3, 99, None]),
                "ts": ts,
                "arrived_at": ts + rng.choice(DELAYS),
            }
            error_fields = rng.choices(
                [{}, {"dns_is_response": None}, {"decode_error": "x"}], [30, 1, 1]
            )
            packets.append(
                {
                    **rng.choice([query_row, response_row]),
                    **overrides,
                    **error_fields[0],
                }
            )
            ts += timedelta(microseconds=rng.choice(GAPS_US))
    return packets


def _build_attack_traffic() -> list[dict]:
    """Build packets for a DNS tunnel, a beacon, two flood episodes and a campaign's NXDOMAINs."""
    packets = [
        query(f"{n:029d}.tunnel.test.", timestamp_at(minutes=n)) for n in range(5)
    ]
    packets += [
        query("beacon.test.", timestamp_at(seconds=60 * n + 5 * (n % 2)))
        for n in range(13)
    ]
    for n in [*range(20), *range(30, 35), *range(50, 54)]:
        query_row = query(
            f"r{n}.Flood.test.", timestamp_at(hours=3, minutes=n), src=CLIENTS[n % 3]
        )
        packets += [query_row, build_response(query_row, dns_rcode=3)]
    for n in range(4):
        for client in (CLIENTS + INVALID_CLIENTS)[n : n + 7]:
            query_row = query(f"dead{n}.test.", timestamp_at(hours=9), src=client)
            packets += [query_row, build_response(query_row, dns_rcode=3)]
    return packets


def _build_assorted_frames() -> list[bytes]:
    answers = [
        frames.record(5, b"\3cdn" + frames.QNAME_POINTER, ttl=2**32 - 1),
        frames.record(16, b"\2hi"),
        frames.record(1, bytes([192, 0, 2, 9]), "Other.test"),
        frames.record(1, b"\1\2\3"),
        frames.record(28, bytes(15) + b"\1"),
    ]
    response = frames.dns("a.one.test", "second.test", answers=answers)
    packets = [
        frames.build_ipv4_packet(frames.build_udp_datagram(response, 53, 9)),
        frames.build_ipv4_packet(frames.build_udp_datagram(response[:-3], 53, 9)),
        frames.build_ipv4_packet(
            frames.build_udp_datagram(frames.dns("b.one.test")), options=bytes(8)
        ),
        frames.build_ipv4_packet(
            frames.build_udp_datagram(frames.dns("c.one.test")), fragment=3
        ),
        frames.build_ipv4_packet(
            frames.build_udp_datagram(frames.dns(frames.QNAME_POINTER))
        ),
        frames.build_ipv4_packet(
            frames.build_udp_datagram(b"\x23\xc8" + bytes(46), 9, 123)
        ),
        frames.build_ipv4_packet(
            frames.build_udp_datagram(b"\x23\x02" + bytes(45), 9, 123)
        )
        + bytes(9),
        frames.build_ipv4_packet(
            bytes(8)
            + frames.build_ipv4_packet(
                frames.build_udp_datagram(frames.dns("quoted.one.test"))
            ),
            1,
        ),
        frames.build_ipv6_packet(
            b"\x11\0"
            + bytes(6)
            + frames.build_udp_datagram(frames.dns("x y.Two.test")),
            0,
        ),
        frames.build_ipv6_packet(frames.build_udp_datagram(frames.dns(""))),
    ]
    return [*map(frames.ethernet, packets), b"", bytes(60)]


def _build_capture_files() -> list[dict]:
    pcap = frames.capture(_build_assorted_frames())
    raw_ip = [
        frames.build_ipv4_packet(frames.build_udp_datagram(frames.dns("raw.one.test")))
    ]
    files = {
        "a.pcap": pcap,
        "b.pcap.gz": gzip.compress(pcap[:100]) + gzip.compress(pcap[100:]),
        "c, [odd] 100% at 12:00.bz2": bz2.compress(pcap[:30]) + bz2.compress(pcap[30:]),
        "d.deflate": zlib.compress(
            frames.capture(raw_ip, 101, ">", True, first_second=86_399)
        ),
        "cut.pcap": pcap[:-70],
        "header-only.pcap": pcap[:24],
        "empty.pcap": b"",
        "misnamed.gz": pcap,
        "half.gz": gzip.compress(pcap)[:-9],
        "upper.GZ": gzip.compress(pcap),
        "_SUCCESS": b"",
        ".hidden.pcap": pcap,
    }
    return [
        {
            "file_name": name,
            "file_bytes": content,
            "arrived_at": timestamp_at(days=2 - index % 3),
        }
        for index, (name, content) in enumerate(files.items())
    ]


def _build_raw_frames(rng: random.Random) -> list[dict]:
    timed_frames = [(0, frame) for frame in _build_assorted_frames()]
    for stream_id in range(30):
        port = 1000 + stream_id % 9
        opened_at = 100 * stream_id
        isn = rng.choice([5, 2**32 - 20, stream_id])
        names = [f"m{n}.s{stream_id}.test" for n in range(4)]
        stream = b"\0\0" + b"".join(
            frames.add_length_prefix(frames.dns(name)) for name in names
        )
        segments = [
            (opened_at, frames.build_tcp_segment(b"ignored", isn, True, port))
        ] * rng.choice([0, 1, 1, 2])
        for start in range(0, len(stream), 11):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
                payload = rng.choice([stream, stream.upper()])[
                    start : start + rng.choice([11, 25])
                ]
                sent_at = opened_at + rng.choice([0, 1, 2, 200])
                segments.append(
                    (
                        sent_at,
                        frames.build_tcp_segment(payload, isn + 1 + start, False, port),
                    )
                )
        timed_frames += [
            (sent_at, frames.ethernet(frames.build_ipv4_packet(segment, 6)))
            for sent_at, segment in segments
        ]
    rng.shuffle(timed_frames)
    rows = _build_rows_with_ids(
        "packet_no file_name ts link_type wire_len frame",
        [
            (rng.choice("ab"), timestamp_at(seconds=sent_at), 1, len(frame), frame)
            for sent_at, frame in timed_frames
        ],
    )
    return rows + rows[::3]


def _build_domain_lists(packets: list[dict]) -> list[dict]:
    timestamps = sorted(packet["ts"] for packet in packets)
    early, middle, late = (
        timestamps[len(timestamps) * quartile // 4] for quartile in (1, 2, 3)
    )
    entries = [
        ("ONE.test.", None, middle),
        ("one.test", early, late),
        ("one.test", early, late),
        ("b.one.test", middle, None),
        ("two.test", late, early),
        ("three.example", early, middle),
        ("three.example", middle, late),
        ("ünï.test", None, None),
        ("wild", None, None),
        (".test", None, None),
        ("nel.test", None, None),
        (".", None, None),
        (None, None, None),
    ]
    rows = [(kind, *entry) for kind in ("allow", "block") for entry in entries]
    return _build_rows_with_ids(
        "entry_id list_kind listed_name valid_from valid_to", rows
    )


def _build_verdicts() -> list[dict]:
    verdicts = [
        ("one.test", "tunnel", timestamp_at(days=8)),
        ("one.test", "benign", timestamp_at(days=8)),
        ("one.test", None, timestamp_at(days=16)),
        ("two.test", "benign", timestamp_at(days=13)),
        ("two.test", "flood", timestamp_at(days=9)),
        ("ünï.test", "benign", timestamp_at(days=9)),
        ("tunnel.test", "tunnel", timestamp_at(days=9)),
        ("flood.test", "flood", timestamp_at(days=9)),
        ("dead0.test", "dga", timestamp_at(days=13, microseconds=-1)),
        ("unseen-9.test", "benign", timestamp_at(days=9)),
    ]
    return _build_rows_with_ids("verdict_id domain_name verdict reviewed_at", verdicts)


def _build_networks() -> list[dict]:
    cidrs = [
        "10.0.0.0/16",
        "10.0.0.77/24",
        "10.0.0.0/24",
        "10.0.0.2/32",
        "10.0.0.1/33",
        "10.9.9.9",
        "2001:DB8::/33",
        "::/0",
        "unassigned",
        None,
    ]
    return _build_rows_with_ids(
        "network_id cidr org_unit", [(cidr, cidr and cidr[:4]) for cidr in cidrs]
    )


def _build_rows_with_ids(columns: str, rows: list[tuple]) -> list[dict]:
    return [
        dict(zip(columns.split(), (row_id, *row)))
        for row_id, row in enumerate(rows, start=1)
    ]

"""Hand-computed boundary cases for each job, using small synthetic datasets."""

from datetime import date, timedelta
from math import log2

import pytest

from namesift.plans import (
    clients,
    detection,
    learning,
    name_tree,
    streams,
    suffixes,
    timeline,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import timestamp_at, query, build_response, write_data_dir

ONE_MICROSECOND = timedelta(microseconds=1)
MONDAY, TUESDAY, THURSDAY = (date(2024, 3, day) for day in (4, 5, 7))
CLIENT = "10.0.0.1"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, packets, **tables: job(
        spark, write_data_dir(tmp_path, packet_log=packets, **tables)
    )


def build_subdomain_queries(
    domain: str, count: int, ts=timestamp_at(), **fields
) -> list[dict]:
    return [query(f"h{i}.{domain}", ts, **fields) for i in range(count)]


def listed(kind: str, name: str, start=None, end=None) -> dict:
    return {
        "list_kind": kind,
        "listed_name": name,
        "valid_from": start,
        "valid_to": end,
    }


def build_verdicts(*reviews: tuple[str, str | None]) -> list[dict]:
    return [
        {
            "verdict_id": verdict_id,
            "domain_name": domain,
            "verdict": verdict,
            "reviewed_at": timestamp_at(),
        }
        for verdict_id, (domain, verdict) in enumerate(reviews)
    ]


def test_deduplicates_consecutive_packets_within_two_milliseconds(run):
    timestamps = [
        timestamp_at(),
        timestamp_at(milliseconds=2),
        timestamp_at(milliseconds=4),
        timestamp_at(milliseconds=6) + ONE_MICROSECOND,
    ]
    packets = [query("a.x.test", ts) for ts in timestamps]
    packets += [
        query("b.x.test", src=None),
        query("b.x.test", src=None),
        query("b.x.test"),
    ]
    assert_same_rows(
        run(suffixes.mirror_free_suffix_entropy, packets), [("x.test", 4, 3, 1.0)]
    )


def test_matches_responses_up_to_five_seconds_after_query(run):
    queries = [
        query(name, timestamp_at(seconds=5) - ONE_MICROSECOND)
        for name in ("a.t", "b.t", "c.t", "d.t")
    ]
    delays = [
        timedelta(0),
        timedelta(seconds=5),
        timedelta(seconds=5) + ONE_MICROSECOND,
        -ONE_MICROSECOND,
    ]
    packets = queries + [
        build_response(packet, delay, dns_rcode=2)
        for packet, delay in zip(queries, delays)
    ]
    health_df = run(detection.resolver_health, packets)
    assert_same_rows(
        health_df, [("192.0.2.53", timestamp_at(), 4, 2.0, 2, 2, 2_500_000.0)]
    )
    unanswered_df = run(streams.stream_unanswered_queries, packets)
    assert_same_rows(unanswered_df.select("name"), [("c.t",), ("d.t",)])


def test_tunnel_requires_five_names_and_mean_payload_length_of_thirty(run):
    payload_lengths = {
        "enough.t": range(27, 32),
        "short.t": [26, 28, 29, 30, 31],
        "few.t": range(40, 44),
    }
    packets = [
        query(f"{'x' * n}.{domain}")
        for domain, lengths in payload_lengths.items()
        for n in lengths
    ] * 2
    result_df = run(detection.tunnel_suspects, packets)
    assert_same_rows(
        result_df,
        [(CLIENT, "enough.t", 10, 5, 150, log2(5), timestamp_at(), timestamp_at())],
    )


def test_merges_only_adjacent_flood_windows_into_episodes(run):
    def build_nxdomain_responses(ts, name_count: int, source_count: int) -> list[dict]:
        queries = [
            query(f"h{i}.x.test", ts, src=f"10.0.0.{i % source_count}")
            for i in range(name_count)
        ]
        return [build_response(packet, timedelta(0), dns_rcode=3) for packet in queries]

    windows = [
        (timestamp_at(), 5, 3),
        (timestamp_at(minutes=20) - ONE_MICROSECOND, 5, 3),
        (timestamp_at(minutes=20), 4, 3),
    ]
    windows += [(timestamp_at(minutes=30), 5, 3), (timestamp_at(minutes=40), 5, 2)]
    assert_same_rows(
        run(
            detection.random_subdomain_floods,
            [row for window in windows for row in build_nxdomain_responses(*window)],
        ),
        [
            ("x.test", timestamp_at(), timestamp_at(minutes=20), 10, 5, 3, log2(5)),
            (
                "x.test",
                timestamp_at(minutes=30),
                timestamp_at(minutes=40),
                5,
                5,
                3,
                log2(5),
            ),
        ],
    )


def test_dead_domains_exclude_domains_resolved_on_any_day(run):
    def build_nxdomain_responses(labels: str, src: str) -> list[dict]:
        return [
            build_response(query(f"{label}.test", src=src), dns_rcode=3)
            for label in labels
        ]

    success_response = build_response(query("w.d.test", timestamp_at(days=5)))
    packets = [
        *build_nxdomain_responses("aabc", CLIENT),
        *build_nxdomain_responses("abd", "::1"),
        success_response,
    ]
    assert_same_rows(
        run(detection.dead_domain_clients, packets), [(CLIENT, MONDAY, 4, 3, 1.5)]
    )


def test_beacon_gap_of_five_seconds_rounds_up(run):
    gaps = {
        "half.t": (5_000_000, 10),
        "less.t": (4_999_999, 10),
        "few.t": (5_000_000, 9),
    }
    packets = [
        query(domain, timestamp_at(microseconds=gap_us * i))
        for domain, (gap_us, gap_count) in gaps.items()
        for i in range(gap_count + 1)
    ]
    assert_same_rows(
        run(detection.beacon_gap_entropy, packets), [(CLIENT, "half.t", 10, 10, 0.0)]
    )


def test_address_entropy_counts_only_address_records(run):
    records = [
        (1, 10, "a"),
        (1, None, "a"),
        (28, 20, "b"),
        (1, 60, "c"),
        (5, 1, "d"),
        (1, 1, None),
    ]
    answers = [dict(zip(("rtype", "ttl", "rdata"), record)) for record in records]
    result_df = run(
        detection.answer_address_entropy,
        [build_response(query("X.test."), dns_answers=answers)],
    )
    assert_same_rows(result_df, [("x.test", 4, 3, 1.5, 10, 30.0)])


def test_next_label_entropy_measures_branching_per_suffix(run):
    packets = list(map(query, ["a.x.test", "b.x.test", "y.test", "c.d.y.test", "test"]))
    result_df = run(name_tree.next_label_entropy, packets)
    assert_same_rows(result_df, [("test", 1, 4, 2, 1.0), ("x.test", 2, 2, 2, 1.0)])


def test_rolling_window_end_is_exclusive(run):
    packets = [
        query("a.x.test", timestamp_at() - ONE_MICROSECOND),
        query("b.x.test", timestamp_at()),
    ]
    two_packet_windows = [
        (timestamp_at(hours=hour), "x.test", 2, 2, 1.0) for hour in (-18, -12, -6)
    ]
    one_packet_windows = [
        (timestamp_at(hours=hour), "x.test", 1, 1, 0.0) for hour in (-24, 0)
    ]
    assert_same_rows(
        run(timeline.rolling_suffix_entropy, packets),
        two_packet_windows + one_packet_windows,
    )


def test_spike_baseline_covers_exactly_previous_24_hours(run):
    packets = [
        row
        for hour in (0, 24, 49)
        for row in build_subdomain_queries("x.test", 4, timestamp_at(hours=hour))
    ]
    expected = [("x.test", timestamp_at(hours=hour), 4, 2.0, 0.0) for hour in (0, 49)]
    assert_same_rows(run(timeline.suffix_entropy_spikes, packets), expected)


def test_previous_rank_uses_previous_calendar_day(run):
    packets = [
        *build_subdomain_queries("b.t", 2),
        *build_subdomain_queries("a.t", 1),
        *build_subdomain_queries("a.t", 1, timestamp_at(days=3)),
    ]
    packets += [
        *build_subdomain_queries("b.t", 2, timestamp_at(days=1)),
        *build_subdomain_queries("a.t", 2, timestamp_at(days=2) - ONE_MICROSECOND),
    ]
    assert_same_rows(
        run(timeline.daily_top_suffixes, packets),
        [
            (MONDAY, 1, "b.t", 2, 1.0, None),
            (MONDAY, 2, "a.t", 1, 0.0, None),
            (TUESDAY, 1, "a.t", 2, 1.0, 2),
            (TUESDAY, 2, "b.t", 2, 1.0, 1),
            (THURSDAY, 1, "a.t", 1, 0.0, None),
        ],
    )


def test_drilldown_lists_top_five_names_and_excludes_null_clients(run):
    packets = [
        *build_subdomain_queries("x.t", 6, src=None),
        query("h5.x.t"),
        build_response(query("h5.x.t")),
    ]
    name_rows = [(1, "name", i + 2, "x.t", f"h{i}.x.t", 1) for i in range(4)]
    expected = [
        (1, "name", 1, "x.t", "h5.x.t", 3),
        *name_rows,
        (1, "client", 1, "x.t", CLIENT, 1),
    ]
    assert_same_rows(run(suffixes.top_suffix_drilldown, packets), expected)


def test_list_entry_validity_includes_start_and_excludes_end(run):
    start = timestamp_at(hours=1)
    end = timestamp_at(hours=2)
    timestamps = [start - ONE_MICROSECOND, start, end - ONE_MICROSECOND, end]
    packets = [query(f"h{i}.x.t", ts) for i, ts in enumerate(timestamps)]
    packets.append(query("h.xx.t", start))
    entries = [listed(kind, "X.t.", start, end) for kind in ("allow", "block", "block")]
    entries.append(listed("block", "h1.x.t"))
    ranking_df = run(suffixes.top_suffixes_not_allowed, packets, domain_lists=entries)
    assert_same_rows(ranking_df, [(1, "x.t", 2, 1.0), (2, "xx.t", 1, 0.0)])
    assert_same_rows(
        run(streams.stream_blocklist_hits, packets, domain_lists=entries),
        [
            (CLIENT, "h1.x.t", 1, start, start),
            (CLIENT, "x.t", 1, end - ONE_MICROSECOND, end - ONE_MICROSECOND),
        ],
    )


def test_case_folding_applies_only_to_ascii_letters(run):
    packets = list(map(query, ["é.x.t", "é.X.t", "É.x.t", "É.x.T"]))
    assert_same_rows(
        run(suffixes.case_fold_entropy, packets), [("x.t", 4, 4, 2, 2.0, 1.0)]
    )


def test_conditional_entropy_is_name_entropy_minus_suffix_entropy(run):
    packets = list(map(query, ["a.x.t", "b.x.t", "a.y.t", "a.y.t", "t"]))
    result_df = run(suffixes.conditional_entropy_by_level, packets)
    assert_same_rows(result_df, [(1, 4, 1, 1.5, 0.0, 1.5), (2, 4, 2, 1.5, 1.0, 0.5)])


def test_site_entropy_pools_packets_across_sensors(run):
    packets = [
        query(name, sensor_id=sensor_id)
        for name, sensor_id in zip("abcc", (1, 2, 3, None))
    ]
    sensors = [{"sensor_id": sensor_id, "site": "east"} for sensor_id in (1, 2)]
    site_sensor_pairs = [("east", 1), ("east", 2), (None, 3), (None, None)]
    assert_same_rows(
        run(clients.sensor_entropy_rollup, packets, sensors=sensors),
        [
            *(
                ("sensor", site, sensor_id, 1, 1, 0.0)
                for site, sensor_id in site_sensor_pairs
            ),
            ("site", "east", None, 2, 2, 1.0),
            ("site", None, None, 2, 1, 0.0),
            ("all", None, None, 4, 3, 1.5),
        ],
    )


def test_threshold_fit_breaks_ties_by_highest_threshold(run):
    packets = [
        row
        for bits in range(4)
        for row in build_subdomain_queries(f"d{bits}.t", 2**bits)
    ]
    labels = [("d3.t", "benign"), ("d3.t", "tunnel"), ("d3.t", None), ("d2.t", "dga")]
    verdicts = build_verdicts(*labels, ("d1.t", "benign"), ("d0.t", "flood"))
    result_df = run(learning.entropy_threshold_fit, packets, domain_verdicts=verdicts)
    assert_same_rows(result_df, [(3.0, 1, 0, 1, 2 / 3)])


def test_surprisal_uses_smoothed_bigram_counts(run):
    verdicts = build_verdicts(("a.t", "benign"), ("a.t", "benign"), ("b.t", "dga"))
    packets = [query("A.x"), query("b.x")]
    result_df = run(learning.label_surprise_model, packets, domain_verdicts=verdicts)
    assert_same_rows(
        result_df, [("a.x", 1, log2(20)), ("b.x", 1, (log2(40) + log2(39)) / 2)]
    )

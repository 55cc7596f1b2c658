"""Tests for merging the validity periods of allowlist and blocklist entries."""

import random
from itertools import pairwise

from namesift.operators.lists import build_validity_periods
from tests.support import plain
from tests.support.tables import START, timestamp_at, to_spark


def test_merged_periods_are_disjoint_and_preserve_coverage(spark):
    rng = random.Random(4)
    intervals = [
        (
            f"n{rng.randrange(12)}.test",
            start,
            start + rng.choice([-5, 0, 1, 7, 30, 60, 200]),
        )
        for start in rng.choices(range(900), k=300)
    ]
    entries = [
        {
            "list_kind": "block",
            "listed_name": rng.choice([name, f"{name.upper()}."]),
            "valid_from": timestamp_at(seconds=start),
            "valid_to": timestamp_at(seconds=end),
        }
        for name, start, end in intervals
    ]

    periods = build_validity_periods(
        to_spark(spark, entries, "domain_lists"), "block"
    ).collect()

    def to_offset_seconds(microseconds: int) -> int:
        return microseconds // 1_000_000 - int(START.timestamp())

    def expand_to_seconds(intervals: list[tuple]) -> set[tuple]:
        return {
            (name, second)
            for name, start, end in intervals
            for second in range(start, end)
        }

    merged = sorted(
        (row.listed, to_offset_seconds(row.since), to_offset_seconds(row.until))
        for row in periods
    )
    assert expand_to_seconds(merged) == expand_to_seconds(intervals)
    for domain_periods in plain.group_by_key(merged, lambda period: period[0]).values():
        assert all(earlier[2] < later[1] for earlier, later in pairwise(domain_periods))

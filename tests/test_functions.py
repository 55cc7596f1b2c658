"""Test the column expressions."""

import ipaddress
import math
import random
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from namesift.functions import addresses, clock, information, names
from tests.support import plain
from tests.support.odd_traffic import EDGE_CASE_NAMES

SHORT_NAMES = [
    "".join(chars) for length in range(6) for chars in product(".aÉB", repeat=length)
]


def evaluate(spark, values, data_type, *expressions) -> list[tuple]:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [tuple(row) for row in df.select(*expressions).collect()]


def test_name_functions_match_reference(spark):
    qnames = SHORT_NAMES + EDGE_CASE_NAMES[1:]
    name_funcs = [names.labels, names.depth, names.canonical, names.normalised]
    suffix_cols = [names.suffix("value", level) for level in range(4)]
    assert evaluate(
        spark, qnames, "string", *[func("value") for func in name_funcs], *suffix_cols
    ) == [
        (
            plain.split_labels(name),
            len(plain.split_labels(name)),
            ".".join(plain.split_labels(name)),
            plain.normalised(name),
            *[plain.suffix(name, level) for level in range(4)],
        )
        for name in qnames
    ]


def test_name_functions_propagate_null(spark):
    expressions = [
        names.labels("value"),
        names.depth("value"),
        names.suffix("value", 0),
    ]
    assert evaluate(spark, [None], "string", *expressions) == [(None, None, None)]


@pytest.mark.parametrize("level", [-1, 1.5, "2", True, None])
def test_level_must_be_non_negative_integer(level):
    with pytest.raises(ValueError, match="non-negative integer"):
        names.validate_level(level)


@pytest.mark.parametrize(
    ("count", "total", "bits"), [(1, 4, 0.5), (4, 4, 0), (0, 4, 0), (3, 0, 0)]
)
def test_entropy_term_is_never_negative_or_undefined(spark, count, total, bits):
    expression = information.entropy_term(col("value"), lit(total))
    ((term,),) = evaluate(spark, [count], "long", expression)
    assert term == bits
    assert math.copysign(1, term) == 1


def test_truncates_to_utc_day_and_hour_before_and_after_epoch(spark):
    timestamps = [
        datetime.fromtimestamp(-1e-6, UTC),
        datetime(2024, 3, 4, 23, 30, tzinfo=UTC),
    ]
    hour_col = unix_seconds(clock.utc_hour("value"))
    assert evaluate(
        spark, timestamps, "timestamp", clock.utc_day("value"), hour_col
    ) == [
        (date(1969, 12, 31), -3600),
        (date(2024, 3, 4), timestamps[1].timestamp() - 1800),
    ]


def test_address_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    groups = ["", "0", "1", "Ab", "0db8", "ffff", "7", "c0", "12345", "g", "1.2.3.4"]
    candidates = [
        ":".join(rng.choices(groups, k=rng.randrange(2, 10))) for _ in range(9000)
    ]
    candidates += [
        "::",
        "::1",
        "1::",
        "::ffff:10.0.0.1",
        "1:2:3:4:5:6:7::",
        "1:2:3:4:5:6:1.2.3.4",
    ]
    candidates += ["0.0.0.0", "255.255.255.255"]
    candidates += ["", "1.2.3", "1.2.3.256", "01.2.3.4", "1.2.3.4\n", "٣.1.1.1"]

    def parse_to_bits(address: str) -> str | None:
        try:
            return f"{ipaddress.ip_address(address):b}"
        except ValueError:
            return None

    assert sum(parse_to_bits(address) is not None for address in candidates) > 300
    parsed = evaluate(
        spark, candidates, "string", "value", addresses.address_to_bits(col("value"))
    )
    assert parsed == [(address, parse_to_bits(address)) for address in candidates]

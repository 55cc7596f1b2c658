"""Test overall and per-suffix entropy with worked examples and invariants."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from namesift import entropy, overall_entropy, suffix_entropy, top_suffixes
from namesift.operators import clients, suffixes, timeline
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import timestamp_at, query, to_spark

BASIC_QUERIES = [
    ("192.0.2.1", "a.example.com."),
    ("192.0.2.1", "a.example.com."),
    ("192.0.2.1", "b.example.com."),
    ("192.0.2.2", "x.y.example.com."),
    ("192.0.2.1", "www.example.org."),
    ("192.0.2.2", "www.example.org."),
    ("192.0.2.2", "example.com."),
    ("192.0.2.3", "."),
    ("192.0.2.3", None),
    ("192.0.2.3", None),
]


@pytest.fixture
def basic(spark):
    return spark.createDataFrame(BASIC_QUERIES, "src string, dns_qname string")


def create_queries_df(spark, counts: dict[str, int], ts=timestamp_at()):
    return to_spark(spark, [query(name, ts) for name in Counter(counts).elements()])


def test_overall_entropy(basic):
    assert_same_rows(overall_entropy(basic), [(10, 8, 6, 2.5, 2.5 / math.log2(6))])


def test_joint_entropy_keeps_null_names(basic):
    assert_same_rows(clients.source_name_entropy(basic), [(10, 8, 2.921928)])


@pytest.mark.parametrize(
    ("level", "expected"),
    [
        (0, [("", 7, 5, 2.235926)]),
        (1, [("com", 5, 4, 1.921928), ("org", 2, 1, 0.0)]),
        (2, [("example.com", 4, 3, 1.5), ("example.org", 2, 1, 0.0)]),
        (3, [("y.example.com", 1, 1, 0.0)]),
        (4, []),
    ],
)
def test_suffix_entropy_accepts_names_and_label_arrays(spark, basic, level, expected):
    label_rows = [(name and plain.split_labels(name),) for _, name in BASIC_QUERIES]
    labels_df = spark.createDataFrame(label_rows, "labels array<string>")
    assert_same_rows(suffix_entropy(basic, level), expected)
    assert_same_rows(suffix_entropy(labels_df, level, column="labels"), expected)


def test_rejects_negative_level(basic):
    with pytest.raises(ValueError, match="level"):
        suffix_entropy(basic, -1)


def test_trailing_dot_affects_overall_but_not_suffix_entropy(spark):
    packets_df = create_queries_df(spark, {"a.example.com.": 1, "a.example.com": 1})
    assert overall_entropy(packets_df).first().entropy == 1
    assert suffix_entropy(packets_df).first().entropy == 0


def test_single_value_entropy_is_exactly_zero_for_any_count(spark):
    counts_df = spark.range(1, 10_001).withColumn("value", lit("only"))
    entropy_df = entropy(counts_df, ["value"], ["id"], weight="id")
    assert {str(row.entropy) for row in entropy_df.collect()} == {"0.0"}


def test_counts_beyond_32_bits(spark):
    counts_df = spark.createDataFrame(
        [("a.x.y", 2**40), ("b.x.y", 2**40)], "dns_qname string, n long"
    )
    assert_same_rows(suffix_entropy(counts_df, weight="n"), [("x.y", 2**41, 2, 1.0)])


def test_ranking_ignores_differences_beyond_six_decimals(spark):
    scores = [
        ("é", 1.0000004),
        ("a", 1.0),
        ("B", 0.9999996),
        ("z", 1.000001),
        ("low", 0.0),
    ]
    ranking_df = top_suffixes(
        spark.createDataFrame(scores, "suffix string, entropy double"), 4
    )
    assert collect_sorted_rows(ranking_df.select("rank", "suffix")) == [
        (1, "z"),
        (2, "B"),
        (3, "a"),
        (4, "é"),
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(".aB", max_size=6), min_size=10, max_size=80), st.integers(0, 2)
)
def test_entropy_is_bounded_scale_invariant_and_sum_of_contributions(
    spark, qnames, level
):
    packets_df = to_spark(spark, [query(name) for name in qnames])
    scores = collect_sorted_rows(suffix_entropy(packets_df, level))
    doubled_df = suffix_entropy(packets_df.union(packets_df).repartition(3), level)
    contribution_totals_df = (
        suffixes.entropy_contributions(packets_df, level)
        .groupBy("suffix")
        .agg(F.sum("packets"), count("*"), F.sum("bits"))
    )

    assert all(
        0 <= bits <= math.log2(name_count) + 1e-12 for _, _, name_count, bits in scores
    )
    assert_same_rows(
        doubled_df, [(suffix, 2 * total, *rest) for suffix, total, *rest in scores]
    )
    assert_same_rows(contribution_totals_df, scores)


def test_uniform_distribution_has_zero_standard_error(spark):
    packets_df = create_queries_df(spark, {f"{host}.example.com": 7 for host in "abc"})
    assert suffixes.bias_corrected_entropy(packets_df).first().std_error == 0


def test_character_entropy_counts_code_points(spark):
    subdomains = ["", "a", "aaaa", "abab", "abcd", "🌐🌍🌐例", "e\u0301é", "$^\\"]
    packets_df = create_queries_df(
        spark, {f"{subdomain}.{n}.test": 1 for n, subdomain in enumerate(subdomains)}
    )
    assert_same_rows(
        suffixes.subdomain_character_entropy(packets_df).drop(
            "names", "max_char_entropy"
        ),
        [
            (f"{n}.test", float(len(subdomain)), plain.entropy(subdomain))
            for n, subdomain in enumerate(subdomains)
        ],
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    day1_counts = {"a.same.test": 1, "b.same.test": 2, "a.new.test": 3, "b.new.test": 7}
    day2_counts = {
        "a.same.test": 7,
        "b.same.test": 14,
        "c.new.test": 1,
        "d.new.test": 2,
    }
    packets_df = create_queries_df(spark, day1_counts).union(
        create_queries_df(spark, day2_counts, timestamp_at(days=1))
    )
    drift_df = timeline.daily_name_drift(packets_df).select(
        "suffix", "new_names", "divergence"
    )
    assert collect_sorted_rows(drift_df) == [
        ("new.test", 2, 1.0),
        ("same.test", 0, 0.0),
    ]


def test_dominant_name_removal_can_stop_within_ties(spark):
    frequencies_by_suffix = {
        "within.test": [12] * 6 + [1] * 60,
        "steep.test": [400, 40, 4],
        "flat.test": [3] * 5,
        "stairs.test": [90, 30, 30, 9, 9, 9, 2, 2, 1, 1, 1],
    }
    counts = {
        f"n{i}.{suffix}": n
        for suffix, frequencies in frequencies_by_suffix.items()
        for i, n in enumerate(frequencies)
    }
    expected = []
    for suffix, frequencies in frequencies_by_suffix.items():
        for removed_count in range(len(frequencies)):
            remaining = frequencies[removed_count:]
            bits = plain.entropy(i for i, n in enumerate(remaining) for _ in range(n))
            if len(remaining) == 1 or bits / math.log2(len(remaining)) >= 0.9:
                expected.append(
                    (
                        suffix,
                        removed_count,
                        sum(frequencies[:removed_count]),
                        len(remaining),
                        sum(remaining),
                        bits,
                    )
                )
                break
    assert 0 < expected[0][1] < 6
    assert_same_rows(
        suffixes.remove_dominant_names(create_queries_df(spark, counts)), expected
    )

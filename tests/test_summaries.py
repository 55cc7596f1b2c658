"""Tests that compare sketches and samples with exact counts."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, inline

from namesift.operators import entropy_sketch, summaries
from namesift.operators.entropy import entropy
from namesift.plans import summaries as jobs
from namesift.sources.tables import read_packet_log
from tests.support import plain
from tests.support.compare import collect_sorted_rows
from tests.support.tables import read_rows

# Distributions of a million values, each with a cardinality far above a sketch's first-level size.
DISTRIBUTIONS = {
    "all different": "id",
    "uniform": "id % 30000",
    "one dominant": "if(id % 3 = 0, -1, id)",
    "two tiers": "if(id % 2 = 0, -(id % 20000), id)",
    "power law": "floor(pow(1000000, id / 1000000))",
}


@pytest.fixture
def below(data_dir) -> dict[str, list[dict]]:
    return plain.group_by_key(
        read_rows(data_dir), lambda row: plain.suffix(row["dns_qname"])
    )


def generate_names_df(spark, distribution: str):
    name_expr = f"string({DISTRIBUTIONS[distribution]}) AS dns_qname"
    return spark.range(1_000_000).selectExpr("id % 7 AS day", name_expr)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_entropy_sketch_has_bounded_size_and_error(spark, shape):
    names_df = generate_names_df(spark, shape)
    sketch_df = entropy_sketch.build_sketches(names_df, "dns_qname")

    estimate = entropy_sketch.estimate_entropy(sketch_df).first()

    assert estimate.packets == 1_000_000
    exact_entropy = entropy(names_df, ["dns_qname"]).first().entropy
    assert estimate.entropy_estimate == pytest.approx(exact_entropy, abs=0.1)
    sizes = sketch_df.select(inline("counters")).groupBy("copy").count().collect()
    assert (
        max(size for _, size in sizes)
        < 70_000
        < entropy_sketch.MAX_COUNTERS / len(sizes)
    )


def test_entropy_estimate_tolerates_hash_collision_in_one_sketch_copy(spark):
    names_df = spark.range(700).select(
        format_string("h%d.example.com", "id").alias("name")
    )
    cells_df = entropy_sketch.build_sketches(names_df, "name", ["name"]).select(
        "name", inline("counters")
    )
    cell_name_bounds = (
        cells_df.groupBy("copy", "cell").agg(F.min("name"), F.max("name")).collect()
    )
    pairs = [(a, b) for *_, a, b in cell_name_bounds if a != b]
    assert pairs
    pairs += [
        ("h260.example.com", "h500.example.com"),
        ("h301.example.com.", "h423.example.com."),
    ]
    rows = [(pair_id, name) for pair_id, pair in enumerate(pairs) for name in pair * 5]
    pairs_df = spark.createDataFrame(rows, ["pair", "name"])

    sketches_df = entropy_sketch.build_sketches(pairs_df, "name", ["pair"])

    estimates = [
        row.entropy_estimate
        for row in entropy_sketch.estimate_entropy(sketches_df, ["pair"]).collect()
    ]
    assert estimates == pytest.approx([1.0] * len(pairs))


def test_merged_sketches_equal_sketch_of_all_rows(spark):
    names_df = generate_names_df(spark, "power law")
    merged_df = entropy_sketch.merge(
        entropy_sketch.build_sketches(names_df, "dns_qname", ["day"])
    )
    assert (
        merged_df.first()
        == entropy_sketch.build_sketches(names_df, "dns_qname").first()
    )


def test_daily_entropy_estimates(spark, data_dir, tmp_path):
    rows_with_qname = [
        row for row in read_rows(data_dir) if row["dns_qname"] is not None
    ]
    rows_by_day = {
        None: rows_with_qname,
        **plain.group_by_key(rows_with_qname, lambda row: row["ts"].date()),
    }

    estimates = collect_sorted_rows(
        jobs.approx_fqdn_entropy(spark, data_dir, str(tmp_path / "days"))
    )

    assert (
        len(estimates)
        == len(rows_by_day)
        == spark.read.parquet(str(tmp_path / "days")).count() + 1
    )
    for day, packet_count, estimate in estimates:
        assert packet_count == len(rows_by_day[day])
        assert estimate == pytest.approx(
            plain.entropy(row["dns_qname"] for row in rows_by_day[day]), abs=0.1
        )


def test_suffix_entropy_estimates(spark, data_dir, below):
    estimates = collect_sorted_rows(jobs.approx_suffix_entropy(spark, data_dir))

    assert len(estimates) == len(below)
    for suffix, packet_count, estimate in estimates:
        names = [row["dns_qname"].rstrip(".") for row in below[suffix]]
        assert packet_count == len(names)
        assert 0 <= estimate <= math.log2(packet_count) + 1e-12
        assert estimate == (
            pytest.approx(plain.entropy(names), abs=0.3) if len(set(names)) > 1 else 0
        )


def test_distinct_estimates(spark, data_dir, below):
    estimates = collect_sorted_rows(jobs.approx_distinct_names(spark, data_dir))

    assert len(estimates) == len(below)
    for suffix, day_count, *counts in estimates:
        rows = below[suffix]
        names = {row["dns_qname"].rstrip(".") for row in rows}
        sources = {row["src"] for row in rows} - {None}
        assert day_count == len({row["ts"].date() for row in rows})
        assert counts == pytest.approx([len(names), len(sources)], rel=0.03, abs=1)


def assert_heavy_hitters(reported: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {name for name, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in reported
    }
    for name, estimate, packet_count in reported:
        assert packet_count == total
        assert counts[name] >= total / 2000
        assert abs(estimate - counts[name]) <= total / 2000


def test_heavy_hitters(spark, data_dir):
    counts = Counter(row["dns_qname"] for row in read_rows(data_dir))
    del counts[None]
    assert_heavy_hitters(
        collect_sorted_rows(jobs.heavy_hitter_names(spark, data_dir)), counts
    )


@pytest.mark.parametrize(
    "value",
    [
        "if(id % 2 = 0, id % 1000, id)",
        "if(id < 500000, id div 1000, id)",
        DISTRIBUTIONS["power law"],
    ],
)
def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark, value):
    names_df = spark.range(1_000_000, numPartitions=20).selectExpr(
        f"string({value}) AS dns_qname"
    )
    counts = Counter(names_df.toArrow()["dns_qname"].to_pylist())
    assert_heavy_hitters(collect_sorted_rows(summaries.heavy_hitters(names_df)), counts)


def test_samples_are_complete_unbiased_and_deterministic(spark, data_dir, below):
    sample = collect_sorted_rows(jobs.suffix_packet_sample(spark, data_dir))
    reordered_df = (
        read_packet_log(spark, data_dir).repartition(5).sortWithinPartitions("src")
    )
    assert collect_sorted_rows(summaries.sample_per_suffix(reordered_df)) == sample

    samples_by_suffix = plain.group_by_key(sample, lambda row: row[2])
    relative_positions = []
    for suffix, rows in below.items():
        packets = sorted(
            {(row["ts"], row["file_name"], row["packet_no"]) for row in rows}
        )
        sampled_indices = {
            packets.index((ts, file_name, packet_no))
            for file_name, packet_no, _, _, ts, _ in samples_by_suffix[suffix]
        }
        assert (
            len(sampled_indices)
            == len(samples_by_suffix[suffix])
            == min(20, len(packets))
        )
        assert {row[-1] for row in samples_by_suffix[suffix]} == {len(packets)}
        if len(packets) > 20:
            relative_positions += [
                (index + 0.5) / len(packets) for index in sampled_indices
            ]
    assert abs(fmean(relative_positions) - 0.5) <= 1 / math.sqrt(
        len(relative_positions)
    )

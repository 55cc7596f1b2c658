"""Tests for the ML jobs: held-out accuracy, data leakage and model persistence."""

import math
import re
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from namesift.learning import forecast, templates
from namesift.learning.abuse import AbuseModel
from namesift.learning.features import build_traffic_features
from namesift.learning.labels import build_domain_labels
from namesift.learning.spelling import MadeUpNameModel
from namesift.plans import learning
from namesift.sources.tables import read_packet_log, read_table
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    timestamp_at,
    query,
    read_rows,
    to_spark,
    write_data_dir,
)


@pytest.fixture(scope="module")
def relabelled_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Copy the sample with packet order reversed and all held-out domains relabelled as DGA."""
    labels_df = build_domain_labels(read_table(spark, sample_dir, "domain_verdicts"))
    held_out = {row.domain for row in labels_df.filter("held_out").collect()}
    verdicts = [
        (
            {**row, "verdict": "dga"}
            if row["domain_name"] in held_out and row["verdict"]
            else row
        )
        for row in read_rows(sample_dir, "domain_verdicts")
    ]
    output_dir = tmp_path_factory.mktemp("relabelled")
    return write_data_dir(
        output_dir, packet_log=read_rows(sample_dir)[::-1], domain_verdicts=verdicts
    )


def read_distinct_domains(data_dir: str) -> list[str]:
    return sorted(
        {plain.domain(row["dns_qname"]) for row in read_rows(data_dir)} - {None}
    )


def test_labels_use_latest_decided_verdict(spark, odd_dir):
    verdicts_df = read_table(spark, odd_dir, "domain_verdicts")
    labels = {
        row.domain: (row.label, row.held_out)
        for row in build_domain_labels(verdicts_df).collect()
    }
    assert labels["one.test"] == ("benign", False)
    assert labels["two.test"] == ("benign", True)
    assert labels["dead0.test"] == ("dga", False)


@pytest.mark.parametrize(
    "job",
    [
        learning.domain_abuse_classifier,
        learning.dga_name_classifier,
        learning.domain_anomaly_scores,
    ],
)
def test_job_returns_result_for_every_edge_case_domain(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert sorted(row.domain for row in rows) == read_distinct_domains(odd_dir)
    assert all(isinstance(row[-1], str) or math.isfinite(row[-1]) for row in rows)


def test_abuse_classifier(spark, sample_dir, relabelled_dir, tmp_path):
    result_df = learning.domain_abuse_classifier(
        spark, sample_dir, str(tmp_path / "model")
    )

    by_label = plain.group_by_key(
        result_df.filter("held_out").collect(), lambda row: row.label
    )
    recalls = [
        fmean(row.predicted == label for row in rows)
        for label, rows in by_label.items()
    ]
    assert fmean(recalls) >= 0.7

    predictions = collect_sorted_rows(result_df.select("domain", "predicted"))
    features_df = build_traffic_features(read_packet_log(spark, sample_dir))
    reloaded_df = AbuseModel.load(spark, str(tmp_path / "model")).classify(features_df)
    assert collect_sorted_rows(reloaded_df.select("domain", "predicted")) == predictions
    refitted_df = learning.domain_abuse_classifier(spark, relabelled_dir)
    assert collect_sorted_rows(refitted_df.select("domain", "predicted")) == predictions


@pytest.mark.parametrize("labels", [[], ["flood"], ["benign", "flood"]])
def test_abuse_classifier_with_few_labels(spark, odd_dir, labels):
    features_df = build_traffic_features(read_packet_log(spark, odd_dir))
    verdicts = list(zip(["one.test", "flood.test"], labels))
    labels_df = spark.createDataFrame(verdicts, "domain string, label string")
    model = AbuseModel.fit(features_df.join(labels_df, "domain"))
    assert {row.predicted for row in model.classify(features_df).collect()} == set(
        labels or [None]
    )


def test_dga_name_classifier(spark, sample_dir, relabelled_dir, tmp_path):
    result_df = learning.dga_name_classifier(spark, sample_dir, str(tmp_path / "model"))

    held_out = plain.group_by_key(
        result_df.filter("held_out").collect(), lambda row: row.label == "dga"
    )
    dga_scores, non_dga_scores = (
        [row.score for row in held_out[is_dga]] for is_dga in (True, False)
    )
    assert plain.area_under_roc(dga_scores, non_dga_scores) >= 0.8

    scores = collect_sorted_rows(result_df.select("domain", "score"))
    assert all(0 <= score <= 1 for _, score in scores)
    reloaded_model = MadeUpNameModel.load(spark, str(tmp_path / "model"))
    assert (
        collect_sorted_rows(reloaded_model.score(result_df.select("domain"))) == scores
    )
    refitted_df = learning.dga_name_classifier(spark, relabelled_dir)
    assert collect_sorted_rows(refitted_df.select("domain", "score")) == scores


def test_anomaly_scores_detect_abuse_without_labels(spark, sample_dir, relabelled_dir):
    rows = collect_sorted_rows(learning.domain_anomaly_scores(spark, sample_dir))
    abuse_scores = [score for _, label, score in rows if label in ("tunnel", "flood")]
    benign_scores = [score for _, label, score in rows if label == "benign"]
    assert plain.area_under_roc(abuse_scores, benign_scores) >= 0.8

    relabelled_df = learning.domain_anomaly_scores(spark, relabelled_dir).drop("label")
    assert collect_sorted_rows(relabelled_df) == collect_sorted_rows(
        (domain, score) for domain, _, score in rows
    )


def test_client_profiles(spark, data_dir):
    queries = [row for row in read_rows(data_dir) if row["dns_is_response"] is False]
    expected = []
    for src, rows in plain.group_by_key(queries, lambda row: row["src"]).items():
        names = [row["dns_qname"] for row in rows if row["dns_qname"] is not None]
        metrics = (
            len(names),
            len(set(names)),
            plain.entropy(names),
            fmean(map(len, names)),
        )
        expected.append((src, *metrics))
    assert_same_rows(
        learning.client_clusters(spark, data_dir).drop("cluster"), expected
    )


def test_client_clusters_are_compact(spark, sample_dir):
    rows = learning.client_clusters(spark, sample_dir).collect()
    points = np.array(
        [
            (
                math.log2(row.queries),
                row.entropy,
                row.mean_length,
                row.names / row.queries,
            )
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = np.array([row.cluster for row in rows])
    assert set(assignments) == set(range(6))

    centroids = np.array(
        [points[assignments == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2


def test_forecast_outperforms_baseline(spark, sample_dir):
    rows = learning.hourly_entropy_forecast(spark, sample_dir).collect()
    forecast_error = fmean(abs(row.forecast - row.entropy) for row in rows)
    assert forecast_error < fmean(abs(row.baseline - row.entropy) for row in rows)


def test_forecast_rows_and_baselines(spark, data_dir):
    def get_sensor_hour(row: dict) -> tuple | None:
        has_valid_delay = (
            timedelta() <= row["arrived_at"] - row["ts"] <= timedelta(hours=720)
        )
        if has_valid_delay and None not in (row["sensor_id"], row["dns_qname"]):
            return row["sensor_id"], row["ts"].replace(
                minute=0, second=0, microsecond=0
            )
        return None

    hourly_rows = plain.group_by_key(read_rows(data_dir), get_sensor_hour)
    entropies = {
        key: plain.entropy(row["dns_qname"] for row in rows)
        for key, rows in hourly_rows.items()
    }
    last_day = max(hour for _, hour in entropies).date()
    training_keys = plain.group_by_key(
        entropies, lambda key: key[0] if key[1].date() < last_day else None
    )
    expected = [
        (sensor, hour, value, fmean(map(entropies.get, training_keys[sensor])))
        for (sensor, hour), value in entropies.items()
        if hour.date() == last_day and sensor in training_keys
    ]
    assert_same_rows(
        learning.hourly_entropy_forecast(spark, data_dir).drop("forecast"), expected
    )


def test_forecast_learns_seasonality_without_last_day_leakage(spark):
    hourly_rows = [
        (1, timestamp_at(hours=hour), 5.0 if hour % 24 < 12 else 1.0)
        for hour in range(96)
    ]
    hourly_df = spark.createDataFrame(
        hourly_rows, "sensor_id long, hour_start timestamp, entropy double"
    )
    perturbed_entropy = when(col("hour_start") >= timestamp_at(days=3), 40.0).otherwise(
        col("entropy")
    )
    forecasts_df = forecast.forecast_last_day(
        hourly_df.withColumn("entropy", perturbed_entropy)
    )
    assert_same_rows(
        forecasts_df.select("sensor_id", "hour_start", "forecast"), hourly_rows[72:]
    )


def test_templates_capture_generated_name_patterns(spark):
    names = [f"{n * 0xABCDEF1:012x}.sig.Vendor.test." for n in range(1, 40)]
    names += [f"r{n % 7}-{n * 13}.e.vendor.test" for n in range(40)]
    names += ["www.sig.vendor.test", "mail.quiet.test"] + ["www.quiet.test"] * 50

    templates_df = templates.mine_templates(
        to_spark(spark, [query(name) for name in names])
    )

    assert {
        row.template: (row.pattern, row.names) for row in templates_df.collect()
    } == {
        "<hex:12>.sig.vendor.test": (r"^[0-9a-f]{12}\.sig\.vendor\.test$", 39),
        "r<digits:1>-<digits:1-3>.e.vendor.test": (
            r"^r[0-9]{1}-[0-9]{1,3}\.e\.vendor\.test$",
            40,
        ),
        "www.sig.vendor.test": (r"^www\.sig\.vendor\.test$", 1),
    }


def test_template_set_is_small_and_covers_every_name(spark, data_dir):
    raw_names = [
        row["dns_qname"]
        for row in read_rows(data_dir)
        if plain.suffix(row["dns_qname"])
    ]
    names_by_suffix = plain.group_by_key(map(plain.normalised, raw_names), plain.suffix)
    high_entropy_counts = {
        key: Counter(names)
        for key, names in names_by_suffix.items()
        if plain.entropy(names) >= 3
    }

    result_df = learning.name_template_mining(spark, data_dir)
    templates_by_suffix = plain.group_by_key(
        result_df.collect(), lambda row: row.suffix
    )

    assert templates_by_suffix.keys() == high_entropy_counts.keys()
    assert (
        sum(map(len, templates_by_suffix.values()))
        < sum(map(len, high_entropy_counts.values())) / 5
    )
    for suffix, rows in templates_by_suffix.items():
        assert sum(row.names for row in rows) == len(high_entropy_counts[suffix])
        assert sum(row.packets for row in rows) == high_entropy_counts[suffix].total()
        for row in rows:
            matching_names = [
                name
                for name in high_entropy_counts[suffix]
                if re.fullmatch(row.pattern, name)
            ]
            assert row.example in matching_names
            assert len(matching_names) >= row.names

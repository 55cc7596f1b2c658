"""Jobs that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesift.learning import (
    abuse,
    anomalies,
    clusters,
    forecast,
    spelling,
    templates,
    threshold,
)
from namesift.learning.features import build_traffic_features
from namesift.learning.labels import (
    BENIGN,
    build_domain_labels,
    filter_training_rows,
    with_labels,
)
from namesift.operators.suffixes import suffix_entropy
from namesift.operators.traffic import with_name_and_domain
from namesift.plans import sql_terms as sql
from namesift.sources.tables import read_packet_log, read_table
from namesift.workspace import new_output_path, materialise


def entropy_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the suffix entropy alert threshold that maximises F1 against analyst verdicts."""
    scores = suffix_entropy(read_packet_log(spark, data_dir))
    return threshold.find_best_threshold(scores, _labels(spark, data_dir))


ENTROPY_THRESHOLD_FIT_SQL = f"""
WITH labelled AS (
    SELECT round(entropy, 6) AS score, label IN ('tunnel', 'flood') AS abusive
    FROM {sql.suffix_scores()} JOIN {sql.DOMAIN_LABELS} ON suffix = domain),
outcomes AS (
    SELECT score AS threshold, count(*) FILTER (abusive) OVER flagged AS hits,
           count(*) FILTER (NOT abusive) OVER flagged AS false_alarms,
           count(*) FILTER (abusive) OVER () - hits AS misses
    FROM labelled WINDOW flagged AS (ORDER BY score DESC))
SELECT *, 2 * hits / (2 * hits + false_alarms + misses) AS f1
FROM outcomes ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def domain_abuse_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an abuse type classifier, then classify every domain by its traffic features."""
    features = build_traffic_features(read_packet_log(spark, data_dir))
    labelled = materialise(with_labels(features, _labels(spark, data_dir)), "features")
    model = abuse.AbuseModel.fit(filter_training_rows(labelled))
    model.save(spark, output or new_output_path(spark, "abuse-model"))
    return model.classify(labelled).select("domain", "label", "held_out", "predicted")


def dga_name_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a domain generation algorithm (DGA) classifier, then score every domain."""
    output = output or new_output_path(spark, "spelling-model")
    labels = _labels(spark, data_dir)
    spelling.MadeUpNameModel.fit(filter_training_rows(labels)).save(output)
    scores = spelling.MadeUpNameModel.load(spark, output).score(
        _read_distinct_domains(spark, data_dir)
    )
    return with_labels(scores, labels).select("domain", "label", "held_out", "score")


def label_surprise_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every domain's cross-entropy under a character bigram model of benign domains."""
    model = spelling.fit_bigram_model(
        _labels(spark, data_dir).filter(col("label") == BENIGN)
    )
    return spelling.compute_surprisal(_read_distinct_domains(spark, data_dir), model)


LABEL_SURPRISE_MODEL_SQL = f"""
WITH domains AS (
    SELECT domain, true AS trains FROM {sql.DOMAIN_LABELS} WHERE label = 'benign'
    UNION SELECT domain, false FROM {sql.in_domains()}),
words AS (
    SELECT *, '^' || regexp_replace(split_part(domain, '.', 1), '[^a-z0-9-]', '?', 'g') || '$'
        AS word
    FROM domains),
pairs AS (
    SELECT domain, trains, word[i] AS a, word[i + 1] AS b
    FROM (SELECT *, unnest(range(1, length(word))) AS i FROM words)),
counted AS (
    SELECT *, count(*) FILTER (trains) OVER (PARTITION BY a, b) AS seen,
           count(*) FILTER (trains) OVER (PARTITION BY a) AS started
    FROM pairs)
SELECT domain, CAST(count(*) - 1 AS INT) AS length,
       avg(-log2((seen + 1) / (started + 39))) AS surprise
FROM counted WHERE NOT trains GROUP BY domain
"""


def domain_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a traffic anomaly score per domain. Labels are returned but not used for scoring."""
    features = materialise(
        build_traffic_features(read_packet_log(spark, data_dir)), "features"
    )
    scores = with_labels(
        anomalies.compute_anomaly_scores(features), _labels(spark, data_dir)
    )
    return scores.select("domain", "label", "score")


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into six clusters to separate gateways and tunnelling hosts from the rest."""
    return clusters.cluster_clients(
        clusters.build_client_profiles(read_packet_log(spark, data_dir))
    )


def hourly_entropy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's forecast and actual hourly name entropy for the last day."""
    hourly_entropy = forecast.hourly_sensor_entropy(read_packet_log(spark, data_dir))
    return forecast.forecast_last_day(materialise(hourly_entropy, "hourly-entropy"))


def name_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine name templates from each high-entropy suffix for use as filter rules."""
    return templates.mine_templates(read_packet_log(spark, data_dir))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_domain_labels(read_table(spark, data_dir, "domain_verdicts"))


def _read_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        with_name_and_domain(read_packet_log(spark, data_dir))
        .select("domain")
        .distinct()
    )

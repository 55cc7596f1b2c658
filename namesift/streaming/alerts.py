"""Streaming jobs that emit alerts in the same micro-batch as the triggering event."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from namesift.functions.clock import HOUR, to_micros, utc_hour
from namesift.operators.lists import (
    count_list_hits,
    build_validity_periods,
    match_list_entries,
)
from namesift.operators.ranking import top_n_per_group
from namesift.operators.skew import broadcast_or_salted_join
from namesift.operators.traffic import with_name_and_domain, queries
from namesift.sources.store import Store, Table
from namesift.streaming.job import (
    CountingJob,
    StoreJob,
    earliest_on_time_micros,
    is_on_time,
)
from namesift.workspace import cached

NEW_DOMAINS = Table(
    "new_domains",
    {
        "domain": "string",
        "arrived_at": "timestamp",
        "ts": "timestamp",
        "src": "string",
        "name": "string",
    },
)
BURST_ALERTS = Table(
    "burst_alerts",
    {
        "domain": "string",
        "hour_start": "timestamp",
        "alert_at": "timestamp",
        "names": "bigint",
    },
)
WATCHED_NAMES = Table(
    "watched_names",
    {
        "domain": "string",
        "hour_start": "timestamp",
        "name": "string",
        "arrived_at": "timestamp",
    },
)
BLOCKLIST_HITS = Table(
    "blocklist_hits",
    {
        "src": "string",
        "listed": "string",
        "hits": "bigint",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
    },
    merge={"hits": F.sum, "first_ts": F.min, "last_ts": F.max},
)


class NewDomains(CountingJob):
    """Emits each domain once, with the first packet in which it was seen."""

    columns = ("file_name", "packet_no", "src", "dns_qname")
    keys = ("domain",)

    def counted(self) -> DataFrame:
        return with_name_and_domain(self.packets())

    def measures(self) -> dict:
        packet = struct("arrived_at", "ts", "file_name", "packet_no", "src", "name")
        return {"first": (F.min, packet)}

    def apply(self, batch: DataFrame, store: Store) -> None:
        store.append(
            NEW_DOMAINS, batch.filter(col("before") == 0).select("domain", "first.*")
        )

    def result(self) -> DataFrame:
        return self.store().read(NEW_DOMAINS)


class NameBurstAlerts(StoreJob):
    """Emits one alert as soon as a domain reaches ``least_names`` distinct names in an hour.

    Names are kept in state only while their hourly window is open and below the threshold, so a
    flood of names leaves no state behind.
    """

    columns = ("dns_qname",)

    def __init__(
        self, spark: SparkSession, feed: str, folder: str, least_names: int = 10
    ):
        super().__init__(spark, feed, folder)
        self.least_names = least_names

    def apply(self, batch: DataFrame, store: Store) -> None:
        watermark = earliest_on_time_micros(batch)
        if watermark is None:
            return
        keys = ["domain", "hour_start"]
        on_time = with_name_and_domain(batch.filter(is_on_time())).withColumn(
            "hour_start", utc_hour("ts")
        )
        events = on_time.select(*WATCHED_NAMES.columns).union(store.read(WATCHED_NAMES))
        first_seen = events.groupBy(*keys, "name").agg(
            F.min("arrived_at").alias("arrived_at")
        )

        # Each arrival adds a new name, so only a group's first `least_names` can trigger its alert.
        arrival_counts = first_seen.groupBy(*keys, "arrived_at").count()
        earliest_arrivals = top_n_per_group(
            arrival_counts, keys, ["arrived_at"], self.least_names
        )
        running_total = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("arrived_at")
        )
        cumulative_counts = earliest_arrivals.withColumn("names", running_total)
        bursts = (
            cumulative_counts.filter(col("names") >= self.least_names)
            .groupBy(*keys)
            .agg(F.min("arrived_at").alias("alert_at"), F.min("names").alias("names"))
        )
        is_open = col("hour_start") > timestamp_micros(lit(watermark - to_micros(HOUR)))
        with cached(first_seen):
            store.append(
                BURST_ALERTS, bursts.join(store.read(BURST_ALERTS), keys, "left_anti")
            )
            alerted = store.read(BURST_ALERTS).filter(is_open).select(*keys)
            watched = broadcast_or_salted_join(
                first_seen.filter(is_open), alerted, keys, ["name"], "left_anti"
            )
            store.replace(WATCHED_NAMES, watched)

    def result(self) -> DataFrame:
        return self.store().read(BURST_ALERTS)


class BlocklistHits(StoreJob):
    """Maintains query counts per client and blocklisted name.

    The blocklist is read when the job is created, so a restart picks up any changes.
    """

    columns = ("packet_no", "src", "dns_is_response", "dns_qname")

    def __init__(
        self, spark: SparkSession, feed: str, folder: str, domain_lists: DataFrame
    ):
        super().__init__(spark, feed, folder)
        self._blocked = build_validity_periods(domain_lists, "block")

    def apply(self, batch: DataFrame, store: Store) -> None:
        dns_queries = queries(batch)
        with cached(match_list_entries(dns_queries, self._blocked)) as matches:
            store.upsert(BLOCKLIST_HITS, count_list_hits(dns_queries, matches))

    def result(self) -> DataFrame:
        return self.store().read(BLOCKLIST_HITS)

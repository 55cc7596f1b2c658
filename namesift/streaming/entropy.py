"""Streaming jobs that compute cumulative and hourly suffix entropy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import DataStreamWriter

from namesift.functions import names
from namesift.functions.information import entropy_from_sums, n_log_n
from namesift.functions.names import DEFAULT_LEVEL
from namesift.operators.entropy import count_frequencies, summarise_frequencies
from namesift.operators.traffic import with_name_and_suffix
from namesift.sources.store import Store, Table
from namesift.sources.tables import to_ddl
from namesift.streaming.job import (
    CountingJob,
    WatermarkJob,
    after_watermark,
    is_on_time,
)

SUFFIXES = Table(
    "suffixes",
    {
        "suffix": "string",
        "packets": "bigint",
        "names": "bigint",
        "n_log_n": "double",
        "updated_at": "timestamp",
    },
    merge={"packets": F.sum, "names": F.sum, "n_log_n": F.sum, "updated_at": F.max},
)


def upsert_suffix_sums(store: Store, changes: DataFrame) -> None:
    """Upsert per-``suffix`` sums from each name's new ``packets`` and prior count (``before``).

    Entropy is derived from three sums per suffix, and a change in a name's count affects only that
    name's terms. A suffix's existing names therefore never need to be re-aggregated.
    """
    prior_count = col("before")
    deltas = {
        "names": (prior_count == 0).cast("long"),
        "n_log_n": n_log_n(prior_count + col("packets")) - n_log_n(prior_count),
    }
    store.upsert(SUFFIXES, changes.withColumns(deltas))


def read_suffix_scores(store: Store) -> DataFrame:
    """Read the stored per-suffix sums and derive an ``entropy`` column from them."""
    entropy = entropy_from_sums(col("packets"), col("names"), col("n_log_n"))
    return store.read(SUFFIXES).withColumn("entropy", entropy)


class RunningSuffixEntropy(CountingJob):
    """Maintains cumulative entropy per suffix, upserting the suffixes that each batch changes."""

    columns = ("dns_qname",)
    keys = ("name",)

    def counted(self) -> DataFrame:
        return with_name_and_suffix(self.packets())

    def measures(self) -> dict:
        return {"updated_at": (F.max, col("arrived_at"))}

    def apply(self, batch: DataFrame, store: Store) -> None:
        suffix = names.last_labels("name", DEFAULT_LEVEL)
        upsert_suffix_sums(store, batch.withColumn("suffix", suffix))

    def result(self) -> DataFrame:
        scores = read_suffix_scores(self.store())
        return scores.select("suffix", "packets", "names", "entropy", "updated_at")


class HourlySuffixEntropy(WatermarkJob):
    """Appends each suffix's hourly entropy once no on-time row can change it.

    Rows that are not on time are written to a side table.
    """

    columns = ("file_name", "packet_no", "sensor_id", "dns_qname")

    def transform(self, packets: DataFrame) -> DataFrame:
        subdomains = packets.filter(
            after_watermark(names.is_deeper_than("dns_qname", DEFAULT_LEVEL))
        )
        name = names.canonical("dns_qname").alias("name")
        counts = count_frequencies(subdomains, [window("ts", "1 hour"), name])
        suffix = names.last_labels("name", DEFAULT_LEVEL).alias("suffix")
        return summarise_frequencies(counts, ["window", suffix]).select(
            col("window.start").alias("hour_start"),
            "suffix",
            "packets",
            "names",
            "entropy",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        side_table_writer = self.appender(
            self.packets().filter(~is_on_time()), "untimely"
        )
        return {**super().writers(), "untimely": side_table_writer}

    def untimely(self) -> DataFrame:
        """Read the side table of rows that arrived late or have invalid timestamps."""
        return self.spark.read.schema(to_ddl(self.feed_columns)).parquet(
            f"{self.folder}/untimely"
        )

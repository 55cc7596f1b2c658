"""Incrementally update the entropy report as capture files land in a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, now
from pyspark.sql.streaming import StreamingQuery

from namesift.functions import names
from namesift.functions.names import DEFAULT_LEVEL, validate_level
from namesift.report import build_report_from_scores
from namesift.shared_path import SharedPath
from namesift.sources import listing
from namesift.sources.captures import scan, warn_corrupt_files
from namesift.sources.store import Store, Table
from namesift.streaming.entropy import upsert_suffix_sums, read_suffix_scores
from namesift.streaming.job import CountingJob
from namesift.workspace import cached

RANKING = Table(
    "ranking",
    {
        "rank": "int",
        "suffix": "string",
        "entropy": "double",
        "fqdn_entropy": "double",
        "dns_packets": "bigint",
    },
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class CaptureReport(CountingJob):
    """Adds each batch of new files to per-suffix running sums and overwrites the stored ranking.

    Each updated report is printed. The feed is the capture folder, where files must appear
    atomically, for example by rename. Corrupt files are reported in their batch. Spark skips empty
    files, so those are reported each time the job starts instead.
    """

    # Decoded names have exactly one trailing dot, so their counts also hold for canonical names.
    keys = ("dns_qname", "damage")

    def __init__(
        self, spark: SparkSession, feed: str, folder: str, level: int = DEFAULT_LEVEL
    ):
        super().__init__(spark, feed, folder)
        self.level = validate_level(level)

    def default_settings(self) -> dict[str, str]:
        # Cap file listing parallelism; Spark would otherwise launch one task per new file.
        num_tasks = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        return {**super().default_settings(), **listing_conf}

    def start(self, **trigger) -> list[StreamingQuery]:
        warn_corrupt_files(
            scan(
                listing.list_hidden_and_empty_files(self.spark, self.feed),
                "frame",
                ["ts"],
            )
        )
        return super().start(**trigger)

    def counted(self) -> DataFrame:
        # Spark's file source is only used to discover new files; it never loads their content.
        # Late captures keep their old modification time, so maxFileAge must not exclude any file.
        reader = self.reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.load(
            SharedPath(self.spark, self.feed).location(), maxFileAge="36500d"
        )
        file_listing = listing.with_file_name(files.withColumnRenamed("length", "size"))
        return scan(file_listing, columns=["dns_qname"]).dropna(how="all")

    def apply(self, batch: DataFrame, store: Store) -> None:
        warn_corrupt_files(batch)
        extra_cols = {
            "suffix": names.suffix("dns_qname", self.level),
            "updated_at": now(),
        }
        upsert_suffix_sums(
            store, batch.filter(col("damage").isNull()).withColumns(extra_cols)
        )
        with cached(read_suffix_scores(store)) as scores:
            report = build_report_from_scores(scores, "names", "n_log_n")
        store.replace(RANKING, report.to_table(batch.sparkSession).coalesce(1))
        print(report)

    def result(self) -> DataFrame:
        return self.store().read(RANKING)

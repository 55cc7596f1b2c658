"""Incrementally ingest a directory of captures into a packet table.

A store holds ``packets`` (partitioned by UTC day), ``loaded_files`` and a ``quarantine`` table of
corrupt files. Each run processes only new paths. Packets and their file records are committed
atomically, so an interrupted run can safely be retried.
Files are loaded as found, so captures should be renamed to a visible name only once complete.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.functions.clock import utc_day
from namesift.operators.entropy import compute_entropies
from namesift.sources import captures, listing
from namesift.sources.decoders import DnsDecoder
from namesift.sources.store import Store, Table
from namesift.workspace import materialise

_DECODED_COLUMNS = {
    column.name: column.dataType.simpleString()
    for column in from_arrow_schema(DnsDecoder.schema)
    if column.name != "frame"
}

PACKETS = Table(
    "packets", {**_DECODED_COLUMNS, "path": "string", "day": "date"}, partition="day"
)
LOADED_FILES = Table(
    "loaded_files", {"file_name": "string", "path": "string", "size": "bigint"}
)
QUARANTINE = Table(
    "quarantine", {"path": "string", "status": "string", "reason": "string"}
)

# Error rows for corrupt files are written along with the packets. They have no timestamp, so they
# go to the null partition and are then moved to the quarantine table.
_SCAN_RESULTS = Table(
    PACKETS.name, {**PACKETS.columns, **QUARANTINE.columns}, PACKETS.partition
)


@dataclass(frozen=True)
class UncommittedLoad:
    """A load whose packets are written but not visible to readers until it is committed."""

    store: Store
    files: DataFrame

    def record(self) -> None:
        """Append the files to ``LOADED_FILES`` and commit, making their packets visible."""
        self.store.append(LOADED_FILES, self.files)
        self.store.commit(datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ"))


def ingest_captures(spark: SparkSession, capture_dir: str, store_dir: str) -> int:
    """Load new captures from ``capture_dir`` and return the number of files loaded."""
    store = Store(spark, store_dir)
    files = list_new_files(spark, capture_dir, store)
    if file_count := files.count():
        write_packets(files, store).record()
    return file_count


def list_new_files(spark: SparkSession, capture_dir: str, store: Store) -> DataFrame:
    """Return a snapshot of the visible files in ``capture_dir`` whose paths are not yet loaded."""
    visible_files = listing.list_files(spark, capture_dir).where(~listing.is_hidden())
    new_files = visible_files.join(store.read(LOADED_FILES), "path", "left_anti")
    return materialise(new_files.hint("rebalance"), "new-files")


def write_packets(files: DataFrame, store: Store) -> UncommittedLoad:
    """Decode the given files into the packet table, recording corrupt files in the same pass."""
    scanned = captures.scan(
        files.withColumn("file_name", col("path")), DnsDecoder, list(_DECODED_COLUMNS)
    )
    derived_columns = {
        "file_name": listing.base_name("file_name"),
        "path": coalesce("file_name", "damage.file_name"),
        "day": utc_day("ts"),
        "status": col("damage.status"),
        "reason": col("damage.reason"),
    }
    null_partition = _SCAN_RESULTS.partition_of(None)
    if null_partition in store.append(
        _SCAN_RESULTS, scanned.withColumns(derived_columns)
    ):
        store.append(QUARANTINE, store.take(_SCAN_RESULTS, [null_partition]))
    return UncommittedLoad(store, files)


def get_load_status(spark: SparkSession, capture_dir: str, store_dir: str) -> DataFrame:
    """Return ``status`` and packet stats for loaded files and hidden files in ``capture_dir``."""
    store = Store(spark, store_dir)
    stats = (
        store.read(PACKETS)
        .groupBy("path")
        .agg(
            count("*").alias("packets"),
            count("dns_qname").alias("dns_packets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    loaded = store.read(LOADED_FILES).join(store.read(QUARANTINE), "path", "left")
    hidden = listing.list_hidden_and_empty_files(spark, capture_dir).where(
        listing.is_hidden()
    )
    statuses = loaded.select("file_name", "path", "status").fillna(
        captures.OK, "status"
    )
    statuses = statuses.union(hidden.select("file_name", "path", lit(captures.HIDDEN)))
    return (
        statuses.join(stats, "path", "left")
        .drop("path")
        .fillna(0, ["packets", "dns_packets"])
    )


def compute_daily_totals(packets: DataFrame) -> DataFrame:
    """Compute daily file counts, packet counts and name entropy from the stored packet table."""
    variables = {"file": ["path"], "name": ["dns_qname"]}
    return compute_entropies(packets, variables, ["day"], skip_nulls=True).select(
        "day",
        col("file_values").alias("files"),
        col("file_packets").alias("packets"),
        col("name_packets").alias("dns_packets"),
        col("name_entropy").alias("fqdn_entropy"),
    )

"""Capture file inventory: content statistics, storage usage and duplicate detection."""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.operators.skew import with_group_totals
from namesift.sources import listing, pcap
from namesift.sources.captures import CUT_OFF, OK, UNREADABLE, scan
from namesift.sources.compression import UnreadableCaptureError
from namesift.sources.pieces import Piece, read_split_chunks, plan_whole_file_tasks
from namesift.workspace import materialise

_COUNT_COLUMNS = ["packets", "frame_bytes", "dns_packets"]

_DIGEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.string(),
        "plain_bytes": pa.int64(),
        "digest": pa.binary(),
    }
)


def compute_file_stats(files: DataFrame) -> DataFrame:
    """Return the ``codec``, ``status``, and packet and byte counts of each non-hidden file."""
    visible_files = files.where(~listing.is_hidden())
    keyed_by_path = visible_files.withColumn("file_name", col("path"))
    scanned = scan(keyed_by_path, "dns", ["file_name", "stored_len", "dns_qname"])
    file_stats = scanned.groupBy(
        coalesce("file_name", "damage.file_name").alias("path")
    ).agg(
        count("stored_len").alias("packets"),
        F.sum("stored_len").alias("frame_bytes"),
        count("dns_qname").alias("dns_packets"),
        bool_or(col("damage.status") == UNREADABLE).alias("unreadable"),
    )
    status = when(col("unreadable"), UNREADABLE).when(~col("unreadable"), CUT_OFF)
    return visible_files.join(file_stats, "path", "left").select(
        "file_name",
        "path",
        listing.codec().alias("codec"),
        col("size").alias("stored_bytes"),
        status.otherwise(OK).alias("status"),
        *[coalesce(column, lit(0)).alias(column) for column in _COUNT_COLUMNS],
    )


def aggregate_by_codec(file_stats: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_file_stats`` by compression codec."""
    return file_stats.groupBy("codec").agg(
        count("*").alias("files"),
        count_if(col("status") == UNREADABLE).alias("unreadable_files"),
        *[F.sum(column).alias(column) for column in ("stored_bytes", *_COUNT_COLUMNS)],
    )


def compute_content_digests(files: DataFrame) -> DataFrame:
    """Compute each readable file's decompressed size (``plain_bytes``) and SHA-256 ``digest``."""
    return plan_whole_file_tasks(files).mapInArrow(
        _digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def find_duplicate_files(digests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return, for each file, the number of ``copies`` of its content and the ``original`` file.

    The original is the earliest to arrive, based on ``file_name`` and ``arrived_at`` in
    ``arrivals``.
    """
    with_arrivals = digests.join(
        arrivals.select("file_name", "arrived_at"), "file_name"
    )
    grouped = with_group_totals(
        materialise(with_arrivals, "digests"),
        ["digest"],
        ["file_name"],
        copies=(F.sum, lit(1)),
        first=(F.min, struct("arrived_at", "file_name")),
    )
    original = col("first.file_name").alias("original")
    return grouped.select("file_name", "plain_bytes", "copies", original)


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate a listing by content. Unreadable files are kept so the scan can report them."""
    digests = materialise(compute_content_digests(files), "digests")
    grouped = with_group_totals(digests, ["digest"], ["path"], kept=(F.min, "path"))
    duplicates = grouped.where(col("path") != col("kept"))
    return materialise(files.join(duplicates, "path", "left_anti"), "originals")


def _digest_batches(listed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in listed:
        digests = (_digest_file(Piece(**row)) for row in batch.to_pylist())
        yield pa.RecordBatch.from_pylist(list(filter(None, digests)), _DIGEST_SCHEMA)


def _digest_file(split: Piece) -> dict | None:
    hasher, size, header = hashlib.sha256(), 0, b""
    try:
        for chunk in read_split_chunks(split):
            hasher.update(chunk)
            size += len(chunk)
            header += chunk[: pcap.FILE_HEADER_BYTES - len(header)]
        pcap.read_header(iter([header]))
    except UnreadableCaptureError:
        return None
    return {**split._asdict(), "plain_bytes": size, "digest": hasher.digest()}

"""Write web pages to Zstandard WARC archives and read such archives into a DataFrame."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    sha2,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.llm import warc_format
from namesift.llm.columns import or_empty
from namesift.operators.skew import (
    broadcast_or_salted_join,
    get_shuffle_partitions,
    with_group_totals,
)
from namesift.shared_path import SharedPath, fail_if_exists
from namesift.sources import filesystem
from namesift.workspace import materialise, ship_package

ARCHIVE_BYTES = 128 << 20
SAMPLE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

# Minimum payload size to deduplicate. Below this, a revisit record is larger than the payload.
REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
PAGE_ID_HEADER = "Page-ID"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page to ``.warc.zst`` files in a new folder, then a ``_SUCCESS`` marker.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``REVISIT_BYTES`` are deduplicated: the smallest ``page_id`` gets the response record and larger
    ids get revisit records. Rows tied for the smallest id and rows with a null id are written as
    responses. A null ``url`` becomes ``about:blank``.

    Files are named by partition and written atomically, so a retried task just overwrites them.
    """
    spark = pages.sparkSession
    fail_if_exists(spark, folder)
    folder = SharedPath(spark, folder).location()
    filesystem.make_folder(folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        records = _encode_pages(
            (row for batch in batches for row in _rows(batch)), date
        )
        for archive_index in count():
            samples = _take_sample_records(records)
            if not samples:
                return
            name = f"pages-{partition_id:06d}-{archive_index:04d}.warc.zst"
            with filesystem.create_whole(f"{folder}/{name}") as file:
                compress = warc_format.start_archive(file, samples).compress
                file.write(b"".join(map(compress, samples)))
                while file.tell() < archive_bytes and (record := next(records, None)):
                    file.write(compress(record))
            yield pa.record_batch({"archive": [name]})

    ship_package()
    archives = _with_revisit_targets(pages).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.format("noop").mode("append").save()
    with filesystem.create_whole(f"{folder}/_SUCCESS"):
        pass


def read_archives(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the ``.warc.zst`` files at a path, folder or glob, returning one row per record.

    Columns include the ``archive``, the frame's byte ``offset``, ``record_type``, ``record_id``,
    ``url``, all ``headers`` keyed by lower-case name, and the ``payload``. Versions, mandatory
    headers, lengths and digests are validated. Corrupt data produces a row with an ``error`` and
    reading resumes at the next frame; if ``strict``, the job fails instead. Files are streamed, so
    they can be of any size.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            unquote(uri) for batch in batches for uri in batch["uri"].to_pylist()
        )
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(
            _read_archive_rows(archive, strict) for archive in archives
        ):
            buffer.append(row)
            buffer_bytes += len(row["payload"] or b"") + 1024
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    ship_package()
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    files = reader.load(SharedPath(spark, path).location(), "binaryFile").select(
        col("_metadata.file_path").alias("uri")
    )
    repartitioned = files.repartitionByRange(get_shuffle_partitions(files), "uri")
    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return repartitioned.mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    ).withColumns(
        {
            column: try_element_at("headers", lit(header))
            for column, header in header_columns.items()
        }
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from ``read_archives`` output, resolving revisits to their responses.

    Columns are ``page_id``, the full payload's ``payload_bytes`` and SHA-256 ``payload_digest``,
    ``record_type``, ``refers_to`` (a revisit's original page id) and ``url``. If a revisit's
    response is missing from ``records``, the columns derived from it are null.
    """
    page_info = struct(
        try_element_at("headers", lit(PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    target_id = try_element_at("headers", lit("warc-refers-to"))
    is_revisit = col("record_type") == "revisit"
    entries = materialise(
        records.where(col("record_type").isin("response", "revisit")).select(
            "record_type",
            "url",
            when(is_revisit, target_id).otherwise(col("record_id")).alias("response"),
            page_info.alias("own"),
        ),
        "archive-entries",
    )
    revisited_ids = entries.where(is_revisit).select("response").distinct()
    responses = entries.where(~is_revisit).join(revisited_ids, "response", "left_semi")
    originals = materialise(
        responses.groupBy("response").agg(F.min("own").alias("original")), "revisited"
    )
    resolved = when(is_revisit, col("original")).otherwise(col("own"))
    return broadcast_or_salted_join(
        entries, originals, ["response"], ["own", "url"], "left"
    ).select(
        "own.page_id",
        resolved["payload_bytes"].alias("payload_bytes"),
        resolved["payload_digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        "url",
    )


def _with_revisit_targets(pages: DataFrame) -> DataFrame:
    """Add each duplicate's ``original`` id and sort deterministically. Only digests are grouped."""
    payload = or_empty("html").cast("binary")
    page_key = struct(
        col("page_id").cast("long").alias("id"), sha2(payload, 256).alias("digest")
    )
    keyed_pages = pages.select(page_key.alias("page"), "url", payload.alias("payload"))
    candidates = keyed_pages.where(octet_length("payload") >= REVISIT_BYTES).select(
        "page.*"
    )
    digests = materialise(candidates, "payload-digests")
    with_originals = with_group_totals(
        digests, ["digest"], ["id"], original=(F.min, "id")
    )
    duplicates = with_originals.where(col("id") > col("original"))
    revisits = duplicates.groupBy(struct("id", "digest").alias("page")).agg(
        F.min("original").alias("original")
    )
    joined = keyed_pages.repartition("page").join(revisits, "page", "left")
    return joined.sortWithinPartitions("page", "url")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch[start : start + 256].to_pylist()


def _record_id(page_id: int | None, digest: str, occurrence: int = 0) -> str:
    id_hash = hashlib.sha256(f"{page_id} {digest} {occurrence}".encode()).digest()
    return f"<{uuid.UUID(bytes=id_hash[:16], version=4).urn}>"


def _encode_pages(pages: Iterable[dict], date: str) -> Iterator[bytes]:
    previous_key, occurrence = None, 0
    for row in pages:
        previous_key, occurrence = row["page"], (
            occurrence + 1 if row["page"] == previous_key else 0
        )
        page_id = row["page"]["id"]
        digest = row["page"]["digest"]
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, digest, occurrence),
            "WARC-Date": date,
            "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_HEADER: page_id,
        }
        if row["original"] is None:
            yield warc_format.encode_record(
                headers, HTTP_RESPONSE_HEADERS + row["payload"]
            )
        else:
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(row["original"], digest),
            }
            yield warc_format.encode_record(
                headers | revisit_headers, HTTP_RESPONSE_HEADERS
            )


def _take_sample_records(records: Iterator[bytes]) -> list[bytes]:
    samples, total_bytes = [], 0
    while total_bytes < SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        total_bytes += len(record)
    return samples


def _read_archive_rows(archive: str, strict: bool) -> Iterator[dict]:
    with filesystem.open_raw(archive) as file:
        for record in warc_format.read_records(file):
            if strict and record.error:
                raise warc_format.CorruptArchiveError(
                    f"{archive}, byte {record.offset}: {record.error}"
                )
            yield {
                "archive": archive,
                "offset": record.offset,
                "headers": record.headers,
                "payload": (
                    None if record.error else warc_format.extract_payload(record)
                ),
                "error": record.error,
            }

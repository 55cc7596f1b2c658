"""Read packet capture files into a DataFrame with one row per packet.

Each task streams its files in batches of a few megabytes and decodes only the requested columns,
so a file can be larger than an executor's memory and frame bytes reach the JVM only on request.

A file is *hidden* if its name starts with a dot or an underscore, *unreadable* if it fails to
decompress or lacks a capture header, and *truncated* (``CUT_OFF``) if it ends mid-record. Hidden
and unreadable files yield no packets; truncated files yield their complete records.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.sources import pcap
from namesift.sources.compression import NO_CODEC, UnreadableCaptureError, infer_codec
from namesift.sources.decoders import DecoderChoice, Decoding
from namesift.sources.filesystem import Paths
from namesift.sources.listing import list_files
from namesift.sources.pieces import (
    TASK_BYTES,
    Piece,
    read_split_chunks,
    plan_scan_tasks,
    plan_whole_file_tasks,
)

logger = logging.getLogger(__name__)

HIDDEN = "hidden"
UNREADABLE = "unreadable"
CUT_OFF = "cut_off"
OK = "ok"

BATCH_BYTES = 2 << 20

# Compressed files up to this uncompressed size are validated in memory; larger ones are
# decompressed twice.
CHECKED_IN_MEMORY_BYTES = 128 << 20


class CaptureCorruption(NamedTuple):
    """Details of a corrupt file, whose ``status`` is ``UNREADABLE`` or ``CUT_OFF``."""

    file_name: str
    status: str
    reason: str

    def __str__(self) -> str:
        return f"capture {self.file_name} is {self.status.replace('_', ' ')}: {self.reason}"


_DAMAGE_TYPE = pa.struct(dict.fromkeys(CaptureCorruption._fields, pa.string()))

CorruptionHandler = Callable[[CaptureCorruption], None]


class DamagedCaptureError(Exception):
    """Raised by a strict scan on the first unreadable or truncated file."""


def warn_of(damage: CaptureCorruption) -> None:
    """Log a warning that identifies the corrupt file."""
    logger.warning("%s", str(damage))


def fail_on(damage: CaptureCorruption) -> None:
    """Raise a ``DamagedCaptureError`` that identifies the corrupt file."""
    raise DamagedCaptureError(str(damage))


def warn_corrupt_files(rows: DataFrame) -> None:
    """Log a warning for each non-null ``damage`` value without collecting them all at once."""
    for row in rows.select("damage").dropna().hint("rebalance").toLocalIterator():
        warn_of(CaptureCorruption(*row.damage))


def read_captures(
    spark: SparkSession,
    paths: Paths,
    decoder: DecoderChoice = None,
    columns: Sequence[str] | None = None,
    *,
    strict: bool = False,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read packets from a capture file, directory, glob pattern or comma-separated list of these.

    Args:
        decoder: ``"frame"``, ``"ip"``, ``"dns"``, or a decoder class or its dotted name. Defaults
            to the session config ``spark.namesift.decoder``, or ``"dns"`` if that is unset.
        columns: the decoder's columns to compute; all by default.
        strict: raise an error identifying the file if a capture is unreadable or truncated.
        task_bytes: approximate number of uncompressed bytes to read per task.
    """
    decoding = Decoding.chosen(spark, decoder, columns)

    def read_partition(listed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_splits(
            _iter_splits(listed), decoding, fail_on if strict else warn_of
        )

    tasks = plan_scan_tasks(list_files(spark, paths, passed_over=strict), task_bytes)
    return tasks.mapInArrow(read_partition, from_arrow_schema(decoding.schema))


def scan(
    files: DataFrame,
    decoder: DecoderChoice = None,
    columns: Sequence[str] | None = None,
    *,
    strict: bool = False,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Like ``read_captures``, for a batch or streaming file listing, with a ``damage`` column.

    ``damage`` is null for packet rows. Each corrupt file adds a row with its ``CaptureCorruption``
    in ``damage`` and nulls in all other columns.
    """
    decoding = Decoding.chosen(files.sparkSession, decoder, columns)
    schema = decoding.schema.append(pa.field("damage", _DAMAGE_TYPE))

    def read_partition(listed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corruptions = []
        on_corruption = fail_on if strict else corruptions.append
        for batch in read_splits(_iter_splits(listed), decoding, on_corruption):
            yield batch.append_column("damage", pa.nulls(len(batch), _DAMAGE_TYPE))
        yield pa.RecordBatch.from_pylist(
            [{"damage": c._asdict()} for c in corruptions], schema
        )

    tasks = (
        plan_whole_file_tasks(files)
        if files.isStreaming
        else plan_scan_tasks(files, task_bytes)
    )
    return tasks.mapInArrow(read_partition, from_arrow_schema(schema))


def read_splits(
    splits: Iterable[Piece], decoding: Decoding, on_corruption: CorruptionHandler
) -> Iterator[pa.RecordBatch]:
    """Decode one task's file splits, combining small files to amortise per-batch overhead."""
    buffered_blocks, buffered_bytes = [], 0
    for split in splits:
        for numbered_block in _blocks(split, on_corruption):
            buffered_blocks.append(numbered_block)
            buffered_bytes += len(numbered_block.block.data)
            if buffered_bytes >= BATCH_BYTES:
                yield decoding(pcap.blocks_to_frames(buffered_blocks))
                buffered_blocks, buffered_bytes = [], 0
    if buffered_blocks:
        yield decoding(pcap.blocks_to_frames(buffered_blocks))


def _iter_splits(listed: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    return (Piece(**row) for batch in listed for row in batch.to_pylist())


def _blocks(
    split: Piece, on_corruption: CorruptionHandler
) -> Iterator[pcap.NumberedBlock]:
    try:
        chunks, record_bytes = _read_validated_chunks(split)
        layout, chunks = pcap.read_header(chunks)
        packet_no = split.first_packet_no
        for block in pcap.iter_record_blocks(chunks, layout, record_bytes):
            yield pcap.NumberedBlock(split.file_name, layout, packet_no, block)
            packet_no += block.packets
    except (UnreadableCaptureError, pcap.TruncatedCaptureError) as error:
        status = UNREADABLE if isinstance(error, UnreadableCaptureError) else CUT_OFF
        on_corruption(CaptureCorruption(split.file_name, status, str(error)))


def _read_validated_chunks(split: Piece) -> tuple[Iterator[bytes], int]:
    """Validate that a split decompresses; return its chunks and byte count excluding the header."""
    chunks = read_split_chunks(split)
    if infer_codec(split.path) == NO_CODEC:
        return chunks, split.size - (
            pcap.FILE_HEADER_BYTES if split.start is None else 0
        )
    validated_chunks, size = [], 0
    for chunk in chunks:
        validated_chunks.append(chunk)
        size += len(chunk)
        if size > CHECKED_IN_MEMORY_BYTES:
            size += sum(map(len, chunks))
            validated_chunks = read_split_chunks(split)
    return iter(validated_chunks), size - pcap.FILE_HEADER_BYTES

"""Partition capture files into balanced scan tasks.

Small files share a task. A file large enough to cause a straggler is split into byte ranges. The
pcap format has no sync markers, so each range first *guesses* the offset of its first record and
follows the record lengths from there, all ranges in parallel. A guess is accepted only if the scan
of the previous range ends at exactly that offset; otherwise the range is rescanned from the correct
offset. Split boundaries are therefore exact regardless of packet contents.
"""

import struct
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from namesift.sources import filesystem, listing, pcap
from namesift.sources.compression import (
    CHUNK_BYTES,
    NO_CODEC,
    UnreadableCaptureError,
    infer_codec,
    iter_decompressed_chunks,
)
from namesift.workspace import new_scratch_path, ship_package

TASK_BYTES = 128 << 20

# Splitting runs extra Spark jobs, which isn't worth it for files below this fraction of task size.
LEAST_CUT_SHARE = 1 / 8

# Estimates used only for load balancing: compression ratio and file open cost in bytes.
COMPRESSION_RATIO = 4
OPENING_BYTES = 64 << 10

# A guessed offset needs this many consecutive plausible record headers within this time window.
GUESS_RECORDS = 8
GUESS_SECONDS = 86_400


class Piece(NamedTuple):
    """A whole capture file or, if ``start`` is set, ``size`` bytes of an uncompressed one.

    Partial splits are aligned to record boundaries.
    """

    file_name: str
    path: str
    size: int
    start: int | None = None
    first_packet_no: int = 1


_PIECE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "first_packet_no": pa.int64(),
    }
)


def plan_scan_tasks(files_df: DataFrame, task_bytes: int) -> DataFrame:
    """Return splits for the non-hidden files in a listing, with one partition per task."""
    spark = files_df.sparkSession
    whole_files_df = _to_whole_file_splits(files_df)
    total, max_file_bytes = _estimate_scan_size(whole_files_df)
    threshold = max(
        task_bytes * LEAST_CUT_SHARE, total / spark.sparkContext.defaultParallelism
    )
    if max_file_bytes <= threshold:
        return _repartition_splits(whole_files_df, total, task_bytes)
    # Safe to collect: the number of files exceeding one core's share is less than the core count.
    large = [
        Piece(*row)
        for row in whole_files_df.filter(
            _estimate_uncompressed_bytes() > threshold
        ).collect()
    ]
    split_rows = [
        split._asdict() for split in _split_large_files(spark, large, task_bytes)
    ]
    splits_df = spark.createDataFrame(pa.Table.from_pylist(split_rows, _PIECE_SCHEMA))
    return _repartition_splits(
        whole_files_df.filter(_estimate_uncompressed_bytes() <= threshold).union(
            splits_df
        ),
        total,
        task_bytes,
    )


def plan_whole_file_tasks(files_df: DataFrame) -> DataFrame:
    """Plan tasks like ``plan_scan_tasks``, for operations that must read each file in full."""
    whole_files_df = _to_whole_file_splits(files_df)
    total = 0 if whole_files_df.isStreaming else _estimate_scan_size(whole_files_df)[0]
    return _repartition_splits(whole_files_df, total, TASK_BYTES)


def read_split_chunks(split: Piece) -> Iterator[bytes]:
    """Yield a split's uncompressed bytes, starting with the file header."""
    with filesystem.open_raw(split.path) as stream:
        if split.start is None:
            yield from iter_decompressed_chunks(stream, infer_codec(split.path))
            return
        yield stream.read(pcap.FILE_HEADER_BYTES)
        stream.seek(split.start)
        for bytes_read in range(0, split.size, CHUNK_BYTES):
            yield stream.read(min(CHUNK_BYTES, split.size - bytes_read))


def _to_whole_file_splits(files_df: DataFrame) -> DataFrame:
    defaults = {"start": lit(None).cast("long"), "first_packet_no": lit(1).cast("long")}
    return (
        files_df.filter(~listing.is_hidden())
        .withColumns(defaults)
        .select(*Piece._fields)
    )


def _estimate_uncompressed_bytes() -> Column:
    """Estimate a file's uncompressed size in bytes."""
    return col("size") * when(listing.codec() == NO_CODEC, 1).otherwise(
        COMPRESSION_RATIO
    )


def _estimate_scan_size(files_df: DataFrame) -> tuple[int, int]:
    non_empty_df = files_df.filter(col("size") > 0)
    [(count, total, max_file_bytes)] = non_empty_df.agg(
        F.count("*"),
        F.sum(_estimate_uncompressed_bytes()),
        F.max(_estimate_uncompressed_bytes()),
    ).collect()
    return (total or 0) + max(count - 1, 0) * OPENING_BYTES, max_file_bytes or 0


def _repartition_splits(splits_df: DataFrame, total: int, task_bytes: int) -> DataFrame:
    ship_package()
    parallelism = splits_df.sparkSession.sparkContext.defaultParallelism
    return splits_df.repartition(max(parallelism, total // task_bytes))


class _ByteRange(NamedTuple):
    """The records of an uncompressed file that start in ``[low, high)``.

    ``entry`` is the offset of the first record and ``exit`` is the offset just past the last.
    """

    file: Piece
    low: int
    high: int
    entry: int | None = None
    exit: int | None = None
    packets: int = 0


def _split_large_files(
    spark: SparkSession, large: list[Piece], task_bytes: int
) -> list[Piece]:
    if not large:
        return []
    uncompressed_paths = [
        (
            file.path
            if infer_codec(file.path) == NO_CODEC
            else new_scratch_path(spark, "inflated")
        )
        for file in large
    ]
    uncompressed_sizes = _in_tasks(
        spark, _decompress_to_file, large, uncompressed_paths
    )
    step = min(
        task_bytes, sum(uncompressed_sizes) // spark.sparkContext.defaultParallelism + 1
    )
    ranges = [
        _ByteRange(Piece(file.file_name, path, size), low, min(low + step, size))
        for file, path, size in zip(large, uncompressed_paths, uncompressed_sizes)
        for low in range(pcap.FILE_HEADER_BYTES, size, step)
    ]
    # Leave unreadable files unsplit so the scan reports them the same way as small files.
    unreadable = [file for file, size in zip(large, uncompressed_sizes) if not size]
    return unreadable + _align_ranges(spark, ranges)


def _decompress_to_file(file: Piece, plain_path: str) -> int:
    """Decompress a file to ``plain_path``, unless that is already its path.

    Return the uncompressed size, or 0 if the file is unreadable.
    """
    try:
        pcap.read_header(read_split_chunks(file))
        if plain_path == file.path:
            return file.size
        with filesystem.create_whole(plain_path) as output:
            return sum(map(output.write, read_split_chunks(file)))
    except UnreadableCaptureError:
        return 0


def _align_ranges(spark: SparkSession, ranges: list[_ByteRange]) -> list[Piece]:
    """Scan the ranges until each starts where the previous one ends, and return the splits."""
    splits, pending = [], dict(enumerate(ranges))
    while pending:
        for index, scan_result in zip(
            pending, _in_tasks(spark, _scan_range, pending.values())
        ):
            ranges[index] = ranges[index]._replace(**scan_result)
        splits, pending = _link(ranges)
    return splits


def _link(ranges: list[_ByteRange]) -> tuple[list[Piece], dict[int, _ByteRange]]:
    """Return the splits and the misaligned ranges to rescan from a corrected offset.

    The splits are valid only if no range needs a rescan.
    """
    splits, misaligned = [], {}
    expected_offset, packet_no = None, 1
    for index, part in enumerate(ranges):
        if part.low == pcap.FILE_HEADER_BYTES:
            expected_offset, packet_no = part.low, 1
        if expected_offset in (None, part.entry):
            size = part.exit - part.entry
            splits.append(
                Piece(part.file.file_name, part.file.path, size, part.entry, packet_no)
            )
            expected_offset = part.exit
            packet_no = packet_no + part.packets
        elif expected_offset < part.high:
            # Provisionally accept the next guessed offset so one pass can correct many ranges.
            misaligned[index], expected_offset = (
                part._replace(entry=expected_offset),
                None,
            )
    return splits, misaligned


def _scan_range(part: _ByteRange) -> dict[str, int]:
    """Return a range's ``entry``, ``exit`` and ``packets``. A truncated record extends to EOF."""
    entry = _guess_first_record_offset(part) if part.entry is None else part.entry
    remainder = part.file._replace(start=entry, size=part.file.size - entry)
    layout, chunks = pcap.read_header(read_split_chunks(remainder))
    offset, packets = entry, 0
    with suppress(pcap.TruncatedCaptureError):
        for block in pcap.iter_record_blocks(chunks, layout, remainder.size):
            num_in_range = min(
                bisect_left(block.bounds, part.high - offset), block.packets
            )
            offset, packets = (
                offset + block.bounds[num_in_range],
                packets + num_in_range,
            )
            if offset >= part.high:
                break
    return {
        "entry": entry,
        "exit": offset if offset >= part.high else part.file.size,
        "packets": packets,
    }


def _guess_first_record_offset(part: _ByteRange) -> int:
    sample = part.file._replace(start=part.low, size=2 * pcap.SNAPSHOT_BYTES)
    layout, chunks = pcap.read_header(read_split_chunks(sample))
    data = b"".join(chunks)
    header = struct.Struct(f"{layout.byte_order}I4xII")

    def is_plausible_record_start(offset: int) -> bool:
        timestamps = []
        while len(timestamps) < GUESS_RECORDS and offset + header.size <= len(data):
            seconds, stored_len, wire_len = header.unpack_from(data, offset)
            if not 0 < stored_len <= wire_len <= pcap.SNAPSHOT_BYTES:
                return False
            timestamps.append(seconds)
            offset += header.size + stored_len
        return (
            len(timestamps) > 1 and max(timestamps) - min(timestamps) <= GUESS_SECONDS
        )

    return part.low + next(filter(is_plausible_record_start, range(len(data))), 0)


def _in_tasks(spark: SparkSession, work: Callable, *arguments: Iterable) -> list:
    """Map ``work`` over ``arguments``, one Spark task per call, and collect the small results."""
    ship_package()
    calls = list(zip(*arguments))
    return (
        spark.sparkContext.parallelize(calls, len(calls))
        .map(lambda args: work(*args))
        .collect()
    )
